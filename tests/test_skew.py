"""Skew-safe helpers give the same answers as the plain window versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedbackflow.operators import ranking


def _hot_groups(spark):
    # One group holds most of the rows, as a hot post or community would.
    rows = [("hot", i, f"id{i:05d}") for i in range(3000)]
    rows += [(f"g{i % 7}", i, f"x{i:05d}") for i in range(300)]
    return spark.createDataFrame(rows, "grp string, score int, id string")


def test_rank_within_groups_is_a_dense_sequence(spark):
    df = _hot_groups(spark)
    ranked = ranking.rank_within_groups(df, "grp", [F.desc("score"), F.asc("id")], num_partitions=8)
    plain = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("grp").orderBy(F.desc("score"), F.asc("id"))))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, plain.collect()))


def test_salted_top_n_matches_plain_top_n(spark):
    df = _hot_groups(spark)
    order = [F.desc("score"), F.asc("id")]
    salted = ranking.first_per_group(df, ["grp"], order, n=50, salt_buckets=16)
    plain = ranking.first_per_group(df, ["grp"], order, n=50)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.filter(F.col("grp") == "hot").count() == 50


def test_salt_is_deterministic(spark):
    df = spark.createDataFrame([("a", 1, "x")] * 3, "grp string, score int, id string")
    first = ranking.first_per_group(df, ["grp"], ["score"], n=2, salt_buckets=4).collect()
    again = ranking.first_per_group(df, ["grp"], ["score"], n=2, salt_buckets=4).collect()
    assert first == again and len(first) == 2
