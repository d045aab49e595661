"""Ranks within groups that stay spread over tasks when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.session import pin

# Largest n for which Spark limits each group per task before the shuffle by default
# (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT_THRESHOLD = 1000
SALT_BUCKETS = 64


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    n: int = 2, rank_col: str = "rank", salt_buckets: int | None = None
                    ) -> DataFrame:
    """First ``n`` rows per group in ``order`` with their 1-based rank.

    For ``n`` up to Spark's group-limit threshold the rank filter sits right above the window
    and Spark keeps at most ``n`` rows per group in each task before the shuffle. Above it (or
    with ``salt_buckets``) a hot group is split first: the top ``n`` of each of
    ``salt_buckets`` hash buckets are kept, then the final top ``n`` is taken from those, so
    no task ever sorts a whole hot group."""
    order = list(order)
    buckets = salt_buckets or (SALT_BUCKETS if n > GROUP_LIMIT_THRESHOLD else None)
    if buckets:
        salt = (F.abs(F.xxhash64(*df.columns)) % buckets).alias("_salt")
        salted = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        df = (salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n)
              .drop("_salt", "_r"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column | str],
                       rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """1-based rank of every row within its group, without putting a group in one task.

    Rows are range-partitioned on (group, order), which spreads a hot group over contiguous
    partitions; each partition ranks its slice, and a small table of per-partition counts
    gives each slice its offset (a prefix sum over at most ``num_partitions`` rows per group).
    ``order`` must be a total order within the group. Range bounds are sampled at run time, so
    the slice of every row is pinned once with a reliable checkpoint; both the ranks and the
    counts then read the same slices, also after a lost executor."""
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    keyed = pin(df.repartitionByRange(parts, F.col(group), *order).withColumn(
        "_part", F.spark_partition_id()))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group).orderBy(*order)))
    counts = keyed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, ["_part", group], "inner")
    return ranked.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_part", "_local", "_offset")
