"""Deal rows into shards that all carry the same mixture of sources.

Rows of each source are put in a seeded random order. A row at place r of the n rows of its source
gets the fraction (r + u) / n, where u lies between 0 and 1 and differs by source, so that sources of
one size don't all come at once. All rows are sorted by it, which interleaves the sources in
proportion to their sizes. Cutting that order into equal parts gives shards whose row counts
differ by one at most and whose shares of each source match the whole table's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedbackflow.session import pin

SHARDS = 16
SEED = 17


def _place(rows: DataFrame, groups: list[str], key: str, order: list[str | Column],
           slices: int) -> DataFrame:
    """Add ``_place``, each row's 0-based rank in its group by ``key`` (in [0, 1)), then ``order``.

    A group is cut into ``slices`` slices of the key. Rows are ranked within a slice and moved up
    by the rows in earlier slices, so no task ever sorts a whole group, and the ranks don't depend
    on the number of slices.
    """
    sliced = rows.withColumn("_slice", F.floor(F.col(key) * slices))
    sizes = sliced.groupBy(*groups, "_slice").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    same = F.col("_slice") == F.col("_s")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    within = Window.partitionBy(*groups, "_slice").orderBy(key, *order)
    return (sliced.withColumn("_rank", F.row_number().over(within) - 1)
            .join(offsets, same)
            .withColumn("_place", F.col("_rank") + F.col("_offset"))
            .drop("_slice", "_s", "_offset", "_rank", *[f"_g_{g}" for g in groups]))


def interleave(rows: DataFrame, id_column: str, source_column: str, shards: int = SHARDS,
               seed: int = SEED, slices: int | None = None) -> DataFrame:
    """Return ``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard).

    ``id_column`` must tell rows apart; rows that repeat an id are ordered by chance. A null source
    counts as one more source. Equal texts aren't kept together: a group of copies can be larger
    than a shard, and the counts would differ. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 11)
              / F.lit(float(2**53)))
    keyed = rows.withColumns({"_source": F.col(source_column), "_chance": chance})
    ranked = _place(keyed, ["_source"], "_chance", [id_column], slices)
    sizes = rows.groupBy(F.col(source_column).alias("_of")).agg(F.count("*").alias("_size"))
    start = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_source")), 11)
             / F.lit(float(2**53)))
    fractions = pin(
        ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_fraction", (F.col("_place") + start) / F.col("_size"))
        .drop("_place", "_of", "_size"))
    ordered = _place(fractions.withColumn("_all", F.lit(0)), ["_all"], "_fraction",
                     ["_chance", id_column], slices)
    total = fractions.agg(F.count("*").alias("_total"))
    place, count = F.col("_place"), F.col("_total")
    # Shard s takes the places from ceil(s * total / shards) on.
    shard = F.floor(place * shards / count)
    shard = (F.when(place * shards >= (shard + 1) * count, shard + 1)
             .when(place * shards < shard * count, shard - 1).otherwise(shard))
    return (ordered.join(F.broadcast(total))  # one row
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", place - F.floor((F.col("shard") * count + shards - 1) / shards))
            .drop("_source", "_chance", "_fraction", "_all", "_place", "_total"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size in bytes plus one and its text's checksum.

    A null text counts as no bytes and has the checksum of the empty text.
    """
    text = F.col("text")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", "source", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(documents, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "source")
