"""Periods in which a product's ratings fell well below their earlier level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.operators.ranking import rank_within_groups
from feedbackflow.session import pin

RECENT_REVIEWS = 10
MIN_EARLIER = 10
MIN_DROP = 1.0
BLOCK_ROWS = 10_000


def rating_levels(cleaned: DataFrame, recent: int = RECENT_REVIEWS,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each rated review with its place ``rank`` in its product's history, the mean rating of the last
    ``recent`` reviews (itself included) and the mean of all before those.

    A history is cut into blocks of ``block_rows``. Each block starts from the sums of the blocks before
    it and also gets their last few reviews, so that no task holds the whole history of a hot product."""
    rated = cleaned.select("product_sku", "submission_time", "review_id", "review_rating").dropna(
        subset=["product_sku", "submission_time", "review_rating"])
    ranked = rank_within_groups(
        rated, "product_sku", [F.asc("submission_time"), F.asc_nulls_last("review_id")])
    blocks = pin(ranked.withColumn("_block", F.floor((F.col("rank") - 1) / block_rows)))

    history = Window.partitionBy("product_sku").orderBy("_block")
    before = blocks.groupBy("product_sku", "_block").agg(
        F.sum("review_rating").alias("_sum"), F.max("rank").alias("_end")).select(
        "product_sku", "_block", (F.sum("_sum").over(history) - F.col("_sum")).alias("_before"),
        F.max("_end").over(Window.partitionBy("product_sku")).alias("reviews"))

    ends_block = F.col("rank") > (F.col("_block") + 1) * block_rows - (recent - 1)
    carried = blocks.filter(ends_block).withColumn("_block", F.col("_block") + 1)
    rows = blocks.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)))
    block = Window.partitionBy("product_sku", "_block").orderBy("rank")
    rating = F.col("review_rating")
    sums = rows.withColumns({
        "_recent": F.sum(rating).over(block.rowsBetween(1 - recent, 0)),
        "_so_far": F.sum(F.when(F.col("_own"), rating)).over(
            block.rowsBetween(Window.unboundedPreceding, 0))}).filter("_own")
    earlier = F.col("rank") - recent
    return sums.join(before, ["product_sku", "_block"]).select(
        "product_sku", "_block", "rank", "reviews", "submission_time",
        (F.col("_recent") / F.least("rank", F.lit(recent))).alias("recent_average"),
        F.when(earlier > 0, (F.col("_before") + F.col("_so_far") - F.col("_recent")) / earlier)
        .alias("earlier_average"))


def rating_slumps(cleaned: DataFrame, recent: int = RECENT_REVIEWS, min_earlier: int = MIN_EARLIER,
                  min_drop: float = MIN_DROP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Longest runs of reviews at which the mean of the last ``recent`` ratings lies ``min_drop`` or more
    below the mean of at least ``min_earlier`` ratings before them.

    Reviews without a product, time or rating are left out. Runs are summed up within each block of a
    history first; only these summaries meet by product, where those that touch become one slump."""
    low = rating_levels(cleaned, recent, block_rows).filter(
        (F.col("rank") >= recent + min_earlier)
        & (F.round(F.col("earlier_average") - F.col("recent_average"), 9) >= min_drop))
    place = F.row_number().over(Window.partitionBy("product_sku", "_block").orderBy("rank"))
    parts = low.withColumn("_run", F.col("rank") - place).groupBy("product_sku", "_block", "_run").agg(
        F.min("rank").alias("_first"), F.max("rank").alias("_last"), F.max("reviews").alias("reviews"),
        F.min("submission_time").alias("first_time"), F.max("submission_time").alias("last_time"),
        F.min_by("earlier_average", "rank").alias("earlier_average"),
        F.min("recent_average").alias("lowest_average"))
    history = Window.partitionBy("product_sku").orderBy("_first")
    touches = F.coalesce(F.col("_first") == F.lag("_last").over(history) + 1, F.lit(False))
    numbered = parts.withColumn("_starts", (~touches).cast("int")).withColumn(
        "slump", F.sum("_starts").over(history).cast("int"))
    return numbered.groupBy("product_sku", "slump").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum(F.col("_last") - F.col("_first") + 1).cast("long").alias("low_reviews"),
        F.min_by("earlier_average", "_first").alias("earlier_average"),
        F.min("lowest_average").alias("lowest_average"),
        (F.max("_last") == F.max("reviews")).alias("is_open"))
