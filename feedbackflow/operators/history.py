"""Every past state of each review, from its first landed row and the changes to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.functions import normalize_text, parse_timestamp, replace_sentinels
from feedbackflow.operators.cleaning import cast_columns, fill_missing, unique_reviews

VALUES = ["product_sku", "reviewer_name", "review_title", "review_comment", "review_rating",
          "submission_time"]
HISTORY = ("review_id string, version int, from_change long, to_change long, is_withdrawn boolean, "
           "product_sku string, reviewer_name string, review_title string, review_comment string, "
           "review_rating int, submission_time timestamp")


def clean_values(rows: DataFrame) -> DataFrame:
    """The review columns of ``VALUES`` filled, normalized and typed as in the cleaned table."""
    texts = ["reviewer_name", "review_title", "review_comment"]
    out = fill_missing(rows).withColumns({c: normalize_text(c) for c in texts})
    return cast_columns(out.withColumns({
        "reviewer_name": replace_sentinels("reviewer_name"),
        "submission_time": parse_timestamp("submission_time")}), {"review_rating": "int"})


def review_states(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per review and state, numbered by ``version``, with the changes that brought it
    (``from_change``, null for the landed row) and ended it (``to_change``, null if it lasts).

    Changes apply in the order of ``change_id``, whatever order they come in. A change that leaves
    the cleaned values as they were starts no state, nor does a withdrawal of an absent review.
    Values of a withdrawn review are null. Rows without a review id are left out.
    """
    landed = unique_reviews(reviews).select(
        "review_id", F.lit(None).cast("long").alias("change_id"),
        F.lit(False).alias("is_withdrawn"), *VALUES)
    later = changes.select("review_id", "change_id",
                           F.coalesce("is_withdrawn", F.lit(False)).alias("is_withdrawn"), *VALUES)
    events = clean_values(landed.unionByName(later).filter("review_id IS NOT NULL"))
    state = F.when(~F.col("is_withdrawn"), F.struct(*VALUES))
    order = Window.partitionBy("review_id").orderBy(F.asc_nulls_first("change_id"))
    # A missing state is null, as is the one before a review's first row.
    changed = events.select("review_id", "change_id", "is_withdrawn", state.alias("state")).withColumn(
        "before", F.lag("state").over(order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "review_id", F.row_number().over(order).alias("version"),
        F.col("change_id").alias("from_change"), F.lead("change_id").over(order).alias("to_change"),
        "is_withdrawn", "state.*")
