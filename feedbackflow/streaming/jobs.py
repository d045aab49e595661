"""Streaming versions of the cleaning job and of two running counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedbackflow.functions import parse_timestamp, utc_date
from feedbackflow.operators.cleaning import clean_reviews, dedupe_by_key, unique_reviews
from feedbackflow.operators.history import HISTORY, review_states
from feedbackflow.schemas import REVIEWS
from feedbackflow.sources.stored_table import FoldedTable, StoredTable
from feedbackflow.streaming.changelog import read_changelog, run_batches


def reviews_as_landed(spark: SparkSession, table_path: str) -> FoldedTable:
    """The stored table of raw reviews, one row per review id, chosen as the batch job does."""
    return FoldedTable(spark, table_path, REVIEWS, unique_reviews)


def clean_review_stream(spark: SparkSession, review_stream: DataFrame, products: DataFrame,
                        table_path: str, checkpoint_path: str) -> DataFrame:
    """Take everything landed so far into the stored table and return the cleaned reviews.

    Reviews are deduplicated before they meet the products, so a repeated SKU never multiplies
    them. The stream itself keeps no state: a micro-batch is folded with the stored rows, so late
    and repeated reviews give the same table in any order. Table and checkpoint belong together.
    """
    stored = reviews_as_landed(spark, table_path)
    run_batches(review_stream, stored.add, checkpoint_path, "append")
    stored.settle()
    return clean_reviews(stored.read(), products)


def review_history_stream(spark: SparkSession, change_stream: DataFrame, reviews: DataFrame,
                          root: str, checkpoint_path: str) -> StoredTable:
    """Keep the history of all reviews current as changes stream in, and return its table.

    All changes are kept, since a late one can part states that looked like one. After each batch
    the reviews that it touches get their states anew and the history is replaced; until then the
    last one stays readable. Changes without a review id go to the table ``quarantine``.
    """
    schema = change_stream.schema

    def by_change(rows: DataFrame) -> DataFrame:
        return dedupe_by_key(rows, ("change_id",))

    changes = FoldedTable(spark, os.path.join(root, "changes"), schema, by_change)
    quarantine = FoldedTable(spark, os.path.join(root, "quarantine"), schema, by_change)
    history = StoredTable(spark, os.path.join(root, "history"), T.StructType.fromDDL(HISTORY))
    if not history.current():
        history.replace(review_states(reviews, changes.read()), batch=-1)

    def take(batch: DataFrame, number: int) -> None:
        quarantine.add(batch.filter("review_id IS NULL"), number)
        changes.add(batch.filter("review_id IS NOT NULL"), number)
        if number <= history.current()["batch"]:
            return
        touched = batch.select("review_id").filter("review_id IS NOT NULL").distinct()
        renewed = review_states(reviews.join(touched, "review_id", "left_semi"),
                                changes.read().join(touched, "review_id", "left_semi"))
        history.replace(history.read().join(touched, "review_id", "left_anti").unionByName(renewed),
                        batch=number)

    run_batches(change_stream, take, checkpoint_path, "append")
    return history


def daily_review_updates(review_stream: DataFrame) -> DataFrame:
    """Running rows per (UTC day, review id); late rows update their old day, nothing is
    dropped for lateness, so there is no watermark."""
    day = utc_date(parse_timestamp("submission_time"))
    dated = review_stream.select(day.alias("day"), "review_id").filter(F.col("day").isNotNull())
    return dated.groupBy("day", "review_id").agg(F.count(F.lit(1)).alias("rows"))


def current_daily_counts(spark: SparkSession, table_path: str,
                         updates_schema: T.StructType) -> DataFrame:
    """Rows and distinct reviews per day as of the last committed batch."""
    log = read_changelog(spark, table_path, updates_schema)
    latest = log.groupBy("day", "review_id").agg(F.max("rows").alias("rows"))
    return latest.groupBy("day").agg(F.sum("rows").cast("long").alias("rows"),
                                     F.count("review_id").alias("distinct_reviews"))


def comment_count_updates(comment_stream: DataFrame) -> DataFrame:
    """Running latest comment time per (post, stub flag, comment id); repeats count once."""
    return comment_stream.groupBy("submission_id", "is_stub", "id").agg(
        F.max("created_utc").alias("last_created_utc"))


def current_comment_counts(spark: SparkSession, table_path: str,
                           updates_schema: T.StructType) -> DataFrame:
    """Comments, stubs and latest comment time per post as of the last batch."""
    log = read_changelog(spark, table_path, updates_schema)
    latest = log.groupBy("submission_id", "is_stub", "id").agg(
        F.max("last_created_utc").alias("last_created_utc"))
    live = ~F.col("is_stub")
    return latest.groupBy("submission_id").agg(
        F.count_distinct(F.when(live, F.col("id"))).alias("comments"),
        F.count_distinct(F.when(F.col("is_stub"), F.col("id"))).alias("stubs"),
        F.max(F.when(live, F.col("last_created_utc"))).alias("last_created_utc"))


def stream_paths(root: str) -> tuple[str, str]:
    """Changelog table and checkpoint folders of one streaming job under ``root``."""
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")
