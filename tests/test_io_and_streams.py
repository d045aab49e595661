"""CSV round trips, streaming equivalence with the batch jobs, and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from feedbackflow import schemas
from feedbackflow.operators import cleaning
from feedbackflow.plans import reviews as review_jobs
from feedbackflow.plans import streams
from feedbackflow.sources import (
    read_cleaned_csv,
    read_multiline_csv,
    read_table,
    write_cleaned_csv,
    write_raw_csv,
)
from feedbackflow.streaming import jobs

# Invented rows with quotes, line breaks, padding, tabs, non-ASCII text and key-like text.
AWKWARD = [
    ("007", "101", ' "Quoted", title ', 'line1\nline2, "x"', 4.7, "  Ann\t", "2024-01-01"),
    ("8", None, "", "  ", None, "", None),
    ("9", "102", "ünïcödé　", "tab\there\r\nnext", 1.0, "NULL", "2024-02-29T10:00:00Z"),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_raw_csv_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, schemas.REVIEWS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw")
    assert write_raw_csv(df, path)
    back = read_multiline_csv(spark, path, schemas.REVIEWS)
    want = df.select([F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c)
                      for c, t in df.dtypes])
    assert _sorted(back.collect()) == _sorted(want.collect())


def test_raw_csv_skips_empty_write(spark):
    empty = spark.createDataFrame([], schemas.REVIEWS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "none")
    assert not write_raw_csv(empty, path)
    assert not os.path.exists(path)


def test_cleaned_csv_keeps_empty_versus_null(spark):
    products = spark.createDataFrame([], schemas.PRODUCTS)
    cleaned = cleaning.clean_reviews(spark.createDataFrame(AWKWARD, schemas.REVIEWS), products)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "clean")
    write_cleaned_csv(cleaned, path)
    back = read_cleaned_csv(spark, path, schemas.REVIEWS_CLEANED)
    assert _sorted(back.collect()) == _sorted(cleaned.collect())


def _split_into_files(spark, df, folder, parts):
    """Land a table as several files, as an arriving stream would."""
    for i in range(parts):
        chunk = df.filter(F.abs(F.hash("review_id", "submission_time")) % parts == i)
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_stream_cleaning_equals_batch_across_batches_and_restart(spark, small_dir):
    reviews = read_table(spark, small_dir, "reviews")
    products = read_table(spark, small_dir, "products")
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = jobs.stream_paths(root)
    _split_into_files(spark, reviews, os.path.join(landing, "a"), 3)

    def stream():
        return (spark.readStream.schema(schemas.REVIEWS).option("maxFilesPerTrigger", 1)
                .parquet(os.path.join(landing, "*", "*")))

    first = jobs.clean_review_stream(spark, stream(), products, table, ckpt)
    assert first.count() > 0
    # More files land; the restarted query resumes from its checkpoint.
    _split_into_files(spark, reviews, os.path.join(landing, "b"), 2)
    final = jobs.clean_review_stream(spark, stream(), products, table, ckpt)
    batch = cleaning.clean_reviews(reviews.unionByName(reviews), products)
    assert _sorted(final.collect()) == _sorted(batch.collect())
    # Running again with nothing new changes nothing.
    again = jobs.clean_review_stream(spark, stream(), products, table, ckpt)
    assert _sorted(again.collect()) == _sorted(batch.collect())


def test_stream_counts_survive_restart_without_double_counting(spark, small_dir):
    reviews = read_table(spark, small_dir, "reviews")
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = jobs.stream_paths(root)
    _split_into_files(spark, reviews, os.path.join(landing, "a"), 2)

    def run():
        src = (spark.readStream.schema(schemas.REVIEWS).option("maxFilesPerTrigger", 1)
               .parquet(os.path.join(landing, "*", "*")))
        updates = jobs.daily_review_updates(src)
        from feedbackflow.streaming.changelog import run_to_changelog
        run_to_changelog(updates, table, ckpt)
        return jobs.current_daily_counts(spark, table, updates.schema)

    run()
    _split_into_files(spark, reviews, os.path.join(landing, "b"), 1)
    got = {r.day: (r.rows, r.distinct_reviews) for r in run().collect()}
    from feedbackflow.functions import parse_timestamp, utc_date
    day = utc_date(parse_timestamp("submission_time"))
    both = reviews.unionByName(reviews).select(day.alias("day"), "review_id")
    want = {r.day: (r.rows, r.d) for r in both.filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("review_id").alias("d"))
            .collect()}
    assert got == want


def test_registered_streams_match_batch(spark, small_dir):
    a = streams.stream_clean_reviews(spark, small_dir)
    b = review_jobs.clean_reviews(spark, small_dir)
    assert _sorted(a.collect()) == _sorted(b.collect())
    counts = streams.stream_forum_comment_counts(spark, small_dir)
    raw = read_table(spark, small_dir, "forum_comments")
    want = raw.groupBy("submission_id").agg(
        F.count_distinct(F.when(~F.col("is_stub"), F.col("id"))).alias("comments"),
        F.count_distinct(F.when(F.col("is_stub"), F.col("id"))).alias("stubs"),
        F.max(F.when(~F.col("is_stub"), F.col("created_utc"))).alias("last_created_utc"))
    assert _sorted(counts.collect()) == _sorted(want.collect())


def test_product_csv_with_quoted_commas_keeps_columns(spark):
    from feedbackflow.sources import read_csv, write_csv
    # Invented product rows; the name holds a comma and doubled quotes.
    rows = [("101", ' Acme 55" TV, Black ', 4.5, 12, 499.99, "Store, Video, TVs, 4K", "u/101"),
            ("007", "Plain", None, None, None, "", "u/7")]
    df = spark.createDataFrame(rows, schemas.PRODUCTS)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "products")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.PRODUCTS).collect()
    got = {r.sku: r for r in back}
    assert got["101"].name == ' Acme 55" TV, Black ' and got["101"].regular_price == 499.99
    assert got["007"].category_path is None and got["007"].url == "u/7"
