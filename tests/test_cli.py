"""The batch jobs write their outputs and reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedbackflow import cli, schemas
from feedbackflow.plans import reviews
from feedbackflow.sources import read_table


def test_clean_reviews_job_writes_parquet_csv_and_report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="clean-job-")
    report = cli.clean_reviews_job(spark, read_table(spark, small_dir, "reviews"),
                                   read_table(spark, small_dir, "products"), out)
    want = reviews.review_duplicate_report(spark, small_dir).collect()[0]
    assert (report["rows_before"], report["rows_after"], report["rows_removed"]) == \
        (want.rows_before, want.rows_after, want.rows_removed)
    written = spark.read.schema(schemas.REVIEWS_CLEANED).parquet(report["parquet"])
    assert written.count() == report["rows_after"]
    assert cli.verify_cleaned_csv(spark, out)
    # A rerun overwrites and yields the same rows.
    cli.clean_reviews_job(spark, read_table(spark, small_dir, "reviews"),
                          read_table(spark, small_dir, "products"), out)
    assert cli.cleaned_table(spark, out).read().count() == report["rows_after"]


def test_catalog_forum_and_cards_jobs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="jobs-")
    result = cli.ingest_catalog_job(spark, small_dir, out, clean=True)
    assert result["products_csv"] and result["reviews_csv"]
    assert result["clean"]["rows_after"] > 0
    cli.ingest_forum_job(spark, small_dir, out)
    for name in ("posts_csv", "comments_csv", "newest_posts_csv", "newest_comments_csv"):
        assert os.path.isdir(os.path.join(out, name))
    cli.extract_cards_job(spark, small_dir, out)


def test_stream_job_resumes_and_matches_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="stream-job-")
    cli.stream_clean_reviews_job(spark, small_dir, out)
    cli.stream_clean_reviews_job(spark, small_dir, out)
    written = cli.cleaned_table(spark, out).read()
    batch = reviews.clean_reviews(spark, small_dir)
    assert sorted(map(tuple, written.collect()), key=str) == \
        sorted(map(tuple, batch.select(*written.columns).collect()), key=str)


def test_refresh_job_replaces_the_table_and_keeps_it_on_failure(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refresh-job-")
    cli.refresh_reviews_job(spark, small_dir, out)
    table = cli.cleaned_table(spark, out)
    want = sorted(map(str, reviews.refresh_cleaned_reviews(spark, small_dir).collect()))
    assert sorted(map(str, table.read().collect())) == want
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("url", F.raise_error(F.lit("stopped"))))
    assert sorted(map(str, table.read().collect())) == want
    cli.refresh_reviews_job(spark, small_dir, out)
    assert sorted(map(str, table.read().collect())) == want


def test_dashboard_job_writes_tables_that_fit_together(spark, small_dir):
    out = tempfile.mkdtemp(prefix="dashboard-job-")
    cli.dashboard_job(spark, small_dir, out)
    for name in ("feedback", "products", "calendar"):
        assert spark.read.parquet(os.path.join(out, f"{name}.parquet")).count() > 0
