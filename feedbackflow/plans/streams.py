"""Streaming jobs over the landed tables: each reads a table as a file stream, processes
everything that has landed (available-now trigger) and returns the current result table.

State and changelog live under the shared checkpoint folder, one fresh folder per run; a
deployment that keeps ``root`` fixed resumes from its checkpoint instead."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession

from feedbackflow import schemas
from feedbackflow.session import scratch_path
from feedbackflow.sources import read_table, table_path
from feedbackflow.streaming import jobs
from feedbackflow.streaming.changelog import run_to_changelog

__all__ = ["build_review_history", "stream_clean_reviews", "stream_daily_review_counts",
           "stream_forum_comment_counts"]


def _stream_source(path: str) -> str:
    """A file-stream path for a table: its folder, or a one-file glob for a single file."""
    if os.path.isfile(path):
        parent, name = os.path.split(path)
        return os.path.join(parent, _glob.escape(name[:-1]) + "[" + name[-1] + "]")
    return path


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None):
    """A landed table as a file stream; a micro-batch takes all new files, or ``files_per_batch``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(_stream_source(table_path(source_dir, name))))


def stream_clean_reviews(spark: SparkSession, source_dir: str,
                         root: str | None = None) -> DataFrame:
    """Stream the raw reviews into the cleaned table and return it."""
    table, ckpt = jobs.stream_paths(root or scratch_path(spark, "stream_clean_reviews"))
    products = read_table(spark, source_dir, "products")
    return jobs.clean_review_stream(spark, read_stream(spark, source_dir, "reviews"), products,
                                    table, ckpt)


def build_review_history(spark: SparkSession, source_dir: str, root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed changes into the stored history of all reviews and return it."""
    root = root or scratch_path(spark, "build_review_history")
    return jobs.review_history_stream(
        spark, read_stream(spark, source_dir, "review_changes", files_per_batch),
        read_table(spark, source_dir, "reviews"), root, os.path.join(root, "checkpoint")).read()


def stream_daily_review_counts(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Stream the raw reviews into running counts per UTC day."""
    table, ckpt = jobs.stream_paths(root or scratch_path(spark, "stream_daily_review_counts"))
    updates = jobs.daily_review_updates(read_stream(spark, source_dir, "reviews"))
    run_to_changelog(updates, table, ckpt)
    return jobs.current_daily_counts(spark, table, updates.schema)


def stream_forum_comment_counts(spark: SparkSession, source_dir: str,
                                root: str | None = None) -> DataFrame:
    """Stream the landed comments into running counts per post."""
    table, ckpt = jobs.stream_paths(root or scratch_path(spark, "stream_forum_comment_counts"))
    updates = jobs.comment_count_updates(read_stream(spark, source_dir, "forum_comments"))
    run_to_changelog(updates, table, ckpt)
    return jobs.current_comment_counts(spark, table, updates.schema)
