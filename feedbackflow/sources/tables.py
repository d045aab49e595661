"""Load landed tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedbackflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir`` (one ``<name>.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (no inference, columns pruned by Spark)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
