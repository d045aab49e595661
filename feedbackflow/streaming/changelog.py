"""Update-mode streaming aggregations written as an idempotent changelog.

A streaming aggregation keeps one running value per key in the state store. Each micro-batch's
changed keys are written to ``<table>/batch_id=<n>`` with overwrite, so a batch replayed after
a failure rewrites the same folder instead of adding rows, and a restart from the checkpoint
neither loses nor doubles anything. Readers fold the changelog with the same monotone function
(min, max or running count), which yields the latest value of every key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedbackflow.sources.stored_table import Folder


def run_batches(rows: DataFrame, take: Callable[[DataFrame, int], None], checkpoint_path: str,
                output_mode: str, available_now: bool = True, processing_time: str | None = None):
    """Hand each micro-batch of a streaming table and its number to ``take``.

    With ``available_now`` the query processes everything that has landed and stops; the
    call then waits for it. Otherwise the running query is returned."""
    writer = (rows.writeStream.outputMode(output_mode).foreachBatch(take)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_changelog(updates: DataFrame, table_path: str, checkpoint_path: str,
                     available_now: bool = True, processing_time: str | None = None):
    """Start ``updates`` (a streaming aggregation) in update mode into the changelog."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))

    return run_batches(updates, write_batch, checkpoint_path, "update", available_now,
                       processing_time)


def read_changelog(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All changelog rows (without ``batch_id``); a stream that wrote nothing gives an empty table."""
    if not Folder(spark, table_path).exists():
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())
