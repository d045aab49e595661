"""Stored tables across stops, replays and restarts, on made-up rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedbackflow.sources import FoldedTable, StoredTable

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def _largest(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


def _rows(table):
    return {r["key"]: r["value"] for r in table.read().collect()}


def test_replacing_a_table_with_rows_made_from_itself(spark):
    path = tempfile.mkdtemp(prefix="stored-")
    table = StoredTable(spark, path, SCHEMA)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1), (None, 2)], SCHEMA), by="first")
    for _ in range(3):
        table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert _rows(StoredTable(spark, path, SCHEMA)) == {"a": 4, None: 5}
    assert sum(name.startswith("snapshot") for name in table.folder.names()) == 2


def test_batches_count_once_through_replays_and_a_stop_while_folding(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="folded-")

    def batch(*rows):
        return spark.createDataFrame(list(rows), SCHEMA)

    table = FoldedTable(spark, path, SCHEMA, _largest, fold_every=3)
    table.add(batch(("a", 1), ("b", 5)), 0)
    table.add(batch(("a", 3), (None, 1)), 1)
    table.add(batch(("a", 3), (None, 1)), 1)
    assert _rows(table) == {"a": 3, "b": 5, None: 1} and not table.table.current()

    # The process ends after the snapshot is written, before it becomes the current one.
    with monkeypatch.context() as patch:
        patch.setattr(table.table.folder, "replace", lambda *_: (_ for _ in ()).throw(OSError("stop")))
        with pytest.raises(OSError, match="stop"):
            table.add(batch(("c", 7)), 2)
    again = FoldedTable(spark, path, SCHEMA, _largest, fold_every=3)
    assert _rows(again) == {"a": 3, "b": 5, None: 1, "c": 7}
    again.add(batch(("c", 7)), 2)
    assert again.table.current()["batch"] == 2 and again._loose() == []
    again.add(batch(("a", 99)), 1)  # folded long ago
    again.add(batch(("b", 6)), 3)
    assert _rows(again) == {"a": 3, "b": 6, None: 1, "c": 7}
    plan = again.read()._jdf.queryExecution().toString()
    assert "batch-3" in plan and "batch-1" not in plan
