"""Tables that are replaced as a whole and stay readable while that happens.

A table's folder holds numbered snapshots and the small file ``current.json``, which names the one
that counts. A new snapshot is written beside the old one, and only then does the file change, in
one step. A write that stops midway leaves the table as it was, and its remains are never read.

``FoldedTable`` adds batches of changes to that. Each lands in a folder of its own and is folded
into the next snapshot together with others, after which it is never read again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLD_EVERY = 10


class Folder:
    """Small files in a folder of any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self.path = path.rstrip("/")

    def _at(self, name: str):
        path = self._hadoop.Path(f"{self.path}/{name}" if name else self.path)
        return path.getFileSystem(self._conf), path

    def exists(self, name: str = "") -> bool:
        files, path = self._at(name)
        return files.exists(path)

    def names(self) -> list[str]:
        files, path = self._at("")
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def read(self, name: str) -> str:
        files, path = self._at(name)
        stream = files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace(self, name: str, text: str) -> None:
        """Write a file beside the old one, then put it in its place in one step."""
        files, new = self._at(f"_new_{name}")
        stream = files.create(new, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        _, old = self._at(name)
        overwrite = self._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 1)
        overwrite[0] = getattr(self._hadoop, "Options$Rename").OVERWRITE
        self._hadoop.FileContext.getFileContext(old.toUri(), self._conf).rename(new, old, overwrite)

    def remove(self, name: str) -> None:
        files, path = self._at(name)
        files.delete(path, True)


class StoredTable:
    """A table of one schema, replaced snapshot by snapshot. One process writes at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.schema = spark, schema
        self.folder = Folder(spark, path)
        self._written: list[str] = []

    def current(self) -> dict:
        """``snapshot``, the current one's name, and what else was noted; empty without one."""
        return json.loads(self.folder.read("current.json")) if self.folder.exists(
            "current.json") else {}

    def snapshot_path(self) -> str:
        """The folder of the current snapshot."""
        return f"{self.folder.path}/{self.current()['snapshot']}"

    def read(self) -> DataFrame:
        """The current rows; none before the first snapshot."""
        if not self.current():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.snapshot_path())

    def replace(self, rows: DataFrame, **note) -> None:
        """Make ``rows``, which may be derived from ``read()``, the table's content.

        Of the snapshots that this object wrote, the last two stay, so that readers of the former
        one can finish. Snapshots of other runs are left alone.
        """
        numbers = [int(n[1]) for name in self.folder.names()
                   if (n := re.fullmatch(r"snapshot-(\d+)", name))]
        name = f"snapshot-{max(numbers, default=0) + 1:08d}"
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.folder.path}/{name}")
        self.folder.replace("current.json", json.dumps({"snapshot": name, **note}))
        self._written.append(name)
        while len(self._written) > 2:
            self.folder.remove(self._written.pop(0))


class FoldedTable:
    """A stored table that takes in numbered batches; ``fold`` makes one row of each key's rows.

    ``fold`` must give the same rows however they are grouped into batches. A batch that comes
    again under its number, as after a restart, counts once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 fold: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY):
        self.table = StoredTable(spark, path, schema)
        self.fold, self.fold_every = fold, fold_every

    def _loose(self) -> list[int]:
        """Numbers of the batches that no snapshot holds yet."""
        folded = self.table.current().get("batch", -1)
        return sorted(number for name in self.table.folder.names()
                      if name.startswith("batch-") and (number := int(name[6:])) > folded)

    def read(self) -> DataFrame:
        """The rows as of the last batch."""
        paths = [f"{self.table.folder.path}/batch-{number}" for number in self._loose()]
        if not paths:
            return self.table.read()
        loose = self.table.spark.read.schema(self.table.schema).parquet(*paths)
        return self.fold(self.table.read().unionByName(loose))

    def add(self, batch: DataFrame, number: int) -> None:
        """Take in one batch, and fold once ``fold_every`` are loose."""
        if number <= self.table.current().get("batch", -1):
            return
        self.fold(batch).select(*self.table.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.table.folder.path}/batch-{number}")
        if len(self._loose()) >= self.fold_every:
            self.settle()

    def settle(self) -> None:
        """Fold all loose batches into a new snapshot."""
        loose = self._loose()
        if loose:
            self.table.replace(self.read(), batch=loose[-1])
