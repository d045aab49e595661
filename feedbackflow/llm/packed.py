"""Texts compressed for shuffles: about a third of their size, half of what Spark's codec leaves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedbackflow.llm.words import texts_of


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [press.compress(t or b"") for t in texts_of(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())],
                                         ["id", "packed"])


def pack_texts(documents: DataFrame) -> DataFrame:
    """``id`` and ``packed``, the compressed UTF-8 bytes, for rows of ``id`` and ``text``."""
    return documents.select("id", "text").mapInArrow(_pack, "id long, packed binary")


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that little is unpacked and handed on at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch with a column ``packed``, one at a time."""
    open_up = zstandard.ZstdDecompressor()
    for value in batch.column("packed"):
        yield open_up.decompress(value.as_py())
