"""Small fingerprints of texts that estimate resemblance, containment and size.

A fingerprint is the 128 smallest 40-bit hashes of a text's five-word shingles (all of them if there
are fewer). Fingerprints of parts merge into that of the whole: the smallest hashes of the union.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from feedbackflow.llm.words import shingle_hashes

HASHES = 128
HASH_BYTES = 5


def smallest(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes)[:HASHES]


def fingerprint(text: str | None) -> np.ndarray:
    """Sorted hashes; none for a null text or one without words."""
    hashes = shingle_hashes(text.encode() if text else None)  # sorted
    return smallest(hashes[: 2 * HASHES] >> np.uint64(64 - 8 * HASH_BYTES))


def to_string(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :]
                            .tobytes()).decode()


def from_string(text: str) -> np.ndarray:
    own = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, HASH_BYTES)
    whole = np.zeros((len(own), 8), np.uint8)
    whole[:, 8 - HASH_BYTES :] = own
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    return smallest(np.concatenate([a, b]))


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Common share of all shingles of both; 1 for two empty texts."""
    union = merge(a, b)
    return float((np.isin(union, a) & np.isin(union, b)).mean()) if len(union) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """Number of distinct shingles, exact below 128."""
    return float(len(a)) if len(a) < HASHES else (HASHES - 1) * 2.0 ** (8 * HASH_BYTES) / float(a[-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column."""
    return texts.map(lambda t: to_string(fingerprint(t)))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated resemblance of two fingerprint columns."""
    return pd.Series([resemblance(from_string(x), from_string(y)) for x, y in zip(a, b, strict=True)],
                     dtype=float)


def merged_fingerprints(fingerprints: DataFrame, by: str) -> DataFrame:
    """One fingerprint for each value of ``by`` (a string) from the column ``fingerprint``.

    Tasks merge what they hold before the shuffle, so a large group sends one row per task.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for key, text in zip(*(batch.column(c).to_pylist() for c in (by, "fingerprint")),
                                 strict=True):
                if text is not None:
                    found[key] = merge(found.get(key, np.empty(0, np.uint64)), from_string(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(map(to_string, found.values()), pa.string())],
            [by, "fingerprint"])

    schema = f"`{by}` string, fingerprint string"
    parts = fingerprints.select(F.col(by).cast("string").alias(by), "fingerprint").mapInArrow(
        combine, schema)
    return parts.repartition(by).mapInArrow(combine, schema)
