"""Find stretches of a text that repeat themselves, and cut them down to one period.

A run is a stretch of consecutive words in which words ``period`` apart are the same, with no
smaller period, that neither neighbour extends. Runs of at least ``LEAST_WORDS`` words and three
periods are found.

The search works on string synchronising sets. At scale ``t``, a position is chosen when the
smallest hash of the ``t``-word blocks around it lies at one of its two edges, so equal contexts
of ``2t`` words are chosen alike wherever they stand. In a run with a period from ``2t`` to ``4t``,
some chosen position therefore comes again one period later with the same context, and such pairs
propose the periods. Blocks that are highly periodic themselves are left out of the choice, which
keeps equal contexts apart and bounds the pairs; their own periods are smaller and are found at
smaller scales. Periods below the first scale are compared directly. Every proposal is extended
word by word, so hashes never decide a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.words import mix, odd_constants, texts_of

LEAST_WORDS, LEAST_PERIODS = 24, 3
FIRST_SCALE = 4
# Chosen contexts that are equal start more than a third of the scale apart, so within four times
# the scale one has fewer than so many followers.
FOLLOWERS = 12

_LEFT, _RIGHT = odd_constants(2, 13)
_NEVER = np.uint64(2**64 - 1)


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays agree, looked up in blocks of growing size."""
    end, start, size = min(len(a), len(b)), 0, 32
    while start < end:
        stop = min(start + size, end)
        different = a[start:stop] != b[start:stop]
        if different.any():
            return start + int(different.argmax())
        start, size = stop, 2 * size
    return end


def _direct_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of three periods or more, by comparing all words."""
    same = np.flatnonzero(words[period:] == words[:-period])
    if len(same) < (LEAST_PERIODS - 1) * period:
        return
    breaks = np.flatnonzero(np.diff(same) != 1)
    starts = same[np.concatenate(([0], breaks + 1))]
    ends = same[np.concatenate((breaks, [len(same) - 1]))] + 1 + period
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if end - start >= LEAST_PERIODS * period:
            yield start, end


def _chosen(blocks: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Positions of the synchronising set for ``scale``, given the hash of each block."""
    ids = np.minimum(blocks, _NEVER - np.uint64(1))
    for (start, end), period in runs.items():
        if 3 * period <= scale <= end - start:
            ids[start : end - scale + 1] = _NEVER
    least, size = ids, 1
    while size < scale:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    first, last = ids[: len(ids) - scale], ids[scale:]
    least = np.minimum(least[: len(first)], last)
    return np.flatnonzero((least != _NEVER) & ((least == first) | (least == last)))


def _proposals(contexts: np.ndarray, places: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """(period, place) of chosen positions whose context comes again two to four scales later."""
    order = np.lexsort((places, contexts))
    contexts, places = contexts[order], places[order]
    found = []
    for step in range(1, FOLLOWERS + 1):
        apart = places[step:] - places[:-step]
        near = (contexts[step:] == contexts[:-step]) & (apart < 4 * scale)
        if not near.any():
            break
        at = np.flatnonzero(near & (apart >= 2 * scale))
        found += zip(apart[at].tolist(), places[at].tolist(), strict=True)
    return sorted(found)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of an integer array, by start, then period."""
    n = len(words)
    if n < LEAST_WORDS:
        return []
    runs: dict[tuple[int, int], int] = {}  # the first period of a stretch is its smallest
    for period in range(1, min(2 * FIRST_SCALE, n // LEAST_PERIODS + 1)):
        for stretch in _direct_runs(words, period):
            runs.setdefault(stretch, period)
    blocks, scale = mix((words.astype(np.uint64) + np.uint64(1)) * _LEFT), 1
    while 2 * scale * LEAST_PERIODS <= n:
        doubled = mix(blocks[:-scale] * _LEFT + blocks[scale:] * _RIGHT)
        if scale >= FIRST_SCALE:
            places = _chosen(blocks, scale, runs)
            reached = (0, 0)  # period and end of the last stretch looked at
            for period, place in _proposals(doubled[places], places, scale):
                if reached[0] == period and place < reached[1]:
                    continue
                end = place + period + _common_length(words[place:], words[place + period :])
                start = place - _common_length(words[:place][::-1], words[: place + period][::-1])
                reached = period, end - period
                if end - start >= LEAST_PERIODS * period:
                    runs.setdefault((start, end), period)
        blocks, scale = doubled, 2 * scale
    return sorted((start, end - start, period) for (start, end), period in runs.items()
                  if end - start >= LEAST_WORDS)


def _read(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without what repeats a run's first period."""
    words = text.split()
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, b" ".join(words if not runs else [words[k] for k in np.flatnonzero(kept)])


RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period) and ``collapsed`` for each row of ``documents``.

    Words are separated by white space of ASCII and compared as written. ``collapsed`` joins the
    kept words by single spaces. Null and empty texts have no runs and an empty ``collapsed``; rows
    with the same id stay separate, null ids too; an empty table gives an empty result. Other
    columns are left out. A text is handled in one task, in memory proportional to its length.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in texts_of(batch):
                found, left = _read(text or b"")
                runs.append([dict(zip(("start", "length", "period"), r, strict=True))
                             for r in found])
                collapsed.append(left.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, _RUNS), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs {RUNS}, collapsed string")


def _better(best: Column, run: Column) -> Column:
    """Whether ``run`` has more periods than ``best``; exact, and ties keep the earlier run."""
    return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])


def run_report(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: its number of runs, the run with most periods, and digests."""
    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
                       lambda best, run: F.when(_better(best, run), run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The runs of all documents as they are stored."""
    return run_report(periodic_runs(spark.read.parquet(f"{source_dir}/documents.parquet")))
