"""Find documents that hold benchmark items, even with some words replaced.

Words are compared without case and punctuation. Spaced seeds are fixed masks over a few words in a
row that ignore some of them, so a replaced word spoils only the seeds that look at it. Hashes under
each mask are joined between benchmark items and documents. A hit lines up an item with a document;
the item's words are then compared one by one along that line. Inserted or missing words shift the rest
of an item to a line nearby, so neighbouring lines are joined into one path. A document holds an item
if most of the item's words agree, or most words of a long stretch of it.

The items are the query set. They are taken in blocks of a fixed number of words, and each block's
hashes go to every task, so documents are neither shuffled nor multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedbackflow.llm.words import mix, odd_constants, texts_of, word_hashes

MASKS = ("1111", "1101011", "11001011")  # 1: the word counts, 0: any word
# If three quarters of at least five words agree, two of them are neighbours. So this mask misses no short
# item; longer ones do without it, since pairs of words are frequent.
SHORT_MASK, SHORT_WORDS = "11", 15
LEAST_PERCENT = 75  # of the words of an item, or of a long stretch, that must agree
STRETCH_WORDS = 13  # least length of a stretch that counts without the rest of its item
LEAST_WORDS = 5  # items with fewer words are found only as a whole
BLOCK_WORDS = 1_000_000

_MULTIPLIERS = odd_constants(16, 31)
# ASCII punctuation and control characters part words; other bytes stay as they are.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes | None) -> np.ndarray:
    """Hashes of the words of ``text`` without case and punctuation."""
    return word_hashes((text or b"").decode("utf-8", "ignore").lower().encode().translate(_WORD_BYTES))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash under ``mask`` at every place where it fits."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, np.uint64(int(mask, 2)))
    for k, used in enumerate(mask):
        if used == "1":
            total += words[k : k + count] * _MULTIPLIERS[k]
    return mix(total)


def _stretch(same: np.ndarray) -> tuple[int, int]:
    """First word and agreeing words of the long stretch of an item in which most words agree."""
    gain = np.concatenate([[0], np.cumsum(100 * same.astype(np.int64) - LEAST_PERCENT)])
    count = np.concatenate([[0], np.cumsum(same)])
    # For each end the earliest start from which enough words agree; the lowest sums so far suffice.
    ends = np.arange(STRETCH_WORDS, len(gain))
    starts = np.searchsorted(-np.minimum.accumulate(gain), -gain[ends])
    found = np.where(ends - starts >= STRETCH_WORDS, count[ends] - count[starts], 0)
    if not found.any():
        return 0, 0
    best = int(found.argmax())
    return int(starts[best]), int(found[best])


def _path(same: np.ndarray) -> np.ndarray:
    """The line to follow at each word of an item so that most words agree; a change costs one word.

    ``same`` has a row for each line and a column for each word.
    """
    total, came = np.zeros(len(same), np.int64), np.empty(same.shape[::-1], np.int64)
    own = np.arange(len(same))
    for k, column in enumerate(same.T):
        top = int(total.argmax())
        came[k] = np.where(total >= total[top] - 1, own, top)
        total = np.maximum(total, total[top] - 1) + column
    path = np.empty(same.shape[1], np.int64)
    at = int(total.argmax())
    for k in range(len(path) - 1, -1, -1):
        path[k] = at
        at = came[k, at]
    return path


class Items:
    """Benchmark items with an index from seeds to places."""

    def __init__(self, ids: list[int], texts: list[bytes | None]):
        self.ids = ids
        self.words = [plain_words(t) for t in texts]
        self.seeds = {}
        # Items too short for any mask are looked up by their first word.
        short = {k for k, w in enumerate(self.words) if 0 < len(w) < len(MASKS[0])}
        for mask in (*MASKS, SHORT_MASK, "1"):
            found = [(s, k, at) for k, w in enumerate(self.words)
                     if (k in short if mask == "1" else mask != SHORT_MASK or len(w) < SHORT_WORDS)
                     for at, s in enumerate(_seeds(w, mask)[: 1 if mask == "1" else None])]
            if found:
                keys = np.array([f[0] for f in found], np.uint64)
                order = np.argsort(keys, kind="stable")
                self.seeds[mask] = keys[order], np.array([f[1:] for f in found])[order]

    def overlaps(self, text: bytes | None) -> dict[int, tuple[int, int]]:
        """For each item held by ``text``: its first word's place there, and the words that agree."""
        words, lines = plain_words(text), set()
        for mask, (keys, places) in self.seeds.items():
            seeds = _seeds(words, mask)
            low = np.searchsorted(keys, seeds)
            hits = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == seeds)
            for at, first in zip(hits.tolist(), low[hits].tolist(), strict=True):
                while first < len(keys) and keys[first] == seeds[at]:
                    item, place = places[first].tolist()
                    lines.add((item, at - place))
                    first += 1
        best: dict[int, tuple[int, int]] = {}
        for item, starts in groupby(sorted(lines), key=lambda line: line[0]):
            if found := self._compared(words, self.words[item], [start for _, start in starts]):
                best[item] = found
        return best

    @staticmethod
    def _compared(words: np.ndarray, own: np.ndarray, starts: list[int]) -> tuple[int, int] | None:
        """The place and the agreeing words of an item on the lines that begin at ``starts``."""
        least = LEAST_PERCENT if len(own) >= LEAST_WORDS else 100
        rows, counts = [], []
        for start in starts:
            begin, end = max(0, start), min(len(words), start + len(own))
            rows.append((begin - start, words[begin:end] == own[begin - start : end - start]))
            counts.append(int(rows[-1][1].sum()))
        top = int(np.argmax(counts))
        if 100 * counts[top] >= least * len(own):
            return starts[top], counts[top]
        if least == 100:
            return None
        # No line has enough of the item by itself.
        enough = LEAST_PERCENT * min(len(own), STRETCH_WORDS)
        best, first = None, 0
        for k in range(1, len(starts) + 1):
            if k < len(starts) and starts[k] - starts[k - 1] <= max(1, len(own) // 4):
                continue
            if 100 * sum(counts[first:k]) >= enough:
                same = np.zeros((k - first, len(own)), bool)
                for row, (skipped, agree) in zip(same, rows[first:k], strict=True):
                    row[skipped : skipped + len(agree)] = agree
                path = _path(same)
                same = same[path, np.arange(len(own))]
                at, count = int(same.argmax()), int(same.sum())
                if 100 * count < least * len(own):
                    at, count = _stretch(same)
                if count and (best is None or count > best[1]):
                    best = starts[first + path[at]], count
            first = k
        return best


def _search(documents: DataFrame, items: Items) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(id_, items.ids[item], start, same, len(items.words[item]))
                    for id_, text in zip(batch.column("id").to_pylist(), texts_of(batch), strict=True)
                    for item, (start, same) in items.overlaps(text).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                ["id", "item_id", "start_word", "same_words", "item_words"])

    return documents.mapInArrow(
        search, "id long, item_id long, start_word long, same_words long, item_words long")


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """A row for each document and benchmark item that it holds; clean documents have none.

    ``start_word`` is where the item begins among the document's words (negative if its beginning is
    cut off), ``same_words`` of its ``item_words`` agree, if only a stretch is held then those in it.
    ``benchmark`` has item_id and text; null
    and empty texts on either side match nothing. Rows without a document id are left out, other
    columns are ignored. Empty tables give an empty result.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"),
                                 F.col(text_column).alias("text")).filter("id IS NOT NULL")
    # An item's bytes bound its words. Blocks are numbered by a running sum over 256 slices.
    sized = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        "item_id", "text", (F.octet_length("text") + 1).alias("size"),
        F.pmod(F.xxhash64("item_id"), F.lit(256)).alias("slice"))
    slices = sized.groupBy("slice").agg(F.sum("size").alias("bytes")).withColumn(
        "before", F.sum("bytes").over(Window.orderBy("slice")) - F.col("bytes"))
    block = F.floor((F.col("before") + F.sum("size").over(
        Window.partitionBy("slice").orderBy("item_id", "text"))) / BLOCK_WORDS)
    numbered = sized.join(slices, "slice").withColumn("block", block)
    numbers = sorted(r["block"] for r in numbered.select("block").distinct().collect())
    found = None
    for number in numbers:
        rows = numbered.filter(F.col("block") == number).select("item_id", "text").collect()
        part = _search(documents, Items([r["item_id"] for r in rows],
                                        [r["text"].encode() for r in rows]))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = _search(documents.limit(0), Items([], []))
    return found.withColumnRenamed("id", id_column)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        spark.read.parquet(f"{source_dir}/benchmark.parquet"))
