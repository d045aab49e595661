"""Remove passages of 100 bytes or more that already occur earlier in the corpus.

A suffix array of a whole corpus fits no machine, so the work is cut where equal passages meet:

1. Each 100-byte window has an anchor, its 24-byte gram with the smallest hash. Equal windows have
   equal anchors. Neighbouring windows mostly share theirs and form a run.
2. Runs are brought together by anchor. A run whose whole string occurred before is a repeat. Where
   one anchor has several strings, as at the ends of a repeated passage, the first occurrence of
   each string goes on.
3. A suffix array with common-prefix lengths is built over these strings. A stack scan walks its
   tree of common-prefix intervals. Intervals of 100 bytes or more whose occurrences differ in the
   byte before them are the maximal repeats, each with all its occurrences.
4. Every occurrence but the first, by document id and place, is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedbackflow.llm.packed import few_rows, pack_texts, unpacked
from feedbackflow.llm.words import mix, odd_constants, powers, texts_of
from feedbackflow.session import pin

LEAST_BYTES = 100
GRAM_BYTES = 24
GRAMS = LEAST_BYTES - GRAM_BYTES + 1
BLOCK_WINDOWS = 1 << 18
STRING_BYTES_AT_ONCE = 1 << 17  # a suffix array takes about 180 times its strings

_BYTE_VALUES = odd_constants(256, 21)
_STEPS = odd_constants(5, 22)
_PLACE_BITS = np.uint64(20)
_PLACE = np.uint64((1 << 20) - 1)


def _gram_hashes(values: np.ndarray) -> np.ndarray:
    """Hash of the 24 bytes from each place on, built from hashes of 1, 2, 4, 8 and 16 bytes."""
    size, by_size = 1, {1: values}
    for multiplier in _STEPS[:4]:
        half = by_size[size]
        by_size[2 * size] = half[:-size] * multiplier + half[size:]
        size *= 2
    n = len(values) - GRAM_BYTES + 1
    return mix(by_size[16][:n] * _STEPS[4] + by_size[8][16 : 16 + n])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, string hash, start and number of windows of each run, in blocks of a text."""
    data = np.frombuffer(text, np.uint8)
    for begin in range(0, len(data) - LEAST_BYTES + 1, BLOCK_WINDOWS):
        block = data[begin : begin + BLOCK_WINDOWS + LEAST_BYTES - 1]
        values = _BYTE_VALUES[block]
        grams = _gram_hashes(values)
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        places = _sliding_minimum(ranked, GRAMS) & _PLACE
        starts = np.flatnonzero(np.diff(places, prepend=places[0] + np.uint64(1)))
        counts = np.diff(starts, append=len(places))
        power, inverse = powers(1 << int(BLOCK_WINDOWS).bit_length())
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values * power[: len(block)], out=sums[1:])
        strings = (sums[starts + counts + LEAST_BYTES - 1] - sums[starts]) * inverse[starts]
        yield (grams[places[starts].astype(np.intp)].view(np.int64),
               mix(strings + counts.astype(np.uint64)).view(np.int64), starts + begin, counts)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "string", "start", "windows", "id"]
    for batch in batches:
        found, size = [], 0
        for id_, text in zip(batch.column("id").to_pylist(), texts_of(batch), strict=True):
            for runs in anchored_runs(text or b""):
                found.append((*runs, np.full(len(runs[0]), id_)))
                size += len(runs[0])
            if size > 200_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's open runs."""
    for batch in few_rows(batches):
        anchors, ids, starts, strings = [], [], [], []
        for id_, runs, text in zip(batch.column("id").to_pylist(), batch.column("runs").to_pylist(),
                                   unpacked(batch), strict=True):
            for run in runs:
                anchors.append(run["anchor"])
                ids.append(id_)
                starts.append(run["start"])
                strings.append(text[run["start"] : run["start"] + run["windows"] + LEAST_BYTES - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
             pa.array(strings, pa.binary())], ["anchor", "id", "start", "string"])


class SuffixArray:
    """Sorted suffixes of several strings, with the common-prefix length of each and the one before.

    Suffixes shorter than 100 bytes are left out. Ranks of ever longer prefixes are combined, so
    both the order and the common prefixes take a few array operations.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        self.string = np.repeat(np.arange(len(strings)), sizes)
        self.begin = (np.cumsum(sizes) - sizes)[self.string]
        text = np.frombuffer(b"".join(strings), np.uint8)
        place = np.arange(len(text))
        left = (self.begin + sizes[self.string]) - place  # bytes up to the string's end
        width = int(sizes.max())
        padded = np.concatenate([text.astype(np.uint64), np.zeros(8, np.uint64)])
        words = np.zeros(len(text), np.uint64)
        for k in range(8):
            words = (words << np.uint64(8)) | np.where(left > k, padded[k : k + len(text)], 0)
        ranks = {8: np.unique(words, return_inverse=True)[1] + 1}
        size = 8
        while size < width:
            rank = ranks[size]
            following = np.where(left > size, rank[np.minimum(place + size, len(text) - 1)], 0)
            ranks[2 * size] = np.unique(rank * (len(text) + 1) + following, return_inverse=True)[1] + 1
            size *= 2
        whole = np.flatnonzero(left >= LEAST_BYTES)
        self.suffixes = whole[np.argsort(ranks[size][whole], kind="stable")]
        a, b = self.suffixes[:-1], self.suffixes[1:]
        common, most = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
        for step in sorted(ranks, reverse=True):
            at_a, at_b = (np.minimum(x + common, len(text) - 1) for x in (a, b))
            common += step * ((common < most) & (ranks[step][at_a] == ranks[step][at_b]))
        for _ in range(7):
            at_a, at_b = (np.minimum(x + common, len(text) - 1) for x in (a, b))
            common += (common < most) & (text[at_a] == text[at_b])
        self.common = np.concatenate([[0], np.minimum(common, most)])
        # The byte before each suffix; -1 - string at a string's start, which differs from all.
        before = np.where(place > self.begin, text[place - 1].astype(np.int64), -1 - self.string)
        self.before = before[self.suffixes]


def maximal_repeats(array: SuffixArray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and occurrences (places in the joined strings) of each repeat of 100 bytes or more.

    The stack holds the intervals that are still open: first suffix and common length.
    """
    close = array.common >= LEAST_BYTES
    edges = np.flatnonzero(np.diff(close, prepend=False, append=False))
    for first, end in zip(edges[::2] - 1, edges[1::2], strict=True):
        if (array.before[first:end] == array.before[first]).all():
            continue  # every interval in here can be extended to the left
        lengths = [*array.common[first + 1 : end].tolist(), 0]
        stack: list[tuple[int, int]] = []
        for at, length in enumerate(lengths, first + 1):
            start = at - 1
            while stack and stack[-1][1] > length:
                start, common = stack.pop()
                before = array.before[start:at]
                if (before != before[0]).any():
                    yield common, array.suffixes[start:at]
            if length and (not stack or stack[-1][1] < length):
                stack.append((start, length))


def _repeated_spans(strings: list[bytes], ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    array = SuffixArray(strings)
    found_ids, found_starts, found_sizes = [], [], []
    for length, places in maximal_repeats(array):
        string = array.string[places]
        id_, start = ids[string], starts[string] + places - array.begin[places]
        later = np.ones(len(places), bool)
        later[np.lexsort((start, id_))[0]] = False
        found_ids.append(id_[later])
        found_starts.append(start[later])
        found_sizes.append(np.full(later.sum(), length))
    empty = [np.empty(0, np.int64)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in _united(*(np.concatenate(x or empty) for x in (
            found_ids, found_starts, found_sizes)))], ["id", "start", "size"])


def _united(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same places with overlapping and touching spans of a document made one."""
    if not len(ids):
        return ids, starts, sizes
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], (starts + sizes)[order]
    # Documents laid end to end, so that one running maximum serves all.
    shift = np.cumsum(np.diff(ids, prepend=ids[0]) != 0) * (ends.max() + 1)
    reach = np.maximum.accumulate(ends + shift)
    first = np.flatnonzero(np.concatenate([[True], (starts + shift)[1:] > reach[:-1]]))
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], (reach - shift)[last] - starts[first]


def _scan_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among strings sorted by anchor; strings of one anchor stay together."""
    strings, ids, starts, size, last = [], [], [], 0, None
    for batch in batches:
        for anchor, id_, start, string in zip(*(batch.column(c).to_pylist() for c in (
                "anchor", "id", "start", "string")), strict=True):
            if size >= STRING_BYTES_AT_ONCE and anchor != last:
                yield _repeated_spans(strings, np.array(ids), np.array(starts))
                strings, ids, starts, size = [], [], [], 0
            strings.append(string), ids.append(id_), starts.append(start)
            size, last = size + len(string), anchor
    if strings:
        yield _repeated_spans(strings, np.array(ids), np.array(starts))


def repeated_spans(documents: DataFrame, packed: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``size`` of passages that occur earlier; spans can overlap."""
    runs = documents.mapInArrow(
        _runs, "anchor long, string long, start long, windows long, id long").repartition("anchor")
    anchor = Window.partitionBy("anchor")
    occurrence = F.row_number().over(
        Window.partitionBy("anchor", "string").orderBy("id", "start"))
    met = pin(runs.withColumns({
        "repeated": occurrence > 1,
        "varied": F.min("string").over(anchor) != F.max("string").over(anchor)})
        .filter("repeated OR varied").select("anchor", "id", "start", "windows", "repeated"))
    whole = met.filter("repeated").select(
        "id", "start", (F.col("windows") + LEAST_BYTES - 1).alias("size"))
    open_runs = met.filter("NOT repeated").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    strings = packed.join(open_runs, "id").select("id", "runs", "packed").mapInArrow(
        _strings, "anchor long, id long, start long, string binary")
    parts = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _scan_strings, "id long, start long, size long")
    return whole.unionByName(parts)


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        kept, sizes, removed, counts = [], [], [], []
        for spans, text in zip(batch.column("spans").to_pylist(), unpacked(batch), strict=True):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["start"] + s["size"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            counts.append(len(runs))
        left = pa.array([b.decode("utf-8", "ignore") for b in kept] if as_text else kept,
                        pa.string() if as_text else pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), left, pa.array(sizes, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(counts, pa.int64())],
            ["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", as_text: bool = False) -> DataFrame:
    """Per document: its id, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte is removed if a 100-byte string around it also starts earlier, in a document with a
    smaller id or in the same one; strings are judged on the input. Ids are distinct integers; rows
    without one are left out. A null text counts as empty. Cuts can fall inside a character;
    ``as_text`` makes ``kept`` a string without the characters that a cut went through. Other columns
    are ignored. An empty table gives an empty result.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"),
                                 F.col(text_column).alias("text")).filter("id IS NOT NULL")
    packed = pack_texts(documents)
    spans = repeated_spans(documents, packed).groupBy("id").agg(
        F.collect_list(F.struct("start", "size")).alias("spans"))
    return packed.join(spans, "id", "left").select("id", "spans", "packed").mapInArrow(
        lambda batches: _cut(batches, as_text),
        f"id long, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long"
    ).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
