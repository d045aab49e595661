"""Pack documents into as few token sequences of a fixed length as possible.

Documents longer than a sequence are cut; only their first piece can be shorter than one. Pieces are
dealt at random into groups of some thousand, which are packed independently: a group wastes less
than one sequence on average. In a group, each piece goes to the sequence that it fills best, the
longest pieces first. A local search then takes the emptiest sequence and moves its pieces into
fuller ones, or exchanges one or two of them for a shorter one there. Each step raises the sum of
squared fills, until sequences are empty and can go.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.tokens import token_ids
from feedbackflow.session import pin

SEQUENCE_TOKENS = 1024
END_OF_TEXT = np.array([2], "<u4").tobytes()
PIECES_A_GROUP = 16384
FAILED_SEARCHES = 8  # sequences in a row that can't be emptied before the search ends


def cut_pieces(documents: DataFrame, tokenizer_dir: str | None = None,
               size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of the pieces of each ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            rows = []
            for id_, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = encode(text.as_py() or "") + END_OF_TEXT
                count = len(ids) // 4
                start, end = 0, count % size or size
                piece = 0
                while start < count:
                    rows.append((id_, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    piece, start, end = piece + 1, end, end + size
            names = ["id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names)

    return documents.select("id", "text").mapInArrow(
        cut, "id long, piece long, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``; the longest first, each where it fits best."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if a sequence has r tokens of room
    for at in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[at]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            sequences[number].append(at)
        else:
            room, number = size, len(sequences)
            sequences.append([at])
        left = room - length
        by_room[left].append(number)
        rooms |= 1 << left
    return sequences


def _best_exchange(poor: list[int], rich: list[int], room: int,
                   lengths: list[int]) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The largest gain, up to ``room``, of ``rich``: what it takes from ``poor`` and gives back."""
    best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())
    singles = [(lengths[a], (a,)) for a in poor]
    pairs = [(lengths[a] + lengths[b], (a, b)) for k, a in enumerate(poor) for b in poor[:k]]
    backs = [(0, ()), *((lengths[b], (b,)) for b in rich)]
    for back, given in backs:
        for taken, places in (singles + pairs if given else singles):
            if best[0] < taken - back <= room:
                best = (taken - back, places, given)
    return best


def empty_sequences(sequences: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty underfull sequences by moves and exchanges that raise the sum of squared fills."""
    fills = [sum(lengths[a] for a in s) for s in sequences]
    needed = -(-sum(fills) // size)
    count, failed = len(sequences), 0
    open_ones = sorted((k for k, fill in enumerate(fills) if fill < size), key=fills.__getitem__)
    while count > needed and failed < FAILED_SEARCHES and len(open_ones) > 1:
        poor = open_ones.pop(0)
        moved = True
        while moved and sequences[poor]:
            moved = False
            for rich in reversed(open_ones):
                room = size - fills[rich]
                if not room or fills[rich] < fills[poor]:
                    continue
                gain, taken, given = _best_exchange(sequences[poor], sequences[rich], room, lengths)
                if gain:
                    sequences[poor] = [a for a in sequences[poor] if a not in taken] + list(given)
                    sequences[rich] = [a for a in sequences[rich] if a not in given] + list(taken)
                    fills[poor] -= gain
                    fills[rich] += gain
                    moved = True
                    if not sequences[poor]:
                        break
        count, failed = (count - 1, 0) if not sequences[poor] else (count, failed + 1)
        open_ones = sorted((k for k in open_ones if fills[k] < size), key=fills.__getitem__)
    return [s for s in sequences if s]


def _pack_group(size: int):
    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        sequences = empty_sequences(best_fit(lengths, size), lengths, size)
        ids, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for number, sequence in enumerate(sequences):
            offset = 0
            for at in sequence:
                ids[at], offsets[at] = (key[0].as_py() << 32) + number, offset
                offset += lengths[at]
        return (table.drop_columns(["pack"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offsets)))
    return pack


def pack_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """A row per piece of each document: where it starts, its length, its sequence and place there.

    A null or empty text is a piece of one token, the end mark. Ids are distinct integers; rows
    without one are left out. Other columns are ignored. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"),
                            F.col(text_column).alias("text")).filter("id IS NOT NULL")
    pieces = pin(cut_pieces(rows, tokenizer_dir, size))
    groups = -(-pieces.count() // PIECES_A_GROUP) or 1
    return (pieces.withColumn("pack", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
            .groupBy("pack").applyInArrow(
                _pack_group(size), "id long, piece long, start long, length long, ids_crc32 long, "
                                   "sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")).withColumnRenamed("id", id_column))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
