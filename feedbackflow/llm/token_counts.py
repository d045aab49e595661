"""Count the word pieces of texts by greedy longest match, in one pass over each word.

The vocabulary is a trie. When no edge fits the next byte, a failure link leads to the node where
matching goes on, and the number of pieces that are complete by then is known in advance. So no
byte is read twice, and no piece is ever built.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.tokens import CACHE_SIZE, LONGEST_CACHED, RANKS_FILE
from feedbackflow.llm.words import texts_of

NOWHERE = -1


class PieceCounter(dict):
    """Number of pieces of a word, remembered for words seen before.

    Every single byte is a piece, whether or not the vocabulary lists it.
    """

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.edges: dict[int, int] = {}  # node * 256 + byte: node
        ends = [False]
        for piece in [*vocabulary, *(bytes([byte]) for byte in range(256))]:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.edges:
                    self.edges[key] = len(ends)
                    ends.append(False)
                node = self.edges[key]
            ends[node] = bool(piece)
        self.fail, self.popped = [NOWHERE] * len(ends), [0] * len(ends)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.edges.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in below.get(parent, ()):
                queue.append(node)
                if ends[node]:  # the whole string is a piece
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at != NOWHERE and (at << 8 | byte) not in self.edges:
                    at, count = self.fail[at], count + self.popped[at]
                if at != NOWHERE:
                    self.fail[node], self.popped[node] = self.edges[at << 8 | byte], count

    def __missing__(self, word: bytes) -> int:
        if len(word) > LONGEST_CACHED:
            return self.count(word)
        if len(self) >= CACHE_SIZE:
            self.clear()
        count = self[word] = self.count(word)
        return count

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while (following := edges.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = following
        while node > 0:
            total += popped[node]
            node = fail[node]
        return total


@functools.lru_cache(maxsize=1)
def piece_counter(folder: str) -> PieceCounter:
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines])


def count_pieces(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its id, ``n_words`` and ``n_pieces``.

    Words are parted by ASCII white space; each is matched with one space before it, as the
    vocabulary has most words. Null and empty texts have no words. Other columns are ignored, and an
    empty table gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            words, pieces = [], []
            for text in texts_of(batch):
                own = text.split() if text else []
                words.append(len(own))
                pieces.append(sum(map(counter.__getitem__, map(b" ".__add__, own))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.array(pieces, pa.int64())],
                ["id", "n_words", "n_pieces"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "id long, n_words long, n_pieces long").withColumnRenamed(
        "id", id_column)


def document_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word pieces of every document."""
    return count_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
