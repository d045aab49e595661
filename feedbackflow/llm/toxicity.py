"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A text is cut into windows of 3 words. A window is the bag of its words' 3- to 5-byte n-grams,
word edges included, so that misspelt and inflected words share most of their n-grams with known
ones. The n-grams' vectors are averaged, and a linear softmax gives the window's class. A document
is as toxic as its worst window, which keeps one insult from drowning in a long text.

Vectors and softmax are trained together. Labels exist for documents only: a clean document's
windows are all clean, and of a toxic one the worst window counts, as the model sees it so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.words import texts_of

WINDOW_WORDS = 3
BUCKET_BITS = 18
DIMENSIONS = 8
ROUNDS, EVEN_ROUNDS = 60, 30
LEARNING_RATE, DECAY = 0.05, 0.003
LEAST_SHARE, LEAST_DOCUMENTS = 0.004, 3  # of the sample that an n-gram occurs in
THRESHOLD = 0.3

# The model is fitted on at most so many labelled documents of each class, drawn by a hash of their
# id, and on no further ones once the class has so many bytes. Texts of any length are drawn.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_BYTES = 1500, 3000, 4_000_000

# Training passes over so many n-grams at once, which bounds what it needs beside the sample.
BLOCK_NGRAMS = 1 << 20

# Lower-case letters, digits and all bytes of non-ASCII characters; everything else is an edge.
_LETTERS = np.zeros(256, np.uint64)
for _byte in [*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _LETTERS[_byte] = _byte
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Bucket and window of each n-gram of ``text``, and the number of windows."""
    letters = np.zeros(len(text) + 2, np.uint64)  # an edge before and after
    letters[1:-1] = _LETTERS[np.frombuffer(text, np.uint8)]
    edge = letters == 0
    words = np.cumsum(edge[:-1] & ~edge[1:])
    if not words[-1]:
        return np.empty(0, np.int64), np.empty(0, np.int64), 0
    windows = np.maximum(words - 1, 0) // WINDOW_WORDS
    edges = np.cumsum(edge)
    buckets, places = [], []
    hashes = letters[:-1] * _STEP + letters[1:]
    for size in (3, 4, 5):
        if len(letters) < size:
            break
        hashes = hashes[:-1] * _STEP + letters[size - 1 :]
        # Edges may stand at an n-gram's ends only.
        at = np.flatnonzero(edges[size - 2 : len(edges) - 1] == edges[: len(edges) - size + 1])
        mixed = (hashes[at] + np.uint64(size)) * _SPREAD
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SPREAD
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        places.append(windows[at])
    return np.concatenate(buckets), np.concatenate(places), int(windows[-1]) + 1


class Model:
    """What scoring needs: each n-gram's part of the softmax's log odds, and a constant."""

    def __init__(self, parts: np.ndarray, constant: float):
        self.parts, self.constant = parts, constant

    def score(self, text: bytes | None) -> float:
        """Chance that the worst window is toxic; 0 for a text without words."""
        buckets, windows, count = ngrams(text or b"")
        if not count:
            return 0.0
        sizes = np.maximum(np.bincount(windows, minlength=count), 1)
        odds = np.bincount(windows, self.parts[buckets], count) / sizes + self.constant
        return float(1 / (1 + np.exp(-np.clip(odds.max(), -50, 50))))


def train(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Fit vectors and softmax by gradient steps over all windows at once.

    The log odds of a window are the mean of vector x (softmax difference) over its n-grams, so one
    number per n-gram is enough to get both the odds and the gradients of all vectors.
    """
    if not len(texts) or toxic.all() or not toxic.any():
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(-4 + 8 * (toxic.mean() > 0.5))
                     if len(texts) else -4.0)
    blocks, parts, holders, lengths = [], [], np.zeros(1 << BUCKET_BITS, np.int64), []
    placed = held = 0  # windows and n-grams of the open block
    for number, text in enumerate(texts, 1):
        bucket, window, windows = ngrams(text)
        holders[np.unique(bucket)] += 1
        parts.append((bucket.astype(np.int32), (window + placed).astype(np.int32)))
        lengths.append(windows)
        placed, held = placed + windows, held + len(bucket)
        if number == len(texts) or held >= BLOCK_NGRAMS:
            blocks.append((*map(np.concatenate, zip(*parts, strict=True)), placed))
            parts, placed, held = [], 0, 0
    document = np.repeat(np.arange(len(texts)), lengths)
    count = len(document)
    ends = np.cumsum([windows for _, _, windows in blocks])[:-1]
    sizes = np.concatenate([np.maximum(np.bincount(w, minlength=n), 1) for _, w, n in blocks])
    label = toxic[document].astype(float)
    first = np.flatnonzero(np.diff(document, prepend=-1))
    in_document = np.diff(first, append=count)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax, constant = rng.normal(0, 1, DIMENSIONS), 0.0
    # N-grams of few documents say more about those than about toxicity.
    common = holders >= max(LEAST_DOCUMENTS, LEAST_SHARE * len(texts))
    vectors[~common] = 0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, np.zeros(1))]
    for number in range(1, ROUNDS + 1):
        share = vectors @ softmax
        odds = np.concatenate([np.bincount(w, share[b], n) for b, w, n in blocks]) / sizes + constant
        if number <= EVEN_ROUNDS:
            weight = np.repeat(1 / in_document, in_document)
        else:
            worst = np.repeat(np.maximum.reduceat(odds, first), in_document)
            weight = np.where(label == 1, odds == worst, 1.0)
        weight = np.where(label == 1, weight / weight[label == 1].sum(),
                          weight / weight[label == 0].sum())
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label)
        pull = common * sum(np.bincount(b, e[w], 1 << BUCKET_BITS) for (b, w, _), e in zip(
            blocks, np.split(error / sizes, ends), strict=True))
        gradients = np.outer(pull, softmax), vectors.T @ pull, np.array([error.sum()])
        steps = []
        for (mean, square), gradient in zip(moments, gradients, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            steps.append(LEARNING_RATE * (mean / (1 - 0.9**number))
                         / (np.sqrt(square / (1 - 0.99**number)) + 1e-8))
        vectors -= steps[0] + DECAY * vectors
        softmax -= steps[1]
        constant -= float(steps[2][0])
    return Model((vectors @ softmax).astype(np.float32), constant)


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on rows of ``id`` and ``text``, labelled by rows of ``id`` and ``toxic`` (0 or 1).

    Learning takes one task and a bounded sample: ids are drawn first, then only their texts are
    read. Repeated rows count as often as they stand there; null ids and other labels not at all.
    Without a toxic example every text gets the lowest score, as it does without any labels.
    """
    known = documents.select("id").join(labels.filter(F.col("toxic").isin(0, 1)), "id")
    drawn = F.xxhash64(F.lit(5), "id")
    sizes = {int(r["toxic"]): r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = reduce(DataFrame.unionByName, [
        known.filter(F.col("toxic") == toxic).orderBy(drawn, "id").limit(size)
        for toxic, size in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]).distinct()

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, taken = [], [], [0, 0]
        for batch in batches:
            for text, label in zip(texts_of(batch), batch.column("toxic").to_pylist(), strict=True):
                if taken[label] < SAMPLE_BYTES:
                    texts.append(text or b"")
                    toxic.append(label)
                    taken[label] += len(texts[-1])
        model = train(texts, np.array(toxic, dtype=int))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.parts.tobytes()], pa.binary()), pa.array([model.constant])],
            ["parts", "constant"])

    # At most TOXIC_SAMPLE + CLEAN_SAMPLE ids are broadcast.
    row = (documents.join(F.broadcast(sample), "id")
           .select("id", "text", F.col("toxic").cast("int").alias("toxic"))
           .repartition(1).sortWithinPartitions(drawn, "id", "toxic")
           .mapInArrow(learn, "parts binary, constant double").first())
    if row is None or not sizes.get(1) or not sizes.get(0):
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 4.0 if sizes.get(1) else -4.0)
    # Training weighs both classes alike; the constant brings in their real shares.
    return Model(np.frombuffer(row["parts"], np.float32),
                 row["constant"] + math.log(sizes[1] / sizes[0]))


def toxicity(model: Model, text_column: str = "text") -> Column:
    """Scores from 0 to 1; null texts and texts without words score 0."""
    parts, constant = model.parts, model.constant

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        own = Model(parts, constant)
        return texts.map(lambda t: own.score(t.encode() if t else None)).astype(float)

    return score(F.col(text_column))


def held_out(id_column: str = "doc_id") -> Column:
    """Rows that no model learns from: a quarter, by the checksum of their id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on the labelled documents that aren't held out, found by their doc_id."""
    return fit(documents.select(F.col("doc_id").alias("id"), "text"),
               labels.filter(~held_out()).select(F.col("doc_id").alias("id"), "toxic"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of 0.3 on."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return documents.select("doc_id", held_out().alias("held_out"),
                            toxicity(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
