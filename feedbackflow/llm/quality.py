"""Score texts for quality with a sparse ensemble of rules over text statistics.

A forest of shallow trees is grown on the labelled documents' statistics. Each path from a root is
a rule, a conjunction of comparisons. A logistic regression with a lasso penalty weighs the rules
and leaves most out. What remains is one Spark column expression.

Trees and weights are fitted by Spark over all labelled documents, so nothing is sampled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.words import texts_of
from feedbackflow.session import pin

TREES, DEPTH, LEAST_IN_LEAF = 24, 3, 5
LASSO, ITERATIONS = 0.0005, 60
THRESHOLD = 0.3

STATISTICS = (
    "words", "word_length", "upper_share", "digit_share", "symbol_share", "bar_share",
    "exclamation_share", "space_share", "wide_share", "stops_a_word", "line_words",
    "repeated_next", "distinct_share", "top_word_share",
)

_KINDS = np.zeros(256, np.int64)  # what a byte counts as; letters, commas and the like stay 0
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@[\\]^_`{}~",
                                b"|", b"!", b" \t\n\v\f\r", bytes(range(128, 256)), b".?"), 1):
    _KINDS[list(_bytes)] = _kind


def describe(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; all 0 without words.

    Shares are of the text's bytes, ``wide_share`` of bytes that belong to non-ASCII characters.
    ``repeated_next`` is the share of words equal to the word before.
    """
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    values = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    _, upper, digits, symbols, bars, exclamations, spaces, wide, stops = (
        np.bincount(_KINDS, values).tolist())
    times = Counter(words)
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [float(n), (size - spaces) / n, upper / size, digits / size, symbols / size, bars / size,
            exclamations / size, spaces / size, wide / size, stops / n, n / (text.count(b"\n") + 1),
            same / n, len(times) / n, max(times.values()) / n]


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each row's ``text``, one double column each.

    Null texts count as empty. Repeated rows and null ids stay; other columns are left out.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([describe(t or b"") for t in texts_of(batch)]).reshape(
                -1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, np.ascontiguousarray(rows.T))],
                ["doc_id", *STATISTICS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_type}, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass(frozen=True)
class Rules:
    """Weighted rules in SQL, such as ``upper_share > 0.4 AND words <= 90.0``, and a constant."""

    weights: dict[str, float]
    constant: float

    def score(self) -> Column:
        """The chance of good quality, from the columns that ``measure`` gives."""
        odds = F.lit(self.constant)
        for rule, weight in self.weights.items():
            odds += F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


def tree_rules(forest: str) -> list[str]:
    """The distinct paths from a root to any node, read from a forest's printed form."""
    rules, path = {}, []
    for indent, feature, sign, bound in _BRANCH.findall(forest):
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), f"{STATISTICS[int(feature)]} {sign} {float(bound)!r}D"))
        rules[" AND ".join(sorted({condition for _, condition in path}))] = None
    return list(rules)


def fit(labelled: DataFrame) -> Rules:
    """Learn from rows of ``STATISTICS`` and ``good`` (0 or 1; other rows are left out).

    Without both classes there is nothing to tell apart: every text then gets the share of good
    rows, with one row of each class added, so 0.5 for an empty table.
    """
    usable = pin(labelled.filter(F.col("good").isin(0, 1)).select(
        F.col("good").cast("double").alias("good"), *STATISTICS))
    sizes = {int(r["good"]): r["count"] for r in usable.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return Rules({}, math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))
    forest = RandomForestClassifier(
        labelCol="good", featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH,
        minInstancesPerNode=LEAST_IN_LEAF, seed=12).fit(
        usable.select("good", array_to_vector(F.array(*STATISTICS)).alias("statistics")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return Rules({}, math.log((sizes[1] + 1) / (sizes[0] + 1)))
    # Rows for which the same rules hold are one weighted row, so the lasso runs over few.
    cases = pin(usable.groupBy("good", F.array(*map(F.expr, rules)).alias("held")).agg(
        F.count("*").cast("double").alias("rows")))
    lasso = LogisticRegression(
        labelCol="good", featuresCol="rules", weightCol="rows", elasticNetParam=1.0,
        regParam=LASSO, maxIter=ITERATIONS).fit(cases.select(
            "good", "rows", array_to_vector(F.col("held").cast("array<double>")).alias("rules")))
    weights = dict(zip(rules, lasso.coefficients.toArray().tolist(), strict=True))
    return Rules({rule: weight for rule, weight in weights.items() if weight}, lasso.intercept)


def held_out(id_column: str = "doc_id") -> Column:
    """Rows that no rule is learned from: a fifth, by the checksum of their id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    ``labels`` has doc_id and quality (0 or 1). Every row of ``documents`` gives one row, null ids
    and repeated rows too; an empty text is scored by its statistics, which are all 0. Each text is
    read once; learning and scoring use its stored statistics.
    """
    measured = pin(measure(documents))
    known = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("good"))
    rules = fit(measured.join(known, "doc_id"))
    return measured.select("doc_id", held_out().alias("held_out"), rules.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                           spark.read.parquet(f"{source_dir}/labels.parquet"))
