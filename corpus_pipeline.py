"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, source_dir) and returns a table that is stored before the next
stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.llm.decontamination import contaminated
from feedbackflow.llm.near_duplicates import near_duplicate_groups
from feedbackflow.llm.packing import pack_documents
from feedbackflow.llm.repeats import remove_repeats
from feedbackflow.llm.toxicity import THRESHOLD, fit_on_labels, toxicity
from feedbackflow.session import pin, scratch_path


def drop_toxic(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labelled ones finds toxic."""
    model = fit_on_labels(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return documents.filter(toxicity(model) < THRESHOLD)


def once_each(documents: DataFrame) -> DataFrame:
    """One row per doc_id. Of repeated rows, which a delivery sent twice leaves, the least stays.

    Usually nothing is repeated; then only the ids are read. Rows without an id go.
    """
    documents = documents.filter("doc_id IS NOT NULL")
    ids = documents.groupBy("doc_id").count()
    repeated = pin(ids.filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return documents
    least = documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min(F.struct(documents.columns)).alias("row")).select("row.*")
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(least)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    documents = once_each(documents)
    kept = near_duplicate_groups(documents).filter("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)


def cut_repeats(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that occur earlier; characters cut in two go, as do texts that lose all."""
    documents = once_each(documents)
    left = remove_repeats(documents, as_text=True).filter("n_removed = 0 OR n_removed < n_bytes")
    others = documents.select("doc_id", *[c for c in documents.columns
                                          if c not in ("doc_id", "text", "n_chars")])
    return left.select("doc_id", F.col("kept").alias("text")).withColumn(
        "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).join(
        others, "doc_id").select(documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = contaminated(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def pack(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents' tokens out in full sequences."""
    return pack_documents(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each on the stored result of the one before."""
    table = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, table, source_dir).write.parquet(path)
        table = spark.read.parquet(path)
    return table
