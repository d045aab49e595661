"""Table profiles: null counts, summary statistics, value counts, duplicate and ingest totals.

Each profile is one aggregation pass with partial (map-side) aggregation; wide one-row results
are turned into one row per column with an ``explode`` of structs, never on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows_per_column(wide: DataFrame, fields: dict[str, list[Column]]) -> DataFrame:
    """Turn a one-row aggregate into one row per profiled column."""
    return wide.select(F.inline(F.array(*[F.struct(*cols) for cols in fields.values()])))


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` for every column; an empty table gives zeros."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return _rows_per_column(wide, {
        c: [F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")]
        for c in df.columns
    })


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, stddev, min, max`` over non-null values, as doubles.

    The standard deviation is the sample one (null below two values)."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    return _rows_per_column(wide, {
        c: [F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")]
        for c in cols
    })


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``; null is its own group."""
    return df.groupBy(col).count()


def most_frequent(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent values, ties broken by value ascending with null first."""
    return (value_counts(df, col)
            .orderBy(F.desc("count"), F.asc_nulls_first(col))
            .limit(n))


def duplicate_report(df: DataFrame, keys: Sequence[str] = ("review_id",)) -> DataFrame:
    """``rows_before, rows_after, rows_removed`` of deduplicating ``df`` by ``keys``; all-null
    keys count as one group."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
                         F.count(F.lit(1)).cast("long").alias("rows_after"))
    return totals.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def ingest_totals(df: DataFrame, by: Sequence[str] = (), reported: str | None = None,
                  count_col: str = "rows_collected", weight: str | None = None) -> DataFrame:
    """Rows collected, overall or per group, beside the largest total the source reported.

    ``weight`` sums a per-row count (such as items on a page) instead of counting rows."""
    counted = F.sum(weight) if weight else F.count(F.lit(1))
    aggs = [F.coalesce(counted, F.lit(0)).cast("long").alias(count_col)]
    if reported:
        aggs.append(F.max(reported).cast("long").alias("reported_total"))
    return df.groupBy(*by).agg(*aggs)


def preview(df: DataFrame, n: int = 5, cols: Sequence[str] | None = None,
            order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order`` when given), optionally of some columns."""
    out = df.orderBy(*order) if order else df
    if cols:
        out = out.select(*cols)
    return out.limit(n)
