"""CSV sources and sinks that keep quotes, embedded newlines and edge whitespace intact.

Raw exports follow the landed-file convention: a header, fields with commas, quotes or line
breaks quoted, inner quotes doubled, null written as an empty field (so '' also reads back as
null). The cleaned-table export adds a null marker so that '' and null stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
MARKER_LIKE = r"\A\\+N\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Single-line CSV with a header; a declared schema skips the inference pass."""
    reader = spark.read.option("header", "true").option("escape", '"').options(**_KEEP_SPACES)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_multiline_csv(spark: SparkSession, path: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """CSV whose quoted fields hold line breaks and doubled quotes.

    Multi-line files cannot be split across tasks, so a large export should be converted to
    Parquet once and read from there afterwards.
    """
    reader = (spark.read.option("header", "true").option("multiLine", "true")
              .option("quote", '"').option("escape", '"').options(**_KEEP_SPACES))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_raw_csv(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Overwrite a UTF-8 CSV folder with a header. Returns whether anything was written;
    with ``skip_empty`` an empty input leaves the target untouched."""
    if skip_empty and df.isEmpty():
        return False
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("encoding", "UTF-8").options(**_KEEP_SPACES).csv(path))
    return True


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header, always (an empty input writes just the header)."""
    write_raw_csv(df, path, skip_empty=False)


def write_cleaned_csv(df: DataFrame, path: str) -> None:
    """Export with a null marker distinct from '' and full-precision timestamps. A text that
    looks like the marker gets one more backslash, which reading takes off again."""
    marked = {c: F.when(F.col(c).rlike(MARKER_LIKE), F.concat(F.lit("\\"), F.col(c)))
              .otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    (df.withColumns(marked).write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("nullValue", NULL_MARKER).option("timestampFormat", TIMESTAMP_FORMAT)
     .options(**_KEEP_SPACES).csv(path))


def read_cleaned_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a ``write_cleaned_csv`` export with its declared schema."""
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
          .option("escape", '"').option("nullValue", NULL_MARKER)
          .option("timestampFormat", TIMESTAMP_FORMAT).options(**_KEEP_SPACES).csv(path))
    return df.withColumns({c: F.when(F.col(c).rlike(MARKER_LIKE), F.substring(c, 2, 1 << 30))
                           .otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"})
