"""Readers and writers: declared-schema table loading, JSON page decoding, CSV and Parquet."""

from feedbackflow.sources.csv_io import (
    read_cleaned_csv,
    read_csv,
    read_multiline_csv,
    write_cleaned_csv,
    write_csv,
    write_raw_csv,
)
from feedbackflow.sources.pages import parse_pages
from feedbackflow.sources.parquet_io import write_parquet
from feedbackflow.sources.stored_table import FoldedTable, StoredTable
from feedbackflow.sources.tables import read_table, table_path

__all__ = [
    "FoldedTable", "StoredTable", "parse_pages", "read_cleaned_csv", "read_csv", "read_multiline_csv",
    "read_table", "table_path", "write_cleaned_csv", "write_csv", "write_parquet", "write_raw_csv",
]
