"""Column expressions. Each takes and returns a ``Column`` and uses Spark built-ins only."""

from feedbackflow.functions.categories import join_category_path, main_category
from feedbackflow.functions.dates import date_parts, parse_timestamp, utc_date
from feedbackflow.functions.text import (
    author_name,
    normalize_text,
    replace_sentinels,
    snippet,
    strip_text,
    text_length,
)

__all__ = [
    "author_name", "date_parts", "join_category_path", "main_category", "normalize_text",
    "parse_timestamp", "replace_sentinels", "snippet",
    "strip_text", "text_length", "utc_date",
]
