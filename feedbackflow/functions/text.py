"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
STRIP_WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

SENTINELS = ("n/a", "null", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove all Unicode whitespace from both ends, keeping case; null becomes ''."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(STRIP_WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """Trim spaces (U+0020 only; tabs and newlines stay) and lower-case. Null stays null."""
    return F.lower(F.btrim(_col(c), F.lit(" ")))


def replace_sentinels(c: Column | str, values: tuple[str, ...] = SENTINELS,
                      to: str = "anonymous") -> Column:
    """Map placeholder values (after normalization) to one marker; null also maps to it."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*values), F.lit(to)).otherwise(c)


def text_length(c: Column | str) -> Column:
    """Characters of the text (0 for '')."""
    return F.length(_col(c)).cast("int")


def author_name(author: Column | str, deleted: str = "[deleted]") -> Column:
    """Name of an author struct, or a marker when the author is gone."""
    a = _col(author)
    return F.when(a.isNull(), F.lit(deleted)).otherwise(a.getField("name"))


def snippet(c: Column | str, n: int, suffix: str = "", empty: str | None = None) -> Column:
    """First ``n`` characters plus ``suffix``; ``empty`` replaces a null or '' text."""
    c = _col(c)
    body = F.concat(F.substring(F.coalesce(c, F.lit("")), 1, n), F.lit(suffix))
    if empty is None:
        return body
    return F.when(c.isNull() | (c == ""), F.lit(empty)).otherwise(body)
