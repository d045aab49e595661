"""Category path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = ", "


def join_category_path(path: Column | str, skip_empty: bool = True) -> Column:
    """Join the ``name`` of each node of an array<struct<id, name>> path with ', '.

    Null names are skipped, and '' names too unless ``skip_empty`` is false; a missing or null path
    gives ''. Names are not trimmed, so a name holding ', ' stays whole.
    """
    p = F.col(path) if isinstance(path, str) else path
    names = F.transform(p, lambda node: node.getField("name"))
    if skip_empty:
        names = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    else:
        names = F.filter(names, lambda n: n.isNotNull())
    return F.coalesce(F.array_join(names, PATH_SEPARATOR), F.lit(""))


def main_category(path: Column | str, level: int = 3) -> Column:
    """The ``level``-th piece (1-based) of a ', '-joined path, or null when it is shorter."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(F.split(p, PATH_SEPARATOR), F.lit(level))
