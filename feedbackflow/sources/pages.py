"""Decode landed API pages (one row per page, JSON text body) without failing on bad pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def page_schema(item_key: str, item_schema: T.StructType) -> T.StructType:
    """Envelope of a page: ``total``, ``totalPages`` and the array of items under ``item_key``."""
    return T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("totalPages", T.IntegerType()),
        T.StructField(item_key, T.ArrayType(item_schema)),
    ])


def parse_pages(responses: DataFrame, item_key: str, item_schema: T.StructType) -> DataFrame:
    """One row per landed page: ``request_key, page, status, is_valid, total, total_pages,
    n_items, stated_total, items``.

    A page is valid when its status is 200 and its body is a JSON object holding an
    ``item_key`` array (an empty array counts). Truncated JSON, another status or a missing key
    make it invalid; the decode never raises. On a valid page an absent ``total`` is 0 and an
    absent ``totalPages`` is 1; on an invalid page all three numbers are null.
    ``stated_total`` is the total exactly as the body states it (null when absent).
    """
    parsed = F.from_json(F.col("body"), page_schema(item_key, item_schema),
                         {"mode": "PERMISSIVE"})
    # json_object_keys is null unless the whole body is one well-formed JSON object, which
    # guards against partially decoded truncated bodies.
    well_formed = F.json_object_keys(F.col("body")).isNotNull()
    p = responses.select("request_key", "page", "status", parsed.alias("_p"),
                         well_formed.alias("_ok"))
    items = F.col("_p").getField(item_key)
    valid = (F.col("status") == 200) & F.col("_ok") & items.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return p.select(
        "request_key", "page", "status",
        valid.alias("is_valid"),
        F.when(valid, F.coalesce(F.col("_p.total"), F.lit(0).cast("long"))).alias("total"),
        F.when(valid, F.coalesce(F.col("_p.totalPages"), F.lit(1))).alias("total_pages"),
        F.when(valid, F.size(items)).cast("int").alias("n_items"),
        F.when(valid, F.col("_p.total")).alias("stated_total"),
        F.when(valid, items).alias("items"),
    )
