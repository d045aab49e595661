"""Listing-page jobs: card containers, extracted cards and per-page totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.operators import cards as cd
from feedbackflow.sources import read_table


def find_card_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every card container of every saved page, in document order."""
    pages = read_table(spark, source_dir, "listing_html")
    return cd.find_cards(pages).select("page_id", "card_pos", "class_attr")


def extract_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title and price text of every complete card."""
    return cd.extract_cards(read_table(spark, source_dir, "listing_html"))


def card_ingest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: containers found, complete cards, and cards priced by the price span. The
    page parse runs once; every count comes from the same container rows."""
    pages = read_table(spark, source_dir, "listing_html")
    fields = cd.card_fields(cd.find_cards(pages))
    complete = F.col("has_title") & F.col("has_price")
    per_page = fields.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("containers"),
        F.count_if(complete).alias("cards"),
        F.count_if(complete & F.col("priced_by_span")).alias("priced_by_span"))
    out = pages.select("page_id").join(per_page, "page_id", "left")
    return out.select("page_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("containers", "cards", "priced_by_span")])


__all__ = [
    "find_card_containers",
    "extract_cards",
    "card_ingest_totals",
]
