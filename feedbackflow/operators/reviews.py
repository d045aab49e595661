"""Review- and product-level checks on the raw tables: keys, orphans, duplicates, names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackflow.functions import date_parts, normalize_text, parse_timestamp, replace_sentinels


def distinct_skus(products: DataFrame, col: str = "sku") -> DataFrame:
    """Distinct SKUs to collect reviews for, leaving out null, '' and '0' (exact text)."""
    s = F.col(col)
    return (products.select(col)
            .filter(s.isNotNull() & (s != "") & (s != "0"))
            .distinct())


def reviews_for_products(reviews: DataFrame, products: DataFrame,
                         sku_col: str = "sku", key: str = "product_sku") -> DataFrame:
    """Reviews whose product SKU was collected, each review row once (semi join)."""
    skus = distinct_skus(products, sku_col).withColumnRenamed(sku_col, "_sku")
    return reviews.join(skus, reviews[key] == skus["_sku"], "left_semi")


def review_date_parts(reviews: DataFrame) -> DataFrame:
    """Parsed submission instant and its UTC calendar parts, one row per review row."""
    ts = parse_timestamp("submission_time")
    return (reviews.select("review_id", "submission_time", ts.alias("ts"))
            .withColumns(date_parts("ts")))


def normalized_reviewer(col: str = "reviewer_name"):
    """Reviewer name trimmed of spaces and lower-cased, placeholders as 'anonymous'."""
    return replace_sentinels(normalize_text(col))


def normalized_reviewers(reviews: DataFrame) -> DataFrame:
    """Review rows per normalized reviewer name, placeholders counted as 'anonymous'."""
    return (reviews.select(normalized_reviewer().alias("reviewer"))
            .groupBy("reviewer").agg(F.count(F.lit(1)).alias("reviews")))


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews pointing at no known product, per referenced SKU (null is a group)."""
    skus = products.select(F.col("sku").alias("_sku")).filter(F.col("_sku").isNotNull()).distinct()
    orphans = reviews.join(skus, reviews["product_sku"] == skus["_sku"], "left_anti")
    return orphans.groupBy("product_sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("review_id").alias("distinct_review_ids"))


def _variants(df: DataFrame, key: str, extra: dict | None = None) -> DataFrame:
    """Per key: row count and number of distinct full rows, combined map-side first."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return per_row.groupBy(key).agg(*aggs)


def duplicate_products(products: DataFrame) -> DataFrame:
    """SKUs with more than one row: rows, distinct full rows, distinct non-null prices."""
    out = _variants(products, "sku", {"prices": F.count_distinct("regular_price")})
    return out.filter(F.col("rows") > 1)


def conflicting_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids that occur with different content: rows and distinct full rows."""
    out = _variants(reviews.filter(F.col("review_id").isNotNull()), "review_id")
    return out.filter(F.col("variants") > 1)


def products_without_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct products that no review refers to, with their largest stated review count.

    The review side is first reduced to its distinct SKUs (combined map-side), so a hot
    product costs one row per task rather than a skewed join partition."""
    referenced = reviews.select(F.col("product_sku").alias("_sku")).distinct()
    known = products.filter(F.col("sku").isNotNull())
    unreferenced = known.join(referenced, known["sku"] == referenced["_sku"], "left_anti")
    return unreferenced.groupBy("sku").agg(
        F.max("customer_review_count").alias("customer_review_count"))
