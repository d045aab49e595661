"""Catalog jobs over landed API pages: page decoding and stop rules, product and review
ingestion, category filters and labels, samples and ingest totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.functions import join_category_path, reviewer_name, reviewer_name_any
from feedbackflow.operators import catalog as cat
from feedbackflow.operators import cleaning
from feedbackflow.operators.paging import refetch_runs
from feedbackflow.session import pin
from feedbackflow.sources import read_table

MAX_PRODUCT_ROWS = 1000


def _product_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.parse_product_pages(read_table(spark, source_dir, "product_responses"))


def _review_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.parse_review_pages(read_table(spark, source_dir, "review_responses"))


def parse_product_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, totals and item count of every landed product page."""
    return cat.page_metadata(_product_pages(spark, source_dir))


def parse_review_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, totals and item count of every landed review page."""
    return cat.page_metadata(_review_pages(spark, source_dir))


def valid_product_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pages kept by the crawler's stop rule."""
    return cat.kept_pages(_product_pages(spark, source_dir)).select("request_key", "page",
                                                                    "n_items")


def valid_review_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review pages kept by the crawler's stop rule, per request."""
    return cat.kept_pages(_review_pages(spark, source_dir)).select("request_key", "page",
                                                                   "n_items")


def capped_product_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept product pages under the row cap, with the items before each."""
    kept = cat.kept_pages(_product_pages(spark, source_dir), MAX_PRODUCT_ROWS)
    return kept.select("request_key", "page", "n_items", "rows_before")


def _valid_product_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return cat.items_of(_product_pages(spark, source_dir))


def _sku_text():
    return F.col("item.sku").alias("sku")


def label_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (label, item) pair whose category path holds the label's id."""
    labels = read_table(spark, source_dir, "category_labels")
    paired = cat.label_categories(_valid_product_items(spark, source_dir), labels)
    return paired.select("label", "category_id", *cat.ITEM_KEYS, _sku_text())


def first_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """First two reviewed items per label, in crawl order."""
    labels = read_table(spark, source_dir, "category_labels")
    paired = cat.label_categories(cat.filter_reviewed(_valid_product_items(spark, source_dir)),
                                  labels)
    first = cat.first_per_group(paired, ["label"], cat.ITEM_KEYS, n=2)
    return first.select("label", F.col("rank").cast("int"), _sku_text(),
                        F.col("item.name").alias("name"))


def _kept_review_items(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = _review_pages(spark, source_dir)
    return cat.items_of(parsed, cat.kept_pages(parsed))


def first_reviews_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """First two reviews of every requested SKU, in page and array order."""
    first = cat.first_per_group(_kept_review_items(spark, source_dir), ["request_key"],
                                ["page", "item_pos"], n=2)
    return first.select(cat.sku_of_request().alias("sku"), F.col("rank").cast("int"),
                        F.col("item.id").alias("review_id"), F.col("item.title").alias("title"),
                        F.col("item.rating").alias("rating"))


def reviewer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer name of every kept review item under the strict and lenient rules."""
    items = _kept_review_items(spark, source_dir)
    return items.select(*cat.ITEM_KEYS,
                        reviewer_name("item.reviewer").alias("strict_name"),
                        reviewer_name_any("item.reviewer").alias("lenient_name"))


def category_path_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category path of every valid item as comma-joined names."""
    items = _valid_product_items(spark, source_dir)
    return items.select(*cat.ITEM_KEYS, _sku_text(),
                        join_category_path("item.categoryPath").alias("path_text"))


def products_in_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid items whose path holds any labelled category id."""
    labels = read_table(spark, source_dir, "category_labels")
    hits = cat.filter_categories(_valid_product_items(spark, source_dir), labels)
    return hits.select(*cat.ITEM_KEYS, _sku_text())


def reviewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid items with at least one stated review."""
    hits = cat.filter_reviewed(_valid_product_items(spark, source_dir))
    return hits.select(*cat.ITEM_KEYS, _sku_text(),
                       F.col("item.customerReviewCount").alias("customer_review_count"))


def review_ingest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review request: kept pages, items collected and the largest reported total."""
    responses = read_table(spark, source_dir, "review_responses")
    kept = cat.kept_pages(cat.parse_review_pages(responses))
    per_request = kept.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("pages_kept"),
        F.sum("n_items").cast("long").alias("rows_collected"),
        F.max("stated_total").cast("long").alias("reported_total"))
    requests = responses.select("request_key").distinct()
    out = requests.join(per_request, "request_key", "left")
    return out.select(cat.sku_of_request().alias("sku"),
                      F.coalesce("pages_kept", F.lit(0)).cast("long").alias("pages_kept"),
                      F.coalesce("rows_collected", F.lit(0)).cast("long").alias("rows_collected"),
                      "reported_total")


def product_ingest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product crawl: pages and items kept after the stop rule and the row cap, and the
    total stated on page 1; a crawl without kept pages has zeros."""
    responses = read_table(spark, source_dir, "product_responses")
    kept = cat.kept_pages(cat.parse_product_pages(responses), MAX_PRODUCT_ROWS)
    per_request = kept.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("pages_kept"),
        F.sum("n_items").cast("long").alias("rows_collected"),
        F.max(F.when(F.col("page") == 1, F.col("stated_total"))).cast("long")
        .alias("reported_total"))
    out = responses.select("request_key").distinct().join(per_request, "request_key", "left")
    return out.select("request_key",
                      F.coalesce("pages_kept", F.lit(0)).cast("long").alias("pages_kept"),
                      F.coalesce("rows_collected", F.lit(0)).cast("long").alias("rows_collected"),
                      "reported_total")


def pages_to_refetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of API pages that are missing, failed, unreadable or empty, for product searches and
    for the reviews of every product found."""
    products = _product_pages(spark, source_dir)
    pages = parse_product_pages(spark, source_dir).withColumn("source", F.lit("products")).unionByName(
        parse_review_pages(spark, source_dir).withColumn("source", F.lit("reviews")))
    sku = F.col("item.sku")
    requests = cat.items_of(products).filter(sku.isNotNull() & (sku != "0")).select(
        F.lit("reviews").alias("source"),
        F.concat(F.lit(cat.REVIEW_REQUEST_PREFIX), sku).alias("request_key"))
    return refetch_runs(pin(pages), requests)


def ingest_catalog_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw products table from landed search pages."""
    return cat.products_from_pages(read_table(spark, source_dir, "product_responses"),
                                   MAX_PRODUCT_ROWS)


def ingest_catalog_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of the SKUs collected by the product crawl, each SKU's request taken once."""
    _, reviews = cat.ingest_catalog(read_table(spark, source_dir, "product_responses"),
                                    read_table(spark, source_dir, "review_responses"),
                                    MAX_PRODUCT_ROWS)
    return reviews


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into null in every string column, as a CSV hop between the jobs would."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in strings})


def ingest_and_clean_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed pages straight into the cleaned review table ('' read as null). One ingestion
    pass yields both raw tables, so the product pages are decoded once for both."""
    products, reviews = cat.ingest_catalog(read_table(spark, source_dir, "product_responses"),
                                           read_table(spark, source_dir, "review_responses"),
                                           MAX_PRODUCT_ROWS)
    return cleaning.clean_reviews(empty_to_null(reviews), empty_to_null(products))


def category_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category label, two reviewed products with up to two reviews each."""
    return cat.category_sample(read_table(spark, source_dir, "product_responses"),
                               read_table(spark, source_dir, "review_responses"),
                               read_table(spark, source_dir, "category_labels"))


__all__ = [
    "parse_product_pages",
    "parse_review_pages",
    "valid_product_pages",
    "valid_review_pages",
    "capped_product_pages",
    "label_products",
    "first_products_per_category",
    "first_reviews_per_product",
    "reviewer_names",
    "category_path_text",
    "products_in_categories",
    "reviewed_products",
    "review_ingest_totals",
    "product_ingest_totals",
    "pages_to_refetch",
    "ingest_catalog_products",
    "ingest_catalog_reviews",
    "ingest_and_clean_catalog",
    "category_sample",
]
