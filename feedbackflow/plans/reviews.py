"""Jobs over the raw review and product exports: cleaning, profiles and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedbackflow import schemas
from feedbackflow.operators import cleaning, insights, profiling
from feedbackflow.operators import reviews as rv
from feedbackflow.operators.imputation import impute_medians
from feedbackflow.operators.rating_slumps import rating_slumps
from feedbackflow.session import scratch_path
from feedbackflow.sources import (
    read_cleaned_csv,
    read_multiline_csv,
    read_table,
    write_cleaned_csv,
    write_raw_csv,
)

PRODUCT_NUMERIC = ("customer_review_average", "customer_review_count", "regular_price")


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "reviews"), read_table(spark, source_dir, "products")


def cleaned_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned review table, one row per review id."""
    return cleaning.clean_reviews(*_inputs(spark, source_dir))


clean_reviews = cleaned_reviews


def enrich_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw review joined to every product row of its SKU."""
    return cleaning.enrich_reviews(*_inputs(spark, source_dir))


def dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw review per id, the first by the other columns."""
    reviews = read_table(spark, source_dir, "reviews")
    return cleaning.dedupe_by_key(reviews, ("review_id",))


def fill_review_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined table with the cleaning defaults filled in."""
    return cleaning.fill_missing(enrich_reviews(spark, source_dir))


def review_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before, after and removed by deduplicating the joined table."""
    return cleaning.duplicate_report(*_inputs(spark, source_dir))


def review_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed submission time and UTC calendar parts of every raw review."""
    return rv.review_date_parts(read_table(spark, source_dir, "reviews"))


def normalized_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows per normalized reviewer name."""
    return rv.normalized_reviewers(read_table(spark, source_dir, "reviews"))


def main_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Third category level of every raw product."""
    from feedbackflow.functions import main_category
    products = read_table(spark, source_dir, "products")
    return products.select("sku", "category_path",
                           main_category("category_path").alias("main_category"))


def impute_product_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products with their main category; missing averages, counts and prices get the median of
    that category, which unlike zeros doesn't bias averages."""
    from feedbackflow.functions import main_category
    products = read_table(spark, source_dir, "products")
    return impute_medians(products.withColumn("main_category", main_category("category_path")),
                          PRODUCT_NUMERIC, "main_category")


def distinct_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct collectable SKUs of the raw products."""
    return rv.distinct_skus(read_table(spark, source_dir, "products"))


def reviews_for_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews of collected SKUs."""
    return rv.reviews_for_products(*_inputs(spark, source_dir))


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of unknown products, per referenced SKU."""
    return rv.orphan_reviews(*_inputs(spark, source_dir))


def duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated SKUs with their distinct rows and prices."""
    return rv.duplicate_products(read_table(spark, source_dir, "products"))


def conflicting_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids landed with differing content."""
    return rv.conflicting_review_ids(read_table(spark, source_dir, "reviews"))


def products_without_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that no review refers to."""
    return rv.products_without_reviews(*_inputs(spark, source_dir))


def products_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw products."""
    return profiling.null_counts(read_table(spark, source_dir, "products"))


def reviews_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw reviews."""
    return profiling.null_counts(read_table(spark, source_dir, "reviews"))


def cleaned_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the cleaned table (filled columns show zero)."""
    return profiling.null_counts(cleaned_reviews(spark, source_dir))


def review_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of raw ratings."""
    return profiling.summary_stats(read_table(spark, source_dir, "reviews"), ("review_rating",))


def product_numeric_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of product average, review count and price."""
    return profiling.summary_stats(read_table(spark, source_dir, "products"), PRODUCT_NUMERIC)


def category_path_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty most frequent raw category paths."""
    return profiling.most_frequent(read_table(spark, source_dir, "products"), "category_path")


def review_rating_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty most frequent raw ratings."""
    return profiling.most_frequent(read_table(spark, source_dir, "reviews"), "review_rating")


def raw_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw reviews as a quoted multi-line CSV export and read it back typed."""
    path = scratch_path(spark, "raw_reviews_csv")
    write_raw_csv(read_table(spark, source_dir, "reviews"), path, skip_empty=False)
    return read_multiline_csv(spark, path, schemas.REVIEWS)


def export_cleaned_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned table to CSV and return the export read back with its schema."""
    path = scratch_path(spark, "reviews_cleaned_csv")
    write_cleaned_csv(cleaned_reviews(spark, source_dir), path)
    return read_cleaned_csv(spark, path, schemas.REVIEWS_CLEANED)


def refresh_cleaned_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned table with all landed changes applied: new, edited and withdrawn reviews."""
    reviews, products = _inputs(spark, source_dir)
    changes = read_table(spark, source_dir, "review_changes")
    return cleaning.clean_reviews(cleaning.apply_changes(reviews, changes), products)


def _over_cleaned(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(cleaned_reviews(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


top_reviewed_products = _over_cleaned(insights.top_reviewed_products)
category_rating_summary = _over_cleaned(insights.category_rating_summary)
category_price_trend = _over_cleaned(insights.category_price_trend)
review_language_mix = _over_cleaned(insights.review_language_mix)
complaint_terms = _over_cleaned(insights.complaint_terms)
find_rating_slumps = _over_cleaned(rating_slumps)
monthly_review_trend = _over_cleaned(insights.monthly_review_trend)
weekday_review_profile = _over_cleaned(insights.weekday_review_profile)
product_rating_gap = _over_cleaned(insights.product_rating_gap)
top_reviewers = _over_cleaned(insights.top_reviewers)
price_band_ratings = _over_cleaned(insights.price_band_ratings)
review_length_by_rating = _over_cleaned(insights.review_length_by_rating)
approx_reviewers_per_category = _over_cleaned(insights.approx_reviewers_per_category)
review_length_quantiles = _over_cleaned(insights.review_length_quantiles)


__all__ = [
    "clean_reviews",
    "enrich_reviews",
    "dedupe_reviews",
    "fill_review_defaults",
    "review_duplicate_report",
    "review_date_parts",
    "normalized_reviewers",
    "main_categories",
    "impute_product_numbers",
    "distinct_skus",
    "reviews_for_products",
    "orphan_reviews",
    "duplicate_products",
    "conflicting_review_ids",
    "products_without_reviews",
    "products_null_counts",
    "reviews_null_counts",
    "cleaned_null_counts",
    "review_rating_stats",
    "product_numeric_stats",
    "category_path_counts",
    "review_rating_counts",
    "raw_csv_roundtrip",
    "export_cleaned_csv",
    "top_reviewed_products",
    "category_rating_summary",
    "category_price_trend",
    "review_language_mix",
    "monthly_review_trend",
    "weekday_review_profile",
    "product_rating_gap",
    "top_reviewers",
    "price_band_ratings",
    "review_length_by_rating",
    "approx_reviewers_per_category",
    "review_length_quantiles",
    "complaint_terms",
    "find_rating_slumps",
    "refresh_cleaned_reviews",
]
