"""Aggregate views over the cleaned review table (one row per review id)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedbackflow.operators.ranking import first_per_group

QUANTILES = (0.25, 0.5, 0.75, 0.95)
PRICE_BANDS = ((50.0, "<50"), (200.0, "50-199.99"), (500.0, "200-499.99"),
               (1000.0, "500-999.99"))


WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _mean_rating():
    return F.avg("review_rating").alias("avg_rating")


def top_reviewed_products(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most reviews (ties by SKU, null first) and their share."""
    grouped = cleaned.groupBy("product_sku").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("reviews"), _mean_rating())
    total = grouped.agg(F.sum("reviews")).scalar()
    top = grouped.orderBy(F.desc("reviews"), F.asc_nulls_first("product_sku")).limit(n)
    return top.select("product_sku", "name", "reviews",
                      (F.col("reviews") / total).cast("double").alias("share"), "avg_rating")


def category_rating_summary(cleaned: DataFrame) -> DataFrame:
    """Per main category: reviews, rated reviews, mean rating, products, mean price."""
    return cleaned.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_rating").alias("rated"),
        _mean_rating(),
        F.count_distinct("product_sku").alias("products"),
        F.avg("regular_price").alias("avg_price"))


def monthly_review_trend(cleaned: DataFrame) -> DataFrame:
    """Per (year, month): reviews, mean rating and the share of five-star ratings."""
    rated = F.count("review_rating")
    five = F.count_if(F.col("review_rating") == 5)
    return cleaned.groupBy("review_year", "review_month").agg(
        F.count(F.lit(1)).alias("reviews"), _mean_rating(),
        F.when(rated > 0, five / rated).alias("share_5_star"))


def category_price_trend(cleaned: DataFrame) -> DataFrame:
    """Per main category and month: reviews, those with a listed price, and its mean over them. A
    price of 0.0 stands for a missing one."""
    priced = F.col("regular_price") != 0.0
    return cleaned.groupBy("main_category", "review_year", "review_month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(priced).alias("priced"),
        F.avg(F.when(priced, F.col("regular_price"))).alias("avg_price"))


def review_language_mix(cleaned: DataFrame) -> DataFrame:
    """Per main category: comments that aren't empty, and how many hold non-ASCII characters."""
    comment = F.col("review_comment")
    out = cleaned.groupBy("main_category").agg(
        F.count_if(comment != "").alias("comments"),
        F.count_if(F.octet_length(comment) > F.length(comment)).alias("non_ascii"))
    return out.withColumn("non_ascii_share", F.when(
        F.col("comments") > 0, F.col("non_ascii") / F.col("comments")))


def weekday_review_profile(cleaned: DataFrame) -> DataFrame:
    """Per day of week: reviews, mean rating and mean review length."""
    return cleaned.groupBy("review_day_of_week").agg(
        F.count(F.lit(1)).alias("reviews"), _mean_rating(),
        F.avg("review_length").alias("avg_length"))


def product_rating_gap(cleaned: DataFrame) -> DataFrame:
    """Stated average and count against the collected reviews of each matched product."""
    out = cleaned.filter(F.col("name").isNotNull()).groupBy("product_sku").agg(
        F.max("customer_review_average").alias("stated_average"),
        F.max("customer_review_count").alias("stated_count"),
        F.count(F.lit(1)).alias("collected"),
        F.avg("review_rating").alias("collected_average"))
    return out.withColumn("gap", F.col("collected_average") - F.col("stated_average"))


def top_reviewers(cleaned: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` named reviewers with most reviews, their mean rating and products."""
    named = cleaned.filter(F.col("reviewer_name") != "anonymous")
    out = named.groupBy("reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews"), _mean_rating(),
        F.count_distinct("product_sku").alias("products"))
    return out.orderBy(F.desc("reviews"), F.asc("reviewer_name")).limit(n)


def price_band(price: str = "regular_price"):
    """Price band label of a listed price; 0.0 (a filled missing price) is 'unknown'."""
    p = F.col(price)
    band = F.when(p == 0.0, F.lit("unknown"))
    for upper, label in PRICE_BANDS:
        band = band.when(p < upper, F.lit(label))
    return band.otherwise(F.lit("1000+"))


def price_band_ratings(cleaned: DataFrame) -> DataFrame:
    """Reviews per (price band, rating)."""
    return (cleaned.select(price_band().alias("price_band"), "review_rating")
            .groupBy("price_band", "review_rating").agg(F.count(F.lit(1)).alias("reviews")))


def review_length_by_rating(cleaned: DataFrame) -> DataFrame:
    """Per rating: reviews, empty comments, mean and largest length."""
    return cleaned.groupBy("review_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("review_length") == 0).alias("empty"),
        F.avg("review_length").alias("avg_length"),
        F.max("review_length").alias("max_length"))


def approx_reviewers_per_category(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reviewer names per main category with a HyperLogLog++ sketch (mergeable,
    fixed-size state per group, so hot categories cost no more than small ones). A relative
    standard deviation of 1% keeps even the worst of thousands of groups within 5%."""
    return cleaned.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("reviewer_name", rsd).alias("approx_reviewers"))


def review_length_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 95th percentile of review length per category from a mergeable
    quantile sketch; each value is an observed length within 1/accuracy of its rank."""
    q = F.percentile_approx("review_length", list(QUANTILES), accuracy)
    out = cleaned.groupBy("main_category").agg(F.count(F.lit(1)).alias("reviews"),
                                                q.alias("_q"))
    names = ("p25", "p50", "p75", "p95")
    return out.select("main_category", "reviews",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def complaint_terms(cleaned: DataFrame, n: int = 20) -> DataFrame:
    """Per main category, the ``n`` words whose share among low-rated reviews (2 stars or less)
    exceeds their share among high-rated ones (4 or more) the most. A word counts once a review.

    Each review also counts under a null word, which gives the category's totals in the same
    aggregation."""
    stars = F.col("review_rating")
    words = F.array_distinct(F.regexp_extract_all("review_comment", F.lit(WORD_PATTERN), F.lit(0)))
    counts = cleaned.filter((stars <= 2) | (stars >= 4)).select(
        "main_category", stars, F.explode(F.array_append(words, F.lit(None).cast("string")))
        .alias("word")).groupBy("main_category", "word").agg(
        F.count_if(stars <= 2).alias("low"), F.count_if(stars >= 4).alias("high"))
    totals = counts.filter("word IS NULL AND low > 0 AND high > 0").select(
        F.col("main_category").alias("_category"), F.col("low").alias("_low"),
        F.col("high").alias("_high"))
    shares = counts.filter("word IS NOT NULL").join(
        totals, F.col("main_category").eqNullSafe(F.col("_category"))).filter(
        F.col("low") * F.col("_high") > F.col("high") * F.col("_low")).select(
        "main_category", "word", F.col("low").alias("low_reviews"),
        (F.col("low") / F.col("_low")).alias("low_share"),
        (F.col("high") / F.col("_high")).alias("high_share"))
    gap = F.round(F.col("low_share") - F.col("high_share"), 9)
    return first_per_group(shares, ["main_category"], [gap.desc(), F.asc("word")], n).select(
        "main_category", F.col("rank").cast("int"), "word", "low_reviews", "low_share",
        "high_share")
