"""Learned enrichment jobs: review sentiment and discussion topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow.functions import utc_date
from feedbackflow.operators import enrichment as en
from feedbackflow.operators import forum as fo
from feedbackflow.operators.cleaning import dedupe_by_key
from feedbackflow.operators.insight_requests import insight_requests
from feedbackflow.operators.rating_checks import contradicting_ratings
from feedbackflow.plans.forum import flatten_comments, flatten_posts
from feedbackflow.plans.reviews import cleaned_reviews
from feedbackflow.session import scratch_path
from feedbackflow.sources import read_table

__all__ = ["review_sentiment", "review_topics", "build_feedback_dashboard",
           "check_ratings_against_texts", "prepare_insight_requests"]


def review_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned review with a sentiment label learned from its title and comment."""
    return en.review_sentiment(cleaned_reviews(spark, source_dir))


def check_ratings_against_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rated review with the rating its words suggest, and whether the two contradict."""
    return contradicting_ratings(cleaned_reviews(spark, source_dir))


def prepare_insight_requests(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the requests that ask a generative model for sentiment and topic as JSON lines to ``path``
    (a new scratch folder by default), and return each review's place in them."""
    places, requests = insight_requests(cleaned_reviews(spark, source_dir))
    requests.select("request").write.mode("overwrite").text(path or scratch_path(spark, "insight_requests"))
    return places


def topic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review comments and forum comment bodies as ``source, doc_id, text``."""
    reviews = cleaned_reviews(spark, source_dir).select(
        F.lit("review").alias("source"), F.col("review_id").alias("doc_id"),
        F.concat_ws(" ", "review_title", "review_comment").alias("text"))
    comments = fo.clean_landed_comments(read_table(spark, source_dir, "forum_comments")).select(
        F.lit("forum_comment").alias("source"), F.col("id").alias("doc_id"),
        F.col("body").alias("text"))
    return reviews.unionByName(comments)


def review_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic of every review and forum comment, with the topic's most frequent words."""
    assigned, terms = en.assign_topics(topic_documents(spark, source_dir))
    return assigned.join(F.broadcast(terms), "topic", "left").select(
        "source", "doc_id", "topic", "terms")


def all_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned reviews, posts and comments as rows of one table."""
    def rows(df: DataFrame, source: str, sku, area, author, time, rating, title, text):
        return df.select(
            F.lit(source).alias("source"), df[0].alias("id"), sku.cast("string").alias("product_sku"),
            F.col(area).alias("area"), F.col(author).alias("author"),
            utc_date(time).alias("day"), rating.cast("int").alias("rating"),
            title.cast("string").alias("title"), F.col(text).alias("text"))

    none = F.lit(None)
    seconds = F.timestamp_seconds("created_utc")
    reviews = cleaned_reviews(spark, source_dir)
    reviews = reviews.select("review_id", *[c for c in reviews.columns if c != "review_id"])
    return rows(reviews, "review", F.col("product_sku"), "main_category", "reviewer_name",
                F.col("submission_time"), F.col("review_rating"), F.col("review_title"),
                "review_comment").unionByName(
        rows(flatten_posts(spark, source_dir), "post", none, "subreddit", "author", seconds, none,
             F.col("title"), "selftext_cleaned_basic")).unionByName(
        rows(flatten_comments(spark, source_dir), "comment", none, "subreddit", "author", seconds,
             none, none, "body_cleaned_basic"))


def build_feedback_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All feedback in one table, with a learned sentiment and topic for each row."""
    return en.enrich_feedback(all_feedback(spark, source_dir))


def dashboard_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each SKU found in products or reviews."""
    products = dedupe_by_key(read_table(spark, source_dir, "products"), ("sku",))
    reviewed = read_table(spark, source_dir, "reviews").select(F.col("product_sku").alias("sku"))
    return products.join(reviewed.distinct(), "sku", "full").filter("sku IS NOT NULL")


def calendar(feedback: DataFrame) -> DataFrame:
    """Every day from the first to the last feedback, with its year, month and weekday."""
    span = feedback.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL")
    day = F.col("day")
    return span.select(F.explode(F.sequence("a", "b")).alias("day")).select(
        "day", F.year(day).alias("year"), F.month(day).alias("month"),
        F.dayofweek(day).alias("day_of_week"))
