"""Declared schemas of the landed inputs and produced tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(("sku", S), ("name", S), ("customer_review_average", D),
                   ("customer_review_count", I), ("regular_price", D),
                   ("category_path", S), ("url", S))

REVIEWS = _struct(("review_id", S), ("product_sku", S), ("review_title", S),
                  ("review_comment", S), ("review_rating", D), ("reviewer_name", S),
                  ("submission_time", S))

REVIEW_CHANGES = T.StructType(
    [T.StructField("change_id", L), T.StructField("is_withdrawn", B), *REVIEWS.fields])

CATEGORY_LABELS = _struct(("label", S), ("category_id", S))

RESPONSES = _struct(("request_key", S), ("page", I), ("status", I), ("body", S))

AUTHOR = _struct(("name", S))

FORUM_POSTS = _struct(("id", S), ("subreddit", S), ("listing_pos", L), ("title", S),
                      ("url", S), ("score", L), ("num_comments", L), ("created_utc", D),
                      ("author", AUTHOR), ("selftext", S))

FORUM_COMMENTS = _struct(("id", S), ("submission_id", S), ("parent_id", S),
                         ("sibling_pos", I), ("is_stub", B), ("author", AUTHOR),
                         ("body", S), ("score", L), ("created_utc", D))

LISTING_HTML = _struct(("page_id", L), ("url", S), ("html", S))

# Items of a product search page. Keys are declared as strings so a JSON number keeps its
# digits as decimal text; ``reviewer`` stays raw JSON text because it comes in several shapes.
CATEGORY_NODE = _struct(("id", S), ("name", S))
PRODUCT_ITEM = _struct(("sku", S), ("name", S), ("customerReviewAverage", D),
                       ("customerReviewCount", I), ("regularPrice", D),
                       ("categoryPath", T.ArrayType(CATEGORY_NODE)), ("url", S))
REVIEW_ITEM = _struct(("id", S), ("sku", S), ("title", S), ("comment", S), ("rating", D),
                      ("reviewer", S), ("submissionTime", S))

CLEANED_COLUMNS = [
    ("product_sku", S), ("name", S), ("main_category", S), ("category_path", S),
    ("regular_price", D), ("review_id", S), ("reviewer_name", S), ("review_title", S),
    ("review_comment", S), ("review_rating", I), ("review_length", I),
    ("customer_review_average", D), ("customer_review_count", I),
    ("submission_time", T.TimestampType()), ("review_year", I), ("review_month", I),
    ("review_day_of_week", I), ("review_day_of_month", I), ("url", S),
]
REVIEWS_CLEANED = _struct(*CLEANED_COLUMNS)

POSTS = _struct(("id", S), ("title", S), ("url", S), ("score", L), ("num_comments", L),
                ("created_utc", D), ("author", S), ("subreddit", S), ("selftext_raw", S),
                ("selftext_cleaned_basic", S))

COMMENTS = _struct(("comment_id", S), ("submission_id", S), ("author", S), ("body_raw", S),
                   ("body_cleaned_basic", S), ("score", L), ("created_utc", D),
                   ("subreddit", S))

CARDS = _struct(("title", S), ("price", S))

TABLES = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "review_changes": REVIEW_CHANGES,
    "category_labels": CATEGORY_LABELS,
    "product_responses": RESPONSES,
    "review_responses": RESPONSES,
    "forum_posts": FORUM_POSTS,
    "forum_comments": FORUM_COMMENTS,
    "listing_html": LISTING_HTML,
}
