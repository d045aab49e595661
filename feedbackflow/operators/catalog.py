"""Catalog ingestion: decoded API pages to product and review rows, category filters and
labels, first-n samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedbackflow.functions import join_category_path, reviewer_name
from feedbackflow.operators.paging import cap_by_page, valid_page_prefix
from feedbackflow.operators.ranking import first_per_group
from feedbackflow.session import pin, store
from feedbackflow.schemas import PRODUCT_ITEM, REVIEW_ITEM
from feedbackflow.sources.pages import parse_pages

PAGE_KEYS = ["request_key", "page"]
ITEM_KEYS = ["request_key", "page", "item_pos"]
REVIEW_REQUEST_PREFIX = "reviews/sku="


def parse_product_pages(responses: DataFrame) -> DataFrame:
    """Decode landed product search pages (items under ``products``)."""
    return parse_pages(responses, "products", PRODUCT_ITEM)


def parse_review_pages(responses: DataFrame) -> DataFrame:
    """Decode landed review pages (items under ``reviews``)."""
    return parse_pages(responses, "reviews", REVIEW_ITEM)


PAGE_METADATA = ["request_key", "page", "status", "is_valid", "total", "total_pages", "n_items"]


def page_metadata(parsed: DataFrame) -> DataFrame:
    """Per page: key, status, validity, totals and item count, without the items."""
    return parsed.select(*PAGE_METADATA)


def kept_pages(parsed: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Metadata of the pages kept by the crawler's stop rule and, optionally, the row cap."""
    kept = valid_page_prefix(pin(parsed.select(*PAGE_METADATA, "stated_total")))
    if max_rows is not None:
        kept = cap_by_page(kept, max_rows)
    return kept


def items_of(parsed: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """One row per item (``item_pos`` is 0-based) of the valid pages, or of ``pages`` only."""
    source = parsed.filter(F.col("is_valid"))
    if pages is not None:
        source = source.join(pages.select(*PAGE_KEYS), PAGE_KEYS, "left_semi")
    return source.select(*PAGE_KEYS, F.posexplode("items").alias("item_pos", "item"))


def flatten_products(items: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Seven product fields from each item; an absent field is null, an absent path ''."""
    i = F.col("item")
    cols = [i.getField("sku").alias("sku"), i.getField("name").alias("name"),
            i.getField("customerReviewAverage").alias("customer_review_average"),
            i.getField("customerReviewCount").alias("customer_review_count"),
            i.getField("regularPrice").alias("regular_price"),
            join_category_path(i.getField("categoryPath")).alias("category_path"),
            i.getField("url").alias("url")]
    return items.select(*(ITEM_KEYS if keep_keys else []), *cols)


def flatten_reviews(items: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Seven review fields; ``product_sku`` is the item's own SKU, not the requested one."""
    i = F.col("item")
    cols = [i.getField("id").alias("review_id"), i.getField("sku").alias("product_sku"),
            i.getField("title").alias("review_title"),
            i.getField("comment").alias("review_comment"),
            i.getField("rating").alias("review_rating"),
            reviewer_name(i.getField("reviewer")).alias("reviewer_name"),
            i.getField("submissionTime").alias("submission_time")]
    return items.select(*(ITEM_KEYS if keep_keys else []), *cols)


def sku_of_request(key: Column | str = "request_key") -> Column:
    """The SKU a review request was made for: the text after 'reviews/sku='."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k.startswith(REVIEW_REQUEST_PREFIX),
                  F.substring(k, len(REVIEW_REQUEST_PREFIX) + 1, 1 << 30))


def keys_to_string(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast join keys to text; nulls stay null (no '12.0' or 'nan' spellings)."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def filter_reviewed(items: DataFrame) -> DataFrame:
    """Items whose stated review count is above zero (null counts drop out)."""
    return items.filter(F.col("item.customerReviewCount") > 0)


def filter_categories(items: DataFrame, ids: Sequence[str] | DataFrame,
                      id_col: str = "category_id") -> DataFrame:
    """Items having a category id of ``ids`` at any level of their path.

    ``ids`` is a list of literals or a DataFrame of ids; with a DataFrame the path ids are
    exploded and semi-joined, then reduced back to one row per item."""
    path_ids = F.col("item.categoryPath.id")
    if not isinstance(ids, DataFrame):
        return items.filter(F.arrays_overlap(path_ids, F.array(*[F.lit(x) for x in ids])))
    wanted = ids.select(F.col(id_col).alias("_cid")).distinct()
    hits = (items.select(*ITEM_KEYS, F.explode(F.array_distinct(path_ids)).alias("_cid"))
            .join(wanted, "_cid", "left_semi")
            .select(*ITEM_KEYS).distinct())
    return items.join(hits, ITEM_KEYS, "left_semi")


def label_categories(items: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per (label row, item) whose path holds the label's id; a path repeating an id
    still pairs once per label."""
    exploded = items.select("*", F.explode(F.array_distinct(F.col("item.categoryPath.id")))
                            .alias("category_id"))
    return exploded.join(labels.select("label", "category_id"), "category_id", "inner")


def append_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def products_from_pages(product_responses: DataFrame, max_rows: int | None = 1000) -> DataFrame:
    """The raw products table from landed search pages: stop rule, row cap, flatten. The pages are
    decoded once into stored typed items, which the stop rule and the result read."""
    parsed = store(parse_product_pages(product_responses), "product_pages")
    pages = kept_pages(parsed, max_rows)
    return flatten_products(items_of(parsed, pages))


def review_pages_for(review_responses: DataFrame, skus: DataFrame,
                     sku_col: str = "sku") -> DataFrame:
    """Landed review pages of the requested SKUs only (each SKU's request once)."""
    keys = pin(skus.select(F.concat(F.lit(REVIEW_REQUEST_PREFIX), F.col(sku_col))
                           .alias("request_key")).distinct())
    return review_responses.join(keys, "request_key", "left_semi")


def reviews_from_pages(review_responses: DataFrame) -> DataFrame:
    """The raw reviews table from landed review pages, honouring each request's stop rule.
    Each page is decoded once."""
    parsed = store(parse_review_pages(review_responses), "review_pages")
    return flatten_reviews(items_of(parsed, kept_pages(parsed)))


def ingest_catalog(product_responses: DataFrame, review_responses: DataFrame,
                   max_rows: int | None = 1000) -> tuple[DataFrame, DataFrame]:
    """Landed search and review pages to the raw ``products`` and ``reviews`` tables.

    Products follow the crawler's stop rule and row cap; reviews are taken once for each
    distinct collected SKU (null, '' and '0' left out), each request under its stop rule."""
    from feedbackflow.operators.reviews import distinct_skus
    products = keys_to_string(products_from_pages(product_responses, max_rows), ["sku"])
    wanted = review_pages_for(review_responses, distinct_skus(products))
    reviews = keys_to_string(reviews_from_pages(wanted), ["review_id", "product_sku"])
    return products, reviews


def category_sample(product_responses: DataFrame, review_responses: DataFrame,
                    labels: DataFrame, n_products: int = 2, n_reviews: int = 2) -> DataFrame:
    """Per category label, its first ``n_products`` reviewed products (crawl order, distinct
    SKUs) with up to ``n_reviews`` reviews each; a product without reviews keeps one row with
    ``review_rank`` 0. Only the chosen products' review pages are decoded."""
    from feedbackflow.functions import reviewer_name_any
    parsed = parse_product_pages(product_responses)
    items = filter_reviewed(items_of(parsed))
    paired = label_categories(items, labels)
    order_key = F.struct("request_key", "page", "item_pos")
    first_seen = paired.groupBy("label", F.col("item.sku").alias("sku")).agg(
        F.min(F.struct(order_key.alias("o"), F.col("item").alias("item"))).alias("_f"))
    products = first_per_group(first_seen, ["label"], [F.col("_f.o")], n=n_products,
                               rank_col="product_rank")
    products = products.select(
        "label", F.col("product_rank").cast("int"), "sku",
        F.col("_f.item.name").alias("name"),
        join_category_path("_f.item.categoryPath", skip_empty=False).alias("path_text"))
    review_parsed = parse_review_pages(review_pages_for(review_responses,
                                                        products.select("sku")))
    review_items = items_of(review_parsed)
    first_reviews = first_per_group(review_items, ["request_key"], ["page", "item_pos"],
                                    n=n_reviews, rank_col="review_rank")
    first_reviews = first_reviews.select(
        sku_of_request().alias("_rsku"), F.col("review_rank").cast("int"),
        F.col("item.title").alias("review_title"), F.col("item.rating").alias("review_rating"),
        F.col("item.comment").alias("review_comment"),
        reviewer_name_any("item.reviewer").alias("reviewer"))
    joined = products.join(first_reviews, products["sku"] == first_reviews["_rsku"],
                           "left")
    return joined.select(
        "label", "product_rank", "sku", "name", "path_text",
        F.coalesce("review_rank", F.lit(0)).cast("int").alias("review_rank"),
        "review_title", "review_rating", "review_comment", "reviewer")
