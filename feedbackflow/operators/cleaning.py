"""Review cleaning: join to products, deterministic deduplication, filling, casting, text
normalization and derived columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedbackflow.functions import (
    date_parts,
    main_category,
    normalize_text,
    parse_timestamp,
    replace_sentinels,
    text_length,
)
from feedbackflow.schemas import CLEANED_COLUMNS, PRODUCTS, REVIEWS

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields if f.name != "sku"]
ENRICHED_COLUMNS = REVIEW_COLUMNS + PRODUCT_COLUMNS
CLEANED_ORDER = [name for name, _ in CLEANED_COLUMNS]

# Defaults of the cleaning job. Rating is never filled; an orphan review gets price and
# average 0.0, which biases averages taken over filled rows.
FILL_DEFAULTS = {
    "review_title": "",
    "review_comment": "",
    "reviewer_name": "anonymous",
    "customer_review_average": 0.0,
    "regular_price": 0.0,
    "customer_review_count": 0,
}

TEXT_COLUMNS = ("name", "review_title", "review_comment", "reviewer_name")


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Left join every review to every product row with ``sku = product_sku``.

    Orphan reviews keep null product columns and a repeated SKU multiplies rows. ``sku`` is
    dropped. The products side is broadcast only when it is known to be small, so a hot product
    never lands in one shuffle partition; otherwise adaptive skew handling splits it.
    """
    cond = reviews["product_sku"] == products["sku"]
    joined = reviews.join(products, cond, "left")
    return drop_columns(joined, ("sku",)).select(*ENRICHED_COLUMNS)


def drop_columns(df: DataFrame, cols: Sequence[str] = ("sku",)) -> DataFrame:
    """Drop columns such as the redundant join key."""
    return df.drop(*cols)


def _null_last_key(order: Sequence[str]) -> list[Column]:
    key = []
    for c in order:
        key.append(F.col(c).isNull().alias(f"_n_{c}"))
        key.append(F.col(c).alias(f"_v_{c}"))
    return key


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("review_id",),
                  order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first when ordered by ``order`` ascending, nulls last.

    ``order`` defaults to all other columns, so the survivor never depends on the physical
    layout; all null keys form one group. This is a min-aggregation over a struct whose fields
    are (is-null flag, value) pairs, so Spark combines rows map-side before the shuffle and a
    hot key arrives at its reducer as one row per map task, never as one giant group.
    """
    keys = list(keys)
    cols = df.columns
    order = [c for c in (order if order is not None else cols) if c not in keys]
    rest = [c for c in cols if c not in keys and c not in order]
    best = F.min(F.struct(*_null_last_key(order), *[F.col(c).alias(f"_v_{c}") for c in rest]))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best._v_{c}").alias(c)
                           for c in cols])


def fill_missing(df: DataFrame, defaults: Mapping[str, object] = FILL_DEFAULTS) -> DataFrame:
    """Replace nulls (and NaN in numeric columns) by per-column defaults; others stay null."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.na.fill(present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns without raising: a value that does not fit becomes null. Doubles cast to
    int truncate toward zero."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def arrange_columns(df: DataFrame, order: Sequence[str] = CLEANED_ORDER) -> DataFrame:
    """Project the columns in the given order."""
    return df.select(*order)


def normalize_reviews(filled: DataFrame) -> DataFrame:
    """From a deduplicated, filled joined table to the 19 cleaned columns."""
    ts = parse_timestamp("submission_time")
    out = filled.withColumns({c: normalize_text(c) for c in TEXT_COLUMNS})
    out = out.withColumns({
        "reviewer_name": replace_sentinels("reviewer_name"),
        "main_category": main_category("category_path"),
        "review_length": text_length("review_comment"),
        "submission_time": ts,
    })
    out = cast_columns(out, {"review_rating": "int", "customer_review_count": "int",
                             "customer_review_average": "double", "regular_price": "double"})
    out = out.withColumns(date_parts("submission_time"))
    return arrange_columns(out)


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One raw review per review id, the one whose joined row the cleaning job keeps."""
    return dedupe_by_key(reviews, ("review_id",), _ranked(reviews))


def clean_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Flagship cleaning job as one plan: deduplicate reviews by review id and products by SKU,
    join, fill, normalize text, derive category, length and UTC date parts.

    The joined columns rank review columns first, so this keeps the same rows as deduplicating the
    joined table, without building a row for each pair of a repeated SKU."""
    return normalize_reviews(fill_missing(enrich_reviews(
        unique_reviews(reviews),
        dedupe_by_key(products, ("sku",), _ranked(products)))))


def _ranked(df: DataFrame) -> list[str]:
    """Columns of one side in the order in which the joined table ranks repeated rows."""
    return [c for c in ENRICHED_COLUMNS if c in df.columns]


def duplicate_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``rows_before, rows_after, rows_removed`` of deduplicating the joined table by review id,
    counted per SKU without building its rows."""
    matches = products.groupBy("sku").agg(F.count(F.lit(1)).alias("matches"))
    per_sku = reviews.groupBy("product_sku").agg(F.count(F.lit(1)).alias("reviews"))
    before = per_sku.join(matches, per_sku["product_sku"] == matches["sku"], "left").agg(
        F.coalesce(F.sum(F.col("reviews") * F.coalesce("matches", F.lit(1))), F.lit(0))
        .cast("long").alias("rows_before"), F.lit(0).cast("long").alias("rows_after"))
    after = reviews.select("review_id").distinct().agg(
        F.lit(0).cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    return before.unionByName(after).agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def upsert_cleaned(existing: DataFrame, updates: DataFrame, key: str = "review_id") -> DataFrame:
    """Replace rows of ``existing`` whose key appears in ``updates`` and add the new keys.
    Keys match null-safely, so a null review id is one row on either side."""
    keyed = updates.select(F.col(key).alias("_k")).distinct()
    kept = existing.join(keyed, existing[key].eqNullSafe(keyed["_k"]), "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def merge_review_batch(existing: DataFrame, new_reviews: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Clean a new batch of raw reviews with the same rules and upsert it into an existing
    cleaned table by review id: changed reviews are replaced, new ones added, others kept."""
    return upsert_cleaned(existing, clean_reviews(new_reviews, products))


def apply_changes(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw reviews after landed changes: of each review id's changes only the one with the largest
    ``change_id`` counts. It replaces all rows of that id, or removes them if the review is
    withdrawn (a null flag says that it isn't). Changes without a review id are left out (see ``unusable_changes``)."""
    columns = [c for c in REVIEW_COLUMNS if c != "review_id"]
    latest = changes.filter(F.col("review_id").isNotNull()).groupBy("review_id").agg(
        F.max_by(F.struct("is_withdrawn", *columns), "change_id").alias("_c"))
    return reviews.select(*REVIEW_COLUMNS).join(latest, "review_id", "left_anti").unionByName(
        latest.filter(~F.coalesce("_c.is_withdrawn", F.lit(False))).select("review_id",
                                                        *[f"_c.{c}" for c in columns]))


def unusable_changes(changes: DataFrame) -> DataFrame:
    """Changes that name no review."""
    return changes.filter(F.col("review_id").isNull())
