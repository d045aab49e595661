"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the
landed tables. The test suite runs each statement and compares it with the Spark job.

DuckDB differs from Spark in a few places, handled explicitly here: ``dayofweek`` counts Sunday
as 0, a double cast to integer rounds instead of truncating, and ``trim`` removes more than
U+0020 unless told otherwise.
"""

# ISO-8601 text to a UTC timestamp; anything else (date only excepted) is null.
_PARSE_TS = r"""CASE
  WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}$')
    THEN try_cast({c} || 'T00:00:00Z' AS TIMESTAMPTZ)
  WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?$')
    THEN try_cast({c} || 'Z' AS TIMESTAMPTZ)
  WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?(Z|[+-]\d{{2}}:\d{{2}})$')
    THEN try_cast({c} AS TIMESTAMPTZ)
END AT TIME ZONE 'UTC'"""


def parse_ts(col: str) -> str:
    """SQL for the strict ISO-8601 parse of ``col`` as a UTC timestamp."""
    return _PARSE_TS.format(c=col)


def lower(col: str) -> str:
    """Lower-casing with Spark's full Unicode mapping: dotted capital I becomes 'i' plus a
    combining dot, and a capital sigma ending a word becomes the final sigma."""
    return (f"regexp_replace(lower(replace({col}, '\u0130', 'i\u0307')), "
            f"'(\\pL)\u03c3($|[^\\pL])', '\\1\u03c2\\2', 'g')")


ENRICHED_REVIEWS = """
SELECT r.review_id, r.product_sku, r.review_title, r.review_comment, r.review_rating,
       r.reviewer_name, r.submission_time, p.name, p.customer_review_average,
       p.customer_review_count, p.regular_price, p.category_path, p.url
FROM reviews r LEFT JOIN products p ON p.sku = r.product_sku
"""

_DEDUPED = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
    product_sku ASC NULLS LAST, review_title ASC NULLS LAST, review_comment ASC NULLS LAST,
    review_rating ASC NULLS LAST, reviewer_name ASC NULLS LAST, submission_time ASC NULLS LAST,
    name ASC NULLS LAST, customer_review_average ASC NULLS LAST,
    customer_review_count ASC NULLS LAST, regular_price ASC NULLS LAST,
    category_path ASC NULLS LAST, url ASC NULLS LAST) AS rn
  FROM ({ENRICHED_REVIEWS}) j
) WHERE rn = 1
"""

FILLED_REVIEWS = f"""
SELECT review_id, product_sku, coalesce(review_title, '') AS review_title,
       coalesce(review_comment, '') AS review_comment, review_rating,
       coalesce(reviewer_name, 'anonymous') AS reviewer_name, submission_time, name,
       CASE WHEN customer_review_average IS NULL OR isnan(customer_review_average) THEN 0.0
            ELSE customer_review_average END AS customer_review_average,
       coalesce(customer_review_count, 0) AS customer_review_count,
       CASE WHEN regular_price IS NULL OR isnan(regular_price) THEN 0.0
            ELSE regular_price END AS regular_price,
       category_path, url
FROM ({ENRICHED_REVIEWS}) j
"""

CLEAN_REVIEWS = f"""
WITH d AS ({_DEDUPED}),
f AS (
  SELECT review_id, product_sku, coalesce(review_title, '') AS review_title,
         coalesce(review_comment, '') AS review_comment, review_rating,
         coalesce(reviewer_name, 'anonymous') AS reviewer_name, submission_time, name,
         CASE WHEN customer_review_average IS NULL OR isnan(customer_review_average) THEN 0.0
              ELSE customer_review_average END AS customer_review_average,
         coalesce(customer_review_count, 0) AS customer_review_count,
         CASE WHEN regular_price IS NULL OR isnan(regular_price) THEN 0.0
              ELSE regular_price END AS regular_price,
         category_path, url
  FROM d
),
n AS (
  SELECT *, {lower("trim(reviewer_name, ' ')")} AS rn_norm,
         {parse_ts('submission_time')} AS ts
  FROM f
)
SELECT product_sku, {lower("trim(name, ' ')")} AS name,
       string_split(category_path, ', ')[3] AS main_category, category_path,
       regular_price, review_id,
       CASE WHEN rn_norm IN ('n/a', 'null', '') THEN 'anonymous' ELSE rn_norm END
         AS reviewer_name,
       {lower("trim(review_title, ' ')")} AS review_title,
       {lower("trim(review_comment, ' ')")} AS review_comment,
       CAST(trunc(review_rating) AS INTEGER) AS review_rating,
       CAST(length({lower("trim(review_comment, ' ')")}) AS INTEGER) AS review_length,
       customer_review_average, CAST(customer_review_count AS INTEGER) AS customer_review_count,
       ts AS submission_time,
       CAST(year(ts) AS INTEGER) AS review_year, CAST(month(ts) AS INTEGER) AS review_month,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS review_day_of_week,
       CAST(day(ts) AS INTEGER) AS review_day_of_month, url
FROM n
"""

DEDUPE_REVIEWS = """
SELECT review_id, product_sku, review_title, review_comment, review_rating, reviewer_name,
       submission_time FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
    product_sku ASC NULLS LAST, review_title ASC NULLS LAST, review_comment ASC NULLS LAST,
    review_rating ASC NULLS LAST, reviewer_name ASC NULLS LAST,
    submission_time ASC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1
"""

REVIEW_DUPLICATE_REPORT = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(DISTINCT review_id) + max(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS rows_after,
       CAST(count(*) - count(DISTINCT review_id)
            - max(CASE WHEN review_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_removed
FROM ({ENRICHED_REVIEWS}) j
"""

REVIEW_DATE_PARTS = f"""
WITH t AS (SELECT review_id, submission_time, {parse_ts('submission_time')} AS ts FROM reviews)
SELECT review_id, submission_time, ts, CAST(year(ts) AS INTEGER) AS review_year,
       CAST(month(ts) AS INTEGER) AS review_month,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS review_day_of_week,
       CAST(day(ts) AS INTEGER) AS review_day_of_month
FROM t
"""

NORMALIZED_REVIEWERS = f"""
WITH n AS (SELECT {lower("trim(reviewer_name, ' ')")} AS x FROM reviews)
SELECT CASE WHEN x IS NULL OR x IN ('n/a', 'null', '') THEN 'anonymous' ELSE x END AS reviewer,
       CAST(count(*) AS BIGINT) AS reviews
FROM n GROUP BY 1
"""

MAIN_CATEGORIES = """
SELECT sku, category_path, string_split(category_path, ', ')[3] AS main_category FROM products
"""

DISTINCT_SKUS = """
SELECT DISTINCT sku FROM products WHERE sku IS NOT NULL AND sku <> '' AND sku <> '0'
"""

REVIEWS_FOR_PRODUCTS = """
SELECT * FROM reviews r WHERE r.product_sku IN (
  SELECT sku FROM products WHERE sku IS NOT NULL AND sku <> '' AND sku <> '0')
"""

ORPHAN_REVIEWS = """
SELECT product_sku, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_review_ids
FROM reviews r
WHERE r.product_sku IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = r.product_sku)
GROUP BY product_sku
"""

DUPLICATE_PRODUCTS = """
SELECT sku, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (sku, name, customer_review_average, customer_review_count,
                            regular_price, category_path, url)) AS BIGINT) AS variants,
       CAST(count(DISTINCT regular_price) AS BIGINT) AS prices
FROM products GROUP BY sku HAVING count(*) > 1
"""

CONFLICTING_REVIEW_IDS = """
SELECT review_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (review_id, product_sku, review_title, review_comment, review_rating,
                            reviewer_name, submission_time)) AS BIGINT) AS variants
FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id
HAVING count(DISTINCT (review_id, product_sku, review_title, review_comment, review_rating,
                       reviewer_name, submission_time)) > 1
"""

PRODUCTS_WITHOUT_REVIEWS = """
SELECT sku, max(customer_review_count) AS customer_review_count FROM products p
WHERE sku IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.product_sku = p.sku)
GROUP BY sku
"""


def null_counts(table: str, columns: list[str]) -> str:
    """SQL counting nulls per column of ``table``."""
    parts = [f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count "
             f"FROM {table}" for c in columns]
    return "\nUNION ALL\n".join(parts)


PRODUCT_COLUMNS = ["sku", "name", "customer_review_average", "customer_review_count",
                   "regular_price", "category_path", "url"]
REVIEW_COLUMNS = ["review_id", "product_sku", "review_title", "review_comment", "review_rating",
                  "reviewer_name", "submission_time"]
CLEANED_COLUMNS = ["product_sku", "name", "main_category", "category_path", "regular_price",
                   "review_id", "reviewer_name", "review_title", "review_comment",
                   "review_rating", "review_length", "customer_review_average",
                   "customer_review_count", "submission_time", "review_year", "review_month",
                   "review_day_of_week", "review_day_of_month", "url"]

PRODUCTS_NULL_COUNTS = null_counts("products", PRODUCT_COLUMNS)
REVIEWS_NULL_COUNTS = null_counts("reviews", REVIEW_COLUMNS)
CLEANED_NULL_COUNTS = f"WITH c AS ({CLEAN_REVIEWS})\n" + null_counts("c", CLEANED_COLUMNS)


def summary_stats(table: str, columns: list[str]) -> str:
    """SQL of count, mean, sample deviation, min and max per column."""
    parts = [f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n,
       avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {table}"""
             for c in columns]
    return "\nUNION ALL\n".join(parts)


REVIEW_RATING_STATS = summary_stats("reviews", ["review_rating"])
PRODUCT_NUMERIC_STATS = summary_stats(
    "products", ["customer_review_average", "customer_review_count", "regular_price"])

CATEGORY_PATH_COUNTS = """
SELECT category_path, CAST(count(*) AS BIGINT) AS count FROM products GROUP BY 1
ORDER BY count DESC, category_path ASC NULLS FIRST LIMIT 20
"""

REVIEW_RATING_COUNTS = """
SELECT review_rating, CAST(count(*) AS BIGINT) AS count FROM reviews GROUP BY 1
ORDER BY count DESC, review_rating ASC NULLS FIRST LIMIT 20
"""

RAW_CSV_ROUNDTRIP = """
SELECT nullif(review_id, '') AS review_id, nullif(product_sku, '') AS product_sku,
       nullif(review_title, '') AS review_title, nullif(review_comment, '') AS review_comment,
       review_rating, nullif(reviewer_name, '') AS reviewer_name,
       nullif(submission_time, '') AS submission_time
FROM reviews
"""

_OVER_CLEANED = f"WITH c AS ({CLEAN_REVIEWS})\n"

TOP_REVIEWED_PRODUCTS = _OVER_CLEANED + """
SELECT product_sku, max(name) AS name, CAST(count(*) AS BIGINT) AS reviews,
       count(*) / (SELECT count(*) FROM c) AS share, avg(review_rating) AS avg_rating
FROM c GROUP BY product_sku ORDER BY reviews DESC, product_sku ASC NULLS FIRST LIMIT 20
"""

CATEGORY_RATING_SUMMARY = _OVER_CLEANED + """
SELECT main_category, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(review_rating) AS BIGINT) AS rated, avg(review_rating) AS avg_rating,
       CAST(count(DISTINCT product_sku) AS BIGINT) AS products, avg(regular_price) AS avg_price
FROM c GROUP BY main_category
"""

MONTHLY_REVIEW_TREND = _OVER_CLEANED + """
SELECT review_year, review_month, CAST(count(*) AS BIGINT) AS reviews,
       avg(review_rating) AS avg_rating,
       CASE WHEN count(review_rating) > 0
            THEN count_if(review_rating = 5) / count(review_rating) END AS share_5_star
FROM c GROUP BY review_year, review_month
"""

WEEKDAY_REVIEW_PROFILE = _OVER_CLEANED + """
SELECT review_day_of_week, CAST(count(*) AS BIGINT) AS reviews,
       avg(review_rating) AS avg_rating, avg(review_length) AS avg_length
FROM c GROUP BY review_day_of_week
"""

CATEGORY_PRICE_TREND = _OVER_CLEANED + """
SELECT main_category, review_year, review_month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (regular_price <> 0.0) AS BIGINT) AS priced,
       avg(regular_price) FILTER (regular_price <> 0.0) AS avg_price
FROM c GROUP BY main_category, review_year, review_month
"""

REVIEW_LANGUAGE_MIX = _OVER_CLEANED + """
SELECT main_category, CAST(count(*) FILTER (review_comment <> '') AS BIGINT) AS comments,
       CAST(count(*) FILTER (strlen(review_comment) > length(review_comment)) AS BIGINT) AS non_ascii,
       count(*) FILTER (strlen(review_comment) > length(review_comment))
           / nullif(count(*) FILTER (review_comment <> ''), 0) AS non_ascii_share
FROM c GROUP BY main_category
"""

PRODUCT_RATING_GAP = _OVER_CLEANED + """
SELECT product_sku, max(customer_review_average) AS stated_average,
       max(customer_review_count) AS stated_count, CAST(count(*) AS BIGINT) AS collected,
       avg(review_rating) AS collected_average,
       avg(review_rating) - max(customer_review_average) AS gap
FROM c WHERE name IS NOT NULL GROUP BY product_sku
"""

TOP_REVIEWERS = _OVER_CLEANED + """
SELECT reviewer_name, CAST(count(*) AS BIGINT) AS reviews, avg(review_rating) AS avg_rating,
       CAST(count(DISTINCT product_sku) AS BIGINT) AS products
FROM c WHERE reviewer_name <> 'anonymous' GROUP BY reviewer_name
ORDER BY reviews DESC, reviewer_name ASC LIMIT 100
"""

PRICE_BAND_RATINGS = _OVER_CLEANED + """
SELECT CASE WHEN regular_price = 0.0 THEN 'unknown' WHEN regular_price < 50 THEN '<50'
            WHEN regular_price < 200 THEN '50-199.99' WHEN regular_price < 500 THEN '200-499.99'
            WHEN regular_price < 1000 THEN '500-999.99' ELSE '1000+' END AS price_band,
       review_rating, CAST(count(*) AS BIGINT) AS reviews
FROM c GROUP BY 1, 2
"""

REVIEW_LENGTH_BY_RATING = _OVER_CLEANED + """
SELECT review_rating, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count_if(review_length = 0) AS BIGINT) AS empty, avg(review_length) AS avg_length,
       max(review_length) AS max_length
FROM c GROUP BY review_rating
"""

# Python str.strip() whitespace, for the forum records.
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||"
       "chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||"
       "chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||"
       "chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")


def strip_ws(col: str) -> str:
    """SQL stripping Python's whitespace set from both ends of ``col``."""
    return f"trim(coalesce({col}, ''), {_WS})"


_POST_RECORD = f"""id, title, url, score, num_comments, created_utc,
       CASE WHEN author IS NULL THEN '[deleted]' ELSE author.name END AS author, subreddit,
       coalesce(selftext, '') AS selftext_raw, {strip_ws('selftext')} AS selftext_cleaned_basic"""

FLATTEN_POSTS = f"SELECT {_POST_RECORD} FROM (SELECT DISTINCT * FROM forum_posts)"

FLATTEN_COMMENTS = f"""
WITH c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
p AS (SELECT DISTINCT id, subreddit FROM forum_posts)
SELECT c.id AS comment_id, c.submission_id,
       CASE WHEN c.author IS NULL THEN '[deleted]' ELSE c.author.name END AS author,
       coalesce(c.body, '') AS body_raw, {strip_ws('c.body')} AS body_cleaned_basic,
       c.score, c.created_utc, p.subreddit
FROM c LEFT JOIN p ON p.id = c.submission_id
"""

TOP_POSTS_PER_COMMUNITY = """
SELECT subreddit, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS rank
  FROM (SELECT DISTINCT * FROM forum_posts)) WHERE rank <= 5000
"""

NEWEST_POSTS = """
SELECT CAST(rank AS INTEGER) AS rank, id, created_utc, title FROM (
  SELECT *, row_number() OVER (ORDER BY created_utc DESC, id ASC) AS rank
  FROM (SELECT DISTINCT * FROM forum_posts WHERE subreddit = 'DurableKit')) WHERE rank <= 1000
"""

LISTING_HEAD = """
SELECT subreddit, CAST(rank AS INTEGER) AS rank, id, listing_pos, title FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY listing_pos, id) AS rank
  FROM (SELECT DISTINCT * FROM forum_posts)) WHERE rank <= 5
"""

COMMENTS_FOR_KEPT_POSTS = """
WITH c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
p AS (SELECT DISTINCT id, subreddit FROM forum_posts WHERE num_comments > 0)
SELECT c.id AS comment_id, c.submission_id, p.subreddit FROM c JOIN p ON p.id = c.submission_id
"""

INGEST_FORUM_TOP_POSTS = f"""
SELECT {_POST_RECORD} FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS rank
  FROM (SELECT DISTINCT * FROM forum_posts
        WHERE subreddit IN ('DurableKit', 'GlowRoutine', 'RigBuilders'))) WHERE rank <= 5000
"""

COMMENT_TREE_ORDER = """
WITH RECURSIVE c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
t(submission_id, comment_id, parent_id, depth, path) AS (
  SELECT submission_id, id, parent_id, 1, [sibling_pos] FROM c WHERE parent_id IS NULL
  UNION ALL
  SELECT c.submission_id, c.id, c.parent_id, t.depth + 1, list_append(t.path, c.sibling_pos)
  FROM c JOIN t ON c.parent_id = t.comment_id AND c.submission_id = t.submission_id
  WHERE t.depth < 10
)
SELECT submission_id,
       CAST(row_number() OVER (PARTITION BY submission_id ORDER BY depth, path, comment_id)
            AS INTEGER) AS position,
       comment_id, parent_id, CAST(depth AS INTEGER) AS depth
FROM t
"""

QUERIES = {
    "clean_reviews": CLEAN_REVIEWS,
    "export_cleaned_csv": CLEAN_REVIEWS,
    "enrich_reviews": ENRICHED_REVIEWS,
    "fill_review_defaults": FILLED_REVIEWS,
    "dedupe_reviews": DEDUPE_REVIEWS,
    "review_duplicate_report": REVIEW_DUPLICATE_REPORT,
    "review_date_parts": REVIEW_DATE_PARTS,
    "normalized_reviewers": NORMALIZED_REVIEWERS,
    "main_categories": MAIN_CATEGORIES,
    "distinct_skus": DISTINCT_SKUS,
    "reviews_for_products": REVIEWS_FOR_PRODUCTS,
    "orphan_reviews": ORPHAN_REVIEWS,
    "duplicate_products": DUPLICATE_PRODUCTS,
    "conflicting_review_ids": CONFLICTING_REVIEW_IDS,
    "products_without_reviews": PRODUCTS_WITHOUT_REVIEWS,
    "products_null_counts": PRODUCTS_NULL_COUNTS,
    "reviews_null_counts": REVIEWS_NULL_COUNTS,
    "cleaned_null_counts": CLEANED_NULL_COUNTS,
    "review_rating_stats": REVIEW_RATING_STATS,
    "product_numeric_stats": PRODUCT_NUMERIC_STATS,
    "category_path_counts": CATEGORY_PATH_COUNTS,
    "review_rating_counts": REVIEW_RATING_COUNTS,
    "raw_csv_roundtrip": RAW_CSV_ROUNDTRIP,
    "top_reviewed_products": TOP_REVIEWED_PRODUCTS,
    "category_rating_summary": CATEGORY_RATING_SUMMARY,
    "monthly_review_trend": MONTHLY_REVIEW_TREND,
    "category_price_trend": CATEGORY_PRICE_TREND,
    "review_language_mix": REVIEW_LANGUAGE_MIX,
    "weekday_review_profile": WEEKDAY_REVIEW_PROFILE,
    "product_rating_gap": PRODUCT_RATING_GAP,
    "top_reviewers": TOP_REVIEWERS,
    "price_band_ratings": PRICE_BAND_RATINGS,
    "review_length_by_rating": REVIEW_LENGTH_BY_RATING,
    "flatten_posts": FLATTEN_POSTS,
    "flatten_comments": FLATTEN_COMMENTS,
    "top_posts_per_community": TOP_POSTS_PER_COMMUNITY,
    "newest_posts": NEWEST_POSTS,
    "listing_head": LISTING_HEAD,
    "comments_for_kept_posts": COMMENTS_FOR_KEPT_POSTS,
    "ingest_forum_top_posts": INGEST_FORUM_TOP_POSTS,
    "comment_tree_order": COMMENT_TREE_ORDER,
    "stream_clean_reviews": CLEAN_REVIEWS,
}


def parsed_pages(table: str, key: str) -> str:
    """Page metadata with the validity rule: status 200, a JSON object, an array under key."""
    return f"""
SELECT request_key, page, status, ok AS is_valid,
       CASE WHEN ok THEN coalesce(TRY_CAST(body->>'$.total' AS BIGINT), 0) END AS total,
       CASE WHEN ok THEN coalesce(TRY_CAST(body->>'$.totalPages' AS INTEGER), 1) END
         AS total_pages,
       CASE WHEN ok THEN CAST(json_array_length(body, '$.{key}') AS INTEGER) END AS n_items,
       CASE WHEN ok THEN TRY_CAST(body->>'$.total' AS BIGINT) END AS stated_total,
       CASE WHEN ok THEN body END AS body
FROM (
  SELECT request_key, page, status, CASE WHEN ok THEN body END AS body, ok FROM (
    SELECT request_key, page, status, body,
           coalesce(status = 200 AND json_type(body) = 'OBJECT'
                    AND json_type(body, '$.{key}') = 'ARRAY', false) AS ok
    FROM (SELECT request_key, page, status,
                 CASE WHEN json_valid(body) THEN body END AS body FROM {table})))
"""


def kept_pages(table: str, key: str) -> str:
    """SQL of the pages kept by the crawler's stop rule."""
    return f"""
SELECT * EXCLUDE (ok, kept) FROM (
  SELECT *, min(ok) OVER (PARTITION BY request_key ORDER BY page
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kept
  FROM (
    SELECT *, CAST(coalesce(is_valid AND page = row_number() OVER w
                   AND (page = 1 OR page <= lag(total_pages) OVER w), false) AS INTEGER) AS ok
    FROM ({parsed_pages(table, key)}) p
    WINDOW w AS (PARTITION BY request_key ORDER BY page)))
WHERE kept = 1
"""


def capped_pages(table: str, key: str, max_rows: int = 1000) -> str:
    """SQL of the kept pages under the row cap."""
    return f"""
SELECT * FROM (
  SELECT *, CAST(coalesce(sum(n_items) OVER (PARTITION BY request_key ORDER BY page
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_before
  FROM ({kept_pages(table, key)}) k)
WHERE rows_before < {max_rows}
"""


def page_items(pages_sql: str, key: str) -> str:
    """One row per item: request_key, page, item_pos (0-based), item (JSON)."""
    return f"""
SELECT request_key, page, CAST(i - 1 AS INTEGER) AS item_pos,
       json_extract(body, '$.{key}[' || (i - 1) || ']') AS item
FROM ({pages_sql}) p, range(1, coalesce(n_items, 0) + 1) r(i)
"""


PARSE_PRODUCT_PAGES = (f"SELECT * EXCLUDE (stated_total, body) FROM "
                       f"({parsed_pages('product_responses', 'products')})")
PARSE_REVIEW_PAGES = (f"SELECT * EXCLUDE (stated_total, body) FROM "
                      f"({parsed_pages('review_responses', 'reviews')})")
VALID_PRODUCT_PAGES = (f"SELECT request_key, page, n_items FROM "
                       f"({kept_pages('product_responses', 'products')})")
VALID_REVIEW_PAGES = (f"SELECT request_key, page, n_items FROM "
                      f"({kept_pages('review_responses', 'reviews')})")
CAPPED_PRODUCT_PAGES = (f"SELECT request_key, page, n_items, rows_before FROM "
                        f"({capped_pages('product_responses', 'products')})")

REVIEW_INGEST_TOTALS = f"""
WITH k AS ({kept_pages('review_responses', 'reviews')}),
a AS (SELECT request_key, count(*) AS pages_kept, sum(n_items) AS rows_collected,
             max(stated_total) AS reported_total FROM k GROUP BY request_key),
r AS (SELECT DISTINCT request_key FROM review_responses)
SELECT CASE WHEN starts_with(r.request_key, 'reviews/sku=') THEN r.request_key[13:] END AS sku,
       CAST(coalesce(pages_kept, 0) AS BIGINT) AS pages_kept,
       CAST(coalesce(rows_collected, 0) AS BIGINT) AS rows_collected,
       CAST(reported_total AS BIGINT) AS reported_total
FROM r LEFT JOIN a USING (request_key)
"""

PRODUCT_INGEST_TOTALS = f"""
WITH k AS ({capped_pages('product_responses', 'products')}),
a AS (SELECT request_key, count(*) AS pages_kept, sum(n_items) AS rows_collected,
             max(CASE WHEN page = 1 THEN stated_total END) AS reported_total
      FROM k GROUP BY request_key),
r AS (SELECT DISTINCT request_key FROM product_responses)
SELECT r.request_key, CAST(coalesce(pages_kept, 0) AS BIGINT) AS pages_kept,
       CAST(coalesce(rows_collected, 0) AS BIGINT) AS rows_collected,
       CAST(reported_total AS BIGINT) AS reported_total
FROM r LEFT JOIN a USING (request_key)
"""

_VALID_PRODUCT_ITEMS = page_items(
    f"SELECT * FROM ({parsed_pages('product_responses', 'products')}) WHERE is_valid",
    "products")
_KEPT_REVIEW_ITEMS = page_items(kept_pages("review_responses", "reviews"), "reviews")

REVIEWED_PRODUCTS = f"""
SELECT request_key, page, item_pos, item->>'$.sku' AS sku,
       TRY_CAST(item->>'$.customerReviewCount' AS INTEGER) AS customer_review_count
FROM ({_VALID_PRODUCT_ITEMS}) WHERE TRY_CAST(item->>'$.customerReviewCount' AS INTEGER) > 0
"""

REVIEWER_NAMES = f"""
SELECT request_key, page, item_pos,
       CASE WHEN json_type(item, '$.reviewer') = 'OBJECT'
                 AND json_exists(item, '$.reviewer.name')
            THEN item->>'$.reviewer.name' ELSE 'N/A' END AS strict_name,
       coalesce(CASE WHEN json_type(item, '$.reviewer') = 'OBJECT'
                     THEN item->>'$.reviewer.name'
                     WHEN json_type(item, '$.reviewer') = 'ARRAY'
                          AND json_type(item, '$.reviewer[0]') = 'OBJECT'
                     THEN item->>'$.reviewer[0].name' END, 'Anonymous') AS lenient_name
FROM ({_KEPT_REVIEW_ITEMS})
"""

FIRST_REVIEWS_PER_PRODUCT = f"""
SELECT request_key[13:] AS sku, CAST(rank AS INTEGER) AS rank, item->>'$.id' AS review_id,
       item->>'$.title' AS title, TRY_CAST(item->>'$.rating' AS DOUBLE) AS rating
FROM (SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY page, item_pos) AS rank
      FROM ({_KEPT_REVIEW_ITEMS})) WHERE rank <= 2
"""

QUERIES.update({
    "parse_product_pages": PARSE_PRODUCT_PAGES,
    "parse_review_pages": PARSE_REVIEW_PAGES,
    "valid_product_pages": VALID_PRODUCT_PAGES,
    "valid_review_pages": VALID_REVIEW_PAGES,
    "capped_product_pages": CAPPED_PRODUCT_PAGES,
    "review_ingest_totals": REVIEW_INGEST_TOTALS,
    "product_ingest_totals": PRODUCT_INGEST_TOTALS,
    "reviewed_products": REVIEWED_PRODUCTS,
    "reviewer_names": REVIEWER_NAMES,
    "first_reviews_per_product": FIRST_REVIEWS_PER_PRODUCT,
})


def _tree(comments: str = "c") -> str:
    """Breadth-first positions over the comment rows named ``comments``."""
    return f"""t(submission_id, comment_id, parent_id, depth, path) AS (
  SELECT submission_id, id, parent_id, 1, [sibling_pos] FROM {comments} WHERE parent_id IS NULL
  UNION ALL
  SELECT x.submission_id, x.id, x.parent_id, t.depth + 1, list_append(t.path, x.sibling_pos)
  FROM {comments} x JOIN t ON x.parent_id = t.comment_id AND x.submission_id = t.submission_id
  WHERE t.depth < 10
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY depth, path, comment_id)
         AS position FROM t
)"""


def _tree_rows(comments: str = "c") -> str:
    """Breadth-first positions that keep each landed comment row's identity (``rid``); two
    versions of one comment id are ordered by body, then score."""
    return f"""cr AS (SELECT *, row_number() OVER () AS rid FROM {comments}),
t(submission_id, comment_id, parent_id, depth, path, body, score, rid) AS (
  SELECT submission_id, id, parent_id, 1, [sibling_pos], body, score, rid FROM cr
  WHERE parent_id IS NULL
  UNION ALL
  SELECT x.submission_id, x.id, x.parent_id, t.depth + 1, list_append(t.path, x.sibling_pos),
         x.body, x.score, x.rid
  FROM cr x JOIN t ON x.parent_id = t.comment_id AND x.submission_id = t.submission_id
  WHERE t.depth < 10
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY submission_id
                               ORDER BY depth, path, comment_id, body ASC NULLS FIRST,
                                        score ASC NULLS FIRST) AS position
  FROM t
)"""


FIRST_COMMENTS_PER_POST = f"""
WITH RECURSIVE c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
{_tree()}
SELECT submission_id, CAST(position AS INTEGER) AS position, comment_id FROM ordered
WHERE position <= 10
"""

COMMENT_COVERAGE = f"""
WITH RECURSIVE c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
{_tree()},
p AS (SELECT id, arg_max(num_comments, listing_pos) AS reported
      FROM (SELECT DISTINCT * FROM forum_posts) GROUP BY id),
n AS (SELECT submission_id, count(DISTINCT CASE WHEN NOT is_stub THEN id END) AS landed,
             count(DISTINCT CASE WHEN is_stub THEN id END) AS stubs
      FROM forum_comments GROUP BY submission_id),
d AS (SELECT submission_id, max(depth) AS max_depth FROM t GROUP BY submission_id)
SELECT p.id, CAST(p.reported AS BIGINT) AS reported,
       CAST(coalesce(n.landed, 0) AS BIGINT) AS landed,
       CAST(coalesce(n.stubs, 0) AS BIGINT) AS stubs,
       CAST(coalesce(d.max_depth, 0) AS INTEGER) AS max_depth
FROM p LEFT JOIN n ON n.submission_id = p.id LEFT JOIN d ON d.submission_id = p.id
"""

TOP_FORUM_AUTHORS = """
WITH p AS (SELECT DISTINCT * FROM forum_posts),
pc AS (SELECT DISTINCT id, subreddit FROM forum_posts),
c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
a AS (SELECT subreddit, author.name AS author, 1 AS p, 0 AS c FROM p
      WHERE author.name IS NOT NULL
      UNION ALL
      SELECT pc.subreddit, c.author.name, 0, 1 FROM c JOIN pc ON pc.id = c.submission_id
      WHERE c.author.name IS NOT NULL),
g AS (SELECT subreddit, author, CAST(sum(p) AS BIGINT) AS posts,
             CAST(sum(c) AS BIGINT) AS comments FROM a GROUP BY subreddit, author)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, author, posts, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY posts + comments DESC, author)
         AS rank FROM g) WHERE rank <= 10
"""

COMMUNITY_ACTIVITY = """
WITH p AS (SELECT DISTINCT * FROM forum_posts),
pc AS (SELECT DISTINCT id, subreddit FROM forum_posts),
c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub),
l AS (SELECT pc.subreddit, count(*) AS n FROM c JOIN pc ON pc.id = c.submission_id
      GROUP BY pc.subreddit),
s AS (SELECT subreddit, count(*) AS posts,
             count_if(selftext IS NOT NULL AND selftext <> '') AS text_posts,
             avg(score) AS avg_score,
             sum(num_comments) AS reported_comments,
             count_if(author IS NULL) AS deleted_authors
      FROM p GROUP BY subreddit),
m AS (SELECT subreddit, score AS median_score FROM (
        SELECT subreddit, score, row_number() OVER (PARTITION BY subreddit ORDER BY score) AS k,
               count(*) OVER (PARTITION BY subreddit) AS n FROM p)
      WHERE k = (n + 1) // 2)
SELECT s.subreddit, CAST(posts AS BIGINT) AS posts, CAST(text_posts AS BIGINT) AS text_posts,
       avg_score, CAST(median_score AS BIGINT) AS median_score,
       CAST(reported_comments AS BIGINT) AS reported_comments,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_comments,
       CAST(deleted_authors AS BIGINT) AS deleted_authors
FROM s JOIN m USING (subreddit) LEFT JOIN l USING (subreddit)
"""

_TOP_POSTS_3 = """SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS rank
  FROM (SELECT DISTINCT * FROM forum_posts
        WHERE subreddit IN ('DurableKit', 'GlowRoutine', 'RigBuilders'))) WHERE rank <= 5000"""

INGEST_FORUM_TOP_COMMENTS = f"""
WITH RECURSIVE kp AS (SELECT DISTINCT id, subreddit FROM ({_TOP_POSTS_3}) WHERE num_comments > 0),
c AS (SELECT DISTINCT * FROM forum_comments
      WHERE NOT is_stub AND submission_id IN (SELECT id FROM kp)),
{_tree_rows()}
SELECT c.id AS comment_id, c.submission_id,
       CASE WHEN c.author IS NULL THEN '[deleted]' ELSE c.author.name END AS author,
       coalesce(c.body, '') AS body_raw, {strip_ws('c.body')} AS body_cleaned_basic,
       c.score, c.created_utc, kp.subreddit
FROM ordered o JOIN cr c ON c.rid = o.rid
JOIN kp ON kp.id = c.submission_id
WHERE o.position <= 10
"""

FORUM_INGEST_TOTALS = f"""
WITH RECURSIVE tp AS ({_TOP_POSTS_3}),
kp AS (SELECT DISTINCT id, subreddit FROM tp WHERE num_comments > 0),
c AS (SELECT DISTINCT * FROM forum_comments
      WHERE NOT is_stub AND submission_id IN (SELECT id FROM kp)),
{_tree_rows()},
kc AS (SELECT kp.subreddit, count(*) AS n FROM ordered o
       JOIN cr c ON c.rid = o.rid
       JOIN kp ON kp.id = c.submission_id WHERE o.position <= 10 GROUP BY kp.subreddit),
ps AS (SELECT subreddit, count(*) AS posts, sum(num_comments) AS reported FROM tp
       GROUP BY subreddit),
names(subreddit) AS (VALUES ('DurableKit'), ('GlowRoutine'), ('RigBuilders'))
SELECT names.subreddit, CAST(coalesce(ps.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(kc.n, 0) AS BIGINT) AS comments,
       CAST(coalesce(ps.reported, 0) AS BIGINT) AS reported_comments
FROM names LEFT JOIN ps USING (subreddit) LEFT JOIN kc USING (subreddit)
"""

FORUM_HOT_PREVIEW = f"""
WITH RECURSIVE hp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (ORDER BY listing_pos, id) AS post_rank
    FROM (SELECT DISTINCT * FROM forum_posts WHERE subreddit = 'DurableKit'))
  WHERE post_rank <= 5),
c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub
      AND submission_id IN (SELECT id FROM hp WHERE num_comments > 0)),
{_tree_rows()},
r AS (SELECT o.submission_id, o.position,
             CASE WHEN c.author IS NULL THEN '[deleted]' ELSE c.author.name END || ': ' ||
             substring(coalesce(c.body, ''), 1, 150) || '...' AS text
      FROM ordered o JOIN cr c ON c.rid = o.rid
      WHERE o.position <= 2),
pv AS (SELECT submission_id, max(CASE WHEN position = 1 THEN text END) AS comment_1,
              max(CASE WHEN position = 2 THEN text END) AS comment_2
       FROM r GROUP BY submission_id)
SELECT CAST(post_rank AS INTEGER) AS post_rank, id, score, num_comments,
       substring(coalesce(title, ''), 1, 50) || '...' AS title_snippet,
       CASE WHEN selftext IS NULL OR selftext = '' THEN '[No selftext]'
            ELSE substring(selftext, 1, 200) END AS selftext_snippet,
       comment_1, comment_2
FROM hp LEFT JOIN pv ON pv.submission_id = hp.id
"""

_ITEM_IDS = "json_extract_string(item, '$.categoryPath[*].id')"
_ITEM_NAMES = "json_extract_string(item, '$.categoryPath[*].name')"


def _path_text(skip_empty: bool = True) -> str:
    cond = "x IS NOT NULL AND x <> ''" if skip_empty else "x IS NOT NULL"
    return f"coalesce(array_to_string(list_filter({_ITEM_NAMES}, lambda x: {cond}), ', '), '')"


CATEGORY_PATH_TEXT = f"""
SELECT request_key, page, item_pos, item->>'$.sku' AS sku, {_path_text()} AS path_text
FROM ({_VALID_PRODUCT_ITEMS})
"""

LABEL_PRODUCTS = f"""
SELECT l.label, l.category_id, i.request_key, i.page, i.item_pos, i.item->>'$.sku' AS sku
FROM ({_VALID_PRODUCT_ITEMS}) i JOIN category_labels l
  ON list_contains({_ITEM_IDS.replace('item', 'i.item')}, l.category_id)
"""

PRODUCTS_IN_CATEGORIES = f"""
SELECT request_key, page, item_pos, item->>'$.sku' AS sku FROM ({_VALID_PRODUCT_ITEMS}) i
WHERE EXISTS (SELECT 1 FROM category_labels l
              WHERE list_contains({_ITEM_IDS.replace('item', 'i.item')}, l.category_id))
"""

FIRST_PRODUCTS_PER_CATEGORY = f"""
SELECT label, CAST(rank AS INTEGER) AS rank, sku, name FROM (
  SELECT l.label, i.item->>'$.sku' AS sku, i.item->>'$.name' AS name,
         row_number() OVER (PARTITION BY l.label ORDER BY i.request_key, i.page, i.item_pos)
           AS rank
  FROM ({_VALID_PRODUCT_ITEMS}) i JOIN category_labels l
    ON list_contains({_ITEM_IDS.replace('item', 'i.item')}, l.category_id)
  WHERE TRY_CAST(i.item->>'$.customerReviewCount' AS INTEGER) > 0)
WHERE rank <= 2
"""

_CAPPED_PRODUCT_ITEMS = page_items(capped_pages("product_responses", "products"), "products")

INGEST_CATALOG_PRODUCTS = f"""
SELECT item->>'$.sku' AS sku, item->>'$.name' AS name,
       TRY_CAST(item->>'$.customerReviewAverage' AS DOUBLE) AS customer_review_average,
       TRY_CAST(item->>'$.customerReviewCount' AS INTEGER) AS customer_review_count,
       TRY_CAST(item->>'$.regularPrice' AS DOUBLE) AS regular_price,
       {_path_text()} AS category_path, item->>'$.url' AS url
FROM ({_CAPPED_PRODUCT_ITEMS})
"""

INGEST_CATALOG_REVIEWS = f"""
WITH skus AS (SELECT DISTINCT sku FROM ({INGEST_CATALOG_PRODUCTS})
              WHERE sku IS NOT NULL AND sku <> '' AND sku <> '0'),
rr AS (SELECT * FROM review_responses
       WHERE request_key IN (SELECT 'reviews/sku=' || sku FROM skus)),
items AS ({page_items(kept_pages("rr", "reviews"), "reviews")})
SELECT item->>'$.id' AS review_id, item->>'$.sku' AS product_sku,
       item->>'$.title' AS review_title, item->>'$.comment' AS review_comment,
       TRY_CAST(item->>'$.rating' AS DOUBLE) AS review_rating,
       CASE WHEN json_type(item, '$.reviewer') = 'OBJECT'
                 AND json_exists(item, '$.reviewer.name')
            THEN item->>'$.reviewer.name' ELSE 'N/A' END AS reviewer_name,
       item->>'$.submissionTime' AS submission_time
FROM items
"""

QUERIES.update({
    "first_comments_per_post": FIRST_COMMENTS_PER_POST,
    "comment_coverage": COMMENT_COVERAGE,
    "top_forum_authors": TOP_FORUM_AUTHORS,
    "community_activity": COMMUNITY_ACTIVITY,
    "ingest_forum_top_comments": INGEST_FORUM_TOP_COMMENTS,
    "forum_ingest_totals": FORUM_INGEST_TOTALS,
    "forum_hot_preview": FORUM_HOT_PREVIEW,
    "category_path_text": CATEGORY_PATH_TEXT,
    "label_products": LABEL_PRODUCTS,
    "products_in_categories": PRODUCTS_IN_CATEGORIES,
    "first_products_per_category": FIRST_PRODUCTS_PER_CATEGORY,
    "ingest_catalog_products": INGEST_CATALOG_PRODUCTS,
    "ingest_catalog_reviews": INGEST_CATALOG_REVIEWS,
})


STREAM_DAILY_REVIEW_COUNTS = f"""
SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_reviews
FROM (SELECT review_id, {parse_ts('submission_time')} AS ts FROM reviews)
WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_FORUM_COMMENT_COUNTS = """
SELECT submission_id, CAST(count(DISTINCT CASE WHEN NOT is_stub THEN id END) AS BIGINT) AS comments,
       CAST(count(DISTINCT CASE WHEN is_stub THEN id END) AS BIGINT) AS stubs,
       max(CASE WHEN NOT is_stub THEN created_utc END) AS last_created_utc
FROM forum_comments GROUP BY submission_id
"""

INGEST_FORUM_NEWEST = f"""
WITH RECURSIVE np AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY created_utc DESC, id ASC) AS rank
                 FROM (SELECT DISTINCT * FROM forum_posts WHERE subreddit = 'DurableKit'))
  WHERE rank <= 1000),
c AS (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub
      AND submission_id IN (SELECT id FROM np WHERE num_comments > 0)),
{_tree_rows()},
kc AS (SELECT o.position, c.* FROM ordered o
       JOIN cr c ON c.rid = o.rid
       WHERE o.position <= 5)
SELECT np.id AS post_id, np.created_utc AS post_created_utc,
       CASE WHEN np.author IS NULL THEN '[deleted]' ELSE np.author.name END AS post_author,
       {strip_ws('np.selftext')} AS post_selftext_cleaned,
       CAST(coalesce(kc.position, 0) AS INTEGER) AS comment_rank, kc.id AS comment_id,
       CASE WHEN kc.id IS NULL THEN NULL WHEN kc.author IS NULL THEN '[deleted]'
            ELSE kc.author.name END AS comment_author,
       CASE WHEN kc.id IS NOT NULL THEN coalesce(kc.body, '') END AS body_raw,
       CASE WHEN kc.id IS NOT NULL THEN {strip_ws('kc.body')} END AS body_cleaned_basic,
       kc.score
FROM np LEFT JOIN kc ON kc.submission_id = np.id
"""

INGEST_AND_CLEAN_CATALOG = f"""
WITH products AS (
  SELECT nullif(sku, '') AS sku, nullif(name, '') AS name, customer_review_average,
         customer_review_count, regular_price, nullif(category_path, '') AS category_path,
         nullif(url, '') AS url
  FROM ({INGEST_CATALOG_PRODUCTS})),
reviews AS (
  SELECT nullif(review_id, '') AS review_id, nullif(product_sku, '') AS product_sku,
         nullif(review_title, '') AS review_title, nullif(review_comment, '') AS review_comment,
         review_rating, nullif(reviewer_name, '') AS reviewer_name,
         nullif(submission_time, '') AS submission_time
  FROM ({INGEST_CATALOG_REVIEWS}))
SELECT * FROM ({CLEAN_REVIEWS})
"""

QUERIES.update({
    "stream_daily_review_counts": STREAM_DAILY_REVIEW_COUNTS,
    "stream_forum_comment_counts": STREAM_FORUM_COMMENT_COUNTS,
    "ingest_forum_newest": INGEST_FORUM_NEWEST,
    "ingest_and_clean_catalog": INGEST_AND_CLEAN_CATALOG,
})


CATEGORY_SAMPLE = f"""
WITH items AS ({page_items(kept_pages("product_responses", "products"), "products")}),
paired AS (
  SELECT l.label, i.request_key, i.page, i.item_pos, i.item, i.item->>'$.sku' AS sku
  FROM items i JOIN category_labels l
    ON list_contains({_ITEM_IDS.replace('item', 'i.item')}, l.category_id)
  WHERE TRY_CAST(i.item->>'$.customerReviewCount' AS INTEGER) > 0),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label, sku
                                              ORDER BY request_key, page, item_pos) AS k
                 FROM paired) WHERE k = 1),
prods AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label
                                              ORDER BY request_key, page, item_pos)
                           AS product_rank FROM firsts) WHERE product_rank <= 2),
rr AS (SELECT * FROM review_responses
       WHERE request_key IN (SELECT 'reviews/sku=' || sku FROM prods)),
ritems AS ({page_items(kept_pages("rr", "reviews"), "reviews")}),
rfirst AS (
  SELECT * FROM (SELECT request_key[13:] AS rsku, item,
                        row_number() OVER (PARTITION BY request_key ORDER BY page, item_pos)
                          AS review_rank FROM ritems) WHERE review_rank <= 2)
SELECT p.label, CAST(p.product_rank AS INTEGER) AS product_rank, p.sku,
       p.item->>'$.name' AS name,
       {_path_text(skip_empty=False).replace('item', 'p.item')} AS path_text,
       CAST(coalesce(r.review_rank, 0) AS INTEGER) AS review_rank,
       r.item->>'$.title' AS review_title, TRY_CAST(r.item->>'$.rating' AS DOUBLE) AS review_rating,
       r.item->>'$.comment' AS review_comment,
       CASE WHEN r.item IS NULL THEN NULL ELSE
         coalesce(CASE WHEN json_type(r.item, '$.reviewer') = 'OBJECT'
                       THEN r.item->>'$.reviewer.name'
                       WHEN json_type(r.item, '$.reviewer') = 'ARRAY'
                            AND json_type(r.item, '$.reviewer[0]') = 'OBJECT'
                       THEN r.item->>'$.reviewer[0].name' END, 'Anonymous') END AS reviewer
FROM prods p LEFT JOIN rfirst r ON r.rsku = p.sku
"""

QUERIES["category_sample"] = CATEGORY_SAMPLE

_CHANGED = """
WITH latest AS (
  SELECT * FROM review_changes WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_id DESC) = 1),
changed AS (
  SELECT * FROM reviews WHERE review_id IS NULL OR review_id NOT IN (SELECT review_id FROM latest)
  UNION ALL BY NAME
  SELECT * EXCLUDE (change_id, is_withdrawn) FROM latest WHERE NOT is_withdrawn)
"""
REFRESH_CLEANED_REVIEWS = (_CHANGED + "SELECT * FROM ("
                           + CLEAN_REVIEWS.replace("FROM reviews r", "FROM changed r") + ")")

COMPLAINT_TERMS = _OVER_CLEANED + r""",
r AS (SELECT main_category, review_rating <= 2 AS low,
             list_distinct(regexp_extract_all(review_comment, '[\pL\pM\pN]+')) AS words
      FROM c WHERE review_rating <= 2 OR review_rating >= 4),
t AS (SELECT main_category, count(*) FILTER (low) AS lows, count(*) FILTER (NOT low) AS highs
      FROM r GROUP BY ALL),
w AS (SELECT main_category, word, count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h
      FROM (SELECT main_category, low, unnest(words) AS word FROM r) GROUP BY ALL),
s AS (SELECT w.main_category, word, l AS low_reviews, l / lows AS low_share, h / highs AS high_share
      FROM w JOIN t ON w.main_category IS NOT DISTINCT FROM t.main_category
      WHERE lows > 0 AND highs > 0 AND l * highs > h * lows)
SELECT main_category, CAST(row_number() OVER (PARTITION BY main_category
         ORDER BY round(low_share - high_share, 9) DESC, word) AS INTEGER) AS rank,
       word, low_reviews, low_share, high_share
FROM s QUALIFY rank <= 20
"""

PAGES_TO_REFETCH = f"""
WITH p AS (SELECT 'products' AS source, * FROM ({parsed_pages('product_responses', 'products')})
           UNION ALL SELECT 'reviews', * FROM ({parsed_pages('review_responses', 'reviews')})),
k AS (SELECT source, request_key, max(total_pages) AS n FROM p GROUP BY ALL
      UNION ALL SELECT DISTINCT 'reviews', 'reviews/sku=' || (item->>'$.sku'), 1
      FROM ({_VALID_PRODUCT_ITEMS}) WHERE item->>'$.sku' <> '0'),
e AS (SELECT source, request_key, unnest(range(1, greatest(max(n), 1) + 1)) AS page
      FROM k GROUP BY source, request_key),
b AS (SELECT e.*, CASE WHEN p.page IS NULL THEN 'missing' WHEN status <> 200 THEN 'failed'
                       WHEN NOT is_valid THEN 'unreadable'
                       WHEN n_items = 0 AND total > 0 THEN 'empty' END AS reason
      FROM e LEFT JOIN p USING (source, request_key, page)),
g AS (SELECT *, page - row_number() OVER (PARTITION BY source, request_key, reason ORDER BY page)
                AS run FROM b WHERE reason IS NOT NULL)
SELECT source, request_key, CAST(min(page) AS INTEGER) AS first_page,
       CAST(max(page) AS INTEGER) AS last_page, reason
FROM g GROUP BY source, request_key, reason, run
"""

INGEST_FORUM_NEWEST_POSTS = f"""
SELECT * EXCLUDE (subreddit) FROM (SELECT {_POST_RECORD} FROM (
  SELECT * FROM (SELECT DISTINCT * FROM forum_posts WHERE subreddit = 'DurableKit')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_pos DESC) = 1)
  ORDER BY created_utc DESC NULLS LAST, id LIMIT 1000)
"""

FIND_RATING_SLUMPS = _OVER_CLEANED + """,
h AS (SELECT product_sku, submission_time, review_rating AS r,
             row_number() OVER w AS place, count(*) OVER (PARTITION BY product_sku) AS reviews,
             sum(review_rating) OVER w AS so_far,
             sum(review_rating) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS last_ten
      FROM c WHERE product_sku IS NOT NULL AND review_rating IS NOT NULL AND submission_time IS NOT NULL
      WINDOW w AS (PARTITION BY product_sku ORDER BY submission_time, review_id NULLS LAST)),
l AS (SELECT *, last_ten / 10 AS recent, (so_far - last_ten) / (place - 10) AS earlier,
             place - row_number() OVER (PARTITION BY product_sku ORDER BY place) AS run
      FROM h WHERE place >= 20
        AND round((so_far - last_ten) / (place - 10) - last_ten / 10, 9) >= 1)
SELECT product_sku,
       CAST(row_number() OVER (PARTITION BY product_sku ORDER BY min(place)) AS INTEGER) AS slump,
       min(submission_time) AS first_time, max(submission_time) AS last_time, count(*) AS low_reviews,
       arg_min(earlier, place) AS earlier_average, min(recent) AS lowest_average,
       max(place) = max(reviews) AS is_open
FROM l GROUP BY product_sku, run
"""

FIND_EMERGING_WORDS = r"""
WITH p AS (SELECT DISTINCT * FROM forum_posts),
m AS (SELECT subreddit, created_utc, coalesce(title, '') || chr(10) || coalesce(selftext, '') AS text FROM p
      UNION ALL
      SELECT subreddit, created_utc, coalesce(body, '')
      FROM (SELECT DISTINCT * FROM forum_comments WHERE NOT is_stub) c
      JOIN (SELECT DISTINCT id AS submission_id, subreddit FROM p) USING (submission_id)),
d AS (SELECT subreddit, CAST(date_trunc('month', to_timestamp(created_utc)) AS DATE) AS month,
             list_distinct(regexp_extract_all(""" + lower("text") + r""", '[\pL\pM\pN]+')) AS words
      FROM m WHERE created_utc IS NOT NULL),
t AS (SELECT subreddit, month, count(*) AS n FROM d GROUP BY ALL),
w AS (SELECT subreddit, month, word, count(*) AS n
      FROM (SELECT subreddit, month, unnest(words) AS word FROM d) GROUP BY ALL),
te AS (SELECT t.subreddit, t.month, any_value(t.n) AS n, sum(e.n) AS earlier
       FROM t JOIN t e ON e.subreddit = t.subreddit AND e.month < t.month
                      AND e.month >= t.month - INTERVAL 12 MONTH GROUP BY ALL),
we AS (SELECT w.subreddit, w.month, w.word, any_value(w.n) AS n, coalesce(sum(e.n), 0) AS earlier
       FROM w LEFT JOIN w e ON e.subreddit = w.subreddit AND e.word = w.word AND e.month < w.month
                           AND e.month >= w.month - INTERVAL 12 MONTH GROUP BY ALL),
s AS (SELECT subreddit, month, word, we.n AS messages, we.n / te.n AS share,
             we.earlier / te.earlier AS earlier_share FROM we JOIN te USING (subreddit, month))
SELECT subreddit, month, CAST(row_number() OVER (PARTITION BY subreddit, month
         ORDER BY round(share - earlier_share, 9) DESC, word) AS INTEGER) AS rank,
       word, messages, share, earlier_share
FROM s WHERE round(share - earlier_share, 9) > 0 QUALIFY rank <= 20
"""

QUERIES |= {
    "find_rating_slumps": FIND_RATING_SLUMPS,
    "find_emerging_words": FIND_EMERGING_WORDS,
    "refresh_cleaned_reviews": REFRESH_CLEANED_REVIEWS,
    "complaint_terms": COMPLAINT_TERMS,
    "pages_to_refetch": PAGES_TO_REFETCH,
    "ingest_forum_newest_posts": INGEST_FORUM_NEWEST_POSTS,
}
