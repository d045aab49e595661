"""Cleaning rules on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedbackflow import schemas
from feedbackflow.functions import parse_timestamp, strip_text, utc_date
from feedbackflow.operators import cleaning, profiling

# Invented products and reviews for the tests.
PRODUCTS = [
    ("101", ' Acme 55" TV, Black ', 4.5, 12, 499.99, "Store, Video, TVs, 4K", "https://shop.example/101"),
    ("102", "Tiny Buds", None, None, None, "Store, Audio", "https://shop.example/102"),
    ("103", "Pocket Cam", 3.0, 1, 80.0, "Store, Photo, Cameras", "https://shop.example/103"),
]
REVIEWS = [
    ("1", "101", " Great ", 'Said "WOW",\ntwice', 5.0, "Sam", "2024-01-07T23:30:00"),
    ("1", "101", " Great ", 'Said "WOW",\ntwice', 5.0, "Sam", "2024-01-07T23:30:00"),
    ("2", "102", None, None, 4.7, "N/A", "2024-02-29T08:00:00"),
    ("3", "999", "Meh", "  OK  ", None, None, "not-a-date"),
    ("4", "101", "Fine", "Works", 5.0, " NULL ", "2023-12-30T00:00:00"),
]


def _frames(spark, products=PRODUCTS, reviews=REVIEWS):
    return (spark.createDataFrame(reviews, schemas.REVIEWS),
            spark.createDataFrame(products, schemas.PRODUCTS))


def test_hand_derived_rows(spark):
    reviews, products = _frames(spark)
    rows = {r.review_id: r for r in cleaning.clean_reviews(reviews, products).collect()}
    assert sorted(rows) == ["1", "2", "3", "4"]
    one = rows["1"]
    assert (one.name, one.main_category, one.regular_price, one.reviewer_name, one.review_title,
            one.review_rating, one.review_length) == ('acme 55" tv, black', "TVs", 499.99, "sam",
                                                     "great", 5, 17)
    assert (one.review_year, one.review_month, one.review_day_of_week,
            one.review_day_of_month) == (2024, 1, 1, 7)
    two = rows["2"]
    assert (two.name, two.main_category, two.regular_price, two.reviewer_name, two.review_title,
            two.review_rating, two.review_length) == ("tiny buds", None, 0.0, "anonymous", "", 4, 0)
    assert (two.review_year, two.review_month, two.review_day_of_week,
            two.review_day_of_month) == (2024, 2, 5, 29)
    three = rows["3"]
    assert (three.name, three.regular_price, three.reviewer_name, three.review_rating,
            three.review_length, three.submission_time) == (None, 0.0, "anonymous", None, 2, None)
    assert rows["4"].reviewer_name == "anonymous"
    assert rows["4"].review_day_of_week == 7


def test_schema_and_order(spark):
    reviews, products = _frames(spark)
    out = cleaning.clean_reviews(reviews, products)
    assert [(f.name, f.dataType) for f in out.schema.fields] == \
        [(n, t) for n, t in schemas.CLEANED_COLUMNS]


def test_duplicate_report_counts(spark):
    reviews, products = _frames(spark)
    report = profiling.duplicate_report(cleaning.enrich_reviews(reviews, products)).collect()[0]
    assert (report.rows_before, report.rows_after, report.rows_removed) == (5, 4, 1)


def test_repeated_sku_multiplies_then_dedupes_deterministically(spark):
    products = PRODUCTS + [("101", "Acme Older", 4.0, 3, 450.0, "Store, Video, TVs", "u")]
    reviews, products = _frames(spark, products=products)
    joined = cleaning.enrich_reviews(reviews, products)
    assert joined.filter(F.col("review_id") == "4").count() == 2
    out = cleaning.clean_reviews(reviews, products)
    # The survivor is the first by the joined columns: name ' Acme 55"...' sorts before 'Acme'.
    assert out.filter(F.col("review_id") == "4").collect()[0].regular_price == 499.99
    shuffled = cleaning.clean_reviews(reviews.repartition(3), products.repartition(2))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, shuffled.collect()))


def test_conflicting_ids_and_null_ids(spark):
    rows = REVIEWS + [("5", "101", "b", "x", 1.0, "z", None), ("5", "101", "a", "x", 2.0, "z", None),
                      (None, "101", "n1", "c", 3.0, "p", None), (None, "102", "n2", "c", 3.0, "p", None)]
    reviews, products = _frames(spark, reviews=rows)
    out = {r.review_id: r for r in cleaning.clean_reviews(reviews, products).collect()}
    assert out["5"].review_title == "a"
    assert out[None].review_title == "n1"
    deduped = cleaning.dedupe_by_key(reviews, ("review_id",))
    assert deduped.count() == 6
    again = cleaning.dedupe_by_key(deduped, ("review_id",))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, deduped.collect()), key=str)


def test_only_spaces_are_trimmed_for_normalized_text(spark):
    rows = [("9", "101", "\tTab\t", " Keep\n", 3.0, " Ann ", "2024-01-01")]
    reviews, products = _frames(spark, reviews=rows)
    r = cleaning.clean_reviews(reviews, products).collect()[0]
    assert r.review_title == "\ttab\t"
    assert r.review_comment == "keep\n"
    assert r.reviewer_name == " ann"


def test_fill_replaces_nan_and_keeps_empty_strings(spark):
    rows = [("1", "102", "", None, None, None, None)]
    products = [("102", None, float("nan"), None, float("nan"), None, None)]
    reviews, products = _frames(spark, products=products, reviews=rows)
    r = cleaning.fill_missing(cleaning.enrich_reviews(reviews, products)).collect()[0]
    assert (r.review_title, r.review_comment, r.reviewer_name) == ("", "", "anonymous")
    assert (r.customer_review_average, r.regular_price, r.customer_review_count) == (0.0, 0.0, 0)
    assert r.name is None and r.url is None and r.review_rating is None


def test_timestamp_forms(spark):
    cases = {
        "2019-07-29T13:22:06+02:00": dt.datetime(2019, 7, 29, 11, 22, 6),
        "2019-11-30T23:10:23-05:00": dt.datetime(2019, 12, 1, 4, 10, 23),
        "2019-11-30T14:10:23Z": dt.datetime(2019, 11, 30, 14, 10, 23),
        "2023-10-31T05:41:47.000": dt.datetime(2023, 10, 31, 5, 41, 47),
        "2023-06-15": dt.datetime(2023, 6, 15),
        "not-a-date": None, "": None, "2023-02-30": None, "2019": None,
        "2019-07-29 13:22:06": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.ts, r.day) for r in df.select(
        "s", parse_timestamp("s").alias("ts"), utc_date(parse_timestamp("s")).alias("day")).collect()}
    for text, want in cases.items():
        assert got[text][0] == want, text
    assert got["2019-11-30T23:10:23-05:00"][1] == dt.date(2019, 12, 1)


def test_strip_text_matches_python_strip(spark):
    samples = ["\t body \n", "　x ", " y ", "\x1cz\x85", "", None, " a b "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.c for r in df.select(strip_text("s").alias("c")).collect()]
    assert got == [(s or "").strip() for s in samples]


def test_empty_inputs(spark):
    reviews = spark.createDataFrame([], schemas.REVIEWS)
    products = spark.createDataFrame([], schemas.PRODUCTS)
    assert cleaning.clean_reviews(reviews, products).count() == 0
    counts = profiling.null_counts(reviews).collect()
    assert [r.null_count for r in counts] == [0] * 7
    report = profiling.duplicate_report(reviews).collect()[0]
    assert (report.rows_before, report.rows_after, report.rows_removed) == (0, 0, 0)
    stats = profiling.summary_stats(reviews, ["review_rating"]).collect()[0]
    assert stats.n == 0 and stats.mean is None and stats.stddev is None


def test_upsert_replaces_changed_and_adds_new(spark):
    reviews, products = _frames(spark)
    existing = cleaning.clean_reviews(reviews, products)
    batch = spark.createDataFrame(
        [("2", "102", "Changed", "now", 1.0, "Bo", "2024-03-01"),
         ("7", "103", "New", "one", 4.0, "Cy", "2024-03-02")], schemas.REVIEWS)
    merged = {r.review_id: r for r in cleaning.merge_review_batch(existing, batch, products).collect()}
    assert sorted(merged) == ["1", "2", "3", "4", "7"]
    assert merged["2"].review_title == "changed" and merged["2"].review_rating == 1
    assert merged["1"].review_title == "great"


def test_ingest_totals_preview_and_batches(spark):
    from feedbackflow.operators.catalog import append_batches
    pages = spark.createDataFrame([("a", 1, 100, 120), ("a", 2, 20, 120), ("b", 1, 0, None)],
                                  "request_key string, page int, n_items int, total long")
    got = {r.request_key: (r.rows_collected, r.reported_total) for r in profiling.ingest_totals(
        pages, ["request_key"], reported="total", weight="n_items").collect()}
    assert got == {"a": (120, 120), "b": (0, None)}
    overall = profiling.ingest_totals(pages).collect()[0]
    assert overall.rows_collected == 3
    both = append_batches(pages, pages)
    assert both.count() == 6
    head = profiling.preview(both, 2, ["request_key", "page"], [F.desc("page"), "request_key"])
    assert [tuple(r) for r in head.collect()] == [("a", 2), ("a", 2)]
    counts = {r.request_key: r["count"] for r in profiling.value_counts(both, "request_key").collect()}
    assert counts == {"a": 4, "b": 2}
