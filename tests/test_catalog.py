"""Page decoding, the crawler's stop rule and row cap, and reviewer shapes on invented pages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from feedbackflow import schemas
from feedbackflow.functions import join_category_path
from feedbackflow.sources import read_table
from feedbackflow.operators import catalog as cat


def _page(n_items, total_pages=3, key="products", start=0):
    items = [{"sku": 1000 + start + i, "name": f"P{start + i}", "customerReviewCount": i,
              "categoryPath": [{"id": "ct1", "name": "Store"}, {"id": f"ct{i % 2 + 2}",
                                                                 "name": "X"}]}
             for i in range(n_items)]
    body = {"total": 30, key: items}
    if total_pages is not None:
        body["totalPages"] = total_pages
    return json.dumps(body)


def _kept(spark, rows, max_rows=None):
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    kept = cat.kept_pages(cat.parse_product_pages(responses), max_rows)
    return sorted(r.page for r in kept.collect())


def test_all_valid_pages_kept(spark):
    rows = [("k", p, 200, _page(2)) for p in (1, 2, 3)]
    assert _kept(spark, rows) == [1, 2, 3]


def test_bad_second_page_stops_the_walk(spark):
    for bad in [("k", 2, 429, '{"errorCode": "429"}'), ("k", 2, 200, '{"total": 3, "prod'),
                ("k", 2, 200, '{"total": 3}'), None]:
        rows = [("k", 1, 200, _page(2)), ("k", 3, 200, _page(2))]
        if bad:
            rows.append(bad)
        assert _kept(spark, rows) == [1], bad


def test_empty_array_is_valid(spark):
    rows = [("k", 1, 200, _page(2)), ("k", 2, 200, _page(0)), ("k", 3, 200, _page(2))]
    assert _kept(spark, rows) == [1, 2, 3]


def test_missing_total_pages_defaults_to_one(spark):
    rows = [("k", 1, 200, _page(2, total_pages=None)), ("k", 2, 200, _page(2))]
    assert _kept(spark, rows) == [1]


def test_lowered_total_pages(spark):
    rows = [("k", 1, 200, _page(2)), ("k", 2, 200, _page(2, total_pages=2)),
            ("k", 3, 200, _page(2))]
    assert _kept(spark, rows) == [1, 2]


def test_row_cap_keeps_whole_pages(spark):
    rows = [("k", p, 200, _page(2)) for p in (1, 2, 3)]
    assert _kept(spark, rows, max_rows=3) == [1, 2]


def test_parse_flags(spark):
    rows = [("k", 1, 200, '{"products": []}'), ("k", 2, 500, _page(1)),
            ("k", 3, 200, "[1, 2]"), ("k", 4, 200, '{"total": 5, "products": null}')]
    parsed = cat.parse_product_pages(spark.createDataFrame(rows, schemas.RESPONSES))
    got = {r.page: (r.is_valid, r.total, r.total_pages, r.n_items) for r in parsed.collect()}
    assert got == {1: (True, 0, 1, 0), 2: (False, None, None, None),
                   3: (False, None, None, None), 4: (False, None, None, None)}


def test_flattened_products_and_sku_text(spark):
    rows = [("k", 1, 200, json.dumps({"totalPages": 1, "products": [
        {"sku": 7, "name": "A", "categoryPath": [{"id": "a", "name": "Store"},
                                                  {"id": "b", "name": None},
                                                  {"id": "c", "name": ""},
                                                  {"id": "d", "name": "Cables, Adapters"}]},
        {"sku": 8, "categoryPath": None}, {"sku": 9}]}))]
    products = cat.products_from_pages(spark.createDataFrame(rows, schemas.RESPONSES))
    got = [(r.sku, r.name, r.category_path) for r in products.collect()]
    assert got == [("7", "A", "Store, Cables, Adapters"), ("8", None, ""), ("9", None, "")]


def test_reviewer_raw_json_from_pages(spark):
    body = json.dumps({"reviews": [{"id": 1, "sku": 5, "reviewer": [{"name": "Li"}]},
                                   {"id": 2, "sku": 5, "reviewer": {"name": "Jo"}},
                                   {"id": 3, "sku": 6, "reviewer": "plain"}]})
    responses = spark.createDataFrame([("reviews/sku=5", 1, 200, body)], schemas.RESPONSES)
    got = [(r.review_id, r.product_sku, r.reviewer_name)
           for r in cat.reviews_from_pages(responses).collect()]
    assert got == [("1", "5", "N/A"), ("2", "5", "Jo"), ("3", "6", "N/A")]


def test_join_category_path(spark):
    df = spark.createDataFrame([([("a", "A"), ("b", None), ("c", ""), ("d", "B")],), (None,)],
                               "p array<struct<id string, name string>>")
    got = [r.t for r in df.select(join_category_path("p").alias("t")).collect()]
    assert got == ["A, B", ""]


def test_category_filter_and_labels(spark):
    rows = [("k", 1, 200, _page(4, total_pages=1))]
    items = cat.items_of(cat.parse_product_pages(spark.createDataFrame(rows, schemas.RESPONSES)))
    labels = spark.createDataFrame([("Two", "ct2"), ("Also two", "ct2"), ("Root", "ct1")],
                                   schemas.CATEGORY_LABELS)
    assert cat.filter_categories(items, labels.filter(F.col("label") == "Two")).count() == 2
    assert cat.filter_categories(items, ["ct3"]).count() == 2
    assert cat.label_categories(items, labels).count() == 4 + 2 + 2


def test_ingest_catalog_takes_each_collected_sku_once(spark):
    products = [("products/c", 1, 200, json.dumps({"totalPages": 1, "products": [
        {"sku": 5, "name": "A"}, {"sku": 5, "name": "A again"}, {"sku": 0}, {"sku": 6}]}))]
    reviews = [("reviews/sku=5", 1, 200, json.dumps({"reviews": [{"id": 1, "sku": 5}]})),
               ("reviews/sku=6", 1, 200, json.dumps({"reviews": [{"id": 2, "sku": 6}]})),
               ("reviews/sku=0", 1, 200, json.dumps({"reviews": [{"id": 3, "sku": 0}]})),
               ("reviews/sku=9", 1, 200, json.dumps({"reviews": [{"id": 4, "sku": 9}]}))]
    p, r = cat.ingest_catalog(spark.createDataFrame(products, schemas.RESPONSES),
                              spark.createDataFrame(reviews, schemas.RESPONSES))
    assert p.count() == 4
    assert sorted(x.review_id for x in r.collect()) == ["1", "2"]


def test_results_do_not_decode_pages_again(spark, small_dir):
    products, reviews = cat.ingest_catalog(read_table(spark, small_dir, "product_responses"),
                                           read_table(spark, small_dir, "review_responses"))
    for result in (products, reviews):
        plan = result._jdf.queryExecution().toString()
        assert "from_json" not in plan and "body" not in plan
