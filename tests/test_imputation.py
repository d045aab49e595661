"""Median imputation on made-up rows, and against plain Python on the landed products."""

from __future__ import annotations

import math
from statistics import median

from feedbackflow.operators.imputation import impute_medians
from feedbackflow.plans import reviews
from feedbackflow.sources import read_table


def test_groups_without_known_values_use_all_rows(spark):
    rows = [("a", 1.0, 1), ("a", 4.0, 4), ("a", None, None), ("a", math.nan, 4), ("b", None, None),
            (None, None, 9), (None, 0.0, None), ("a", None, None)]
    table = spark.createDataFrame(rows, "kind string, price double, n int")
    found = sorted(map(str, map(tuple, impute_medians(table, ["price", "n"], "kind").collect())))
    assert found == sorted(map(str, [
        ("a", 1.0, 1), ("a", 4.0, 4), ("a", 2.5, 4), ("a", 2.5, 4), ("b", 1.0, 4), (None, 1.0, 9),
        (None, 0.0, 4), ("a", 2.5, 4)]))
    nothing = impute_medians(table.filter("price IS NULL"), ["price"], "kind")
    assert {r["price"] for r in nothing.collect()} == {None}
    assert impute_medians(table.limit(0), ["price"], "kind").count() == 0


def test_landed_products_match_plain_python(spark, mid_dir):
    raw = read_table(spark, mid_dir, "products").toPandas()
    filled = reviews.impute_product_numbers(spark, mid_dir).toPandas()
    assert len(raw) == len(filled)
    levels = raw["category_path"].map(lambda p: (p or "").split(", ")[2:3])
    raw["kind"] = levels.map(lambda x: x[0] if x else None)
    for column in ("customer_review_average", "regular_price"):
        known = raw[raw[column].notna()]
        groups = {k: median(g[column]) for k, g in known.groupby("kind")}
        want = [v if not math.isnan(v) else groups.get(k, median(known[column]))
                for v, k in zip(raw[column], raw["kind"], strict=True)]
        assert sorted(filled[column]) == sorted(want)
