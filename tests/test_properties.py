"""Properties over generated rows: idempotence, agreement with Python's text rules, and
independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedbackflow import schemas
from feedbackflow.functions import normalize_text, strip_text
from feedbackflow.operators import cleaning

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    list("ab Z\t\n 　 ,\"'xé")), max_size=8))
review = st.tuples(st.sampled_from(["1", "2", "3", None]), st.sampled_from(["p", "q", None]),
                   text, text, st.one_of(st.none(), st.sampled_from([1.0, 4.7, 5.0])), text,
                   st.sampled_from(["2024-01-02", "bad", None, "2024-01-02T03:04:05+01:00"]))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=12))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_text("s").alias("a"), normalize_text("s").alias("b")).collect()
    for v, r in zip(values, got):
        assert r.a == (v or "").strip()
        assert r.b == (None if v is None else v.strip(" ").lower())


@SETTINGS
@given(st.lists(review, max_size=15))
def test_dedupe_is_idempotent_and_layout_free(spark, rows):
    df = spark.createDataFrame(rows, schemas.REVIEWS)
    once = cleaning.dedupe_by_key(df, ("review_id",))
    twice = cleaning.dedupe_by_key(once, ("review_id",))
    spread = cleaning.dedupe_by_key(df.repartition(5), ("review_id",))
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, twice.collect()), key=str)
    assert a == sorted(map(tuple, spread.collect()), key=str)
    assert len(a) == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(review, max_size=15))
def test_cleaning_keeps_one_row_per_id_and_fills(spark, rows):
    reviews = spark.createDataFrame(rows, schemas.REVIEWS)
    products = spark.createDataFrame([("p", "N", None, None, None, "A, B, C", "u")],
                                     schemas.PRODUCTS)
    out = cleaning.clean_reviews(reviews, products)
    got = out.collect()
    assert len(got) == len({r[0] for r in rows})
    filled = out.select([F.count_if(F.col(c).isNull()).alias(c) for c in (
        "review_title", "review_comment", "reviewer_name", "regular_price",
        "customer_review_average", "customer_review_count")]).collect()[0]
    assert all(v == 0 for v in filled)
