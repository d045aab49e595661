"""Approximate aggregates against exact answers, learned enrichment on held-out rows."""

from __future__ import annotations

import contextlib
import io
import math

from pyspark.sql import functions as F

from feedbackflow.functions import author_name
from feedbackflow.operators import enrichment
from feedbackflow.plans import forum, reviews


def test_approx_reviewers_within_five_percent(spark, mid_dir):
    cleaned = reviews.cleaned_reviews(spark, mid_dir)
    exact = {r.main_category: r.n for r in cleaned.groupBy("main_category").agg(
        F.count_distinct("reviewer_name").alias("n")).collect()}
    for r in reviews.approx_reviewers_per_category(spark, mid_dir).collect():
        assert abs(r.approx_reviewers - exact[r.main_category]) <= 0.05 * exact[r.main_category]


def test_length_quantiles_within_one_percent_of_rank(spark, mid_dir):
    cleaned = reviews.cleaned_reviews(spark, mid_dir)
    lengths = {}
    for r in cleaned.select("main_category", "review_length").collect():
        lengths.setdefault(r.main_category, []).append(r.review_length)
    for r in reviews.review_length_quantiles(spark, mid_dir).collect():
        values = sorted(lengths[r.main_category])
        n = len(values)
        assert r.reviews == n
        for q, got in zip((0.25, 0.5, 0.75, 0.95), (r.p25, r.p50, r.p75, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_commenters_within_five_percent(spark, mid_dir):
    from feedbackflow.sources import read_table
    comments = read_table(spark, mid_dir, "forum_comments").filter(~F.col("is_stub"))
    posts = read_table(spark, mid_dir, "forum_posts").select(
        F.col("id").alias("submission_id"), "subreddit").distinct()
    exact = {r.subreddit: r.n for r in comments.join(posts, "submission_id").groupBy("subreddit")
             .agg(F.count_distinct(author_name("author")).alias("n")).collect()}
    for r in forum.approx_commenters_per_community(spark, mid_dir).collect():
        assert abs(r.approx_authors - exact[r.subreddit]) <= 0.05 * exact[r.subreddit]


def test_sentiment_generalizes_to_held_out_reviews(spark):
    # Invented review texts whose words carry the sentiment; held-out sentences are new.
    good = ["great", "excellent", "love", "perfect", "amazing", "happy"]
    bad = ["awful", "terrible", "broke", "returned", "poor", "useless"]
    things = ["battery", "sound", "screen", "cable"]

    def rows(first, second):
        return [(f"{w} {t} {words[(i + step) % 6]}", "", stars)
                for words, stars in ((good, 5), (bad, 1)) for i, w in enumerate(words)
                for t in things for step in range(first, second)]

    schema = "review_title string, review_comment string, review_rating int"
    train = spark.createDataFrame(rows(1, 4), schema)
    held_out = spark.createDataFrame(rows(4, 6), schema)
    model = enrichment.fit_sentiment(train, num_features=1 << 10)
    scored = enrichment.apply_sentiment(held_out, model)
    right = scored.filter(((F.col("review_rating") >= 4) & (F.col("sentiment") == "positive"))
                          | ((F.col("review_rating") <= 2) & (F.col("sentiment") == "negative")))
    assert right.count() / held_out.count() >= 0.95


def test_topics_cover_every_document(spark):
    docs = spark.createDataFrame(
        [("review", str(i), t) for i, t in enumerate(
            ["battery charger power cable"] * 20 + ["tv screen display bright"] * 20 + ["", "?!", None])],
        "source string, doc_id string, text string")
    assigned, terms = enrichment.assign_topics(docs, k=2, num_features=1 << 10)
    rows = assigned.collect()
    assert all(r.topic is None for r in rows if int(r.doc_id) >= 40)
    rows = [r for r in rows if int(r.doc_id) < 40]
    assert len(rows) == 40 and all(r.topic in (0, 1) for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(int(r.doc_id) < 20, set()).add(r.topic)
    assert by_text[True].isdisjoint(by_text[False])
    assert {frozenset(r.terms) for r in terms.collect()} == {
        frozenset(["battery", "charger", "power", "cable"]),
        frozenset(["tv", "screen", "display", "bright"])}


def test_words_are_split_once_for_training_and_scoring(spark):
    # Invented rows. The lowered text feeds the splitting, so a plan without it reads stored counts.
    feedback = spark.createDataFrame(
        [("review", f"r{i}", i % 5 + 1, "title", f"word{i % 3} cable") for i in range(30)],
        "source string, id string, rating int, title string, text string")
    topics, _ = enrichment.assign_topics(feedback.select("source", F.col("id").alias("doc_id"), "text"), k=2)
    for result in (topics, enrichment.enrich_feedback(feedback)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            result.explain()
        assert "_counts" in out.getvalue() and "_text" not in out.getvalue()
        assert result.count() == 30
