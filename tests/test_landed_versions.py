"""Rows that landed in several versions, repeated keys and malformed input. All rows are made up."""

from __future__ import annotations

from feedbackflow import schemas
from feedbackflow.functions.dates import parse_timestamp
from feedbackflow.operators import cards, cleaning, forum
from feedbackflow.plans.forum import median_scores
from feedbackflow.sources import read_cleaned_csv, write_cleaned_csv


def test_replies_to_a_parent_with_two_versions_appear_once(spark):
    rows = [("p1", "s", None, 0, "a"), ("p1", "s", None, 1, "b"), ("r1", "s", "p1", 0, "c"),
            ("r1", "s", "p1", 1, "d"), ("x", "s", "r1", 0, "e"), ("y", "s", "r1", 1, "f")]
    comments = spark.createDataFrame(
        rows, "id string, submission_id string, parent_id string, sibling_pos int, body string")
    ids = [r["comment_id"] for r in forum.order_comment_tree(comments).collect()]
    assert sorted(ids) == ["p1", "p1", "r1", "r1", "x", "y"]
    first = forum.first_comments(comments, 5).collect()
    assert {r["comment_id"] for r in first} == {"p1", "r1", "x"}


def test_comment_is_not_repeated_for_a_post_in_two_communities(spark):
    posts = spark.createDataFrame([("s", "b"), ("s", "a")], "id string, subreddit string")
    assert [tuple(r) for r in forum.post_communities(posts).collect()] == [("s", "a")]


def test_join_no_longer_multiplies_repeated_skus(spark):
    review = ("1", "7", "t", "c", 5.0, "n", "2024-01-01T00:00:00")
    reviews = spark.createDataFrame([review, review, ("2", *review[1:])], schemas.TABLES["reviews"])
    product = ("7", "p", 4.0, 3, 9.0, "Store, A, B", "u")
    products = spark.createDataFrame([product, (*product[:4], 8.0, *product[5:])],
                                     schemas.TABLES["products"])
    cleaned = cleaning.clean_reviews(reviews, products).collect()
    assert sorted((r["review_id"], r["regular_price"]) for r in cleaned) == [("1", 8.0), ("2", 8.0)]
    assert tuple(cleaning.duplicate_report(reviews, products).first()) == (6, 2, 4)


def test_cards_after_a_bad_declaration_and_spaces_around_a_sign():
    card = '<div class="ProductCard"><div class="ProductCard-title">TV < 50 inch</div></div>'
    found = cards.scan_page(card + "<![foo]>" + card)
    titles = [c[2] for c in found if c[1] == "ProductCard"]
    assert titles == ["TV < 50 inch"] * 2


def test_time_with_a_trailing_line_break_is_no_time(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00Z\n",), ("2024-01-01\n",)], "t string")
    assert [r[0] for r in times.select(parse_timestamp("t")).collect()] == [None, None]


def test_median_for_odd_and_even_counts(spark):
    rows = [("odd", s) for s in (5, 1, 1)] + [("even", s) for s in (4, 2, 8, 6)] + [("none", None)]
    posts = spark.createDataFrame(rows, "subreddit string, score long")
    found = {r["subreddit"]: r["median_score"] for r in median_scores(posts).collect()}
    assert found == {"odd": 1, "even": 4, "none": None}


def test_older_changes_and_withdrawals(spark):
    review = ("1", "7", "t", "c", 5.0, "n", "2024-01-01T00:00:00")
    reviews = spark.createDataFrame([review, review, ("2", *review[1:]), (None, *review[1:])],
                                    schemas.REVIEWS)
    gone = (None,) * 6
    changes = spark.createDataFrame(
        [(5, False, "1", "7", "new", None, 1.0, "n", None), (3, False, "1", "7", "old", *gone[:4]),
         (4, True, "2", *gone), (2, False, "2", *review[1:]), (1, False, "3", *review[1:]),
         (6, True, None, *gone)], schemas.REVIEW_CHANGES)
    left = cleaning.apply_changes(reviews, changes)
    expected = [("1", "new"), ("3", "t"), (None, "t")]
    assert sorted(((r[0], r[2]) for r in left.collect()), key=str) == sorted(expected, key=str)
    again = cleaning.apply_changes(left, changes)
    assert again.exceptAll(left).isEmpty() and left.exceptAll(again).isEmpty()
    assert cleaning.unusable_changes(changes).count() == 1


def test_csv_copy_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",)]
    write_cleaned_csv(spark.createDataFrame(rows, "a string").selectExpr("a", "1 AS b"),
                      str(tmp_path / "copy"))
    schema = spark.createDataFrame([], "a string, b int").schema
    found = read_cleaned_csv(spark, str(tmp_path / "copy"), schema).collect()
    assert sorted((r["a"] for r in found), key=str) == sorted((r[0] for r in rows), key=str)
