"""Rating slumps, emerging words, text ratings and model requests on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from feedbackflow.operators.emerging_words import emerging_words, forum_messages
from feedbackflow.operators.insight_requests import insight_requests
from feedbackflow.operators.rating_checks import contradicting_ratings
from feedbackflow.operators.rating_slumps import rating_slumps

REVIEW = "product_sku string, submission_time timestamp, review_id string, review_rating int"
TEXT = "review_id string, product_sku string, review_rating int, review_title string, review_comment string"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def slumps_by_walking(rows) -> list[tuple]:
    """Plain loop over each product's history."""
    found = []
    for sku in {r[0] for r in rows if r[0]}:
        history = sorted((r for r in rows if r[0] == sku and r[1] and r[3]),
                         key=lambda r: (r[1], r[2] is None, r[2] or ""))
        number, was_low = 0, False
        for i, row in enumerate(history):
            stars = [r[3] for r in history[:i + 1]]
            low = i >= 19 and round(sum(stars[:-10]) / (i - 9) - sum(stars[-10:]) / 10, 9) >= 1
            if low and not was_low:
                number += 1
                found.append([sku, number, row[1], row[1], 0, sum(stars[:-10]) / (i - 9), 5.0, False])
            if low:
                last = found[-1]
                last[3], last[4], last[7] = row[1], last[4] + 1, i == len(history) - 1
                last[6] = min(last[6], sum(stars[-10:]) / 10)
            was_low = low
    return sorted(map(tuple, found))


@pytest.mark.parametrize("block_rows", [10, 17, 10_000])
def test_slumps_match_a_plain_walk_whatever_the_block_size(spark, block_rows):
    rng = random.Random(3)
    rows = [(sku, START + dt.timedelta(hours=i // 2), f"r{i:04}",
             rng.choice((1, 2) if i // 25 % 3 == 2 else (4, 5)))
            for sku, n in (("hot", 400), ("small", 60), ("tiny", 12)) for i in range(n)]
    rows += [("hot", None, "x", 1), ("hot", START, None, 5), ("hot", START, "y", None), (None, START, "z", 1)]
    rng.shuffle(rows)
    found = rating_slumps(spark.createDataFrame(rows, REVIEW), block_rows=block_rows).collect()
    want = slumps_by_walking(rows)
    assert len(want) > 4
    utc = [(r[0], r[1], r[2].astimezone(dt.timezone.utc), r[3].astimezone(dt.timezone.utc), *r[4:]) for r in found]
    assert sorted(utc) == want


def test_slumps_of_nothing(spark):
    assert rating_slumps(spark.createDataFrame([], REVIEW)).collect() == []


def test_emerging_words_count_once_a_message_and_need_an_earlier_year(spark):
    def at(year, month):
        return dt.datetime(year, month, 3, tzinfo=dt.timezone.utc).timestamp()

    posts = spark.createDataFrame(
        [("p", "A", at(2023, 1), "old", "old news"), ("p", "B", at(2021, 1), "old", None),
         ("q", "A", at(2024, 1), "Battery battery", "old"), ("r", "A", None, "battery", "")],
        "id string, subreddit string, created_utc double, title string, selftext string")
    comments = spark.createDataFrame([("p", at(2024, 1), "BATTERY gone"), ("none", at(2024, 1), "lost"),
                                      ("p", at(2024, 1), None)],
                                     "submission_id string, created_utc double, body string")
    found = emerging_words(forum_messages(posts, comments)).collect()
    january = dt.date(2024, 1, 1)
    assert [tuple(r) for r in found] == [("A", january, 1, "battery", 2, 2 / 3, 0.0),
                                         ("A", january, 2, "gone", 1, 1 / 3, 0.0)]


def reviews_of(spark, rows):
    return spark.createDataFrame([(f"r{i}", "s", *row) for i, row in enumerate(rows)], TEXT)


def test_own_stars_never_change_a_text_rating(spark):
    good = [(5, "fine", f"great solid item{i}") for i in range(60)]
    bad = [(1, "sad", f"broken awful item{i}") for i in range(60)]
    odd = [(1, "fine", "great solid thing"), (5, "fine", "great solid thing"), (None, "a", "b"), (4, " ", "　"),
           (0, "fine", "great")]
    rows = good + bad + odd
    first = {r.review_id: r for r in contradicting_ratings(reviews_of(spark, rows)).collect()}
    assert len(first) == 122
    assert first["r120"].text_rating == first["r121"].text_rating > 4
    assert first["r120"].contradicts and not first["r121"].contradicts
    rows[120], rows[121] = (5, *odd[0][1:]), (2, *odd[1][1:])
    again = {r.review_id: r for r in contradicting_ratings(reviews_of(spark, rows)).collect()}
    assert again["r120"].text_rating == first["r120"].text_rating


def test_text_ratings_without_other_texts(spark):
    only = contradicting_ratings(reviews_of(spark, [(5, "a", "b"), (1, "a", "b")])).collect()
    assert [(r.text_rating, r.contradicts) for r in only] == [(3.0, True)] * 2
    assert contradicting_ratings(reviews_of(spark, [])).collect() == []


def test_requests_hold_each_text_once_and_cannot_be_merged(spark):
    rng = random.Random(5)
    texts = [("t", f"{i} \"quoted\"\n" + "x" * rng.choice((0, 5, 40, 70, 150))) for i in range(80)]
    rows = [(5, *t) for t in texts + texts[:30] + [("t", "same")] * 40 + [(" ", " "), ("", None), (None, "ü\U0001F600")]]
    table = reviews_of(spark, rows)
    places, requests = insight_requests(table, limit=100)
    written = {}
    for row in requests.collect():
        body = json.loads(row.request)
        assert body["request_id"] == row.request_id
        assert [r["position"] for r in body["reviews"]] == list(range(1, len(body["reviews"]) + 1))
        written |= {(row.request_id, r["position"]): r["text"] for r in body["reviews"]}
    found = {r.review_id: r for r in places.collect()}
    want = {f"r{i}": f"{title or ''}\n{comment or ''}" for i, (_, title, comment) in enumerate(rows)
            if f"{title or ''}{comment or ''}".strip()}
    assert {k: written[r.request_id, r.position] for k, r in found.items()} == want
    assert all(r.characters == len(want[k]) for k, r in found.items())
    assert len(written) == len(set(written.values())) == len(set(want.values()))
    sizes: dict[int, list[int]] = {}
    for (request, _), text in written.items():
        sizes.setdefault(request, []).append(len(text))
    assert all(sum(s) <= 100 or len(s) == 1 for s in sizes.values())
    lightest = sorted(map(sum, sizes.values()))
    assert lightest[0] + lightest[1] > 100


def test_requests_for_nothing(spark):
    places, requests = insight_requests(reviews_of(spark, [(5, "", " ")]))
    assert places.collect() == requests.collect() == []
