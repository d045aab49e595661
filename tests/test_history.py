"""Review history against a plain walk through the changes, in any batching. Rows are made up."""

from __future__ import annotations

import os
import random
import tempfile

from feedbackflow import schemas
from feedbackflow.operators.cleaning import clean_reviews
from feedbackflow.operators.history import VALUES
from feedbackflow.plans import streams
from feedbackflow.plans.reviews import refresh_cleaned_reviews
from feedbackflow.sources import StoredTable, read_table


def _made_up(rng: random.Random):
    def review(k):
        return (k, "7", rng.choice(["A", "a ", None]), "c", rng.choice([1.0, 2.0]), "n", "2024-01-01")
    ids = [f"r{k}" for k in range(12)]
    reviews = [review(k) for k in ids[:8]]
    changes = []
    for number in range(120):
        gone, k = rng.random() < 0.3, rng.choice([*ids, None])
        changes.append((number, gone, k, *((None,) * 6 if gone else review(k)[1:])))
    return reviews, changes


def _walk(reviews, changes):
    """Versions of each review as (from, to, withdrawn, title, rating)."""
    states = {}
    for k, _, title, _, rating, *_ in reviews:
        states[k] = [[None, None, False, (title or "").strip().lower(), int(rating)]]
    for number, gone, k, _, title, _, rating, *_ in sorted(changes, key=lambda c: c[0]):
        if k is None:
            continue
        own = states.setdefault(k, [])
        new = [True, None, None] if gone else [False, (title or "").strip().lower(), int(rating)]
        if new == (own[-1][2:] if own else [True, None, None]):
            continue
        if own:
            own[-1][1] = number
        own.append([number, None, *new])
    return {(k, v): tuple(s) for k, own in states.items() for v, s in enumerate(own, 1)}


def _land(spark, folder, name, rows, parts=1):
    for part in range(parts):
        spark.createDataFrame(rows[part::parts], schemas.TABLES[name]).coalesce(1).write.mode(
            "append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_history_matches_a_walk_with_late_changes_and_a_restart(spark):
    folder, root = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="history-")
    rng = random.Random(9)
    reviews, changes = _made_up(rng)
    shuffled = rng.sample(changes, len(changes))
    _land(spark, folder, "reviews", reviews)
    _land(spark, folder, "review_changes", shuffled[:80], parts=3)

    def history():
        rows = streams.build_review_history(spark, folder, root, files_per_batch=1).collect()
        return {(r.review_id, r.version): (r.from_change, r.to_change, r.is_withdrawn,
                                           r.review_title, r.review_rating) for r in rows}

    assert history() == _walk(reviews, shuffled[:80])
    _land(spark, folder, "review_changes", shuffled[80:])
    assert history() == _walk(reviews, changes) == history()
    lost = StoredTable(spark, os.path.join(root, "quarantine"), schemas.TABLES["review_changes"])
    loose = spark.read.parquet(*[f"{root}/quarantine/{n}" for n in lost.folder.names()
                                 if n.startswith("batch-")])
    assert sorted(r.change_id for r in loose.collect()) == [c[0] for c in changes if c[2] is None]


def test_current_states_agree_with_the_refreshed_table(spark, small_dir):
    history = streams.build_review_history(spark, small_dir)
    current = history.filter("to_change IS NULL AND NOT is_withdrawn").select("review_id", *VALUES)
    refreshed = refresh_cleaned_reviews(spark, small_dir).filter("review_id IS NOT NULL").select(
        "review_id", *VALUES)
    assert current.exceptAll(refreshed).isEmpty() and refreshed.exceptAll(current).isEmpty()
    first = history.filter("from_change IS NULL").select("review_id", *VALUES)
    landed = clean_reviews(read_table(spark, small_dir, "reviews"), read_table(
        spark, small_dir, "products")).filter("review_id IS NOT NULL").select("review_id", *VALUES)
    assert first.exceptAll(landed).isEmpty() and landed.exceptAll(first).isEmpty()
