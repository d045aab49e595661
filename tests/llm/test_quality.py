"""Quality rules: held-out accuracy on made-up texts, rule reading, and odd tables."""

from __future__ import annotations

import random

import pytest

from feedbackflow.llm.quality import STATISTICS, describe, score_documents, tree_rules


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(80)]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    return [" ".join(f"{w.upper()}!!" for w in words), " | ".join(words[:20]),
            " ".join(words[:3] * 25)][kind]


def test_separates_texts_it_has_not_seen(spark):
    rng = random.Random(3)
    quality = {k: int(rng.random() < 0.8) for k in range(600)}
    documents = spark.createDataFrame([(k, _text(rng, bool(q)), "x") for k, q in quality.items()],
                                      "doc_id long, text string, words string")
    labels = spark.createDataFrame(list(quality.items()), "doc_id long, quality int")
    rows = score_documents(documents, labels).collect()
    assert len(rows) == 600 and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["held_out"]]
    assert len(unseen) > 80
    assert sum(r["predicted"] == quality[r["doc_id"]] for r in unseen) >= 0.97 * len(unseen)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "some text"), (3, "w " * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    for known, score in ((labels.limit(0), 0.5), (labels, 2 / 3)):
        found = score_documents(documents, known).collect()
        assert len(found) == len(rows)
        assert all(r["score"] == pytest.approx(score) for r in found)
    assert score_documents(documents.limit(0), labels).count() == 0


def test_statistics_of_a_text():
    values = dict(zip(STATISTICS, describe(b"AB ab ab 12|!\n# $."), strict=True))
    assert values["words"] == 6 and values["distinct_share"] == 5 / 6
    assert values["upper_share"] == 2 / 18 and values["symbol_share"] == 2 / 18
    assert values["repeated_next"] == 1 / 6 and values["stops_a_word"] == 1 / 6


def test_every_path_of_a_tree_is_a_rule():
    forest = """  Tree 0 (weight 1.0):
    If (feature 0 <= 3.0)
     If (feature 2 <= 0.5)
      Predict: 0.0
     Else (feature 2 > 0.5)
      Predict: 1.0
    Else (feature 0 > 3.0)
     Predict: 1.0
"""
    assert tree_rules(forest) == [
        "words <= 3.0D", "upper_share <= 0.5D AND words <= 3.0D",
        "upper_share > 0.5D AND words <= 3.0D", "words > 3.0D"]
