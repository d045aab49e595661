"""Periodic runs against a scan over every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from feedbackflow.llm.periodic_runs import find_runs, periodic_runs, run_report


def scan(words: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng: random.Random, size: int, alphabet: int) -> list[int]:
    words = []
    while len(words) < size:
        unit = [rng.randrange(alphabet) for _ in range(rng.randrange(1, 60))]
        if rng.random() < 0.4:  # highly periodic parts inside a longer period
            unit = unit[:3] * rng.randrange(1, 12) + unit
        words += (unit * 6)[: rng.randrange(1, 6 * len(unit) + 1)]
    return words[:size]


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_runs_match_a_scan(alphabet):
    rng = random.Random(alphabet)
    for _ in range(300):
        words = looping(rng, rng.randrange(400), alphabet)
        assert find_runs(np.array(words, np.int64)) == scan(words)


def test_odd_documents_and_report(spark):
    loop = "a b c " * 9
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t", 5), (4, f"x {loop}y", 5), (4, f"x {loop}y", 5),
            (None, "one two", 5), (5, "a b c " * 7, 5), (6, "w " * 100_000, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs(documents)
    texts = {r["doc_id"]: r["collapsed"] for r in found.collect()}
    assert found.count() == len(rows)
    assert texts == {1: "", 2: "", 3: "", 4: "x a b c y", None: "one two",
                     5: " ".join(["a b c"] * 7), 6: "w"}
    report = {r["doc_id"]: r for r in run_report(found).collect()}
    best = report[4]
    assert (best["n_runs"], best["start"], best["length"], best["period"],
            best["exponent_milli"]) == (1, 1, 27, 3, 9000)
    assert best["runs_sha256"] == hashlib.sha256(b"1,27,3\n").hexdigest()
    assert report[5]["n_runs"] == 0 and report[5]["start"] is None
    assert report[1]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert run_report(periodic_runs(documents.limit(0))).count() == 0
