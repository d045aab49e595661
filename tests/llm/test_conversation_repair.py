"""Conversation repair against a search over whole audit strings. All turns are made up."""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql import functions as F

from feedbackflow.llm.conversation_repair import (Audits, edited_turns, number_turns, plan_repairs,
                                                  repair_report, solve)


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Least cost, then least string, by exploring in just that order."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        heapq.heappush(heap, (cost + 2, audit + "I", at, follows[last]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if fault in (0, 3):
                own = cost + (fault == 3)
                heapq.heappush(heap, (own + 2, audit + "R", at + 1, follows[last]))
                if role == follows[last] or (role == "s" and not last):
                    heapq.heappush(heap, (own, audit + "K", at + 1, role))
    raise AssertionError("a conversation can always be emptied")


@pytest.mark.parametrize("modulus", [2**61 - 1, 7, 2])  # the small ones make hashes collide
def test_solver_matches_an_exhaustive_search(modulus):
    rng = random.Random(modulus)
    for _ in range(1500):
        turns = [(rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3]))
                 for _ in range(rng.randrange(12))]
        found = solve(turns, 0, Audits(modulus))
        assert min(found[state] for state in (0, 3) if state in found) == cheapest(turns)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    texts = ["Yes.", "No", "", " \t", "Why?", "Fine!", None]
    roles = ["user", "assistant", "system", None, "tool"]
    turns = [(rng.choice([1, 2, 3, None]), rng.choice([0, 1, 2, 5, None]), rng.choice(roles),
              rng.choice(texts), "x") for _ in range(60)]
    turns += [(9, k, roles[k % 2], f"{k}.", "x") for k in range(200)]  # most rows are one's
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, "
                                        "place string")


def test_segments_do_not_change_the_plan(rows):
    numbered = number_turns(rows)
    whole, cut = (
        {r["conv_id"]: tuple(r)[:8] for r in plan_repairs(numbered, size).collect()}
        for size in (10**6, 3))
    assert whole == cut and set(whole) == {1, 2, 3, 9, None}
    assert whole[9][6:] == (0, "K" * 200)


def test_repaired_conversations_are_sound(rows):
    numbered = number_turns(rows)
    turns = edited_turns(numbered, plan_repairs(numbered)).filter("edit <> 'D'")
    for r in turns.groupBy("conv_id").agg(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("position", "role"))), lambda t: t["role"][0:1]),
            "").alias("roles")).collect():
        pairs = r["roles"].removeprefix("s")
        assert pairs == "ua" * (len(pairs) // 2)


def test_report_of_a_small_conversation(spark, rows):
    small = spark.createDataFrame(
        [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "user", "And"), (1, 4, "x", "")],
        "conv_id long, turn long, role string, text string")
    found = repair_report(small).first()
    # One copy and the empty turn go; the last text breaks off and gets the other role.
    assert tuple(found)[:8] == (1, 2, 1, 1, 1, 3, 9, "KDRD")
    assert repair_report(rows.limit(0)).count() == 0
