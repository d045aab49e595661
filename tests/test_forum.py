"""Comment tree order, caps and forum records on an invented thread."""

from __future__ import annotations

import random

from feedbackflow import schemas
from feedbackflow.operators import forum as fo

# Invented comment tree: a has replies a1 (with a1x) and a2, b has b1, and a stub.
TREE = [
    ("a", "p", None, 0, False), ("a1", "p", "a", 0, False), ("a1x", "p", "a1", 0, False),
    ("a2", "p", "a", 1, False), ("b", "p", None, 1, False), ("b1", "p", "b", 0, False),
    ("more", "p", None, 2, True), ("lost", "p", "nowhere", 0, False),
    ("other", "q", "a", 0, False),
]


def _comments(spark, rows=TREE):
    full = [(i, s, p, pos, stub, None if stub else ("u",), None if stub else f" {i}\t", 1, 1.0)
            for i, s, p, pos, stub in rows]
    return spark.createDataFrame(full, schemas.FORUM_COMMENTS)


def test_breadth_first_positions(spark):
    comments = fo.clean_landed_comments(_comments(spark))
    got = {r.comment_id: (r.position, r.depth)
           for r in fo.order_comment_tree(comments).collect()}
    assert got == {"a": (1, 1), "b": (2, 1), "a1": (3, 2), "a2": (4, 2), "b1": (5, 2),
                   "a1x": (6, 3)}


def test_caps(spark):
    comments = fo.clean_landed_comments(_comments(spark))
    for n, want in ((2, 2), (5, 5), (10, 6)):
        assert fo.first_comments(comments, n).count() == want


def test_depth_limit(spark):
    comments = fo.clean_landed_comments(_comments(spark))
    got = {r.comment_id for r in fo.order_comment_tree(comments, max_depth=2).collect()}
    assert got == {"a", "b", "a1", "a2", "b1"}


def test_repeated_rows_count_once(spark):
    comments = fo.clean_landed_comments(_comments(spark, TREE + TREE[:2]))
    assert fo.order_comment_tree(comments).count() == 6


def test_comment_record_and_zero_counter_posts(spark):
    posts = spark.createDataFrame(
        [("p", "C1", 1, "t", "u", 5, 3, 1.0, None, None),
         ("q", "C1", 2, "t", "u", 5, 0, 1.0, ("x",), "  body　")], schemas.FORUM_POSTS)
    comments = fo.clean_landed_comments(_comments(spark))
    kept = fo.comments_for_posts(comments, posts)
    assert {r.submission_id for r in kept.collect()} == {"p"}
    rec = fo.flatten_comments(comments, fo.post_communities(posts))
    row = [r for r in rec.collect() if r.comment_id == "a"][0]
    assert (row.author, row.body_raw, row.body_cleaned_basic, row.subreddit) == \
        ("u", " a\t", "a", "C1")
    p = {r.id: r for r in fo.flatten_posts(posts).collect()}
    assert (p["p"].author, p["p"].selftext_raw, p["p"].selftext_cleaned_basic) == \
        ("[deleted]", "", "")
    assert p["q"].selftext_cleaned_basic == "body"


def test_top_posts_ties_by_id(spark):
    posts = spark.createDataFrame(
        [(i, "C", n, "t", "u", s, 0, 1.0, None, None)
         for n, (i, s) in enumerate([("b", 5), ("a", 5), ("c", 9), ("d", 1)])],
        schemas.FORUM_POSTS)
    got = [(r.id, r.rank) for r in fo.top_posts(posts, 3).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]
    newest = [r.id for r in fo.newest_posts(posts, "C", 2).orderBy("rank").collect()]
    assert newest == ["a", "b"]


def test_ingest_forum_newest_without_community(spark):
    posts = spark.createDataFrame(
        [("p", "C1", 1, "t", "u", 5, 3, 2.0, ("x",), None),
         ("q", "C1", 2, "t", "u", 5, 0, 1.0, ("y",), None),
         ("r", "C2", 3, "t", "u", 5, 1, 3.0, ("z",), None)], schemas.FORUM_POSTS)
    post_rows, comment_rows = fo.ingest_forum(posts, _comments(spark), ["C1"], kind="new",
                                              n_posts=10, n_comments=5, with_community=False)
    assert sorted(r.id for r in post_rows.collect()) == ["p", "q"]
    assert "subreddit" not in post_rows.columns and "subreddit" not in comment_rows.columns
    assert comment_rows.count() == 5


def test_each_reply_has_one_place_under_a_comment_that_landed_twice(spark):
    rng = random.Random(6)
    for _ in range(3):
        # Made-up trees in which a comment may have landed under several parents.
        landed = {(f"c{k}", rng.choice([None, *(f"c{j}" for j in range(40))]), rng.randrange(4))
                  for k in range(40) for _ in range(rng.choice([1, 1, 2]))}
        first, level = {}, {c: (p,) for c, above, p in sorted(landed, key=str, reverse=True)
                            if above is None}
        for c, above, p in landed:
            if above is None:
                level[c] = min(level[c], (p,))
        while level:  # level by level, so a shorter path always comes first
            first.update(level)
            below = {}
            for c, above, p in landed:
                if above in level and c not in first:
                    path = (*level[above], p)
                    below[c] = min(below.get(c, path), path)
            level = below
        want = sorted((c, above or "", (*first[above], p) if above else (p,))
                      for c, above, p in landed
                      if above is None or (above in first and len(first[above]) < 10))
        comments = spark.createDataFrame(
            [(c, "s", above, p) for c, above, p in landed],
            "id string, submission_id string, parent_id string, sibling_pos int")
        got = sorted((r.comment_id, r.parent_id or "", tuple(r.path))
                     for r in fo.comment_levels(comments).collect())
        assert got == want


def test_chains_end_at_the_depth_limit(spark):
    chain = [(f"c{k}", "s", f"c{k - 1}" if k else None, 0) for k in range(20)]
    circle = [("x", "s", "y", 0), ("y", "s", "x", 0)]
    comments = spark.createDataFrame(
        chain + circle, "id string, submission_id string, parent_id string, sibling_pos int")
    for limit in (1, 2, 9, 10, 17):
        levels = fo.comment_levels(comments, limit).collect()
        assert sorted((r.depth, r.comment_id) for r in levels) == [
            (k + 1, f"c{k}") for k in range(limit)]
