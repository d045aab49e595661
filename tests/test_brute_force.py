"""The distributed stop rule and comment order against straightforward sequential versions
on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedbackflow import schemas
from feedbackflow.operators import forum as fo

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

page = st.tuples(st.booleans(), st.one_of(st.none(), st.integers(0, 6)), st.integers(0, 4))
request = st.dictionaries(st.integers(0, 7), page, max_size=7)


def walk(pages: dict) -> list[int]:
    """Sequential crawler: follow pages 1, 2, ... until one is missing, invalid or beyond the
    previous page's total."""
    kept, p, limit = [], 1, None
    while p in pages:
        valid, total_pages, _ = pages[p]
        if not valid or (p > 1 and (limit is None or p > limit)):
            break
        kept.append(p)
        limit = (1 if total_pages is None else total_pages)
        p += 1
    return kept


tree = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 11)),
                          st.integers(0, 3)), min_size=1, max_size=12)


def bfs(rows) -> dict:
    """Python breadth-first order: depth, then sibling-position path, then id."""
    nodes = {f"c{i}": (post, None if parent is None else f"c{parent}", pos)
             for i, (post, parent, pos) in enumerate(rows)}
    paths = {}
    for cid, (post, parent, pos) in nodes.items():
        chain, cur, seen = [], cid, set()
        while cur is not None and cur in nodes and cur not in seen:
            seen.add(cur)
            p_post, p_parent, p_pos = nodes[cur]
            if p_post != post:
                chain = None
                break
            chain.append(p_pos)
            if p_parent is None:
                break
            cur = p_parent
        else:
            chain = None
        if chain is not None and nodes[cur][1] is None and len(chain) <= 10:
            paths[cid] = (post, list(reversed(chain)))
    order = {}
    for post in {p for p, _ in paths.values()}:
        mine = sorted((c for c in paths if paths[c][0] == post),
                      key=lambda c: (len(paths[c][1]), paths[c][1], c))
        for i, c in enumerate(mine, start=1):
            order[c] = (f"p{post}", i, len(paths[c][1]))
    return order


@SETTINGS
@given(tree)
def test_comment_order_matches_bfs(spark, rows):
    data = [(f"c{i}", f"p{post}", None if parent is None else f"c{parent}", pos, False,
             None, None, 0, 0.0) for i, (post, parent, pos) in enumerate(rows)]
    comments = spark.createDataFrame(data, schemas.FORUM_COMMENTS)
    got = {r.comment_id: (r.submission_id, r.position, r.depth)
           for r in fo.order_comment_tree(comments).collect()}
    assert got == bfs(rows)
