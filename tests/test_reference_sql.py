"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from feedbackflow.plans import catalog, forum, reference_sql, reviews, streams
from tests.compare import assert_same_rows, duck_rows

JOBS = {**{n: getattr(reviews, n) for n in reviews.__all__},
        **{n: getattr(catalog, n) for n in catalog.__all__},
        **{n: getattr(forum, n) for n in forum.__all__},
        **{n: getattr(streams, n) for n in streams.__all__}}


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, mid_dir, name):
    df = JOBS[name](spark, mid_dir)
    assert_same_rows(df.collect(), duck_rows(mid_dir, reference_sql.QUERIES[name]), df.columns)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql_on_dirty_tables(spark, data_root, name):
    """The same comparison on a small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    df = JOBS[name](spark, odd)
    assert_same_rows(df.collect(), duck_rows(odd, reference_sql.QUERIES[name]), df.columns)
