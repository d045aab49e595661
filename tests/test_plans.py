"""Plan shape: pushdown and pruning reach the scan, no cartesian products, Python only where
the HTML parse needs it, and results do not depend on partitioning."""

from __future__ import annotations

import contextlib
import io

import pytest

from feedbackflow.plans import cards, catalog, forum, reviews


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


ALL = {**{n: getattr(reviews, n) for n in reviews.__all__},
       **{n: getattr(catalog, n) for n in catalog.__all__},
       **{n: getattr(forum, n) for n in forum.__all__},
       **{n: getattr(cards, n) for n in cards.__all__}}
NO_FILE_SINKS = sorted(n for n in ALL if n not in ("raw_csv_roundtrip", "export_cleaned_csv"))


@pytest.mark.parametrize("name", NO_FILE_SINKS)
def test_no_cartesian_and_python_only_for_html(spark, small_dir, name):
    plan = _plan(ALL[name](spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    python_stages = ("PythonMapInArrow", "MapInArrow", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas", "MapInPandas")
    if name not in cards.__all__:
        assert not any(s in plan for s in python_stages), name


@pytest.mark.parametrize("name", NO_FILE_SINKS)
def test_every_window_has_a_partition_key(spark, small_dir, name):
    lines = _plan(ALL[name](spark, small_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line or "WindowGroupLimit [" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "Exchange SinglePartition" not in below, (name, line[:120])


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = reviews.main_categories(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<sku:string,category_path:string>" in plan


def test_stub_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(forum.flatten_comments(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_stub), Not(EqualTo(is_stub,true))]" in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(map(tuple, reviews.clean_reviews(spark, small_dir).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    many = sorted(map(tuple, reviews.clean_reviews(spark, small_dir).collect()), key=str)
    assert one == many


def test_community_filters_reach_the_scan(spark, small_dir):
    top = _plan(forum.ingest_forum_top_posts(spark, small_dir))
    assert "PushedFilters: [In(subreddit," in top or "In(subreddit, [" in top
    newest = _plan(forum.newest_posts(spark, small_dir))
    assert "EqualTo(subreddit,DurableKit)" in newest
