"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from feedbackflow.session import pin


def _fingerprint(edges: DataFrame) -> Row:
    """The number of links and a checksum of them."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (``a``, ``b``): columns ``node`` and ``component``.

    The component is named by its smallest node. Two steps alternate until nothing changes: every
    node ties its larger neighbours to the smallest node it knows, then itself and its smaller
    ones. That halves distances, so a few passes do even for long chains, and links that already
    lead to the smallest node take one. A pass shuffles the links four times, each as two numbers.
    Only two numbers reach the driver in each pass.
    """
    edges = pin(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                .filter("high > low").distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        least = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            edges.select(F.col("low").alias("u"), F.col("high").alias("v"))).groupBy("u").agg(
            F.least("u", F.min("v")).alias("m"))
        large = edges.join(least, F.col("low") == F.col("u")).select("high", F.col("m").alias("low"))
        small = large.withColumn("m", F.min("low").over(Window.partitionBy("high"))).select(
            F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
        edges = pin(small.filter("high > low").distinct())
        before, now = now, _fingerprint(edges)
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
                               .distinct())
