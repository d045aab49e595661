"""Requests to a generative model: every distinct review text once, in few requests of limited size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.operators.enrichment import NOT_BLANK
from feedbackflow.session import pin, store

MAX_CHARACTERS = 20_000
QUESTION = ("For each numbered customer review, state its sentiment (positive, neutral or negative) and "
            "its main topic in at most three words. Answer with one JSON object per review: "
            '{"position": ..., "sentiment": ..., "topic": ...}.')


def fill_requests(limit: int):
    """A ``mapInPandas`` function that deals ``item, characters`` rows to numbered groups in one pass.

    A group is closed only when more than half full: an item that doesn't fit into a lighter one is
    itself longer than half the limit and goes alone. So each task leaves at most one light group,
    and any two others are too large to be merged."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, following, total, count = 0, 1, 0, 0
        for batch in batches:
            groups, places = [], []
            for characters in batch["characters"]:
                if total + characters > limit and 2 * total > limit:
                    current, following, total, count = following, following + 1, 0, 0
                if total + characters > limit:
                    groups.append(following)
                    places.append(1)
                    following += 1
                    continue
                total += characters
                count += 1
                groups.append(current)
                places.append(count)
            yield batch.assign(group=pd.Series(groups, dtype="int64", index=batch.index),
                               place=pd.Series(places, dtype="int32", index=batch.index))
    return fill


def pack_texts(texts: DataFrame, limit: int = MAX_CHARACTERS) -> DataFrame:
    """``text_key, request_id, position`` for distinct ``text_key, characters`` rows. A longer text than
    ``limit`` has a request of its own, and no two requests could be merged within the limit.

    Each task packs its own texts. Only its one light request, a single row, meets those of the other
    tasks: joined from the lightest up, and the last with the smallest full one if that has room."""
    fill = fill_requests(limit)
    packed = pin(texts.select("text_key", F.col("characters").cast("long")).repartition("text_key")
                 .sortWithinPartitions("text_key").mapInPandas(
        fill, "text_key string, characters long, group long, place int").select(
        "text_key", "characters", "place",
        F.shiftleft(F.spark_partition_id().cast("long"), 40).bitwiseOR(F.col("group")).alias("_request")))
    sizes = packed.groupBy("_request").agg(F.sum("characters").alias("characters"),
                                           F.count(F.lit(1)).alias("_texts"))
    is_light = 2 * F.col("characters") <= limit
    smallest = sizes.filter(~is_light).orderBy("characters", "_request").limit(1)
    merged = sizes.filter(is_light).unionByName(smallest).coalesce(1).sortWithinPartitions(
        "characters", "_request").mapInPandas(
        fill, "_request long, characters long, _texts long, group long, place int")
    earlier = Window.partitionBy("group").orderBy("place")
    moves = merged.select(
        "_request", F.first("_request").over(earlier).alias("request_id"),
        (F.sum("_texts").over(earlier) - F.col("_texts")).alias("_shift"))
    return packed.join(moves, "_request", "left").select(
        "text_key", F.coalesce("request_id", "_request").alias("request_id"),
        (F.col("place") + F.coalesce("_shift", F.lit(0))).cast("int").alias("position"))


def insight_requests(cleaned: DataFrame, limit: int = MAX_CHARACTERS) -> tuple[DataFrame, DataFrame]:
    """Where each review's text is asked about (``review_id, request_id, position, characters``), and the
    requests themselves (``request_id, request``), each one a JSON line.

    A text is title, line break and comment, unchanged. Reviews with equal texts share one place;
    those with nothing but white space are left out."""
    title, comment = (F.coalesce(F.col(c), F.lit("")) for c in ("review_title", "review_comment"))
    text = F.concat(title, F.lit("\n"), comment)
    reviews = store(cleaned.select("review_id", text.alias("text")).filter(
        F.col("text").rlike(NOT_BLANK)).select(
        "review_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_key"),
        F.length("text").alias("characters"), "text"), "insight_texts")
    places = pin(pack_texts(reviews.select("text_key", "characters").distinct(), limit))
    assigned = reviews.select("review_id", "text_key", "characters").join(places, "text_key").select(
        "review_id", "request_id", "position", "characters")
    texts = reviews.groupBy("text_key").agg(F.min("text").alias("text"))
    requests = texts.join(places, "text_key").groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "text"))).alias("reviews")).select(
        "request_id", F.to_json(F.struct("request_id", F.lit(QUESTION).alias("question"), "reviews"))
        .alias("request"))
    return assigned, requests
