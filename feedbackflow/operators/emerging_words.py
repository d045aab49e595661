"""Words that a community suddenly uses more than in the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.functions import utc_date
from feedbackflow.operators.insights import WORD_PATTERN
from feedbackflow.operators.ranking import first_per_group

EARLIER_MONTHS = 12


def forum_messages(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments as ``subreddit, created_utc, text``. A comment counts in every community that
    holds its post; one without a post is left out."""
    def text(name: str):
        return F.coalesce(F.col(name), F.lit(""))

    places = posts.select(F.col("id").alias("submission_id"), "subreddit").distinct()
    return posts.select("subreddit", "created_utc", F.concat_ws("\n", text("title"), text("selftext"))
                        .alias("text")).unionByName(
        comments.join(places, "submission_id").select("subreddit", "created_utc", text("body").alias("text")))


def emerging_words(messages: DataFrame, n: int = 20, months: int = EARLIER_MONTHS) -> DataFrame:
    """Per community and UTC month, the ``n`` words whose share of messages rose most over their share in
    the ``months`` calendar months before. A word counts once a message.

    Messages without a time are left out, as are months with no message in the months before. Each
    message also counts under a null word, which gives the totals in the same aggregation; afterwards
    a word has at most one row a month, so no window grows with the messages."""
    day = utc_date(F.timestamp_seconds("created_utc"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0)))
    counts = messages.filter("created_utc IS NOT NULL").select(
        "subreddit", F.trunc(day, "month").alias("month"),
        F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word")).groupBy(
        "subreddit", "month", "word").agg(F.count(F.lit(1)).alias("messages"))
    month_number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("subreddit", "word").orderBy("_month").rangeBetween(-months, -1)
    counts = counts.withColumn("_month", month_number).withColumn(
        "_earlier", F.coalesce(F.sum("messages").over(before), F.lit(0)))
    totals = counts.filter("word IS NULL AND _earlier > 0").select(
        "subreddit", "month", F.col("messages").alias("_all"), F.col("_earlier").alias("_all_earlier"))
    shares = counts.filter("word IS NOT NULL").join(totals, ["subreddit", "month"]).select(
        "subreddit", "month", "word", "messages", (F.col("messages") / F.col("_all")).alias("share"),
        (F.col("_earlier") / F.col("_all_earlier")).alias("earlier_share"))
    rise = F.round(F.col("share") - F.col("earlier_share"), 9)
    top = first_per_group(shares.filter(rise > 0), ["subreddit", "month"], [rise.desc(), F.asc("word")], n)
    return top.select("subreddit", "month", F.col("rank").cast("int"), "word", "messages", "share",
                      "earlier_share")
