"""Forum jobs over landed posts and comment trees: records, listings, comment order, the
top-listing and newest-posts collections, previews and community reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedbackflow.functions import author_name, snippet, strip_text
from feedbackflow.operators import forum as fo
from feedbackflow.operators.emerging_words import emerging_words, forum_messages
from feedbackflow.sources import read_table

TOP_COMMUNITIES = ("DurableKit", "GlowRoutine", "RigBuilders")
TOP_POSTS_PER_COMMUNITY = 5000
TOP_COMMENTS_PER_POST = 10
NEWEST_COMMUNITY = "DurableKit"
NEWEST_POSTS = 1000
NEWEST_COMMENTS_PER_POST = 5
PREVIEW_POSTS = 5
PREVIEW_COMMENTS = 2


def _posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed posts, exact repeats once."""
    return read_table(spark, source_dir, "forum_posts").distinct()


def _comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed comments without stubs and exact repeats."""
    return fo.clean_landed_comments(read_table(spark, source_dir, "forum_comments"))


def flatten_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed post (repeats once) as a posts record."""
    return fo.flatten_posts(_posts(spark, source_dir))


def flatten_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed comment (stubs and repeats dropped) as a comments record."""
    communities = fo.post_communities(read_table(spark, source_dir, "forum_posts"))
    return fo.flatten_comments(_comments(spark, source_dir), communities)


def top_posts_per_community(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top posts by score of every community."""
    top = fo.top_posts(_posts(spark, source_dir), TOP_POSTS_PER_COMMUNITY)
    return top.select("subreddit", F.col("rank").cast("int"), "id", "score")


def newest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest posts of the chosen community."""
    top = fo.newest_posts(_posts(spark, source_dir), NEWEST_COMMUNITY, NEWEST_POSTS)
    return top.select(F.col("rank").cast("int"), "id", "created_utc", "title")


def listing_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """First five posts of each community's landed listing."""
    head = fo.listing_head(_posts(spark, source_dir), PREVIEW_POSTS)
    return head.select("subreddit", F.col("rank").cast("int"), "id", "listing_pos", "title")


def comment_tree_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breadth-first position and depth of every reachable comment."""
    tree = fo.order_comment_tree(_comments(spark, source_dir))
    return tree.select("submission_id", F.col("position").cast("int"), "comment_id",
                       "parent_id", F.col("depth").cast("int"))


def first_comments_per_post(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten comments of every post in breadth-first order."""
    first = fo.first_comments(_comments(spark, source_dir), TOP_COMMENTS_PER_POST)
    return first.select("submission_id", F.col("position").cast("int"), "comment_id")


def comments_for_kept_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments of posts that report comments, with the post's community."""
    joined = fo.comments_for_posts(_comments(spark, source_dir),
                                   read_table(spark, source_dir, "forum_posts"))
    return joined.select(F.col("id").alias("comment_id"), "submission_id", "subreddit")


def _top_listing_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    chosen = fo.filter_communities(_posts(spark, source_dir), TOP_COMMUNITIES)
    return fo.top_posts(chosen, TOP_POSTS_PER_COMMUNITY)


def ingest_forum_top_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts records of the chosen communities' top listings."""
    return fo.flatten_posts(_top_listing_posts(spark, source_dir))


def ingest_forum_top_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten comments of each post kept by the top listings."""
    first = fo.first_comments_of(_top_listing_posts(spark, source_dir),
                               _comments(spark, source_dir), TOP_COMMENTS_PER_POST)
    return fo.flatten_comments(first).select(
        "comment_id", "submission_id", "author", "body_raw", "body_cleaned_basic", "score",
        "created_utc", "subreddit")


def forum_ingest_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts, comments and reported comment counters per chosen community."""
    posts = ingest_forum_top_posts(spark, source_dir)
    comments = ingest_forum_top_comments(spark, source_dir)
    per_posts = posts.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("num_comments").alias("reported_comments"))
    per_comments = comments.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"))
    names = spark.createDataFrame([(c,) for c in TOP_COMMUNITIES], "subreddit string")
    out = names.join(per_posts, "subreddit", "left").join(per_comments, "subreddit", "left")
    return out.select(
        "subreddit",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("reported_comments", F.lit(0)).cast("long").alias("reported_comments"))


def ingest_forum_newest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest posts of one community with their first five comments, without a community
    column; a post without kept comments gives one row with comment_rank 0."""
    posts = fo.newest_posts(_posts(spark, source_dir), NEWEST_COMMUNITY, NEWEST_POSTS)
    first = fo.first_comments_of(posts, _comments(spark, source_dir), NEWEST_COMMENTS_PER_POST)
    comment_cols = first.select(
        F.col("submission_id").alias("post_id"),
        F.col("position").cast("int").alias("comment_rank"),
        F.col("id").alias("comment_id"),
        author_name("author").alias("comment_author"),
        F.coalesce(F.col("body"), F.lit("")).alias("body_raw"),
        strip_text("body").alias("body_cleaned_basic"), "score")
    post_cols = posts.select(F.col("id").alias("post_id"),
                             F.col("created_utc").alias("post_created_utc"),
                             author_name("author").alias("post_author"),
                             strip_text("selftext").alias("post_selftext_cleaned"))
    out = post_cols.join(comment_cols, "post_id", "left")
    return out.select("post_id", "post_created_utc", "post_author", "post_selftext_cleaned",
                      F.coalesce("comment_rank", F.lit(0)).cast("int").alias("comment_rank"),
                      "comment_id", "comment_author", "body_raw", "body_cleaned_basic", "score")


def _latest_newest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    chosen = fo.filter_communities(_posts(spark, source_dir), (NEWEST_COMMUNITY,))
    return fo.newest_posts(fo.latest_listed(chosen), NEWEST_COMMUNITY, NEWEST_POSTS)


def ingest_forum_newest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full posts records of one community's newest posts, each post id once."""
    return fo.flatten_posts(_latest_newest_posts(spark, source_dir), with_community=False)


def ingest_forum_newest_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full comments records: the first five comments of each of those posts."""
    first = fo.first_comments_of(_latest_newest_posts(spark, source_dir),
                                 _comments(spark, source_dir), NEWEST_COMMENTS_PER_POST)
    return fo.flatten_comments(first).drop("subreddit")


def forum_hot_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five posts of a community's landed listing with snippets and their first
    two comments rendered as 'author: body...'."""
    chosen = fo.filter_communities(_posts(spark, source_dir), (NEWEST_COMMUNITY,))
    head = fo.listing_head(chosen, PREVIEW_POSTS, rank_col="post_rank")
    first = fo.first_comments_of(head, _comments(spark, source_dir), PREVIEW_COMMENTS)
    rendered = first.select(
        "submission_id", "position",
        F.concat(author_name("author"), F.lit(": "),
                 snippet("body", 150, "..."), ).alias("text"))
    pivoted = rendered.groupBy("submission_id").agg(
        F.max(F.when(F.col("position") == 1, F.col("text"))).alias("comment_1"),
        F.max(F.when(F.col("position") == 2, F.col("text"))).alias("comment_2"))
    out = head.join(pivoted, head["id"] == pivoted["submission_id"], "left")
    return out.select(
        F.col("post_rank").cast("int"), "id", "score", "num_comments",
        snippet("title", 50, "...").alias("title_snippet"),
        snippet("selftext", 200, "", empty="[No selftext]").alias("selftext_snippet"),
        "comment_1", "comment_2")


def _attached_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-stub distinct comments tagged with the community of their post (inner join)."""
    communities = fo.post_communities(read_table(spark, source_dir, "forum_posts"))
    return _comments(spark, source_dir).join(communities, "submission_id", "inner")


def top_forum_authors(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Most active named authors per community over posts and comments."""
    name = F.col("author.name")
    posts = (_posts(spark, source_dir).filter(name.isNotNull())
             .select("subreddit", name.alias("author"), F.lit(1).alias("p"), F.lit(0).alias("c")))
    comments = (_attached_comments(spark, source_dir).filter(name.isNotNull())
                .select("subreddit", name.alias("author"), F.lit(0).alias("p"),
                        F.lit(1).alias("c")))
    counts = posts.unionByName(comments).groupBy("subreddit", "author").agg(
        F.sum("p").cast("long").alias("posts"), F.sum("c").cast("long").alias("comments"))
    ranked = fo.first_per_group(counts, ["subreddit"],
                                [F.desc(F.col("posts") + F.col("comments")), F.asc("author")], n)
    return ranked.select("subreddit", F.col("rank").cast("int"), "author", "posts", "comments")


def median_scores(posts: DataFrame) -> DataFrame:
    """Lower median score per community, from counts per score instead of all scores; null where
    no post has a score."""
    counts = posts.groupBy("subreddit", "score").agg(F.count("score").alias("n"))
    by_community = Window.partitionBy("subreddit")
    ranked = counts.withColumns({
        "upto": F.sum("n").over(by_community.orderBy("score")),
        "all": F.sum("n").over(by_community)})
    half = F.when((F.col("n") > 0) & (2 * F.col("upto") >= F.col("all")), F.col("score"))
    return ranked.groupBy("subreddit").agg(F.min(half).cast("long").alias("median_score"))


def community_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per community: posts, text posts, score mean and median, counters, comments."""
    posts = _posts(spark, source_dir)
    per_posts = posts.join(median_scores(posts), "subreddit").groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("selftext").isNotNull() & (F.col("selftext") != "")).alias("text_posts"),
        F.avg("score").alias("avg_score"),
        F.first("median_score").alias("median_score"),
        F.sum("num_comments").cast("long").alias("reported_comments"),
        F.count_if(F.col("author").isNull()).alias("deleted_authors"))
    landed = _attached_comments(spark, source_dir).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("landed_comments"))
    out = per_posts.join(landed, "subreddit", "left")
    return out.select("subreddit", "posts", "text_posts", "avg_score", "median_score",
                      "reported_comments",
                      F.coalesce("landed_comments", F.lit(0)).cast("long").alias("landed_comments"),
                      "deleted_authors")


def comment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per post: landed comments and stubs against the forum's own counter, and tree depth."""
    posts = _posts(spark, source_dir)
    latest = posts.groupBy("id").agg(
        F.max_by("num_comments", "listing_pos").alias("reported"))
    raw = read_table(spark, source_dir, "forum_comments")
    counts = raw.groupBy("submission_id").agg(
        F.count_distinct(F.when(~F.col("is_stub"), F.col("id"))).alias("landed"),
        F.count_distinct(F.when(F.col("is_stub"), F.col("id"))).alias("stubs"))
    depth = (fo.comment_levels(_comments(spark, source_dir))
             .groupBy("submission_id").agg(F.max("depth").alias("max_depth")))
    out = (latest.join(counts, latest["id"] == counts["submission_id"], "left")
           .drop("submission_id")
           .join(depth, latest["id"] == depth["submission_id"], "left"))
    return out.select("id", F.col("reported").cast("long"),
                      F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
                      F.coalesce("stubs", F.lit(0)).cast("long").alias("stubs"),
                      F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"))


def approx_commenters_per_community(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct comment authors per community from a HyperLogLog++ sketch; a deleted author
    counts as the one name '[deleted]'."""
    attached = _attached_comments(spark, source_dir)
    return attached.groupBy("subreddit").agg(
        F.count_distinct("id").alias("comments"),
        F.approx_count_distinct(author_name("author"), 0.01).alias("approx_authors"))


def find_emerging_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per community and month, the words used much more than in the year before."""
    return emerging_words(forum_messages(_posts(spark, source_dir), _comments(spark, source_dir)))


__all__ = [
    "find_emerging_words",
    "flatten_posts",
    "flatten_comments",
    "top_posts_per_community",
    "newest_posts",
    "listing_head",
    "comment_tree_order",
    "first_comments_per_post",
    "comments_for_kept_posts",
    "ingest_forum_top_posts",
    "ingest_forum_top_comments",
    "forum_ingest_totals",
    "ingest_forum_newest",
    "ingest_forum_newest_posts",
    "ingest_forum_newest_comments",
    "forum_hot_preview",
    "top_forum_authors",
    "community_activity",
    "comment_coverage",
    "approx_commenters_per_community",
]
