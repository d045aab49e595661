"""Forum collection re-expressed over landed posts and comment trees.

Listings become ranked windows (top by score, newest, landed order), comment trees become an
adjacency table whose paths double in length with each self-join, and the post and comment records
are plain projections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedbackflow.functions import author_name, strip_text
from feedbackflow.operators.ranking import first_per_group, rank_within_groups
from feedbackflow.session import pin

POST_FIELDS = ["id", "title", "url", "score", "num_comments", "created_utc"]
COMMENT_FIELDS = ["comment_id", "submission_id", "author", "body_raw", "body_cleaned_basic",
                  "score", "created_utc", "subreddit"]


def filter_communities(posts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Posts of the chosen communities (exact, case-sensitive names)."""
    return posts.filter(F.col("subreddit").isin(*names))


def drop_comment_stubs(comments: DataFrame) -> DataFrame:
    """Discard "load more" placeholders."""
    return comments.filter(~F.col("is_stub"))


def flatten_posts(posts: DataFrame, with_community: bool = True) -> DataFrame:
    """The posts record: author name (or '[deleted]'), raw body ('' when null) and the body
    stripped of Unicode whitespace at both ends."""
    raw = F.coalesce(F.col("selftext"), F.lit(""))
    cols = [*POST_FIELDS, author_name("author").alias("author")]
    if with_community:
        cols.append("subreddit")
    return posts.select(*cols, raw.alias("selftext_raw"),
                        strip_text("selftext").alias("selftext_cleaned_basic"))


def post_communities(posts: DataFrame) -> DataFrame:
    """``submission_id`` and ``subreddit`` of every post id, to tag comments with their community.
    A post id found in several communities gets the smallest name, so no comment is repeated."""
    return posts.groupBy(F.col("id").alias("submission_id")).agg(
        F.min("subreddit").alias("subreddit"))


def flatten_comments(comments: DataFrame, communities: DataFrame | None = None) -> DataFrame:
    """The comments record; with ``communities`` each comment carries its post's subreddit
    (null when the post is unknown)."""
    out = comments.select(
        F.col("id").alias("comment_id"), "submission_id",
        author_name("author").alias("author"),
        F.coalesce(F.col("body"), F.lit("")).alias("body_raw"),
        strip_text("body").alias("body_cleaned_basic"), "score", "created_utc",
        *[c for c in ("subreddit",) if c in comments.columns])
    if communities is None:
        return out
    return out.join(communities, "submission_id", "left").select(*COMMENT_FIELDS)


def comments_for_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments of posts whose counter reports any comments, each paired with the post's
    community; comments under a zero counter are ignored even when landed."""
    kept = (posts.filter(F.col("num_comments") > 0)
            .select(F.col("id").alias("submission_id"), "subreddit").distinct())
    return comments.join(kept, "submission_id", "inner")


def top_posts(posts: DataFrame, n: int = 5000, rank_col: str = "rank") -> DataFrame:
    """All-time top ``n`` posts per community by score (ties by id). A dominant community is
    split into hash buckets first when ``n`` is large, so no task ranks all of its posts."""
    return first_per_group(posts, ["subreddit"], [F.desc("score"), F.asc("id")], n, rank_col)


def newest_posts(posts: DataFrame, community: str, n: int = 1000,
                 rank_col: str = "rank") -> DataFrame:
    """Newest ``n`` posts of one community (ties by id), ranked 1..n. The rank is taken per
    community, so Spark keeps at most ``n`` rows per task before the shuffle."""
    chosen = posts.filter(F.col("subreddit") == community)
    return first_per_group(chosen, ["subreddit"], [F.desc("created_utc"), F.asc("id")], n,
                           rank_col)


def listing_head(posts: DataFrame, n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` posts of each community's landed listing, by listing position."""
    return first_per_group(posts, ["subreddit"], [F.asc("listing_pos"), F.asc("id")], n,
                           rank_col)


def latest_listed(posts: DataFrame) -> DataFrame:
    """Of rows with one post id in a community, the one listed last."""
    best = posts.groupBy("subreddit", "id").agg(
        F.max_by(F.struct(*[c for c in posts.columns if c not in ("subreddit", "id")]),
                 "listing_pos").alias("_p"))
    return best.select("subreddit", "id", "_p.*").select(*posts.columns)


def first_paths(comments: DataFrame, max_depth: int) -> DataFrame:
    """``submission_id``, ``comment_id`` and ``path`` of every comment within ``max_depth`` levels.

    ``path`` holds the sibling positions from the top-level ancestor down. A comment that landed in
    several places has its first path: the shortest, then the least. Each round joins what is known
    of every path with what is known of the ancestor it ends at, which doubles its length, so four
    rounds cover sixteen levels. ``above`` is that ancestor, null once the top level is reached.
    """
    def least(paths: DataFrame) -> DataFrame:
        return paths.groupBy("submission_id", "comment_id", "above").agg(
            F.min(F.struct(F.size("path").alias("depth"), "path"))["path"].alias("path"))

    known = pin(least(comments.select("submission_id", "comment_id", F.col("parent_id").alias(
        "above"), F.array("sibling_pos").alias("path"))))
    reached = 1
    while reached < max_depth:
        ancestors = known.select("submission_id", F.col("comment_id").alias("above"),
                                 F.col("above").alias("_next"), F.col("path").alias("_before"))
        longer = known.join(ancestors, ["submission_id", "above"]).select(
            "submission_id", "comment_id", F.col("_next").alias("above"),
            F.concat("_before", "path").alias("path"))
        known = pin(least(known.filter("above IS NULL").unionByName(longer)))
        reached *= 2
    return known.filter("above IS NULL").drop("above")


def comment_levels(comments: DataFrame, max_depth: int = 10,
                   materialize: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Comments reachable from a top-level comment of the same post, with ``depth`` (top level
    is 1) and ``path``, the sibling positions from the top-level ancestor down.

    A reply to a comment that landed in several places follows that comment's first path, so it has
    one place itself. Comments deeper than ``max_depth`` or whose parent chain never reaches a
    top-level comment are left out. The lean adjacency table is checkpointed once to the shared
    checkpoint folder, so later steps read it instead of re-running its lineage.
    """
    lean = comments.select(F.col("id").alias("comment_id"), "submission_id", "parent_id",
                           "sibling_pos", *carry)
    if materialize:
        lean = pin(lean)
    columns = ["submission_id", "comment_id", "parent_id"]
    own = F.array("sibling_pos")
    top = lean.filter("parent_id IS NULL").select(*columns, own.alias("path"), *carry)
    if max_depth > 1:
        parents = first_paths(lean, max_depth - 1).select(
            "submission_id", F.col("comment_id").alias("parent_id"), F.col("path").alias("_above"))
        replies = lean.join(parents, ["submission_id", "parent_id"]).select(
            *columns, F.concat("_above", own).alias("path"), *carry)
        top = top.unionByName(replies.filter(F.size("path") <= max_depth))
    return top.select(*columns, F.size("path").alias("depth"), "path", *carry)


def order_comment_tree(comments: DataFrame, max_depth: int = 10,
                       limit: int | None = None, materialize: bool = True,
                       carry: Sequence[str] = ()) -> DataFrame:
    """Breadth-first order of each post's comments: by depth, then by sibling path compared
    element by element. Adds 1-based ``position``.

    With ``limit`` only the first ``limit`` comments per post are kept: the first n comments
    lie within n levels, so fewer rounds run, and the rank filter lets Spark cut each post to
    ``limit`` rows per task before the shuffle. Without it every comment is ranked with a
    range-partitioned rank, so a post holding most comments is spread over many tasks.
    """
    depth = max_depth if limit is None else limit
    tree = comment_levels(comments, depth, materialize, carry)
    order = ["depth", "path", "comment_id", *carry]
    if limit is not None:
        return first_per_group(tree, ["submission_id"], order, limit, rank_col="position")
    return rank_within_groups(tree, "submission_id", order, rank_col="position")


def first_comments(comments: DataFrame, n: int = 10, max_depth: int = 10,
                   materialize: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """First ``n`` comments of each post in breadth-first order (not ranked by score)."""
    return order_comment_tree(comments, max_depth, limit=n, materialize=materialize,
                              carry=carry)


def clean_landed_comments(comments: DataFrame) -> DataFrame:
    """Landed comments without stubs and exact repeats."""
    return drop_comment_stubs(comments).distinct()


def listing(posts: DataFrame, kind: str = "top", n: int = 5000,
            community: str | None = None) -> DataFrame:
    """One of the three listings a collector walks: ``top`` (all-time by score), ``new``
    (newest, one community) or ``hot`` (landed listing order), ranked in ``rank``."""
    if kind == "top":
        return top_posts(posts, n)
    if kind == "new":
        return newest_posts(posts, community, n)
    if kind == "hot":
        return listing_head(posts, n)
    raise ValueError(f"unknown listing {kind!r}")


def first_comments_of(posts: DataFrame, comments: DataFrame, n: int) -> DataFrame:
    """The first ``n`` breadth-first comments (full landed rows plus ``position`` and the post's
    ``subreddit``) of the posts whose counter reports comments."""
    kept = pin(posts.filter(F.col("num_comments") > 0).select(
        F.col("id").alias("submission_id"), "subreddit").distinct())
    # The selected posts' comments are read by every tree level and by the final join, so
    # they are pinned once; the tree then needs no second checkpoint.
    # A small version number travels through the tree in place of the content, so two landed
    # versions of one comment id each keep their own position.
    theirs = comments.join(kept.select("submission_id"), "submission_id", "left_semi")
    versions = Window.partitionBy("submission_id", "id").orderBy(
        F.coalesce("body", F.lit("")), F.asc_nulls_last("score"), F.asc_nulls_last("created_utc"),
        author_name("author").asc_nulls_last(), F.xxhash64(*comments.columns))
    theirs = pin(theirs.withColumn("_version", F.row_number().over(versions)))
    carry = ["_version"]
    order = first_comments(theirs, n, materialize=False, carry=carry).select(
        "submission_id", F.col("comment_id").alias("id"), "_version", "position")
    full = (theirs.join(order, ["submission_id", "id", "_version"], "inner")
            .drop(*carry))
    return full.join(kept, "submission_id", "inner")


def ingest_forum(posts: DataFrame, comments: DataFrame, communities: Sequence[str],
                 kind: str = "top", n_posts: int = 5000, n_comments: int = 10,
                 with_community: bool = True) -> tuple[DataFrame, DataFrame]:
    """Posts and comments records of the chosen communities' listing: exact repeats once,
    stubs dropped, the first ``n_comments`` comments of each post in breadth-first order."""
    chosen = filter_communities(posts.distinct(), communities)
    community = communities[0] if kind == "new" else None
    kept = listing(chosen, kind, n_posts, community)
    first = first_comments_of(kept, clean_landed_comments(comments), n_comments)
    post_records = flatten_posts(kept, with_community)
    comment_records = flatten_comments(first)
    if not with_community:
        comment_records = comment_records.drop("subreddit")
    return post_records, comment_records
