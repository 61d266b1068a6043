"""Jobs: forum posts, votes, threads, listings and athlete name search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import UUID_PATTERN, split_tags
from dohyo.operators import forum as FO
from dohyo.operators.search import fuzzy_search as search
from dohyo.sources.tables import read_table


def normalise_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical post table: default author, parsed tags, trimmed title."""
    return FO.normalise_posts(read_table(spark, base_dir, "forum_posts"))


def post_vote_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up/down totals per discussion and comment, each user's latest vote
    counting once."""
    votes = read_table(spark, base_dir, "post_votes")
    current = FO.current_votes(votes, ["user_id", "target_id"], ["created_at", "vote_id"])
    return FO.vote_totals(current).select("target_id", "target_kind", "upvotes", "downvotes", "score")


def num_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discussions started per signed-in author."""
    return (read_table(spark, base_dir, "forum_posts")
            .filter((F.col("kind") == "discussion") & F.col("author_id").isNotNull())
            .groupBy("author_id").agg(F.count(F.lit(1)).alias("num_posts")))


def comment_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every discussion's comments as a tree: parent, depth, display order."""
    return FO.comment_tree(read_table(spark, base_dir, "forum_posts"))


def posts_of(spark: SparkSession, base_dir: str, who: str = "user0_1") -> DataFrame:
    """A user's posts: by author id when ``who`` looks like a UUID, else by
    exact user name."""
    posts = read_table(spark, base_dir, "forum_posts")
    who_col = F.lit(who)
    cond = F.when(who_col.rlike(UUID_PATTERN), F.lower(F.col("author_id")) == F.lower(who_col)) \
        .otherwise(F.col("author_username") == who_col)
    return posts.filter(cond).select("post_id", "kind", "discussion_id", "title", "created_at")


def forum_listing(spark: SparkSession, base_dir: str, skip=0, limit=20) -> DataFrame:
    """One page of discussions, newest first, with author, tags and comment
    counts. Invalid paging values fall back to skip 0 and limit 20."""
    skip = skip if isinstance(skip, int) and not isinstance(skip, bool) and skip >= 0 else 0
    limit = limit if isinstance(limit, int) and not isinstance(limit, bool) and 1 <= limit <= 100 else 20
    posts = read_table(spark, base_dir, "forum_posts")
    order = [F.col("created_at").desc(), F.col("post_id").desc()]
    page = (posts.filter(F.col("kind") == "discussion")
            .select("post_id", "title", FO.author_name().alias("author"), split_tags("tags").alias("tags"),
                    "created_at")
            .orderBy(*order).offset(skip).limit(limit))
    # The page holds at most 100 rows, so numbering it in one window and
    # joining it to the comment counts of just those discussions is bounded.
    comments = (posts.filter(F.col("kind") == "comment")
                .join(page.select(F.col("post_id").alias("discussion_id")), "discussion_id", "left_semi")
                .groupBy("discussion_id").agg(F.count(F.lit(1)).alias("comments")))
    w = Window.orderBy(*order)
    return (page.withColumn("position", (F.row_number().over(w) + skip).cast("int"))
            .join(comments.withColumnRenamed("discussion_id", "post_id"), "post_id", "left")
            .select("position", "post_id", "title", "author", "tags",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"), "created_at"))


def fuzzy_search(spark: SparkSession, base_dir: str, queries: list[str] | None = None) -> DataFrame:
    """Athletes by ring name allowing one typing error per word; by default
    every historical ring name is searched for."""
    if queries is None:
        q = read_table(spark, base_dir, "ring_names").select(F.col("shikona_en").alias("query")).distinct()
    else:
        q = spark.createDataFrame([(x,) for x in queries], "query string")
    names = read_table(spark, base_dir, "wrestlers").select("id", "shikona_en")
    return search(q, names)


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
POST_VOTE_TOTALS_SQL = """
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, target_id ORDER BY created_at DESC, vote_id DESC) AS rn
                 FROM post_votes) WHERE rn = 1)
SELECT target_id, min(target_kind) AS target_kind, count(*) FILTER (WHERE value = 1) AS upvotes,
       count(*) FILTER (WHERE value = -1) AS downvotes,
       count(*) FILTER (WHERE value = 1) - count(*) FILTER (WHERE value = -1) AS score
FROM c GROUP BY target_id
"""

NUM_POSTS_SQL = """
SELECT author_id, count(*) AS num_posts FROM forum_posts
WHERE kind = 'discussion' AND author_id IS NOT NULL GROUP BY author_id
"""

NORMALISE_POSTS_SQL = """
SELECT post_id, kind, discussion_id, parent_id, author_id,
       CASE WHEN trim(author_username) IS NULL OR trim(author_username) = '' THEN 'anonymous' ELSE trim(author_username) END AS author,
       trim(title) AS title, body,
       coalesce(list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> ''), []) AS tags,
       created_at
FROM forum_posts
"""

POSTS_OF_SQL = """
SELECT post_id, kind, discussion_id, title, created_at FROM forum_posts WHERE author_username = 'user0_1'
"""

FORUM_LISTING_SQL = """
WITH d AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, post_id DESC) AS INT) AS position, post_id, title,
         CASE WHEN trim(author_username) IS NULL OR trim(author_username) = '' THEN 'anonymous' ELSE trim(author_username) END AS author,
         coalesce(list_filter(list_transform(string_split(tags, ','), lambda x: trim(x)), lambda x: x <> ''), []) AS tags, created_at
  FROM forum_posts WHERE kind = 'discussion'),
c AS (SELECT discussion_id AS post_id, count(*) AS comments FROM forum_posts WHERE kind = 'comment' GROUP BY 1)
SELECT position, post_id, title, author, tags, coalesce(comments, 0) AS comments, created_at
FROM d LEFT JOIN c USING (post_id) WHERE position BETWEEN 1 AND 20
"""

COMMENT_TREE_SQL = """
WITH RECURSIVE c AS (
  SELECT post_id, discussion_id, parent_id, created_at FROM forum_posts
  WHERE kind = 'comment' AND discussion_id IS NOT NULL),
l AS (
  SELECT c.post_id, c.discussion_id, c.created_at,
         CASE WHEN p.discussion_id = c.discussion_id THEN c.parent_id END AS parent
  FROM c LEFT JOIN c p ON p.post_id = c.parent_id),
walk AS (
  SELECT post_id, discussion_id, parent, 0 AS depth, [strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || post_id] AS path
  FROM l WHERE parent IS NULL
  UNION ALL
  SELECT l.post_id, l.discussion_id, l.parent, w.depth + 1,
         list_append(w.path, strftime(l.created_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || l.post_id)
  FROM l JOIN walk w ON l.parent = w.post_id)
SELECT post_id, discussion_id, parent, CAST(depth AS INT) AS depth,
       CAST(row_number() OVER (PARTITION BY discussion_id ORDER BY path) AS INT) AS position
FROM walk
"""
