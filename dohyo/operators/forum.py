"""Forum: canonical posts, vote totals, comment trees, listings.

Comment threads are linked by path doubling: depth, subtree sizes and display
positions of threads of any depth and length take a few joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import split_tags
from dohyo.session import work_path


def author_name(col: str = "author_username"):
    """Trimmed author name; 'anonymous' when null or empty."""
    t = F.trim(F.col(col))
    return F.when(t.isNull() | (t == ""), F.lit("anonymous")).otherwise(t)


def normalise_posts(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "kind", "discussion_id", "parent_id", "author_id",
                        author_name().alias("author"), F.trim("title").alias("title"), "body",
                        split_tags("tags").alias("tags"), "created_at")


def current_votes(votes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Latest vote per ``key`` by ``order`` (redelivered rows are identical)."""
    latest = F.max(F.struct(*order, *[c for c in votes.columns if c not in key + order])).alias("_v")
    return votes.groupBy(*key).agg(latest).select(*key, "_v.*")


def vote_totals(current: DataFrame) -> DataFrame:
    """Up and down counts per target from each user's current vote."""
    return (current.groupBy("target_id")
            .agg(F.min("target_kind").alias("target_kind"),
                 F.count_if(F.col("value") == 1).alias("upvotes"),
                 F.count_if(F.col("value") == -1).alias("downvotes"))
            .withColumn("score", F.col("upvotes") - F.col("downvotes")))


def _along_path(nodes: DataFrame, value: str, name: str) -> DataFrame:
    """Replace ``value`` by its sum over a node and all its ancestors.

    ``nodes`` has id, up (the parent or null) and ``value``. Every round adds
    what the node ``up`` has gathered and jumps twice as far, so a thread of
    any depth takes a few joins. Nodes that never reach a root are dropped:
    they lie on or below a cycle.
    """
    spark, waiting = nodes.sparkSession, -1
    state = nodes.withColumn("jump", F.col("up"))
    while True:
        path = work_path(spark, f"forum/{name}")
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
        before, waiting = waiting, state.filter("jump IS NOT NULL").count()
        # When a round brings no further node to its root, only cycles are left.
        if waiting in (0, before):
            return state.filter("jump IS NULL").drop("jump")
        above = state.select(F.col("id").alias("jump"), F.col(value).alias("more"), F.col("jump").alias("next"))
        state = (state.join(above, "jump", "left").withColumn(value, F.col(value) + F.coalesce("more", F.lit(0)))
                 .drop("jump", "more").withColumnRenamed("next", "jump").select(*nodes.columns, "jump"))


def _subtree_sizes(nodes: DataFrame) -> DataFrame:
    """(id, size): comments in each subtree, for ``nodes`` (id, up, depth)
    without cycles. Comments hand their count to the ancestor 1, 2, 4, ...
    levels up, pre-aggregated."""
    spark = nodes.sparkSession
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    state = nodes.select("id", F.col("up").alias("jump"), F.lit(1).cast("long").alias("size"))
    for _ in range(int(deepest).bit_length()):
        given = state.filter("jump IS NOT NULL").groupBy(F.col("jump").alias("id")).agg(F.sum("size").alias("more"))
        above = state.select(F.col("id").alias("jump"), F.col("jump").alias("next"))
        state = (state.join(above, "jump", "left").join(given, "id", "left")
                 .select("id", F.col("next").alias("jump"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))
        path = work_path(spark, "forum/sizes")
        state.write.parquet(path)
        state = spark.read.schema(state.schema).parquet(path)
    return state.select("id", "size")


def comment_tree(posts: DataFrame) -> DataFrame:
    """Thread comments: effective parent, depth and display position.

    A comment's parent counts only when it is another comment of the same
    discussion; otherwise the comment is a root. Comments on a parent cycle
    are not reachable from a root and are left out.

    In display order a comment stands behind its parent and the subtrees of
    its earlier siblings; these offsets, summed along the path to the root,
    are its position. No path, thread or discussion is held in one row.
    """
    comments = (posts.filter((F.col("kind") == "comment") & F.col("discussion_id").isNotNull())
                .select("post_id", "discussion_id", "parent_id", "created_at"))
    parents = comments.select(F.col("post_id").alias("parent_id"), F.col("discussion_id").alias("_pd"))
    other = (F.col("_pd") == F.col("discussion_id")) & (F.col("parent_id") != F.col("post_id"))
    linked = (comments.join(parents, "parent_id", "left")
              .select(F.col("post_id").alias("id"), F.when(other, F.col("parent_id")).alias("up"), "discussion_id", "created_at",
                      F.when(other, 1).otherwise(0).cast("long").alias("depth")))
    tree = _along_path(linked, "depth", "depth")
    siblings = Window.partitionBy("discussion_id", "up").orderBy("created_at", "id")
    before = F.coalesce(F.sum("size").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = tree.join(_subtree_sizes(tree), "id").withColumn("position", before + 1).drop("size", "created_at")
    return _along_path(offsets, "position", "position").select(
        F.col("id").alias("post_id"), "discussion_id", F.col("up").alias("parent"), F.col("depth").cast("int"), F.col("position").cast("int"))
