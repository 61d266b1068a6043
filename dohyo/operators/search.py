"""Fuzzy name search: words within one edit, exact candidates without pairs.

Two words are within one edit (insert, delete or replace one code point)
only if they share a key of their deletion neighbourhood: the word itself
or the word with one code point removed. Joining query words and name words
on those keys yields every candidate pair within one edit and almost no
others (a symmetric-delete index), so the search never compares all query
and name pairs; each candidate is then checked with ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Lower-cased, trimmed text split on white space (no empty words)."""
    return F.filter(F.split(F.lower(F.trim(text)), r"\s+"), lambda w: w != "")


def deletion_keys(word: str = "word") -> Column:
    """The word and every form of it with one code point removed."""
    dels = F.expr(f"transform(sequence(1, length({word})), i -> concat(substr({word}, 1, i - 1), substr({word}, i + 1)))")
    return F.array_distinct(F.concat(F.array(F.col(word)), dels))


def fuzzy_search(queries: DataFrame, names: DataFrame, max_edits: int = 1, limit: int = 20) -> DataFrame:
    """``queries``: column ``query``; ``names``: ``id``, ``shikona_en``.

    One row per query and matching name (best word distance at most
    ``max_edits``), at most ``limit`` per query by (edits, id).
    """
    if max_edits != 1:
        raise ValueError("the deletion index is exact for one edit")
    q = (queries.select("query", F.explode(words(F.col("query"))).alias("word")).distinct()
         .select("query", F.col("word").alias("qword"), F.explode(deletion_keys("word")).alias("key")))
    n = (names.filter(F.col("shikona_en").isNotNull())
         .select("id", "shikona_en", F.explode(words(F.col("shikona_en"))).alias("word")).distinct()
         .select("id", "shikona_en", F.col("word").alias("nword"), F.explode(deletion_keys("word")).alias("key")))
    pairs = q.join(n, "key").select("query", "qword", "id", "shikona_en", "nword").distinct()
    scored = (pairs.withColumn("d", F.levenshtein("qword", "nword", max_edits))
              .filter(F.col("d") >= 0)
              .groupBy("query", "id", "shikona_en").agg(F.min("d").cast("int").alias("edits")))
    w = Window.partitionBy("query").orderBy("edits", "id")
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= limit)
            .select("query", "rank", "id", "shikona_en", "edits"))
