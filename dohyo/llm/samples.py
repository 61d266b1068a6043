"""Stable folds and bounded labelled samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """A fold from 0 that depends on the id alone."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, float]:
    """(text, label) of at most ``rows`` documents of each class, and the share
    of label 1 among all labelled rows.

    ``labels`` has doc_id and label; other labels than 0 and 1 and null ids are
    left out. The sample is the lowest ids by hash, so it stays the same from
    run to run. Only ids are ranked; texts are fetched for the chosen ones.
    """
    known = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    prior = known.agg(F.avg("label")).first()[0]
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")
    return sample, 0.5 if prior is None else float(prior)
