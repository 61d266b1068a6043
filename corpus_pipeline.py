"""Prepare the documents of a folder for training a language model.

``run(spark, base_dir)`` passes the documents through all stages. Each stage
takes the documents that the one before has kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.llm.batches import documents, stored
from dohyo.llm.contamination import without_contamination
from dohyo.llm.mixing import mixed_documents
from dohyo.llm.repeats import without_repeats
from dohyo.llm.samples import fold
from dohyo.llm.simhash import one_per_group
from dohyo.llm.toxicity import toxicity, train

TOXIC = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    """Edited documents with their new length."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones outside
    the held-out fold, scores below TOXIC. Without labelled documents of both
    kinds there is nothing to learn from, and all documents stay; so do those
    without text. Repeated rows share their fate."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(fold("doc_id", 4) != 2)
    model = train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    if not model[0].any():
        return docs
    score = toxicity(model)
    return docs.filter((score("text") < TOXIC) | (F.length(F.trim(F.coalesce("text", F.lit("")))) == 0))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group. Texts without words, null
    ones too, are one group."""
    return one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that stand earlier too. Null and
    empty texts stay as they are."""
    return _measured(without_repeats(docs))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items. Null and empty texts
    have none."""
    return _measured(without_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the number of ``copies`` that the source mix takes of
    each: 0, 1 or 2. Null and empty texts take none of the mix's words."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("benchmarks", cut_benchmarks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline/{name}")
    return docs
