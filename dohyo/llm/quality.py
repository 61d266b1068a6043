"""Text quality by the vote of similar labelled documents.

A document is a bag of hashed byte trigrams (case and punctuation included,
for they tell junk from prose), weighed by how rare they are, and projected on
the main directions of the labelled documents' bags. These latent vectors of
the labelled documents are broadcast; their number is bounded. Every document
is compared with all of them, in blocks, and its nearest neighbours vote with
the weight of their cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.llm.batches import documents, pieces
from dohyo.llm.samples import fold, labelled_sample

BUCKETS = 4096
DIRECTIONS = 48
NEIGHBOURS = 25
#: Labelled documents of each class among the voters, at most.
VOTERS = 2_000


class Voters(NamedTuple):
    weights: np.ndarray     # of each bucket
    directions: np.ndarray  # buckets x directions
    vectors: np.ndarray     # voters x directions, unit length
    labels: np.ndarray
    votes: np.ndarray       # of each voter, so that classes count as they occur
    prior: float


def bags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of each text's hashed trigrams."""
    count = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((count, BUCKETS), np.float32)
    wide = data.astype(np.uint32)
    code = (wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(20)
    text = np.repeat(np.arange(count), np.diff(offsets))
    inner = text[:-2] == text[2:]
    found = np.bincount(text[:-2][inner] * BUCKETS + code[inner], minlength=count * BUCKETS)
    return np.log1p(found).astype(np.float32).reshape(count, BUCKETS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def fit(bag: np.ndarray, labels: np.ndarray, prior: float, seed: int = 1) -> Voters:
    """Latent directions by a randomised singular value decomposition."""
    weights = np.log((1 + len(bag)) / (1 + (bag > 0).sum(axis=0))).astype(np.float32) + 1
    bag = _unit(bag * weights)
    rng = np.random.default_rng(seed)
    basis = rng.normal(size=(BUCKETS, DIRECTIONS + 8)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(bag.T @ (bag @ basis))[0]
    turn = np.linalg.svd(bag @ basis, full_matrices=False)[2]
    directions = (basis @ turn.T)[:, :DIRECTIONS].astype(np.float32)
    share = labels.mean()
    votes = np.where(labels == 1, prior / max(share, 1e-9), (1 - prior) / max(1 - share, 1e-9)).astype(np.float32)
    return Voters(weights, directions, _unit(bag @ directions), labels.astype(np.float32), votes, prior)


def vote(voters: Voters, bag: np.ndarray) -> np.ndarray:
    """Share of label 1 among the votes of each text's nearest voters."""
    if not len(voters.vectors):
        return np.full(len(bag), voters.prior)
    near = _unit(bag * voters.weights @ voters.directions) @ voters.vectors.T
    count = min(NEIGHBOURS, near.shape[1])
    best = np.argpartition(near, -count, axis=1)[:, -count:]
    weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4 * voters.votes[best]
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * voters.labels[best]).sum(axis=1) / np.maximum(total, 1e-12), voters.prior)


def train(docs: DataFrame, labels: DataFrame, rows: int = VOTERS) -> Voters:
    """Learn from ``labels`` (doc_id, label) and the texts of ``docs``: at most
    ``rows`` documents of each class become voters. Without any, every
    document gets the labels' mean, or a half."""
    sample, prior = labelled_sample(docs, labels, rows)

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(bags(data, offsets), part.column(1).to_numpy()) for part, data, offsets in pieces(batches)]
        if found:
            learned = fit(*map(np.concatenate, zip(*found)), prior)
            yield pa.record_batch({n: [v.astype(np.float32).tobytes()] for n, v in learned._asdict().items() if n != "prior"})

    kinds = ", ".join(f"{n} binary" for n in Voters._fields[:-1])
    row = sample.repartition(1).mapInArrow(fitted, kinds).first()
    weights, directions, vectors, *rest = (np.frombuffer(x, np.float32) for x in row) if row else [np.zeros(0, np.float32)] * 5
    return Voters(weights, directions.reshape(-1, DIRECTIONS), vectors.reshape(-1, DIRECTIONS), *rest, prior)


def quality(spark: SparkSession, voters: Voters):
    """Column function: score of a text from 0 to 1, from its whole length.
    Null and empty texts get the mean label."""
    shared = spark.sparkContext.broadcast(tuple(voters))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        found = [vote(Voters(*shared.value), bags(data, offsets))
                 for _, data, offsets in pieces([pa.record_batch({"text": text})], limit=1 << 20)]
        return pa.array(np.concatenate([np.zeros(0), *found]).astype(float))
    return score


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted). A fixed
    quarter of the documents is held out: their labels are never read."""
    docs = documents(spark, base_dir)
    held_out = fold("doc_id", 4) == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out)
    score = quality(spark, train(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
