"""Toxicity scores from subword embeddings.

Every word is a bag of character n-grams (3 to 6 bytes, word boundaries
included), every n-gram has an embedding, a document is the mean of its
embeddings, and a softmax layer over that mean gives the score. Embeddings and
layer are trained together. A misspelt word that was never seen still shares
most of its n-grams with the word it comes from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.llm.batches import WORD_BYTES, documents, lower_ascii, pieces
from dohyo.llm.samples import fold, labelled_sample

BUCKET_BITS = 18
DIMENSIONS = 8
SIZES = (3, 4, 5, 6)
#: Labelled documents of each class that the model is fitted on, at most.
TRAINING_ROWS = 2_500
#: Bytes of text scored at once; each takes about 70 bytes of working arrays.
SCORED_BYTES = 1 << 17


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram that has no boundary inside, and its text."""
    padded = np.insert(lower_ascii(data), offsets, 32)
    padded[~WORD_BYTES[padded]] = 32
    offsets = offsets + np.arange(len(offsets))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    text = np.r_[text, len(offsets) - 2]
    wide, gap = padded.astype(np.uint64), padded == 32
    packed = wide[:-1] | wide[1:] << np.uint64(8)
    inside = np.ones(len(packed), bool)
    found, of = [], []
    for n in range(3, max(SIZES) + 1):
        # byte n-2 becomes an inner one
        inside = inside[:-1] & ~gap[n - 2:len(gap) - 1]
        packed = packed[:-1] | wide[n - 1:] << np.uint64(8 * (n - 1))
        at = np.flatnonzero(inside)
        found.append((packed[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        of.append(text[at + 1])
    return np.concatenate(found), np.concatenate(of)


def _means(table: np.ndarray, bucket: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    n = np.maximum(np.bincount(text, minlength=count), 1)
    return np.bincount(text, table[bucket], count) / n, n


def fit(texts: pa.Array, labels: np.ndarray, prior: float, epochs: int = 8, rate: float = 0.05,
        scale: float = 100.0, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax layer; returns each bucket's contribution
    to the log-odds and the bias. ``prior`` is the share of label 1 among all
    labelled rows, which the sample need not have.

    The gradients of both layers follow from one vector, the error that flows
    back to each bucket, so an epoch costs one pass over the n-grams.
    """
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)
    bias, squares, layer_squares, bias_squares = 0.0, np.full(embed.shape, 1e-8, np.float32), np.full(DIMENSIONS, 1e-8, np.float32), 1e-8
    share = labels.mean() if len(labels) else 0.5
    prior = min(max(prior, 1e-3), 0.999)
    if not 0 < share < 1:
        return np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(prior / (1 - prior)))
    step_bytes = min(max(texts.nbytes // 40, 1 << 11), 1 << 17)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        batch = pa.record_batch({"text": texts.take(pa.array(order)), "label": labels[order]})
        for rows, data, offsets in pieces([batch], limit=step_bytes):
            bucket, text = subwords(data, offsets)
            mean, n = _means(embed @ layer, bucket, text, rows.num_rows)
            label = rows.column(1).to_numpy()
            error = (1 / (1 + np.exp(-np.clip(scale * mean + bias, -30, 30))) - label) / rows.num_rows
            back = np.bincount(bucket, (scale * error / n)[text], 1 << BUCKET_BITS).astype(np.float32)
            some = np.flatnonzero(back)
            step, layer_step = back[some, None] * layer, back[some] @ embed[some]
            squares[some] += step * step
            layer_squares += layer_step * layer_step
            bias_squares += error.sum() ** 2
            embed[some] -= rate * step / np.sqrt(squares[some])
            layer -= rate * layer_step / np.sqrt(layer_squares)
            bias -= rate * error.sum() / np.sqrt(bias_squares)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return (scale * (embed @ layer)).astype(np.float32), float(bias + shift)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit on ``labels`` (doc_id, label) and the texts of ``docs``: at most
    ``rows`` documents of each class, in one task; the model has a fixed size.
    Without any labelled text every document gets an even score."""
    sample, prior = labelled_sample(docs, labels, rows)

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        texts, labels = (pa.concat_arrays([b.column(i) for b in held]) for i in range(2))
        table, bias = fit(texts, labels.to_numpy(), prior)
        yield pa.record_batch({"table": [table.tobytes()], "bias": [bias]})

    model = sample.repartition(1).mapInArrow(fitted, "table binary, bias double").first()
    if model is None:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return np.frombuffer(model.table, np.float32), model.bias


def toxicity(model: tuple[np.ndarray, float]):
    """Column function: probability that a text is toxic, from its whole
    length. Null and empty texts get the score of an average document."""
    table, bias = model

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for rows, data, offsets in pieces([pa.record_batch({"text": text})], limit=SCORED_BYTES):
            mean, _ = _means(table, *subwords(data, offsets), rows.num_rows)
            out.append(1 / (1 + np.exp(-np.clip(mean + bias, -30, 30))))
        return pa.array(np.concatenate(out))
    return score


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted).

    A fixed quarter of the documents is held out: their labels are never read.
    """
    docs = documents(spark, base_dir)
    held_out = fold("doc_id", 4) == 2
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out)
    score = toxicity(train(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
