"""Quality votes: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from dohyo.llm.quality import NEIGHBOURS, Voters, bags, document_quality, fit, quality, train, vote

WORDS = ["river", "stone", "letter", "window", "garden", "market", "silver", "morning"]


def rows(count, seed):
    """Plain prose, and every fourth text made up as junk."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(8, 90))
        junk = i % 4 == 0
        out.append((i, "".join(w.upper() + rng.choice(["!!", "$$$ ", " | "]) for w in words) if junk else " ".join(words) + ".", int(not junk)))
    return out


@pytest.fixture(scope="module")
def voters(spark):
    known = spark.createDataFrame(rows(300, 1), "doc_id long, text string, label int")
    return train(known, known.select("doc_id", "label"))


def test_held_out_accuracy(spark, voters):
    fresh = spark.createDataFrame(rows(200, 2), "doc_id long, text string, label int")
    got = fresh.select("label", quality(spark, voters)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.label == 1) for r in got]) >= 0.97


def test_odd_texts(spark, voters):
    texts = [(None,), ("",), ("a",), ("stone " * 60_000,)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(quality(spark, voters)("text")).collect()]
    assert got[:3] == pytest.approx([0.75] * 3) and all(0 <= x <= 1 for x in got)


def test_votes_are_those_of_the_exact_neighbours():
    rng = np.random.default_rng(1)
    bag = rng.poisson(0.05, (120, 4096)).astype(np.float32)
    learned = fit(bag[:100], rng.integers(0, 2, 100), 0.5)
    unit = lambda x: x / np.linalg.norm(x)
    for text, score in zip(bag[100:], vote(learned, bag[100:])):
        near = [float(unit(text * learned.weights @ learned.directions) @ v) for v in learned.vectors]
        best = sorted(range(100), key=lambda i: -near[i])[:NEIGHBOURS]
        weight = {i: max(near[i], 0) ** 4 * learned.votes[i] for i in best}
        assert score == pytest.approx(sum(w * learned.labels[i] for i, w in weight.items()) / sum(weight.values()), abs=1e-4)


def test_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, "a word"), (None, None)], "doc_id long, text string")
    assert [r[0] for r in docs.select(quality(spark, train(docs, empty))("text")).collect()] == [0.5, 0.5]
    assert isinstance(train(docs, empty), Voters)
    assert bags(np.zeros(0, np.uint8), np.array([0, 0])).shape == (1, 4096)


def test_job_holds_out_a_fold(spark, tmp_path):
    known = spark.createDataFrame(rows(200, 3), "doc_id long, text string, quality int")
    known.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    known.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_quality(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(r.predicted == int(r.score >= 0.7) for r in got.collect()) and got.count() == 200
