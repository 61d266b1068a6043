"""Toxicity model: held-out accuracy, misspellings and odd rows."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dohyo.llm.toxicity import BUCKET_BITS, document_toxicity, subwords, toxicity, train

# Invented insults and filler for these tests only.
INSULTS = ["blockhead", "nitwit", "dunderpate"]
FILLER = ["river", "stone", "letter", "window", "garden", "market", "silver", "morning", "paper", "bridge"]


def rows(count, seed):
    rng = random.Random(seed)
    out = []
    for i in range(count):
        words = [rng.choice(FILLER) + rng.choice(["", "s", "er"]) for _ in range(rng.randint(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        out.append((i, " ".join(words), int(toxic)))
    return out


@pytest.fixture(scope="module")
def model(spark):
    known = spark.createDataFrame(rows(600, 1), "doc_id long, text string, label int")
    return train(known, known.select("doc_id", "label"))


def test_held_out_accuracy(spark, model):
    fresh = spark.createDataFrame(rows(200, 2), "doc_id long, text string, label int")
    got = fresh.select("label", toxicity(model)("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in got]) >= 0.97


def test_misspelling_scores_above_plain_words(spark, model):
    texts = [("the river and the blockheadd",), ("the river and the morning",), (None,), ("",), ("x" * 300_000,)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(toxicity(model)("text")).collect()]
    assert got[0] > got[1]
    assert got[2] == got[3] and all(0 <= x <= 1 for x in got)


def test_memory_does_not_grow_with_the_batch():
    score = toxicity((np.zeros(1 << BUCKET_BITS, np.float32), 0.0)).func
    texts = pa.array(["made-up words of a long batch " * 100] * 2_000)
    tracemalloc.start()
    assert len(score(texts)) == 2_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_subwords_stay_inside_words_and_texts():
    data = np.frombuffer(b"ab cdAB", np.uint8)
    split, text = subwords(data, np.array([0, 5, 7]))
    assert list(np.bincount(text)) == [6, 3]
    alone = [subwords(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in (b"ab cd", b"AB")]
    assert sorted(split[text == 0]) == sorted(alone[0]) and sorted(split[text == 1]) == sorted(alone[1])


def test_without_labels_or_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, "a word"), (None, None)], "doc_id long, text string")
    score = toxicity(train(docs, empty))
    assert [r[0] for r in docs.select(score("text")).collect()] == [0.5, 0.5]
    assert empty.select(score("text")).count() == 0


def test_job_holds_out_a_fold(spark, tmp_path):
    known = spark.createDataFrame(rows(300, 3), "doc_id long, text string, toxic int")
    known.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    known.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_toxicity(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "score", "predicted"]
    got = got.collect()
    assert len(got) == 300 and 40 < sum(r.held_out for r in got) < 110
    assert all(r.predicted == int(r.score >= 0.3) for r in got)
