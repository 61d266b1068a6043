"""Benchmark search against a direct comparison of word windows."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from dohyo.llm.contamination import FMIndex, contamination, document_contamination, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    doc = words(text)
    hit, found = set(), set()
    for key, item in items:
        item = words(item)
        for at in range(max(1, len(item) - window + 1) if item else 0):
            phrase = item[at:at + window]
            for start in range(len(doc) - len(phrase) + 1):
                if doc[start:start + len(phrase)] == phrase:
                    hit.update(range(start, start + len(phrase)))
                    found.add(key)
    return len(doc), len(hit), sorted(str(x) for x in found if x is not None)


def make(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "c", "Den", "été", "x1", "7"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 14)))) for i in range(12)]
    items += [(3, items[3][1]), (None, "a b c a b"), (40, None), (41, "Qq qq"), (42, "!!")]
    texts = [" ".join(rng.choices(vocabulary + ["other"], k=rng.randint(0, 60))) for _ in range(60)]
    texts += [f"before {t.upper()}, - after" for _, t in items if t]
    texts += [None, "", "...", "a-b.c a\nb", "w " * 40_000 + items[0][1]]
    return items, list(enumerate(texts)) + [(None, texts[0]), (1, texts[1])]


@pytest.mark.parametrize("window", [3, 10])
def test_matches_direct_comparison(spark, window, monkeypatch):
    items, texts = make(window)
    if window == 3:  # several blocks of phrases give the same result as one
        monkeypatch.setattr("dohyo.llm.contamination.BLOCK_BYTES", 150)
    docs = spark.createDataFrame([(i, "x", t) for i, t in texts], "doc_id long, id string, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, tests, window).collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain(row.text, items, window)
        assert (row.found.words, row.found.hit, row.found["items"]) == want, row.text
        assert sum(e - s for s, e in row.found.spans) == row.found.hit


def test_job_digests_items(spark, tmp_path):
    items, texts = make(1)
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = []
    for key, text in texts:
        n, hit, found = plain(text, items, 10)
        want.append((key, n, hit, len(found), sha256(",".join(found).encode()).hexdigest(), hit > 0))
    got = document_contamination(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_items_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, items).first().found.hit == 0
    assert contamination(docs.limit(0), items).count() == 0


def test_index_locates_every_occurrence():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 4, 3000)
    index = FMIndex(values, 4)
    phrases = np.array([[1, 2, 3], [0, 3, 3], [2, 2, 2], [0, 0, 1]])
    low, high = index.ranges(phrases, np.array([3, 2, 3, 1]))
    for (a, b), phrase in zip(zip(low, high), ([1, 2, 3], [3, 3], [2, 2, 2], [1])):
        want = [i for i in range(3000 - len(phrase) + 1) if list(values[i:i + len(phrase)]) == phrase]
        assert sorted(index.locate(np.arange(a, b))) == want


def test_removal_keeps_the_rest():
    assert without_spans("One, two three. Four", [[1, 3]]) == "One, . Four"
    assert without_spans("ü one", [[0, 2]]) == "" and without_spans(None, []) is None
