"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dohyo.llm import ranking
from dohyo.llm.ranking import ranked


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(docs, items, k):
    words = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    texts, total = len(words), sum(sum(c.values()) for _, c in words)
    held = Counter(t for _, c in words for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for i, c in words:
            size = 50 + 50 * sum(c.values()) * texts // total
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                        for t in set(terms_of(text)) if c[t])
            if score:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("columns", [16, 1 << 14])
def test_matches_direct_scores(spark, monkeypatch, columns):
    monkeypatch.setattr(ranking, "COLUMNS", columns)
    rng = random.Random(columns)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "the", "The", "of", "x_y"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(70)] + [(7, docs[7][1]), (None, text(9)), (2000, None), (2001, ""), (2002, "-- _"), (2003, text(40_000))]
    items = [(i, text(rng.randint(1, 30))) for i in range(25)]
    items += [items[3], (3, "w5 w6"), (50, None), (51, ""), (52, "unheard-of"), (None, "w1 W2"), (53, docs[7][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit("x"), "rank": F.lit(1), "item": F.lit(1)})
    got = ranked(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, got.collect()), key=repr) == direct(docs, items, 10)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c") for i in range(60)]
    items = [(i, f"a{i} b{i} c") for i in range(5)]
    monkeypatch.setattr(ranking, "ITEM_BYTES", 16)
    got = ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 9)
    assert sorted(map(tuple, got.collect()), key=repr) == direct(docs, items, 9)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked(docs, items).count() == 0
    assert ranked(some, items).count() == 0
    assert ranked(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
