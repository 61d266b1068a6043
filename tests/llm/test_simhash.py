"""SimHash groups against a direct computation over all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dohyo.llm.components import components
from dohyo.llm.simhash import fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """rows: (id, fingerprint) -> smallest reachable id per row."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if ((rows[i][1] ^ rows[j][1]) & (1 << 64) - 1).bit_count() <= 2:
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[find(i)] = min(key, least.get(find(i), key))
    return [least.get(find(i)) for i in range(len(rows))]


def test_documents_match_direct_computation(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÀB", "x y"]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    texts = [None, "", "  \t\n", "One", "one TWO", "One two  three\tfour", "one\x0btwo three four "]
    for text in base:
        parts = text.split(" ")
        texts += [text, text.upper(), " ".join(parts[:-1]), " ".join(parts[:60] + ["zz"] + parts[61:])]
    texts += ["long " * 30_000 + "end"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, base[0]), (5, texts[5]), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"fp": F.lit("x"), "root": F.lit(1), "component_id": F.lit(2)})
    got = near_duplicates(docs).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    want = [(i, f"{p:016x}", g) for (i, p), g in zip(prints, plain_groups(prints))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_links_join_all_close_fingerprints(spark):
    rng = np.random.default_rng(5)
    values = []
    for _ in range(40):
        value = int(rng.integers(0, 1 << 63)) * 2 + 1
        for _ in range(8):
            values.append(value)
            value ^= sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False))
    rows = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = components(fingerprint_links(spark.createDataFrame(rows, "fp long")), "test")
    roots = {r.node: r.root for r in links.collect()}
    groups = plain_groups([(fp, fp) for fp, in rows])
    want = {}
    for (fp,), g in zip(rows, groups):
        want.setdefault(g, set()).add(fp)
    got = {}
    for fp, in rows:
        got.setdefault(roots.get(fp, fp), set()).add(fp)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("links,want", [
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
    ([(9, i) for i in range(10, 60)] + [(3, 2), (2, 3), (4, 4)], {**{i: 9 for i in range(9, 60)}, 2: 2, 3: 2}),
])
def test_components(spark, links, want):
    got = components(spark.createDataFrame(links, "a long, b long"), "test")
    assert sorted((r.node, r.root) for r in got.collect()) == sorted(want.items())
