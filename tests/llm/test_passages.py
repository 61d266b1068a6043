"""Near-duplicate passages against a direct comparison of all passages."""

import random

import numpy as np

from dohyo.llm.passages import PASSAGE, compact_windows, document_passages, near_duplicate_passages


def similar(a, b):
    """Whether two word lists share near-duplicate passages of 50 words."""
    sets = [[frozenset(tuple(w[i + j:i + j + 5]) for j in range(PASSAGE)) for i in range(len(w) - 49)] for w in (a, b)]
    return any(len(x & y) >= 0.8 * len(x | y) for x in sets[0] for y in sets[1])


def make():
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared, edited = prose(60), prose(120)
    texts = [prose(rng.randint(0, 150)) for _ in range(20)]
    texts += [prose(rng.randint(0, 80)) + shared + prose(rng.randint(0, 80)) for _ in range(8)]
    for at in (10, 60, 100):
        texts.append(prose(15) + edited[:at] + ["new"] + edited[at + 1:] + prose(20))
    texts += [edited[:30] + prose(30) + edited[60:90], shared[:40] + prose(40), [], prose(49), prose(5000)]
    rng.shuffle(texts)
    return texts


def test_finds_the_pairs_of_a_direct_comparison(spark, tmp_path):
    texts = make()
    rows = [(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(900, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(texts[i]) < 1000 and len(texts[j]) < 1000 and similar(texts[i], texts[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_passages(spark, str(tmp_path)).collect()}
    assert {i: got[i].component_id for i in range(len(texts))} == dict(enumerate(root))
    assert len(got) == len(rows) and got[900].n_links == 0
    shares = {i for i in range(len(texts)) if root.count(root[i]) > 1}
    assert {i for i, r in got.items() if r.n_links > 0} == shares


def linked(spark, tmp_path, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(r)[1:] for r in document_passages(spark, str(tmp_path)).orderBy("doc_id").collect()]


def test_one_edit_in_a_passage_of_50_words(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    texts, want = [], []
    for at in range(4, 46):
        words = prose(50)
        replaced, added = words[:at] + ["new"] + words[at + 1:], words[:at] + ["new"] + words[at:49]
        moved = words[at:] + words[:at]
        twice = words[:at] + ["new"] + words[at + 1:at + 3] + ["newer"] + words[at + 4:] if 8 < at < 38 else prose(50)
        for other, near in ((replaced, True), (added, True), (moved, True), (twice, False)):
            first = len(texts)
            own = [f"{w}x{first}" for w in words]
            other = [w if w.startswith("new") else f"{w}x{first}" for w in other]
            texts += [prose(30) + own + prose(30), prose(40) + other + prose(20)]
            want += [(first, 1, 1)] * 2 if near else [(first, 0, 0), (first + 1, 0, 0)]
    assert linked(spark, tmp_path, texts) == want


def test_a_common_phrase_hides_no_passage(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    phrase, texts, want = prose(44), [], []
    for i in range(0, 120, 3):
        more = prose(6)
        texts += [prose(30) + phrase + prose(30)] + [prose(30) + phrase + more + prose(30) for _ in range(2)]
        want += [(i, 0, 0), (i + 1, 1, 1), (i + 1, 1, 1)]
    assert linked(spark, tmp_path, texts) == want


def test_every_document_counts_all_that_share_its_passage(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    shared = prose(90)
    assert linked(spark, tmp_path, [prose(30) + shared + prose(30) for _ in range(9)]) == [(0, 8, 1)] * 9


def test_repeats_within_a_document(spark):
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(70)]
    docs = spark.createDataFrame([(5, " ".join(words + ["x"] * 9 + words)), (None, " ".join(words))], "doc_id long, text string")
    found = near_duplicate_passages(docs).collect()
    assert found and all(r.id == r.other == 5 for r in found)
    assert near_duplicate_passages(docs.limit(0)).count() == 0


def test_compact_windows_are_those_of_the_cartesian_tree():
    rng = np.random.default_rng(1)
    shingle, before = rng.integers(0, 1 << 62, 700).astype(np.uint64), np.array([0, 300, 300, 700])
    centre, first, last = compact_windows(shingle, before, 1)
    covered = {}
    for c, low, high in zip(centre, first, last):
        for start in range(low, high - PASSAGE + 2):
            covered[start] = c
    assert sorted(covered) == [*range(300 - 4 - PASSAGE + 1), *range(300, 700 - 4 - PASSAGE + 1)]
    # The same passage has the same smallest shingle wherever it stands.
    alone = {int(c) for c in compact_windows(shingle[:300], before[:2], 1)[0]}
    assert alone == {int(c) for c in centre if c < 300}
    assert all(start <= c < start + PASSAGE for start, c in covered.items())
