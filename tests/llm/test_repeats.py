"""Suffix-sort deduplication against a direct search, and its merge."""

import random
from hashlib import sha256

import pytest

from dohyo.llm import repeats
from dohyo.llm.merging import front_coded, merged, run_of
from dohyo.llm.repeats import document_repeats, with_repeats, without_bytes


def plain(rows):
    """Removed byte flags per (id, text), by looking at every string."""
    seen, out = set(), {}
    for key, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        out[key, text] = data, gone
    return out


def make(seed):
    rng = random.Random(seed)
    syllables = ["the ", "of", "ti", "é", "on ", "er", "and ", "in", "X", "\n", "ß", "lo"]
    prose = lambda n: "".join(rng.choices(syllables, k=n))
    base = [prose(rng.randint(40, 300)) for _ in range(12)]
    texts = [None, "", "short", "ab" * 400, "a" * 99, "a" * 100, "a" * 250, prose(30_000)]
    for text in base:
        cut = rng.randrange(len(text))
        texts += [text, text, prose(20) + text[cut:cut + 130] + prose(30), text[:cut] + "#" + text[cut:],
                  prose(5) + text[-101:], text[:99] + prose(9), text[3:104] * 2]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(None, base[0]), (0, texts[0])]


@pytest.mark.parametrize("seed,run,common", [(1, 300_000, 100_000), (2, 50, 100_000), (3, 300_000, 3)])
def test_matches_direct_search(spark, tmp_path, monkeypatch, seed, run, common):
    # With short runs and slices everything takes the way of large inputs.
    monkeypatch.setattr(repeats, "RUN", run)
    monkeypatch.setattr(repeats, "COMMON", common)
    rows = make(seed)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    found = plain(rows)
    for row in rows:
        data, gone = found[row]
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        want.append((row[0], len(data), sum(gone), spans, sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    got = document_repeats(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_task_gathers_a_common_anchor(spark, monkeypatch):
    merge = repeats._merged_range

    def small(table):
        assert sum(len(repeats.unpacked(f)) for s, f in zip(table["strings"].to_pylist(), table["facts"].to_pylist()) if s) <= 20
        return merge(table)
    monkeypatch.setattr(repeats, "COMMON", 20, raising=False)
    monkeypatch.setattr(repeats, "_merged_range", small)
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line = prose(150)
    docs = spark.createDataFrame([(i, prose(90) + line + prose(90)) for i in range(60)], "doc_id long, text string")
    got = {r.doc_id: without_bytes(r.text, r.spans) for r in with_repeats(docs).collect()}
    assert line in got[0] and all(len(got[i]) <= 180 for i in range(1, 60))


def test_other_columns_stay(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(40)) * 5
    rows = [(2, text, "x", 1), (1, text + "!", "y", 2), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, id int")
    got = with_repeats(docs)
    assert got.columns == ["doc_id", "text", "digest", "id", "spans"]
    assert {r.doc_id: without_bytes(r.text, r.spans) for r in got.collect()}[2] == ""
    assert with_repeats(docs.limit(0)).count() == 0


def test_removal_keeps_whole_characters():
    assert without_bytes("aéb", [{"start": 2, "end": 4}]) == "aé"
    assert without_bytes("aéb", [{"start": 0, "end": 2}]) == "éb"
    assert without_bytes(None, None) is None


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 60))) for _ in range(7)]
    out = list(merged([run_of(front_coded(r)) for r in runs]))
    assert [s for _, _, s in out] == sorted(sum(runs, []))
    for (_, _, a), (shared, _, b) in zip(out, out[1:]):
        assert a[:shared] == b[:shared] and a[shared:shared + 1] != b[shared:shared + 1] or a == b
    assert list(merged([])) == [] and [s for _, _, s in merged([iter([(0, b"x")])])] == [b"x"]
