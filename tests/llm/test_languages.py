"""Language profiles: held-out accuracy and odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from dohyo.llm.languages import document_languages, language, prototypes, trigrams, vectors

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["str", "ung", "sch", "eit", "er"], "cc": ["где", "про", "ста", "ови"]}


def rows(count, seed):
    rng = random.Random(seed)
    out = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))]
        out.append((i, " ".join(words).capitalize(), lang))
    return out


@pytest.fixture(scope="module")
def learned(spark):
    known = rows(200, 1) + [(500, None, "aa"), (501, "kalo", None), (502, "", "bb")]
    return prototypes(spark.createDataFrame(known, "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, learned):
    assert learned[0] == ["aa", "bb", "cc"]
    fresh = spark.createDataFrame(rows(150, 2), "doc_id long, text string, lang string")
    got = fresh.select("lang", language(learned)("text").alias("found")).collect()
    assert np.mean([r.found.lang == r.lang for r in got]) >= 0.98
    assert all(0 <= r.found.score <= 1 for r in got)


def test_texts_without_letters(spark, learned):
    texts = [(None,), ("",), ("12 -- 3",), ("k",), ("ÜNG" * 90_000,)]
    got = spark.createDataFrame(texts, "text string").select(language(learned)("text").alias("x")).collect()
    assert [r.x.lang for r in got][:3] == ["und"] * 3
    assert all(r.x.lang in learned[0] for r in got[3:])
    assert spark.createDataFrame([("word",)], "text string").select(language(([], np.zeros((0, 512))))("text").alias("x")).first().x.lang == "und"


def test_trigrams_match_direct_count():
    texts = ["Ab, cd!", None, "é", "x  y", "abab"]
    of, grams, count = trigrams(pa.array(texts))
    name = lambda g: "".join(chr(g >> s & 0x1FFFFF or 32) for s in (42, 21, 0))
    got = sorted((int(i), name(int(g)), int(n)) for i, g, n in zip(of, grams, count))
    want = []
    for i, text in enumerate(texts):
        padded = " " + "".join(c.lower() if c.isalpha() else " " for c in text or "") + " "
        found = [padded[j:j + 3] for j in range(len(padded) - 2) if padded[j + 1] != " "]
        want += [(i, g, found.count(g)) for g in set(found)]
    assert got == sorted(want)


def test_vectors_are_nearly_orthogonal():
    table = vectors(np.array([1 << 42 | 2 << 21 | 3, 3 << 42 | 2 << 21 | 1, 1 << 42 | 2 << 21 | 4]))
    cosines = table @ table.T / table.shape[1]
    assert np.allclose(np.diag(cosines), 1) and abs(cosines - np.eye(3)).max() < 0.25


def test_job_holds_out_a_fold(spark, tmp_path):
    spark.createDataFrame(rows(200, 3), "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_languages(spark, str(tmp_path))
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    got = got.collect()
    assert len(got) == 200 and 40 < sum(r.held_out for r in got) < 95
