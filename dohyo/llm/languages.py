"""Language identification with high-dimensional letter profiles.

Every letter stands for a fixed random vector of signs. A trigram's vector
binds those of its letters, each permuted by its place, so trigrams are nearly
orthogonal; a text bundles (adds up) the vectors of all its trigrams. Bundles
of known texts, added up, are the prototypes of their languages, and a text
belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.llm.batches import documents, mixed, pieces
from dohyo.llm.samples import fold

WORDS = 8
DIMENSIONS = 64 * WORDS
_PLACE = 21  # bits of a code point


@cache
def _lower() -> np.ndarray:
    """Lower-case form of every code point; 0 for what is not a letter."""
    return np.array([ord(c.lower()[0]) if unicodedata.category(c := chr(i))[0] == "L" else 0 for i in range(sys.maxunicode + 1)], np.uint32)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each text as (text, trigram, count). Letters are
    lower-cased, and everything between words is one gap, as are both ends."""
    strings = [t or "" for t in texts.to_pylist()]
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    size = np.array([len(t) for t in strings], np.int64) + 1
    letters = _lower()[codes].astype(np.int64)
    text = np.r_[np.repeat(np.arange(len(strings)), size), len(strings) - 1]
    keep = np.r_[True, (letters[1:] != 0) | (letters[:-1] != 0)]
    letters, text = letters[keep], text[keep]
    whole = (letters[:-2] << 2 * _PLACE) | (letters[1:-1] << _PLACE) | letters[2:]
    # A gap in the middle would join two words, or two texts.
    inner = letters[1:-1] != 0
    found, text = whole[inner], text[1:-1][inner]
    distinct, number = np.unique(found, return_inverse=True)
    pair, count = np.unique(text * len(distinct) + number, return_counts=True)
    return pair // max(len(distinct), 1), distinct[pair % max(len(distinct), 1)], count


def vectors(grams: np.ndarray) -> np.ndarray:
    """Signs of each trigram's vector: its letters' random bits, rotated by
    their place and combined by exclusive or."""
    bits = np.zeros((len(grams), WORDS), np.uint64)
    for place in range(3):
        letter = (grams >> place * _PLACE & (1 << _PLACE) - 1).astype(np.uint64)
        own = mixed((letter[:, None] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.arange(WORDS, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))
        bits ^= np.roll(own, place, axis=1)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1



def prototypes(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, in order, and the unit vector of each, from all ``docs``
    with a text and a language. What is gathered is one vector a language."""
    def bundled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows, _, _ in pieces(batches):
            of, grams, count = trigrams(rows.column(0))
            distinct, number = np.unique(grams, return_inverse=True)
            table, names = vectors(distinct), np.array(rows.column(1).to_pylist(), object)
            norm = np.sqrt(np.bincount(of, count.astype(float) ** 2, rows.num_rows))
            for name in set(names):
                own = (names == name)[of]
                weights = np.bincount(number[own], count[own] / norm[of[own]], len(distinct))
                sums[name] = sums.get(name, 0) + weights.astype(np.float32) @ table
        if sums:
            yield pa.record_batch({"lang": list(sums), "i": [list(range(DIMENSIONS))] * len(sums), "v": [v.astype(float).tolist() for v in sums.values()]})

    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    parts = known.mapInArrow(bundled, "lang string, i array<long>, v array<double>")
    sums = (parts.select("lang", F.explode(F.arrays_zip("i", "v")).alias("x")).groupBy("lang", "x.i").agg(F.sum("x.v").alias("v"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "v"))).alias("v")))
    rows = sorted((r.lang, [x.v for x in r.v]) for r in sums.collect())
    table = np.array([v for _, v in rows], np.float32).reshape(-1, DIMENSIONS)
    return [n for n, _ in rows], table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def language(learned: tuple[list[str], np.ndarray]):
    """Column function: struct of the ``lang`` of a text and the ``score`` of
    that choice, from 0 to 1 (half for a cosine of zero). A null text, one
    without letters, and any text when nothing was learned are ``und``."""
    names, table = learned

    @F.arrow_udf("lang string, score double")
    def choose(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for rows, _, _ in pieces([pa.record_batch({"text": texts})]):
            of, grams, count = trigrams(rows.column(0))
            distinct, number = np.unique(grams, return_inverse=True)
            signs = vectors(distinct)
            near = signs @ table.T
            begin = np.searchsorted(of, np.arange(rows.num_rows + 1))
            for start, end in zip(begin[:-1].tolist(), begin[1:].tolist()):
                if start == end or not names:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                own, weight = number[start:end], count[start:end].astype(np.float32)
                cosine = weight @ near[own] / max(float(np.linalg.norm(weight @ signs[own])), 1e-9)
                best = int(cosine.argmax())
                langs.append(names[best])
                scores.append(min(max((1 + float(cosine[best])) / 2, 0.0), 1.0))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return choose


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: (doc_id, held_out, lang_pred, score). A
    fixed third of the documents is held out: their languages are never read."""
    docs = documents(spark, base_dir)
    held_out = fold("doc_id", 3) == 1
    learned = prototypes(docs.filter(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language(learned)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
