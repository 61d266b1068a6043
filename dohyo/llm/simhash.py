"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits differ in at most two
of their eight bytes, so at least six positional bytes are shared. The index
therefore lists every fingerprint under each choice of six byte positions:
two fingerprints meet in a posting list exactly when their tally of shared
positional bytes reaches six. The members of a list differ only in two known
bytes, so a list holds 65,536 fingerprints at most however many documents
there are, and close ones are found by flipping bits, without forming pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dohyo.llm.batches import documents, lower_ascii, pieces, stored, word_spans
from dohyo.llm.components import components, local_components

SEED = 42
MAX_BITS = 2
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Each choice of two byte positions that may differ.
_FREE = list(combinations(range(8), MAX_BITS))
_FLIPS = np.array([1 << i for i in range(16)] + [1 << i | 1 << j for i, j in combinations(range(16), 2)])


def fingerprints_of(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Signed 64-bit SimHash of each text: the bits set in over half of its
    shingles' XXH64; a text without words has fingerprint zero."""
    inside = ~_SPACE[data]
    starts, ends, before = word_spans(inside, offsets)
    # One space before each word and nothing else between words: a shingle is then a slice.
    keep = inside.copy()
    keep[starts[starts > 0] - 1] = True
    place = np.cumsum(keep) - 1
    tidy = np.where(inside, lower_ascii(data), 32).astype(np.uint8)[keep].tobytes()
    starts, ends = place[starts], place[ends - 1] + 1
    words = np.diff(before)
    count = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    first = np.repeat(before[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    last = np.minimum(first + width, np.repeat(before[1:], count)) - 1
    hashes = np.fromiter((xxh64_intdigest(tidy[s:e], SEED) for s, e in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(first))
    out = np.zeros((len(words), 8), np.uint8)
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(count) - count)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > count[some, None], axis=1)
    return out.view(">i8").ravel().astype(np.int64)


def _linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted posting lists -> (a, b): each fingerprint with the smallest one
    that it reaches within its list by steps of at most two bits."""
    def close(drop: np.ndarray, rest: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (drop[1:] != drop[:-1]) | (rest[1:] != rest[:-1])]
        group = np.cumsum(new) - 1
        many = np.bincount(group)[group] > 1
        group, drop, fp = group[many], drop[many], fp[many]
        low, high = np.array(_FREE).T
        raw = fp.view(np.uint64)
        byte = lambda at: (raw >> (8 * at[drop]).astype(np.uint64)) & np.uint64(255)
        code = (group << 16) | (byte(high) << np.uint64(8) | byte(low)).astype(np.int64)
        order = np.argsort(code, kind="stable")
        code, fp = code[order], fp[order]
        left, right = [], []
        for flip in _FLIPS if len(code) else []:
            at = np.searchsorted(code, code ^ flip)
            hit = np.flatnonzero((at < len(code)) & (code[np.minimum(at, len(code) - 1)] == code ^ flip))
            hit = hit[hit < at[hit]]
            left.append(hit)
            right.append(at[hit])
        if not left:
            return pa.record_batch({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        root = local_components(len(code), np.concatenate(left), np.concatenate(right))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch({"a": fp[moved], "b": fp[root[moved]]})

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.r_[old, batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64)] for i, old in enumerate(held)]
        # The last list may go on in the next batch.
        edge = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1]))
        if len(edge) and edge[-1] + 1 >= 65_536:
            cut = edge[-1] + 1
            yield close(*(x[:cut] for x in held))
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield close(*held)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``fp`` that
    join all within two bits of each other."""
    def without(*places: int) -> int:
        mask = sum(255 << 8 * place for place in range(8) if place not in places)
        return mask - (1 << 64) if mask >> 63 else mask

    lists = prints.select("fp").distinct().select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("free"), F.col("fp").bitwiseAND(F.lit(without(*free))).alias("rest"))
        for i, free in enumerate(_FREE)])).alias("list"))
    return (lists.select("list.free", "list.rest", "fp").repartition("free", "rest")
            .sortWithinPartitions("free", "rest").mapInArrow(_linked, "a long, b long"))


def grouped(docs: DataFrame, width: int = 3) -> DataFrame:
    """(id, digest, fp, component_id, root) for every row of ``docs`` (id,
    digest, text); ``root`` is the smallest fingerprint of the group."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            yield pa.record_batch([*rows.columns[:2], pa.array(fingerprints_of(data, offsets, width))], ["id", "digest", "fp"])

    kinds = ", ".join(f"{n} {docs.schema[n].dataType.simpleString()}" for n in ("id", "digest"))
    prints = stored(docs.select("id", "digest", "text").mapInArrow(hashed, f"{kinds}, fp long"), "simhash/fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = stored(components(fingerprint_links(prints), "simhash"), "simhash/roots")
    named = firsts.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fp", "component_id", "root"), "fp")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3) -> DataFrame:
    """Fingerprint and group of every row of ``docs``.

    Returns (id, fingerprint, component_id), one row per input row: 16 hex
    digits, and the smallest id of the documents that can be reached over
    fingerprints at most two bits apart. Null texts and texts without words
    have fingerprint zero and link like any other; a null id never names a
    group that has another id; repeated rows stay and share their group.
    """
    found = grouped(docs.select(F.col(id_column).alias("id"), F.lit(0).alias("digest"), F.col(text_column).cast("string").alias("text")), width)
    return found.select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the
    smallest id; a document without id stays only where no other has one."""
    digest = F.xxhash64(F.col(text_column))
    found = grouped(docs.select(F.col(id_column).alias("id"), digest.alias("digest"), F.col(text_column).cast("string").alias("text")), width)
    kept = (found.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "digest")).alias("one"))
            .select(F.col("one.id").alias("__id"), F.col("one.digest").alias("__digest")).distinct())
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    return docs.join(kept, same).dropDuplicates(["__id", "__digest"]).drop("__id", "__digest")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two bits."""
    return near_duplicates(documents(spark, base_dir))
