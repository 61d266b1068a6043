"""Near-duplicate passages by compact windows.

A text is read as its sequence of five-word shingles. Two passages of PASSAGE
shingles are near-duplicates from COMMON shared ones on, a similarity of 0.8; a
shingle that stands twice counts twice. One changed word costs five shingles,
an added or moved one at least four. So what two passages share is one piece
of COMMON shingles, or two pieces with one gap, and the longer has RUN or more.

1. In every run of RUN shingles the ten words with the smallest hash are its
   anchor. All runs with one anchor form a compact window. Equal runs have
   the same anchor, so near-duplicates always meet at one.
2. Anchors that stand once in the whole corpus are dropped. The others take
   the shingles around them along.
3. At each anchor, passages with the same piece, or the same two pieces, are
   joined by the hash of these. All passages of one hash are near-duplicates
   of each other, so linking them to one of them loses nothing, and no pairs
   are formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from dohyo.llm.batches import documents, mixed, pieces, stored, words_of
from dohyo.llm.components import components, local_components

SHINGLE = 5
#: Shingles in a passage of 50 words.
PASSAGE = 46
#: Of two passages of PASSAGE shingles with so many in common, the similarity is 41 / 51.
COMMON = 41
#: Shingles in the longer of two pieces, at least.
RUN = COMMON // 2 + 1
#: Shingles in an anchor, and places that it can have in a run.
ANCHOR = 6
PLACES = RUN - ANCHOR + 1
#: Shingles between two pieces: where words were added or moved, and around a word.
GAPS = (SHINGLE - 1, SHINGLE)
#: Shingles before an anchor, and from it on, that a near-duplicate can have.
BEFORE, AFTER = PLACES - 1 + SHINGLE + COMMON - RUN, COMMON + SHINGLE
#: Anchors that are compared at once, about; those of the same words stay together.
ROWS = 50_000


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the shingle that starts at each word, and the number of words
    before each text. The last four of a text reach into the next one."""
    hashes, _, _, before = words_of(data, offsets)
    padded = np.r_[hashes, np.zeros(SHINGLE - 1, np.uint64)]
    out = np.zeros(len(hashes), np.uint64)
    for i in range(SHINGLE):
        out = out * np.uint64(0x9E3779B97F4A7C15) + padded[i:i + len(hashes)]
    return mixed(out), before


def compact_windows(shingle: np.ndarray, before: np.ndarray, function: int, width: int = PASSAGE,
                    words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres of the windows that hold a passage of ``width`` shingles, with the
    first start and the last end of such passages. Shingles have ``words`` words."""
    none = np.zeros(0, np.int64)
    if len(shingle) < width:
        return none, none, none
    hashes, low = mixed(shingle ^ np.uint64(0xA24BAED4963EE407 * (function + 1) & (1 << 64) - 1)), np.uint64(32)
    best, step = hashes >> low << low | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * step <= width:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    best = np.minimum(best[:len(best) - (width - step)], best[width - step:])
    centre = (best & np.uint64((1 << 32) - 1)).astype(np.int64)
    size = np.maximum(np.diff(before) - (words - 1) - width + 1, 0)
    start = np.repeat(before[:-1] - np.cumsum(size) + size, size) + np.arange(size.sum())
    if not len(start):
        return none, none, none
    centre = centre[start]
    first = np.flatnonzero(np.r_[True, (np.diff(centre) != 0) | (np.diff(start) != 1)])
    last = np.r_[first[1:], len(start)] - 1
    return centre[first], start[first], start[last] + width - 1


def _anchors(shingle: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts that have a passage."""
    padded = np.r_[shingle, np.zeros(ANCHOR - 1, np.uint64)]
    long = mixed(sum(padded[i:i + len(shingle)] * np.uint64(2 * i + 3) for i in range(ANCHOR)))
    place = np.unique(compact_windows(long, before, 0, PLACES, SHINGLE + ANCHOR - 1)[0])
    row = np.searchsorted(before, place, "right") - 1
    place = place[np.diff(before)[row] >= PASSAGE + SHINGLE - 1]
    return place, long[place].view(np.int64)


def _anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in pieces(batches):
        shingle, before = shingles(data, offsets)
        place, key = _anchors(shingle, before)
        row = np.searchsorted(before, place, "right") - 1
        yield pa.record_batch([rows.column(0).take(pa.array(row)), pa.array(key)], ["id", "key"])


def _surrounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, keys) -> the anchors among ``keys`` with the shingles around
    them, as hashes of three bytes; 0 stands for what lies outside the text. ``mark`` is
    their hash, and of equal ones only two bring them along."""
    for rows, data, offsets in pieces(batches):
        shingle, before = shingles(data, offsets)
        place, key = _anchors(shingle, before)
        wanted = np.unique(rows.column(2).flatten().to_numpy(zero_copy_only=False))
        place, key = place[np.isin(key, wanted)], key[np.isin(key, wanted)]
        row = np.searchsorted(before, place, "right") - 1
        small = np.r_[np.maximum(shingle >> np.uint64(40), np.uint64(1)).astype("<u4"), np.uint32(0)]
        for low in range(0, len(place), ROWS):
            some, of = place[low:low + ROWS], row[low:low + ROWS]
            at = some[:, None] + np.arange(-BEFORE, AFTER)
            inside = (at >= before[of][:, None]) & (at < before[of + 1][:, None] - (SHINGLE - 1))
            around = small[np.where(inside, at, len(shingle))]
            mark = mixed(sum(mixed(around[:, i] + np.uint64(i << 32)) for i in range(around.shape[1])))
            order = np.argsort(mark, kind="stable")
            third = np.zeros(len(mark), bool)
            third[order[2:]] = mark[order[2:]] == mark[order[:-2]]
            around = np.ascontiguousarray(around).view(np.uint8).reshape(len(some), -1, 4)[:, :, :3]
            yield pa.record_batch([pa.array(key[low:low + ROWS]), rows.column(0).take(pa.array(of)), pa.array(some - before[of]), pa.array(mark.view(np.int64)),
                                   pa.array([None if x else a.tobytes() for x, a in zip(third, around)], pa.binary())], ["key", "id", "place", "mark", "around"])


def _classes(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the index of one equal to it, and how many there are."""
    _, first, of, count = np.unique(value, return_index=True, return_inverse=True, return_counts=True)
    return first[of], count[of]


def alike(key: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group anchors that stand in near-duplicate passages.

    ``around`` has the shingles from BEFORE before each anchor on. Returns the
    group of every anchor, and the first and the end of what it shares,
    relative to the anchor; the end is not after the first if there is nothing.
    """
    n, width = around.shape
    base = 0x9E3779B97F4A7C15
    inverse = [pow(base, -i, 1 << 64) for i in range(width)]
    sums = np.zeros((width + 1, n), np.uint64)
    for i in range(width):
        value = around[:, i].astype(np.uint64)
        outside = np.flatnonzero(value == 0)
        value[outside] = (outside * width + i).astype(np.uint64) + np.uint64(1 << 33)  # equal to nothing else
        sums[i + 1] = sums[i] + mixed(value) * np.uint64(pow(base, i, 1 << 64))
    piece = lambda rows, at, size: mixed((sums[at + size, rows] - sums[at, rows]) * np.uint64(inverse[at]))
    salt = mixed(key.view(np.uint64))
    group, first, end = np.arange(n), np.full(n, width), np.zeros(n, np.int64)

    def join(rows: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one, count = _classes(value)
        # Two ways to read the same anchor are no second passage.
        met = np.flatnonzero(count > 1)
        other = np.zeros(len(rows), bool)
        other[one[met[rows[met] != rows[one[met]]]]] = True
        met = met[other[one[met]]]
        np.minimum.at(first, rows[met], low[met])
        np.maximum.at(end, rows[met], high[met])
        return rows[met], rows[one[met]]

    every, links = np.arange(n), []
    for x in range(PLACES):
        at = BEFORE - x
        links.append(join(every, piece(every, at, COMMON) + salt, np.full(n, at), np.full(n, at + COMMON)))
    group = local_components(n, *map(np.concatenate, zip(*links)))
    for x in range(PLACES):
        at, rows, links = BEFORE - x, every, []
        for size in range(RUN, COMMON):
            # Who shares this piece with no other group has nothing to gain.
            run = piece(rows, at, size) + salt[rows]
            one, _ = _classes(run)
            open_ = np.zeros(len(rows), bool)
            open_[one[group[rows] != group[rows[one]]]] = True
            rows, run = rows[open_[one]], run[open_[one]]
            if not len(rows):
                break
            rest, values, lows, highs = COMMON - size, [], [], []
            for gap in GAPS:
                for start in (at + size + gap, at - gap - rest):
                    values.append(mixed(run + piece(rows, start, rest) * np.uint64(3)))
                    lows.append(np.full(len(rows), min(at, start)))
                    highs.append(np.full(len(rows), max(at + size, start + rest)))
            links.append(join(np.tile(rows, 2 * len(GAPS)), *map(np.concatenate, (values, lows, highs))))
        if links:
            left, right = map(np.concatenate, zip(*links))
            group = local_components(n, np.r_[every, left], np.r_[group, right])
    return group, first - BEFORE, end - BEFORE


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors sorted by key and mark -> (id, other, first, end, others)."""
    def found(key: np.ndarray, id_: np.ndarray, place: np.ndarray, mark: np.ndarray, kept: np.ndarray, around: np.ndarray) -> pa.RecordBatch:
        group, first, end = alike(key[kept], around)
        # Anchors with equal surroundings share what was found for the first of them.
        new = np.r_[True, (np.diff(key) != 0) | (np.diff(mark) != 0)]
        like = (np.cumsum(kept) - 1)[np.flatnonzero(new)][np.cumsum(new) - 1]
        group, first, end = group[like], first[like], end[like]
        rows = np.flatnonzero(end > first)
        rows = rows[np.lexsort((id_[rows], group[rows]))]
        new = np.r_[True, np.diff(group[rows]) != 0][:len(rows)]
        begin, of = np.flatnonzero(new), np.cumsum(new) - 1
        documents = np.bincount(of, new | np.r_[True, np.diff(id_[rows]) != 0][:len(rows)]).astype(np.int64)
        return pa.record_batch({"id": id_[rows], "other": id_[rows[begin]][of], "first": place[rows] + first[rows],
                                "end": place[rows] + end[rows], "others": documents[of] - 1})

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        key, id_, place, mark = (batch.column(i).to_numpy() for i in range(4))
        third = np.r_[False, False, (key[2:] == key[:-2]) & (mark[2:] == mark[:-2])][:len(key)]
        kept = ~third & batch.column(4).is_valid().to_numpy(zero_copy_only=False)
        byte = np.frombuffer(b"".join(batch.column(4).filter(pa.array(kept)).to_pylist()), np.uint8).reshape(-1, BEFORE + AFTER, 3)
        around = byte[:, :, 0] | byte[:, :, 1].astype(np.uint32) << 8 | byte[:, :, 2].astype(np.uint32) << 16
        # The last key may go on in the next batch.
        edge = int(np.searchsorted(key, key[-1]))
        if size + edge >= ROWS and (edge or held[-1][0][-1] != key[0]):
            n = int(kept[:edge].sum())
            held.append((key[:edge], id_[:edge], place[:edge], mark[:edge], kept[:edge], around[:n]))
            yield found(*map(np.concatenate, zip(*held)))
            held, size = [], 0
            key, id_, place, mark, kept, around = key[edge:], id_[edge:], place[edge:], mark[edge:], kept[edge:], around[n:]
        held.append(tuple(x.copy() for x in (key, id_, place, mark, kept, around)))
        size += len(key)
    if size:
        yield found(*map(np.concatenate, zip(*held)))


def near_duplicate_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, other, first, end, others): shingles ``first`` to ``end`` of document
    ``id`` lie in a passage that has near-duplicates in ``others`` other
    documents; ``other`` is the first document (by id) of them all, which can be
    ``id``. Shingles count from 0 and have five words. A long passage gives
    several rows that overlap.

    Rows without id and texts of under 50 words have no passages; rows that
    repeat an id are read as one document.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("id IS NOT NULL")
    again = plain.mapInArrow(_anchored, "id long, key long").withColumn("n", F.count("*").over(W.partitionBy("key"))).filter("n > 1")
    wanted = again.groupBy(F.col("id").alias("of")).agg(F.collect_set("key").alias("keys"))
    return (plain.join(wanted, F.col("id") == F.col("of")).select("id", "text", "keys")
            .mapInArrow(_surrounded, "key long, id long, place long, mark long, around binary")
            .repartition("key").sortWithinPartitions("key", "mark", F.col("around").isNull())
            .mapInArrow(_passages, "id long, other long, first long, end long, others long"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the near-duplicate passages it shares with others:
    (doc_id, component_id, n_links, n_passages). Documents are in one component
    when passages connect them; a document that shares none is its own.

    Rows that overlap are one passage. Each passage links a document to all
    others that have it: ``n_links`` adds these up, taking the part of the
    passage that most documents share.
    """
    docs = documents(spark, base_dir)
    found = stored(near_duplicate_passages(docs), "passages/found")
    along = W.partitionBy("id").orderBy("first", "end")
    reached = F.max("end").over(along.rowsBetween(W.unboundedPreceding, -1))
    facts = (found.groupBy("id", "first", "end").agg(F.max("others").alias("others"))
             .withColumn("new", F.coalesce(F.col("first") >= reached, F.lit(True)).cast("long"))
             .withColumn("passage", F.sum("new").over(along.rowsBetween(W.unboundedPreceding, 0)))
             .groupBy("id", "passage").agg(F.max("others").alias("others"))
             .groupBy("id").agg(F.sum("others").alias("n_links"), F.count("*").alias("n_passages")))
    roots = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")), "passages")
    return (docs.select("doc_id").join(facts, F.col("doc_id") == F.col("id"), "left").join(roots, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", F.coalesce("root", "doc_id").alias("component_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_passages")]))
