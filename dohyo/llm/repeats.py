"""Remove passages that repeat byte for byte, by a distributed suffix sort.

A byte goes when it lies in a string of LENGTH bytes that also starts earlier.
Sorting every suffix would cost many times the text, so only some are sorted:
of each LENGTH-byte string, the KMER bytes with the smallest hash are its
anchor. Equal strings have the same anchor at the same place, so suffixes that
start at anchors are enough, and neighbouring strings share theirs.

1. Anchors that occur once in the whole corpus cannot belong to a repeat.
2. Around the others, tasks cut out the text, sort it into runs from the
   anchor on, settle what repeats inside the run, and send the run on, front
   coded, split at common boundaries.
3. Each range of the order merges its runs. Suffixes that share KMER bytes
   stand together there; among them every string keeps its first occurrence.
4. Anchors that stand in more than COMMON places take another way, as their
   suffixes need not fit into one task: their strings are hashed, and Spark
   finds the first occurrence of each hash.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from dohyo.llm.batches import documents, pieces, rolling_hashes, text_bytes
from dohyo.llm.merging import front_coded, merged, packed, run_of, unpacked

LENGTH = 100
KMER = 24
#: Suffixes in one sorted run.
RUN = 300_000
#: Places of one anchor that are merged in one task, at most.
COMMON = 100_000
#: Characters of text for each range of the order, about.
RANGE_SIZE = 1 << 26
#: Text positions, about, that the boundaries between ranges are taken from.
SPLIT_SAMPLE = 10_000
#: LENGTH-byte strings that are compared at once.
STRINGS = 1 << 21
#: Stands for a missing id, and comes before all others.
NO_ID = -(1 << 63)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring LENGTH-byte strings with one anchor: the start of the first
    and of the last string, the anchor's place and its hash."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    hashes = rolling_hashes(data, KMER)
    width, step = LENGTH - KMER + 1, 1
    # Smallest hash in each window, the first of equal ones: the place is in the low bits.
    low = np.uint64(32)
    best = hashes >> low << low | np.arange(len(hashes), dtype=np.uint64)
    while 2 * step <= width:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    best = np.minimum(best[:len(best) - (width - step)], best[width - step:])
    place = (best & (np.uint64(1) << low) - np.uint64(1)).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    np.add.at(whole, offsets[:-1], sizes > 0)
    np.add.at(whole, offsets[:-1] + sizes, -(sizes > 0).astype(np.int64))
    start = np.flatnonzero(np.cumsum(whole)[:len(place)] > 0)
    new = np.r_[True, (np.diff(place[start]) != 0) | (np.diff(start) != 1)]
    first = np.flatnonzero(new[:len(start)])
    last = np.r_[first[1:], len(start)][:len(first)] - 1
    place = place[start[first]]
    return start[first], start[last], place, hashes[place].view(np.int64)


def _anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in pieces(batches):
        first, last, place, hashes = anchors(data, offsets)
        row = np.searchsorted(offsets, first, "right") - 1
        packed = first - offsets[row] << 16 | last - first << 8 | place - first
        yield pa.record_batch([rows.column(0).take(pa.array(row)), pa.array(packed), pa.array(hashes)], ["id", "part", "hash"])


class _Suffixes:
    """Texts around anchors, each read from its anchor to the end and then
    from the beginning, with the document and place that it comes from."""

    def __init__(self):
        self.strings: list[bytes] = []
        self.left: list[int] = []
        self.origin: list[tuple[int, int, int]] = []

    def add(self, text: bytes, parts: list[int], key: int, digest: int) -> None:
        for part in parts:
            if part < 0:  # at a common anchor
                continue
            start, more, left = part >> 16, part >> 8 & 255, part & 255
            end, anchor = start + more + LENGTH, start + left
            if end <= len(text):
                self.strings.append(text[anchor:end] + text[start:anchor])
                self.left.append(left)
                self.origin.append((key, digest, anchor))


def _sorted_runs(splits: list[bytes]):
    """Tasks' sorted runs, cut at ``splits``: rows of (range, strings, facts),
    and the spans that are settled already, as (range, none, facts)."""
    names = ["range", "strings", "facts"]

    def settled(found: _Suffixes) -> Iterator[pa.RecordBatch]:
        order = sorted(range(len(found.strings)), key=lambda i: (found.strings[i], found.left[i], found.origin[i]))
        spans, kept = [], []
        for i in order:
            if kept and found.strings[kept[-1]] == found.strings[i] and found.left[kept[-1]] == found.left[i]:
                if found.origin[i] != found.origin[kept[-1]]:
                    key, digest, anchor = found.origin[i]
                    start = anchor - found.left[i]
                    spans.append((key, digest, start, start + len(found.strings[i])))
            else:
                kept.append(i)
        if spans:
            yield pa.record_batch([[hash(spans[0]) % (len(splits) + 1)], pa.array([None], pa.binary()), [packed(_joined(spans))]], names)
        for part, members in groupby(kept, lambda i: bisect_right(splits, found.strings[i][:KMER])):
            members = list(members)
            facts = np.array([(*found.origin[i], found.left[i]) for i in members], np.int64)
            yield pa.record_batch([[part], [front_coded([found.strings[i] for i in members])], [packed(facts)]], names)

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _Suffixes()
        for batch in batches:
            for key, digest, text, parts in zip(*(batch.column(i).to_pylist() for i in range(4))):
                found.add(text.encode(), parts, NO_ID if key is None else key, digest)
                if len(found.strings) >= RUN:
                    yield from settled(found)
                    found = _Suffixes()
        yield from settled(found)
    return runs


def _joined(spans: list[tuple[int, int, int, int]] | np.ndarray) -> np.ndarray:
    """Spans of the same document that touch become one."""
    spans = np.array(spans, np.int64).reshape(-1, 4)
    spans = spans[np.lexsort(spans.T[[2, 1, 0]])]
    if not len(spans):
        return spans
    doc = np.r_[0, np.cumsum((np.diff(spans[:, 0]) != 0) | (np.diff(spans[:, 1]) != 0))]
    reach = np.maximum.accumulate(spans[:, 3] + doc * (1 << 40)) - doc * (1 << 40)
    first = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (spans[1:, 2] > reach[:-1])])
    out = spans[first]
    out[:, 3] = reach[np.r_[first[1:], len(spans)] - 1]
    return out


def _repeated(strings: list[bytes], group: np.ndarray, facts: np.ndarray) -> list[np.ndarray]:
    """Spans of LENGTH-byte strings that also start earlier. ``strings`` are
    pieces of text that share their anchor's bytes within each ``group``. Only
    strings with the anchor at the same place can be equal, so a large group
    is compared in slices, by the anchor's place."""
    left, anchor = facts[:, 3], facts[:, 2]
    size = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(s[len(s) - n:] + s[:len(s) - n] for s, n in zip(strings, left.tolist())), np.uint8)
    hashes, begin = rolling_hashes(data, LENGTH), np.cumsum(size) - size
    order = np.lexsort((anchor, facts[:, 1], facts[:, 0]))
    rank = np.empty(len(size), np.int64)
    rank[order] = np.r_[0, np.cumsum((np.diff(facts[order, :3], axis=0) != 0).any(axis=1))]
    places = LENGTH - KMER + 1
    step, out = max(1, places * STRINGS // int((size - LENGTH + 1).sum())), []
    for low in range(0, places, step):
        first = np.maximum(left - (low + step - 1), 0)
        count = np.maximum(np.minimum(size - LENGTH, left - low) - first + 1, 0)
        member = np.repeat(np.arange(len(size)), count)
        shift = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count) + first[member]
        value, where = hashes[begin[member] + shift], group[member] << 8 | left[member] - shift
        by = np.lexsort((where, value))
        new = np.flatnonzero(np.r_[True, (np.diff(value[by]) != 0) | (np.diff(where[by]) != 0)][:len(by)])
        if not len(new):
            continue
        earliest = np.repeat(np.minimum.reduceat(rank[member[by]], new), np.diff(np.r_[new, len(by)]))
        later = np.sort(by[rank[member[by]] > earliest])
        ends = np.r_[(np.diff(later) != 1) | (np.diff(member[later]) != 0), True][:len(later)]
        begins = np.r_[True, ends[:-1]][:len(later)]
        of, base = member[later[begins]], anchor - left
        out.append(np.column_stack([facts[of, 0], facts[of, 1], base[of] + shift[later[begins]], base[of] + shift[later[ends]] + LENGTH]))
    return out


def _merged_range(table: pa.Table) -> pa.Table:
    """Merge one range of the order and list the spans to remove."""
    done, runs, facts = [], [], []
    for strings, fact in zip(table["strings"].to_pylist(), table["facts"].to_pylist()):
        fact = unpacked(fact)
        if strings is None:
            done.append(fact)
        else:
            runs.append(run_of(strings))
            facts.append(fact)
    held, origin, group, seen, later = [], [], [], [0] * len(runs), []

    def settle() -> None:
        number = np.array(group)
        many = np.flatnonzero(np.bincount(number)[number] > 1)
        if len(many):
            done.extend(_repeated([held[i] for i in many], number[many], np.array([origin[i] for i in many])))
        for x in (held, origin, group):
            x.clear()

    for shared, run, string in merged(runs):
        fact = tuple(facts[run][seen[run]].tolist())
        seen[run] += 1
        if held and shared == len(string) == len(held[-1]) and fact[3] == origin[-1][3]:
            # The same text in two runs: the later one goes as a whole.
            first, last = sorted((fact, origin[-1]))
            origin[-1] = first
            if first != last:
                later.append((*last[:2], last[2] - last[3], last[2] - last[3] + len(string)))
            continue
        if shared < KMER and len(held) >= 50_000:
            settle()
        group.append((group[-1] if group else 0) + (shared < KMER))
        held.append(string)
        origin.append(fact)
    if held:
        settle()
    done.append(np.array(later, np.int64).reshape(-1, 4))
    spans = _joined(np.concatenate(done))
    return pa.table(dict(zip(("id", "digest", "start", "end"), spans.T.copy())))


def _common_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and start of every LENGTH-byte string at a common anchor."""
    for batch in batches:
        for key, digest, text, parts in zip(*(batch.column(i).to_pylist() for i in range(4))):
            data = np.frombuffer(text.encode(), np.uint8)
            part = ~np.array([x for x in parts if x < 0], np.int64)
            part = part[(part >> 16) + (part >> 8 & 255) + LENGTH <= len(data)]
            if not len(part):
                continue
            count = (part >> 8 & 255) + 1
            start = np.repeat((part >> 16) - np.cumsum(count) + count, count) + np.arange(count.sum())
            same = lambda x: pa.array(np.full(len(start), x, np.int64))
            yield pa.record_batch([pa.array(rolling_hashes(data, LENGTH)[start].view(np.int64)), same(NO_ID if key is None else key),
                                   same(digest), pa.array(start)], ["hash", "id", "digest", "start"])


def _common_spans(around: DataFrame) -> DataFrame:
    """(id, digest, start, end) of what repeats at common anchors."""
    # All columns stay, so that the shuffle of the texts is shared.
    strings = (around.filter(F.exists("parts", lambda x: x < 0))
               .mapInArrow(_common_strings, "hash long, id long, digest long, start long"))
    firsts = strings.groupBy("hash").agg(F.min(F.struct("id", "digest", "start")).alias("one"))
    later = strings.join(firsts, "hash").filter(F.struct("id", "digest", "start") != F.col("one"))
    # Strings that start one after the other make one span.
    run = F.col("start") - F.dense_rank().over(W.partitionBy("id", "digest").orderBy("start"))
    return (later.withColumn("run", run).groupBy("id", "digest", "run")
            .agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).drop("run"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(of, spans): for the ids of documents with repeats, an array of (digest,
    start, end), which may touch. ``docs`` has an integer id, the digest of the
    text, the text and the rest of the row."""
    spark = docs.sparkSession
    parts = docs.select("id", "text").mapInArrow(_anchored, "id long, part long, hash long")
    again = parts.withColumn("n", F.count("*").over(W.partitionBy("hash"))).filter("n > 1")
    wanted = again.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.when(F.col("n") > COMMON, F.bitwise_not("part")).otherwise(F.col("part"))).alias("parts"))
    # The rest of the row goes along, so that this shuffle of the texts serves the caller's join too.
    around = docs.join(wanted, F.col("id").eqNullSafe(F.col("of"))).select("id", "digest", "text", "parts", "rest")
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.length("text")).alias("characters")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size.characters or 0) // RANGE_SIZE)
    place = F.pmod("digest", F.greatest(F.length("text") - KMER, F.lit(1))).cast("int") + 1
    one_in = 1 + size.rows // max(SPLIT_SAMPLE, 20 * ranges)
    sample = docs.filter(F.pmod(F.xxhash64("digest"), F.lit(one_in)) == 0).select(F.substring("text", place, F.lit(KMER)).alias("s"))
    starts = sorted({r.s.encode()[:KMER] for r in sample.select("s").collect()})
    splits = starts[::max(1, len(starts) // ranges)][1:]
    return (around.mapInArrow(_sorted_runs(splits), "range long, strings binary, facts binary")
            .groupBy("range").applyInArrow(_merged_range, "id long, digest long, start long, end long")
            .unionByName(_common_spans(around))
            .groupBy(F.when(F.col("id") != NO_ID, F.col("id")).alias("of"))
            .agg(F.collect_list(F.struct("digest", "start", "end")).alias("spans")))


def _runs_of(spans: list[dict] | None) -> list[tuple[int, int]]:
    return [(s, e) for _, _, s, e in _joined([(0, 0, x["start"], x["end"]) for x in spans or []]).tolist()]


def with_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", spans: str = "spans") -> DataFrame:
    """Every row of ``docs`` with the byte spans of its text that repeat an
    earlier one, as an array of (digest, start, end) that may touch; null or
    empty where there are none.

    Earlier means a smaller id, or an earlier start in the same document; a
    null id comes first of all. Rows with the same id and the same text are
    one document; of different texts with one id, an arbitrary but fixed one
    comes first. Null and short texts have no spans.
    """
    known = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(known).alias("digest"), known.alias("text"),
                       F.struct(*[c for c in docs.columns if c != text], F.col(text).isNull().alias("__none")).alias("rest"))
    found = (rows.join(repeated_spans(rows), F.col("id").eqNullSafe(F.col("of")), "left")
             .withColumn("own", F.filter("spans", lambda x: x["digest"] == F.col("digest"))).select("text", "rest", "own"))
    return found.select(*[F.when(~F.col("rest.__none"), F.col("text")).alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns],
                        F.col("own").alias(spans))


def without_bytes(text: str | None, spans: list[dict] | None) -> str | None:
    """The text without its repeated spans; a character that lies partly in a
    span stays."""
    if text is None or not spans:
        return text
    data, kept, at = text.encode(), [], 0
    for start, end in _runs_of(spans):
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated spans cut out of their texts."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_bytes(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())
    return with_repeats(docs, id_column, text, "__spans").withColumn(text, cut(text, "__spans")).drop("__spans")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document once repeats of 100 bytes are removed:
    (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = []
            for start, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column(2).to_pylist()):
                digest, at, runs = sha256(), start, _runs_of(spans)
                for first, last in runs:
                    digest.update(data[at:start + first])
                    at = start + last
                digest.update(data[at:end])
                rows.append((end - start, sum(e - s for s, e in runs), len(runs), digest.hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.string()]))], names)
    return (with_repeats(documents(spark, base_dir).select("doc_id", "text"))
            .mapInArrow(digested, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
