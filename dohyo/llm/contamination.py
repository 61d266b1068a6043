"""Find test phrases of benchmarks inside training documents.

Every shard of documents gets an FM-index over its words: the Burrows-Wheeler
transform in a wavelet tree, with every eighth suffix position kept. All test
phrases are searched backwards at once, and their occurrences are located by
walking to the next kept position. Words that no phrase has are cut out before
the index is built, together with runs too short for any phrase; that loses no
occurrence and keeps the index small.

Phrases are broadcast in blocks of bounded size, and documents pass through
one search per block; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dohyo.llm.batches import documents, pieces, word_spans, words_of

WINDOW = 10
#: Bytes of benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
SAMPLING = 8


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels, self.digits = [], range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1)
        for digit in self.digits:
            bits = values >> digit & 1
            ones = np.zeros(len(values) + 1, np.int64)
            np.cumsum(bits, out=ones[1:])
            self.levels.append(ones)
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start = np.zeros_like(place)
        for digit, ones in zip(self.digits, self.levels):
            one, zeros = symbol >> digit & 1 == 1, len(ones) - 1 - ones[-1]
            start, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, place))
        return place - start

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before it."""
        start, symbol = np.zeros_like(place), np.zeros_like(place)
        for ones in self.levels:
            one, zeros = ones[place + 1] > ones[place], len(ones) - 1 - ones[-1]
            symbol = 2 * symbol + one
            start, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, place))
        return symbol, place - start


class FMIndex:
    """Full-text index of a sequence of symbols from 0. Inside, they count
    from 1, and 0 ends the sequence."""

    def __init__(self, values: np.ndarray, symbols: int):
        values, symbols = np.r_[values + 1, 0], symbols + 1
        order = self._suffixes(values)
        transform = values[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(values, minlength=symbols))]
        self.tree, self.size = WaveletTree(transform, symbols), len(values)
        kept = order % SAMPLING == 0
        self.kept, self.places = np.r_[0, np.cumsum(kept)], order[kept]

    @staticmethod
    def _suffixes(values: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; the sequence is read as a circle."""
        rank, step = values, 1
        while True:
            pair = rank * (rank.max() + 1) + np.roll(rank, -step)
            order = np.argsort(pair, kind="stable")
            new = np.r_[0, np.cumsum(np.diff(pair[order]) != 0)]
            rank = np.empty_like(new)
            rank[order] = new
            if new[-1] == len(values) - 1:
                return order
            step *= 2

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each phrase. Phrases are
        rows of symbols, flush right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(lengths[live] >= back) & (low[live] < high[live])]
            if not len(live):
                break
            symbol = phrases[live, -back] + 1
            low[live], high[live] = (self.before[symbol] + self.tree.rank(symbol, x[live]) for x in (low, high))
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row of the sorted suffixes."""
        row, steps, out = row.copy(), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
        live = np.arange(len(row))
        while len(live):
            here = row[live]
            done = self.kept[here + 1] > self.kept[here]
            out[live[done]] = self.places[self.kept[here[done]]] + steps[live[done]]
            live, here = live[~done], here[~done]
            symbol, count = self.tree.at(here)
            row[live] = self.before[symbol] + count
            steps[live] += 1
        return out


class Phrases:
    """The distinct windows of a block of items, as symbols of its own words."""

    def __init__(self, items: pa.RecordBatch, window: int):
        hashes, _, _, before = next(([*words_of(data, offsets)] for _, data, offsets in pieces([items], limit=1 << 62)),
                                    [np.zeros(0, np.uint64), None, None, np.zeros(1, np.int64)])
        self.words = np.unique(hashes)
        symbols = np.searchsorted(self.words, hashes) + 1
        found: dict[bytes, set[int]] = {}
        for item, (start, end) in enumerate(zip(before[:-1], before[1:])):
            for at in range(start, max(end - window, start) + 1 if end > start else start):
                found.setdefault(symbols[at:min(at + window, end)].tobytes(), set()).add(item)
        self.lengths = np.array([len(x) // 8 for x in found], np.int64)
        self.symbols = np.zeros((len(found), window), np.int64)
        for row, key in enumerate(found):
            self.symbols[row, window - len(key) // 8:] = np.frombuffer(key, np.int64)
        self.items = [np.array(sorted(x)) for x in found.values()]
        self.ids = items.column(0).to_pylist()
        self.shortest = int(self.lengths.min()) if len(found) else 0

    def search(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, phrase) of every occurrence within one text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(hashes) or not len(self.lengths):
            return none
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        starts, ends, _ = word_spans(known, before)
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return none
        size = ends - starts
        place = np.arange(size.sum() + len(size)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
        source = np.repeat(starts, size + 1) + place
        gap = place == np.repeat(size, size + 1)
        values = np.where(gap, 0, at[np.minimum(source, len(at) - 1)] + 1)
        index = FMIndex(values, len(self.words) + 1)
        low, high = index.ranges(self.symbols, self.lengths)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return source[index.locate(rows)], phrase


FOUND = StructType([StructField("words", LongType()), StructField("hit", LongType()),
                    StructField("spans", ArrayType(ArrayType(LongType()))), StructField("items", ArrayType(StringType()))])


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", found: str = "found") -> DataFrame:
    """Every row of ``docs`` with a struct column ``found``: the number of
    ``words`` (runs of ASCII letters, digits and all non-ASCII characters,
    A-Z lower-cased), how many are ``hit``, the ``spans`` of hit words
    [first, end) and the ids of the ``items`` found.

    A phrase is ``window`` consecutive words of an item, or a whole shorter
    item. Null texts and items without words match nothing. An item without id
    marks words but is not listed; repeated items count once.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    column = docs.schema.names.index(text)
    schema = StructType([*docs.schema.fields, StructField(found, FOUND)])
    kind = pa.struct([("words", pa.int64()), ("hit", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        phrases = Phrases(part.to_batches()[0] if part.num_rows else pa.RecordBatch.from_pylist([], part.schema), window)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def searched(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in pieces((b.rename_columns([str(i) for i in range(b.num_columns)]) for b in batches), str(column)):
                hashes, _, _, before = words_of(data, offsets)
                first, phrase = shared.value.search(hashes, before)
                row = np.searchsorted(before, first, "right") - 1
                old = rows.column(rows.num_columns - 1).to_pylist()
                hits: dict[int, tuple[list, set]] = {}
                for at, start, which in zip(row.tolist(), (first - before[row]).tolist(), phrase.tolist()):
                    spans, ids = hits.setdefault(at, ([], set()))
                    spans.append((start, start + int(shared.value.lengths[which])))
                    ids.update(shared.value.ids[i] for i in shared.value.items[which])
                values = []
                for at, (words, was) in enumerate(zip(np.diff(before).tolist(), old)):
                    spans, ids = hits.get(at, ([], set()))
                    spans = _merged(spans + [tuple(x) for x in was["spans"]] if was else spans)
                    ids = (ids | set(was["items"]) if was else ids) - {None}
                    values.append({"words": words, "hit": sum(e - s for s, e in spans), "spans": spans, "items": sorted(ids)})
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(values, kind)], schema.names)
        out = out.mapInArrow(searched, schema)
    return out


def without_spans(text: str | None, spans: list[list[int]]) -> str | None:
    """The text without the words in ``spans`` and what stands between them."""
    if text is None or not spans:
        return text
    data = text.encode()
    _, starts, ends, _ = words_of(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at:starts[first]])
        at = ends[end - 1]
    return b"".join([*kept, data[at:]]).decode()


def without_contamination(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s else without_spans(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())
    found = contamination(docs, items, text=text, found="__found")
    return found.withColumn(text, cut(text, "__found.spans")).drop("__found")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document: (doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated)."""
    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3).to_pylist()
            digests = pa.array([sha256(",".join(x).encode()).hexdigest() for x in ids])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([len(x) for x in ids], pa.int64()), digests],
                                             ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"])
    found = contamination(documents(spark, base_dir).select("doc_id", "text"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return (found.select("doc_id", "found.words", "found.hit", "found.items")
            .mapInArrow(listed, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string")
            .withColumn("contaminated", F.col("n_hit") > 0))
