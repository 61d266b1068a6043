"""Exact ranked search on a grid of terms and documents kept as a quadtree.

The cells of the grid hold what a term adds to a document's score. A tree over
the grid (a K2-treap) splits it into four again and again, leaves out empty
parts and keeps the largest cell of each part. Searching for an item follows
one path per term; the paths go down together over ranges of documents, those
first whose largest cells add up to most, and stop where that sum can't reach
the best documents found so far.

Each task builds trees over runs of the documents that it reads. Weights use
the counts of the whole table, so the best of all tasks are the best of all
documents. Scores are whole numbers, so they don't depend on any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.llm.batches import documents, pieces, stored, words_of

#: Documents of one tree.
COLUMNS = 1 << 14
#: Rows of the grid lie 2 ** SPREAD apart, so that parts of up to that many documents hold one term only.
SPREAD = 8
#: Ranges of documents looked into at a time.
WIDTH = 128
#: Bytes of item text searched for in one pass over the documents.
ITEM_BYTES = 16 << 20
#: Results of tasks are first merged in this many parts.
PARTS = 64
#: Place of a child among those that its parent has, by the parent's mask; -1 where it has none.
_PLACE = np.array([[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


class Items(NamedTuple):
    ids: pa.Array
    terms: np.ndarray       # distinct terms of all items, by hash
    rows: list[np.ndarray]  # terms of each item, as places in terms


def _spaced(x: np.ndarray) -> np.ndarray:
    """The bits of x with a zero before each."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Grid:
    """Quadtree over cells (row, column, impact). Nodes are numbered level by
    level from the single cells up; the last number stands for all empty parts."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = max(int(row.max(initial=0)) << SPREAD, int(column.max(initial=0)), 1).bit_length()
        code = _spaced(row << SPREAD) << 1 | _spaced(column)
        order = np.argsort(code)
        code, top = code[order], impact[order]
        tops, firsts, masks, base = [top], [np.zeros(len(code), np.int64)], [np.zeros(len(code), np.int64)], 0
        for _ in range(self.height if len(code) else 0):
            new = np.flatnonzero(np.r_[True, code[1:] >> 2 != code[:-1] >> 2])
            masks.append(np.bitwise_or.reduceat(1 << (code & 3), new))
            firsts.append(base + new)
            top = np.maximum.reduceat(top, new)
            tops.append(top)
            base, code = base + len(code), code[new] >> 2
        self.top, self.first, self.mask = (np.concatenate([*x, [0]]) for x in (tops, firsts, masks))

    def best(self, rows: np.ndarray, ids: np.ndarray, found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (scores, ids) with the documents of this grid that belong
        to its first k; ``ids`` names the columns."""
        empty = len(self.top) - 1
        score, best = found
        need = lambda: max(1, score[k - 1]) if len(score) >= k else 1
        rows = rows << SPREAD
        level, column = np.array([self.height]), np.zeros(1, np.int64)
        nodes = np.full((1, len(rows)), max(empty - 1, 0))
        bound = self.top[nodes].sum(axis=1)
        while True:
            live = bound >= need()
            level, column, nodes, bound = level[live], column[live], nodes[live], bound[live]
            if not len(bound):
                return score, best
            if len(bound) > WIDTH:
                order = np.argpartition(-bound, WIDTH)
                now, later = order[:WIDTH], order[WIDTH:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            down = level[now] - 1
            half = (rows >> down[:, None] & 1) * 2
            next_nodes = []
            for right in (0, 1):
                place = _PLACE[self.mask[nodes[now]], half + right]
                next_nodes.append(np.where(place >= 0, self.first[nodes[now]] + place, empty))
            new = np.concatenate(next_nodes)
            sums, down = self.top[new].sum(axis=1), np.tile(down, 2)
            places = np.r_[column[now] * 2, column[now] * 2 + 1]
            cells = (down == 0) & (sums >= need())
            if cells.any():
                score, best = np.r_[score, sums[cells]], np.r_[best, ids[places[cells]]]
                first = np.lexsort((best, -score))[:k]
                score, best = score[first], best[first]
            more = down > 0
            level, column = np.r_[level[later], down[more]], np.r_[column[later], places[more]]
            nodes, bound = np.concatenate([nodes[later], new[more]]), np.r_[bound[later], sums[more]]


def _prepared(items: pa.Table) -> Items:
    """Distinct terms of each item; ``items`` has an id and a text."""
    ids, own = [], []
    for rows, data, offsets in pieces(items.combine_chunks().to_batches()):
        hashes, _, _, before = words_of(data, offsets)
        ids.append(rows.column(0))
        own += [np.unique(hashes[a:b]) for a, b in zip(before[:-1], before[1:])]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    return Items(pa.chunked_array(ids, items.schema.field(0).type).combine_chunks(), terms, [np.searchsorted(terms, o) for o in own])


def _postings(docs: DataFrame, terms) -> DataFrame:
    """(id, n, term, times) of every document that has words: their number,
    and how often it has each of the ``terms``, as places in that list."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_ = terms.value
        for rows, data, offsets in pieces(batches):
            hashes, _, _, before = words_of(data, offsets)
            at = np.minimum(np.searchsorted(terms_, hashes), max(len(terms_) - 1, 0))
            known = np.flatnonzero(terms_[at] == hashes) if len(terms_) else at[:0]
            pair, times = np.unique((np.searchsorted(before, known, "right") - 1) * len(terms_) + at[known], return_counts=True)
            begin = pa.array(np.searchsorted(pair, np.arange(rows.num_rows + 1) * len(terms_)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(begin, pa.array(x.astype(np.int32))) for x in (pair % max(len(terms_), 1), times)]
            n = np.diff(before)
            yield pa.record_batch([rows.column(0), pa.array(n), *lists], ["id", "n", "term", "times"]).filter(pa.array(n > 0))

    return docs.mapInArrow(count, "id long, n long, term array<int>, times array<int>")


def _searched(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """(item, key, part, id, score): the best documents of each task for each
    item; ``key`` numbers the items and ``part`` deals the tasks."""
    context = docs.sparkSession.sparkContext
    postings = stored(_postings(docs, context.broadcast(items.terms)), "ranking")
    size = len(items.terms)

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.record_batch({"term": np.flatnonzero(held), "n": held[held > 0]})

    texts, words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.select("term").mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    weight = np.zeros(size, np.int64)
    weight[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held["n"].to_pylist()]
    shared = context.broadcast((items, weight))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.rows)
        for batch in batches:
            for at in range(0, batch.num_rows, COLUMNS):
                ids, n, term, times = batch.slice(at, COLUMNS).columns
                column = np.repeat(np.arange(len(ids)), term.value_lengths().to_numpy())
                row, tf = (x.flatten().to_numpy().astype(np.int64) for x in (term, times))
                scale = 50 + 50 * n.to_numpy() * texts // words
                grid = Grid(row, column, weight[row] * (1_000_000_000 * tf // (1000 * tf + 20 * scale[column])))
                names = ids.to_numpy()
                found = [grid.best(rows, names, f, k) if len(rows) else f for rows, f in zip(asked.rows, found)]
        key = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        part = np.full(len(key), TaskContext.get().partitionId() % PARTS)
        score, best = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
        yield pa.record_batch([asked.ids.take(pa.array(key)), *map(pa.array, (key, part, best, score))], ["item", "key", "part", "id", "score"])

    return postings.mapInArrow(search, "item long, key long, part long, id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", item_column: str = "item_id",
           text: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` best documents for each item.

    Both tables have an integer id and a text. Terms are runs of letters,
    digits and non-ASCII characters, in lower case for A-Z; an item is the set
    of its terms. Equal scores are ranked by id. Documents without a term of
    the item are not results, so null and empty texts have and are none.
    Documents without id are left out; repeated ones are results of their own.
    Repeated items are searched for once, and items that share an id but not
    the text have a list each.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text")).filter("id IS NOT NULL")
    items = items.select(F.col(item_column).cast("long").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    first = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    out = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        found = _searched(docs, _prepared(part), k).withColumn("rank", first("key", "part")).filter(F.col("rank") <= k)
        found = found.withColumn("rank", first("key")).filter(F.col("rank") <= k).select("item", "rank", "id", "score")
        out = found if out is None else out.union(found)
    return out


def benchmark_ranking(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = ranked(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"), k)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
