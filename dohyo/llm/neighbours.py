"""Near-duplicate vectors by a robustly pruned graph.

Vectors are dealt to the clusters of their nearest centres, so clusters
overlap. Each cluster gets a graph: a vector's edges lead to close vectors, but
of those in one direction only the nearest is kept, so that few steps lead far.
The lists that a vector has in its clusters are united. A search starts at the
medoid of the vector's own cluster, goes greedily towards the vector, and then
widens over everything within the wanted range. What it finds is verified in
double precision.

A sample of vectors is compared with all others as well. If the graph has found
too few of their links, the work is repeated with more overlap, at last with
every vector in every cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.llm.batches import stored
from dohyo.llm.components import components, local_components

#: Vectors a cluster should be home to, and the most that one task indexes or searches for.
CLUSTER, TASK = 4096, 16_384
#: The centres are shared with every task, so their number is bounded; clusters of a larger table are dealt to several tasks.
CENTRES = 1 << 16
#: Clusters that a vector is in at first.
OVERLAP = 4
#: Vectors whose links are counted directly, and the share of them that the graph must find.
AUDIT, RECALL = 1024, 0.98
CANDIDATES, EDGES, BEAM, ALPHA = 64, 24, 32, 1.2
#: A search goes on through vectors this much outside the wanted range.
SLACK = 0.05


def _matrix(column: pa.Array, width: int, kind: type = np.float32) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(kind)


def pruned(near: np.ndarray, own: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to EDGES candidates of each row of ``own``, nearest first: taking one
    drops those that are closer to it, by ALPHA, than to the vector itself;
    -1 fills up. ``near`` holds candidates sorted by distance."""
    rows = vectors[near]
    apart = np.sqrt(np.maximum(2 - 2 * rows @ rows.transpose(0, 2, 1), 0))
    away = np.sqrt(np.maximum(2 - 2 * np.einsum("qcd,qd->qc", rows, own), 0))
    alive, out, line = np.ones(near.shape, bool), np.full((len(near), EDGES), -1), np.arange(len(near))
    for edge in range(EDGES):
        first = alive.argmax(axis=1)
        some = alive[line, first]
        if not some.any():
            break
        out[some, edge] = near[line, first][some]
        alive &= ALPHA * apart[line, first] > away
        alive[line, first] = False
    return out


def graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) between unit vectors, each in both directions."""
    count = len(vectors)
    rng, left, right = np.random.default_rng(count), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, count, 256):
        own = np.arange(at, min(at + 256, count))
        close = vectors[own] @ vectors.T
        close[np.arange(len(own)), own] = -2
        kept = min(CANDIDATES, count - 1)
        near = np.argpartition(-close, kept - 1, axis=1)[:, :kept] if kept else np.zeros((len(own), 0), np.int64)
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1), 1)
        # A few edges to anywhere keep distant groups together.
        edges = np.column_stack([pruned(near, vectors[own], vectors), rng.integers(0, count, (len(own), 2))]) if kept else np.zeros((len(own), 0), np.int64)
        source = np.repeat(own, edges.shape[1])
        real = (edges.ravel() >= 0) & (edges.ravel() != source)
        left.append(source[real])
        right.append(edges.ravel()[real])
    a, b = np.concatenate(left), np.concatenate(right)
    pairs = np.unique(np.r_[a * count + b, b * count + a])
    return pairs // max(count, 1), pairs % max(count, 1)


def found_within(vectors: np.ndarray, begin: np.ndarray, edge: np.ndarray, wanted: np.ndarray, place: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) for the vectors that a search over the graph finds
    within ``least`` of each row of ``wanted``. Vector i has the edges
    edge[begin[i]:begin[i + 1]]; ``place`` is the query's own vector or -1."""
    count, line = len(vectors), np.arange(len(wanted))
    seen = np.zeros((len(wanted), count), bool)
    near: list[np.ndarray] = []

    def reached(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unseen neighbours of some nodes, each for its query, with their similarity."""
        size = begin[node + 1] - begin[node]
        to = edge[np.arange(size.sum()) + np.repeat(begin[node] - np.cumsum(size) + size, size)]
        pair = np.repeat(query, size) * count + to
        pair = np.unique(pair[~seen.ravel()[pair]])
        return score(pair // count, pair % count)

    def score(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen[query, node] = True
        close = np.einsum("pd,pd->p", vectors[node], wanted[query])
        within = close >= least - SLACK
        if within.any():
            near.append(query[within] * count + node[within])
        return query, node, close

    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    node, close = np.full((len(wanted), BEAM), -1), np.full((len(wanted), BEAM), -2.0, np.float32)
    node[:, 0] = medoid
    close[:, 0] = score(line, np.full(len(wanted), medoid))[2]
    open_ = node >= 0
    while open_.any():
        first = np.where(open_, close, -3).argmax(axis=1)
        busy = line[open_[line, first]]
        open_[busy, first[busy]] = False
        query, to, how = reached(busy, node[busy, first[busy]])
        # The best BEAM of each query's old and new vectors.
        held = node[busy] >= 0
        query = np.r_[np.repeat(busy, held.sum(axis=1)), query]
        to, how, new = np.r_[node[busy][held], to], np.r_[close[busy][held], how], np.r_[open_[busy][held], np.ones(len(to), bool)]
        order = np.lexsort((-how, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < BEAM]
        query, rank = query[rank < BEAM], rank[rank < BEAM]
        node[busy], close[busy], open_[busy] = -1, -2, False
        node[query, rank], close[query, rank], open_[query, rank] = to[kept], how[kept], new[kept]
    # From all that is in range, the query's own vector too, go on until nothing new is.
    own = np.flatnonzero(place >= 0)
    own = own[~seen[own, place[own]]]
    score(own, place[own])
    at = 0
    while at < len(near):
        todo = near[at]
        at += 1
        for some in np.array_split(todo, 1 + len(todo) // 16_384):
            reached(some // count, some % count)
    pairs = np.concatenate([np.zeros(0, np.int64), *near])
    return pairs // count, pairs % count


def _index(rows: pa.Table) -> pa.Table:
    """Members of one cluster -> the ids that the graph joins each to."""
    key = rows["key"].to_numpy()
    a, b = graph(_matrix(rows["vector"].combine_chunks(), len(rows["vector"][0])))
    return pa.table({"key": key, "near": pa.ListArray.from_arrays(np.searchsorted(a, np.arange(len(key) + 1)).astype(np.int32), key[b])})


def _search(least: float):
    def search(rows: pa.Table) -> pa.Table:
        """(a, b, n): the queries with the number of vectors that they link
        to, and links that join everything that was found linked."""
        width = len(rows["vector"][0])
        rows = rows.sort_by("key").combine_chunks()
        key, weight = rows["key"].to_numpy(), rows["weight"].to_numpy()
        indexed, asked = (np.flatnonzero(rows[c].to_numpy()) for c in ("indexed", "asked"))
        exact = _matrix(rows["vector"].combine_chunks(), width, np.float64)
        exact /= np.linalg.norm(exact, axis=1)[:, None]
        vectors, own = exact[indexed].astype(np.float32), key[indexed]
        count, root = np.zeros(len(key), np.int64), np.arange(len(key))
        if len(indexed) and len(asked):
            near = rows["near"].combine_chunks().take(pa.array(indexed))
            source, to = np.repeat(np.arange(len(indexed)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
            at = np.minimum(np.searchsorted(own, to), len(own) - 1)
            here = own[at] == to
            pairs = np.unique(source[here] * len(own) + at[here])
            begin, edge = np.searchsorted(pairs // len(own), np.arange(len(own) + 1)), pairs % len(own)
            place = np.full(len(key), -1)
            place[indexed] = np.arange(len(indexed))
            for some in np.array_split(asked, 1 + len(asked) // 256):
                query, node = found_within(vectors, begin, edge, exact[some].astype(np.float32), place[some], least)
                query, node = some[query], indexed[node]
                for part in np.array_split(np.arange(len(query)), 1 + len(query) // 65_536):
                    a, b = query[part], node[part]
                    good = (a != b) & (np.einsum("pd,pd->p", exact[a], exact[b]) >= least)
                    a, b = a[good], b[good]
                    np.add.at(count, a, weight[b])
                    root = local_components(len(key), np.r_[a, np.arange(len(key))], np.r_[b, root])
        told = np.zeros(len(key), bool)
        told[asked] = True
        told |= root != np.arange(len(key))
        return pa.table({"a": key[told], "b": key[root[told]], "n": count[told]})
    return search


def _centres(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    """Up to ``count`` vectors of the table that aren't similar to each other."""
    some = vectors.orderBy(F.xxhash64("key"), "key").limit(2 * count).select("vector").toArrow()["vector"].combine_chunks()
    some, kept = _matrix(some, width), []
    for row in some:
        if len(kept) < count and (not kept or (np.array(kept) @ row).max() < 0.7):
            kept.append(row)
    return np.array(kept, np.float32)


def _links(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """(a, b, n) of all clusters, where each vector is in ``overlap`` of them."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def deal(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                close = _matrix(rows.column(2), shared.value.shape[1]) @ shared.value.T
                near = np.argpartition(-close, overlap - 1, axis=1)[:, :overlap]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(close, near, 1), axis=1), 1)
                begin = pa.array(np.arange(len(near) + 1, dtype=np.int32) * overlap)
                yield pa.record_batch([*rows.columns, pa.ListArray.from_arrays(begin, near.ravel().astype(np.int32))], ["key", "weight", "vector", "clusters"])

    dealt = stored(vectors.select("key", "weight", "vector").mapInArrow(deal, "key long, weight long, vector array<double>, clusters array<int>"), "neighbours/dealt")
    tasks = dealt.select(F.explode("clusters").alias("cluster")).groupBy("cluster").agg(F.ceil(F.count("*") / TASK).alias("tasks"))

    def members(rows: DataFrame) -> DataFrame:
        """One row per vector and cluster, with the part of the cluster that it is in."""
        return (rows.withColumn("home", F.element_at("clusters", 1)).withColumn("cluster", F.explode("clusters"))
                .join(F.broadcast(tasks), "cluster").withColumn("own", F.pmod(F.xxhash64("key"), "tasks")))

    lists = members(dealt).select("cluster", "own", "key", "vector").groupBy("cluster", "own").applyInArrow(_index, "key long, near array<long>")
    united = lists.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    placed = members(dealt.join(united, "key"))
    home, every = F.col("home") == F.col("cluster"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    # Every part is searched for all vectors at home in the cluster, which are dealt to as many tasks.
    inside = placed.withColumn("block", every).withColumns({"part": F.col("own"), "indexed": F.lit(True), "asked": home & (F.col("block") == F.col("own"))})
    outside = (placed.filter(home & (F.col("tasks") > 1)).withColumn("part", every).filter("part != own")
               .withColumns({"block": F.col("own"), "indexed": F.lit(False), "asked": F.lit(True)}))
    columns = ["cluster", "part", "block", "key", "weight", "vector", "near", "indexed", "asked"]
    return inside.select(columns).union(outside.select(columns)).groupBy("cluster", "part", "block").applyInArrow(_search(least), "a long, b long, n long")


def _recall(vectors: DataFrame, links: DataFrame, width: int, least: float) -> float:
    """Share of the links of AUDIT vectors, counted directly, that were found."""
    some = vectors.orderBy(F.xxhash64("key", F.lit(1)), "key").limit(AUDIT).select("key", "vector").toArrow()
    keys = some["key"].to_pylist()
    shared = vectors.sparkSession.sparkContext.broadcast(_matrix(some["vector"].combine_chunks(), width))

    def count(batches):
        links = 0
        for rows in batches:
            for at in range(0, rows.num_rows, 4096):
                part = rows.slice(at, 4096)
                links += int(((_matrix(part.column(0), width) @ shared.value.T >= least + 1e-6) * part.column(1).to_numpy()[:, None]).sum())
        yield pa.record_batch({"n": [links]})

    direct = vectors.select("vector", "weight").mapInArrow(count, "n long").agg(F.sum("n")).first()[0] or 0
    own = vectors.filter(F.col("key").isin(keys)).agg(F.sum("weight")).first()[0] or 0
    found = links.filter(F.col("a").isin(keys)).agg(F.sum("n")).first()[0] or 0
    return found / (direct - own) if direct > own else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    ``n_links`` is the number of other rows with a cosine of at least
    ``least``, ``component_id`` the smallest id that can be reached over such
    links. Equal vectors are linked, and searched for once. Vectors that are
    null, empty or zero or hold null or non-finite numbers have no links and
    are components of their own. A shorter vector counts as filled up with
    zeros. Rows that share an id are rows of their own; null ids name no
    component that has another id.
    """
    numbers = F.col("v")
    usable = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("v")).withColumn(
        "v", F.when(usable, numbers)).withColumns({"key": F.monotonically_increasing_id(), "one": F.xxhash64("v"), "two": F.xxhash64(F.lit(1), "v")})
    rows = stored(rows, "neighbours/rows")
    width, some = rows.agg(F.max(F.size("v")), F.count("v")).first()
    alone = rows.filter("v IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not some:
        return alone
    copies = rows.filter("v IS NOT NULL").groupBy("one", "two").agg(F.min("key").alias("key"), F.count("*").alias("weight"))

    def unit(batches):
        for batch in batches:
            out = []
            for row in batch.column(2).to_numpy(zero_copy_only=False):
                row = np.pad(row, (0, width - len(row)))
                row = row / np.abs(row).max()
                out.append(row / np.linalg.norm(row))
            yield pa.record_batch([*batch.columns[:2], pa.array(out, pa.list_(pa.float64()))], ["key", "weight", "vector"])

    single = stored(rows.join(copies.select("key", "weight"), "key").select("key", "weight", "v").mapInArrow(unit, "key long, weight long, vector array<double>"), "neighbours/single")
    count = single.count()
    centres = _centres(single, min(-(-count // CLUSTER), CENTRES), width)
    overlap = min(OVERLAP, len(centres))
    while True:
        links = stored(_links(single, centres, overlap, least), "neighbours/links")
        if overlap == len(centres) or _recall(single, links, width, least) >= RECALL:
            break
        overlap = min(2 * overlap, len(centres))
    number = links.groupBy("a").agg(F.sum("n").alias("n"))
    roots = stored(components(links.select("a", "b"), "neighbours"), "neighbours/roots")
    groups = (copies.join(number, F.col("key") == F.col("a"), "left").join(roots, F.col("key") == F.col("node"), "left")
              .select("one", "two", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "key").alias("root")))
    named = stored(rows.filter("v IS NOT NULL").select("id", "one", "two").join(groups, ["one", "two"]).select("id", "n_links", "root"), "neighbours/named")
    least_id = named.groupBy("root").agg(F.min("id").alias("component_id"))
    return named.join(least_id, "root").select("id", "n_links", "component_id").union(alone)


def document_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9, and whether
    a vector is the one of its component that stays."""
    found = near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
