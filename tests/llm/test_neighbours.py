"""Near-duplicate vectors against all cosines computed directly."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dohyo.llm import neighbours
from dohyo.llm.neighbours import near_vectors


def direct(rows, least=0.9):
    """(id, links, component) of every row, from the whole matrix of cosines."""
    width = max((len(v) for _, v in rows if v), default=1)
    usable = np.array([bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows], bool)
    matrix = np.array([[*v, *[0] * (width - len(v))] if good else [0] * width for (_, v), good in zip(rows, usable)], float).reshape(-1, width)
    size = np.linalg.norm(matrix, axis=1)
    linked = (matrix @ matrix.T >= least * np.outer(size, size)) & np.outer(usable, usable)
    np.fill_diagonal(linked, False)
    out, root = [], np.arange(len(rows))
    for _ in rows:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(rows))], int)
    for i, (key, _) in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(root == root[i]) if rows[j][0] is not None]
        out.append((key, int(linked[i].sum()), min(ids, default=None)))
    return sorted(out, key=repr)


def groups(rng, sizes, width, noise):
    for size in sizes:
        centre = rng.normal(size=width)
        for _ in range(size):
            yield (centre + noise * rng.normal(size=width)).astype(np.float32).tolist()


@pytest.mark.parametrize("cluster,task", [(4096, 16_384), (100, 120)])
def test_links_match_all_cosines(spark, monkeypatch, cluster, task):
    monkeypatch.setattr(neighbours, "CLUSTER", cluster)
    monkeypatch.setattr(neighbours, "TASK", task)
    rng = np.random.default_rng(cluster)
    vectors = [*groups(rng, [1] * 250 + [2] * 20 + [7] * 5 + [160], 24, 0.15)]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(vectors)) + 100, vectors)]
    rows += [(i, rows[3][1]) for i in range(30)]
    rows += [(50, None), (51, []), (52, [0.0] * 24), (53, [float("nan")] * 24), (54, [None, 1.0]), (55, [float("inf"), 1.0]), (56, [2.0]), (57, [3.0, 0.1]),
             (None, rows[5][1]), (None, None), (58, rows[7][1]), (58, rows[7][1]), (59, [1e-30] * 24), (60, [1e30] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"id": F.lit("x"), "key": F.lit(1), "weight": F.lit(2)})
    rows = [(k, v and [x and float(np.float32(x)) for x in v]) for k, v in rows]
    got = sorted(map(tuple, near_vectors(table).collect()), key=repr)
    want = direct(rows)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert sum(min(a[1], b[1]) for a, b in zip(got, want)) >= 0.98 * sum(b[1] for b in want)
    assert all(a[1] <= b[1] for a, b in zip(got, want))
    assert sum(a[2] == b[2] for a, b in zip(got, want)) >= 0.99 * len(want)


@pytest.mark.parametrize("rows", [[], [(1, None), (None, [0.0])], [(5, [1.0, 2.0])], [(5, [1.0, 2.0]), (4, [1.0, 2.0])]])
def test_tiny_tables(spark, rows):
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got), key=repr) == direct(rows)
