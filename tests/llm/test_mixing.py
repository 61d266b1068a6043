"""The source mix against direct water-filling and its own promises."""

import random
from collections import defaultdict

from dohyo.llm.mixing import mix


def plain_targets(sizes):
    """Reshare by weight until no source is above twice its size."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * each > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * each for s in open_}
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string, target int")


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        source = rng.choice(["a"] * 6 + ["b", "c", "Ü", "z", "é", None])
        rows.append((i, source, "w\t" * int(rng.paretovariate(1.1) * 5), "x", 1))
    rows += [(None, "a", None, None, None), (5000, "empty", " \n", "x", 1), (6000, "b", "one two", "x", 1), (6000, "b", "one two", "x", 1)]
    got = mix(table(spark, rows))
    first = sorted(map(tuple, got.collect()), key=repr)
    assert first == sorted(map(tuple, mix(table(spark, rows).repartition(5)).collect()), key=repr)
    assert len(first) == len(rows)
    source = {r[0]: r[1] for r in rows}
    words, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for key, size, source_size, goal, took, copies in first:
        name = source[key]
        words[name] += size
        taken[name] += took
        target[name] = goal
        longest[name] = max(longest[name], size)
        assert took == size * copies <= 2 * size
    want = plain_targets(words)
    for name in words:
        assert abs(target[name] - want[name]) < 1e-6 * (1 + want[name])
        assert abs(taken[name] - want[name]) <= longest[name]


def test_small_and_empty_tables(spark):
    assert mix(table(spark, [])).count() == 0
    assert [r.taken for r in mix(table(spark, [(1, None, None, None, None)])).collect()] == [0]
    assert mix(table(spark, [(1, "a", "one two three", None, None)])).first().target == 4.5
