"""Forum jobs against equivalent SQL; name search against brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dohyo.operators import forum as FO
from dohyo.operators.search import fuzzy_search
from dohyo.plans import forum as P


def _threaded(posts):
    """Depth and position of every comment by a plain walk."""
    by_id = {p["post_id"]: p for p in posts}
    below, out = {}, {}
    for p in posts:
        up = by_id.get(p["parent_id"]) if p["parent_id"] != p["post_id"] else None
        up = up["post_id"] if up and up["discussion_id"] == p["discussion_id"] else None
        below.setdefault((p["discussion_id"], up), []).append(p)
    for group in {d for d, up in below if up is None}:
        place, todo = 0, [(p, 0) for p in sorted(below[group, None], key=lambda p: (p["created_at"], p["post_id"]), reverse=True)]
        while todo:
            p, depth = todo.pop()
            place += 1
            out[p["post_id"]] = (depth, place)
            todo += [(c, depth + 1) for c in sorted(below.get((group, p["post_id"]), []), key=lambda p: (p["created_at"], p["post_id"]), reverse=True)]
    return out


def test_comment_tree_deep_cyclic_and_self_parented(spark):
    import datetime as dt
    import random
    rng = random.Random(1)
    parents = {f"c{i}": f"c{i - 1}" if i < 300 else rng.choice([None, "gone", f"c{rng.randrange(i)}"]) for i in range(600)}
    parents |= {"c0": "c0", "x": "y", "y": "x", "z": "x"}
    posts = [{"post_id": k, "kind": "comment", "discussion_id": "d2" if k > "c5" and k < "c6" else "d1", "parent_id": v,
              "created_at": dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(200))} for k, v in parents.items()]
    rows = spark.createDataFrame(posts, "post_id string, kind string, discussion_id string, parent_id string, created_at timestamp")
    got = {r.post_id: (r.depth, r.position) for r in FO.comment_tree(rows).collect()}
    assert got == _threaded(posts) and not {"x", "y", "z"} & set(got)


def test_comment_tree_over_a_million_comments(spark):
    n = 1_050_000
    rows = spark.range(n).selectExpr("cast(id as string) post_id", "'comment' kind", "'d' || id % 150000 discussion_id",
                                     "if(id < 150000, null, cast(id - 150000 as string)) parent_id", "timestamp_seconds(id) created_at")
    got = FO.comment_tree(rows).selectExpr("count(*)", "max(depth)", "sum(cast(position = depth + 1 as int))").first()
    assert tuple(got) == (n, n // 150_000 - 1, n)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute(queries, names, limit=20):
    out = []
    for q in queries:
        qw = q.strip().lower().split()
        hits = []
        for i, name in names:
            if name is None:
                continue
            nw = name.strip().lower().split()
            if not qw or not nw:
                continue
            e = min(_lev(a, b) for a in qw for b in nw)
            if e <= 1:
                hits.append((e, i, name))
        hits.sort()
        out += [(q, r + 1, i, name, e) for r, (e, i, name) in enumerate(hits[:limit])]
    return sorted(out)


def test_fuzzy_search_equals_brute_force(spark):
    # Names and queries are made up for the test, with odd spacing, case,
    # non-ASCII letters and one-edit typos.
    names = [(1, "Hakuho"), (2, "Hakuhō"), (3, "  TERUNOFUJI "), (4, "Kotozakura Masakatsu"), (5, None),
             (6, "hakuhoo"), (7, "Asanoyama"), (8, "asanoyma")]
    queries = ["hakuho", " Terunofuji", "masakatsu", "asanoyama", "xyz", "Hakuhō", "ab cd"]
    n = spark.createDataFrame(names, "id long, shikona_en string")
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    got = sorted(tuple(r) for r in fuzzy_search(q, n).collect())
    assert got == _brute(queries, names)


def test_fuzzy_search_on_tables(spark):
    base = data_dir("sf0.001")
    ring = [r[0] for r in spark.read.parquet(f"{base}/ring_names.parquet").select("shikona_en").distinct().collect()]
    names = [(r[0], r[1]) for r in spark.read.parquet(f"{base}/wrestlers.parquet").select("id", "shikona_en").collect()]
    got = sorted(tuple(r) for r in P.fuzzy_search(spark, base).collect())
    assert got == _brute(ring, names)


def test_listing_paging_falls_back_on_invalid_values(spark):
    base = data_dir("sf0.001")
    default = [r.post_id for r in P.forum_listing(spark, base).collect()]
    for skip, limit in ((-3, 20), ("x", 20), (0, 0), (0, 101), (0, "20")):
        assert [r.post_id for r in P.forum_listing(spark, base, skip, limit).collect()] == default
    page2 = P.forum_listing(spark, base, 5, 5).collect()
    assert [r.position for r in page2] == list(range(6, 6 + len(page2)))


def test_posts_of_matches_uuid_ignoring_case(spark, tmp_path):
    # Posts and ids are made up for the test.
    uid = "0A1B2C3D-4E5F-6071-8293-A4B5C6D7E8F9"
    rows = [("p1", "discussion", None, uid.lower(), "Someone", "t"), ("p2", "comment", "p1", uid, "x", None),
            ("p3", "comment", "p1", None, uid, None), ("p4", "discussion", None, "other", "name", "t")]
    df = spark.createDataFrame(rows, "post_id string, kind string, discussion_id string, author_id string, "
                                     "author_username string, title string") \
        .withColumn("created_at", F.current_timestamp())
    df.write.parquet(str(tmp_path / "forum_posts.parquet"))
    assert {r.post_id for r in P.posts_of(spark, str(tmp_path), uid).collect()} == {"p1", "p2"}
    assert {r.post_id for r in P.posts_of(spark, str(tmp_path), "name").collect()} == {"p4"}
