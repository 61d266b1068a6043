"""Shared fixtures: one local Spark session, DuckDB views over the same
tables, and an order-insensitive comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

os.environ["TZ"] = "UTC"
time.tzset()

RAW_TABLES = ["tournaments", "wrestlers", "career_stats", "rank_history", "measurements",
              "ring_names", "bout_records", "webhook_events", "site_users", "vote_events",
              "forum_posts", "post_votes", "places", "refresh_tokens", "crawl_files"]


def data_dir(name: str) -> str:
    """Folder of one table set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1,
    or the small 'odd' set with nulls and repeats); tests of a set that is
    not present are skipped."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"table set {name} not present")
    return path


@pytest.fixture(scope="session")
def spark():
    from dohyo.session import build_session, ensure_checkpoint_dir
    s = build_session(master="local[8]", app="dohyo-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="dohyo-ckpt-"))
    yield s
    s.stop()


def duck(base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, context=""):
    key = lambda r: tuple((x is None, repr(x)) for x in r)
    g, w = sorted(got, key=key), sorted(want, key=key)
    assert len(g) == len(w), f"{context}: {len(g)} rows vs {len(w)} expected"
    for a, b in zip(g, w):
        assert len(a) == len(b), f"{context}: width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)) and y is not None:
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), f"{context}: {a} vs {b}"
            else:
                assert x == y, f"{context}: {a} vs {b}"


def check_against_sql(spark, job, sql, base_dir, context=""):
    df = job(spark, base_dir)
    got = rows_of_spark(df)
    con = duck(base_dir)
    want = rows_of_duck(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{context}: {df.columns} vs {cols}"
    assert_same_rows(got, want, context)
    return got
