"""Page jobs: award views against equivalent SQL, page round trips, documents."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, data_dir
from dohyo.plans import pages as P

CASES = [
    (P.basho_awards, P.BASHO_AWARDS_SQL),
    (P.title_names, P.TITLE_NAMES_SQL),
    (P.titles_won, P.TITLES_WON_SQL),
    (P.flatten_basho_days, P.FLATTEN_BASHO_DAYS_SQL),
    (P.birthplace_map, P.BIRTHPLACE_MAP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_page_jobs_match_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale), f"{job.__name__}@{scale}")


def test_basho_page_nesting_round_trip(spark):
    base = data_dir("sf0.001")
    sections = P.basho_page_sections(spark, base)
    latest = sections.agg(F.max("basho_id")).first()[0]
    doc = P.basho_pages(sections.filter(F.col("basho_id") == latest)).collect()
    assert len(doc) == 1
    days = doc[0]["days"]
    n = sum(len(v) for dmap in days.values() for v in dmap.values())
    assert n == P.flatten_basho_days(spark, base).filter(F.col("basho_id") == latest).count()
    for dmap in days.values():
        for lst in dmap.values():
            nums = [(b["match_no"], b["east_id"]) for b in lst]
            assert nums == sorted(nums)


def test_rikishi_pages_one_per_athlete(spark):
    base = data_dir("sf0.001")
    pages = P.build_rikishi_pages(spark, base)
    n = spark.read.parquet(f"{base}/wrestlers.parquet").count()
    rows = pages.collect()
    assert len(rows) == n and len({r.rikishi_id for r in rows}) == n
    doc = json.loads(rows[0].page)
    assert "rikishi" in doc and "rank_history" in doc


def test_homepage_upsert_by_marker(spark, tmp_path):
    base = data_dir("sf0.001")
    store = str(tmp_path / "docs")
    first = P.build_homepage(spark, base, store).collect()
    second = P.build_homepage(spark, base, store).collect()
    assert len(first) == 1 and len(second) == 1
    doc = json.loads(second[0].document)
    for k in ("top_rikishi", "fast_climber", "recent_matches", "highlighted_match", "heya_stats",
              "shusshin_counts", "kimarite_usage", "avg_stats", "champion"):
        assert k in doc


def test_birthplace_map_drops_unlocated(spark):
    base = data_dir("sf0.01")
    got = check_against_sql(spark, P.birthplace_map, P.BIRTHPLACE_MAP_SQL, base)
    assert got and all(None not in row for row in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_award_counts_match_sql(spark, scale):
    check_against_sql(spark, P.award_counts, P.AWARD_COUNTS_SQL, data_dir(scale), f"award_counts@{scale}")
