"""Pair records, match-up features and crawled match lists."""

import json

import pytest

from conftest import check_against_sql, data_dir
from dohyo.operators import bronze as B
from dohyo.plans import matchups


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_head_to_head_matches_sql(spark, scale):
    rows = check_against_sql(spark, matchups.head_to_head, matchups.HEAD_TO_HEAD_SQL, data_dir(scale))
    assert all(low + high == bouts for _, _, bouts, low, high, *_ in rows)


def test_matchup_features_follow_wins_by_class(spark, tmp_path):
    bout = lambda no, east, west, winner, kimarite: ("202501", "Juryo", 1, no, east, west, winner, kimarite)
    bouts = [bout(1, 1, 2, 1, "oshidashi"), bout(2, 1, 3, 1, "oshitaoshi"), bout(3, 1, 2, 1, "yorikiri"), bout(4, 2, 3, 2, "yorikiri"),
             bout(5, 2, 1, 2, "oshidashi"), bout(6, 3, 4, 0, ""), bout(7, 4, 3, 4, "")]
    spark.createDataFrame(bouts, "basho_id string, division string, day int, match_no int, east_id long, west_id long, winner_id long, "
                                 "kimarite string").write.parquet(f"{tmp_path}/bout_records.parquet")
    stats = [("rikishi_1.json", 6, 4, 8, (3,), (2,)), ("rikishi_2 (1).json", 1, 1, 2, (1,), (1,)), ("rikishi_3.json", 1, 0, 0, (None,), (0,))]
    spark.createDataFrame(stats, "source_file string, total_wins long, total_losses long, total_matches long, wins_by_division "
                                 "struct<Makuuchi:long>, basho_by_division struct<Makuuchi:long>").write.parquet(f"{tmp_path}/career_stats.parquet")
    got = {r.match_no: r for r in matchups.matchup_features(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 7]
    side = lambda r, s: tuple(r[f"{s}_{n}"] for n in ("oshi", "yotsu", "other", "win_rate", "top_wins"))
    assert side(got[1], "east") == (1, 0, 0, 0.75, 1.5) and side(got[1], "west") == (0, 0, 1, None, None)
    assert side(got[7], "east") == side(got[7], "west") == (None,) * 5


def _plain_records(base, spark):
    """Good records of the crawled files, read with the json module."""
    whole = lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, str) and v.lstrip("-").isdigit()
    out = set()
    for row in spark.read.parquet(f"{base}/crawl_files.parquet").collect():
        try:
            records = json.loads(row.content)["records"]
        except (ValueError, KeyError, TypeError):
            continue
        for r in records if isinstance(records, list) else []:
            if isinstance(r, dict) and isinstance(r.get("division"), str) and all(whole(r.get(k)) for k in B.NUMBERS) \
                    and len(str(r.get("bashoId"))) == 6 and str(r["bashoId"]).isdigit():
                winner = r.get("winnerId")
                out.add((str(r["bashoId"]), r["division"], *(int(r[k]) for k in B.NUMBERS), *(r.get(k) for k in B.TEXTS),
                         int(winner) if whole(winner) else None))
    return out
