"""Site roll-up jobs against equivalent SQL."""

import pytest

from conftest import check_against_sql, data_dir
from dohyo.plans import site as P

CASES = [
    (P.enrich_matches, P.ENRICH_MATCHES_SQL),
    (P.missing_refs, P.MISSING_REFS_SQL),
    (P.win_loss_records, P.WIN_LOSS_RECORDS_SQL),
    (P.point_lookup, P.POINT_LOOKUP_SQL),
    (P.upcoming_by_rikishi, P.UPCOMING_BY_RIKISHI_SQL),
    (P.division_counts, P.DIVISION_COUNTS_SQL),
    (P.group_by_day, P.GROUP_BY_DAY_SQL),
    (P.basho_list, P.BASHO_LIST_SQL),
    (P.avg_stats, P.AVG_STATS_SQL),
    (P.champion_stats, P.CHAMPION_STATS_SQL),
    (P.shusshin_counts, P.SHUSSHIN_COUNTS_SQL),
    (P.recent_matches, P.RECENT_MATCHES_SQL),
    (P.highlighted_match, P.HIGHLIGHTED_MATCH_SQL),
    (P.user_profiles, P.USER_PROFILES_SQL),
    (P.win_pct, P.WIN_PCT_SQL),
    (P.career_timeline, P.CAREER_TIMELINE_SQL),
    (P.retain_tokens, P.RETAIN_TOKENS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_site_jobs_match_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale), f"{job.__name__}@{scale}")
