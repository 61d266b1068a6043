"""Rank jobs against equivalent SQL."""

import pytest

from conftest import check_against_sql, data_dir
from dohyo.plans import ranks as P

CASES = [
    (P.rank_order, P.RANK_ORDER_SQL),
    (P.resolve_rank, P.RESOLVE_RANK_SQL),
    (P.ranked_roster, P.RANKED_ROSTER_SQL),
    (P.fast_climber, P.FAST_CLIMBER_SQL),
    (P.heya_stats, P.HEYA_STATS_SQL),
    (P.heya_ranking, P.HEYA_RANKING_SQL),
    (P.history_listing, P.HISTORY_LISTING_SQL),
    (P.measurement_history, P.MEASUREMENT_HISTORY_SQL),
    (P.shikona_history, P.SHIKONA_HISTORY_SQL),
    (P.prize_history, P.PRIZE_HISTORY_SQL),
    (P.rikishi_listing, P.RIKISHI_LISTING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rank_jobs_match_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale), f"{job.__name__}@{scale}")
