"""Prediction jobs against equivalent SQL, plus grading rules on small rows."""

import datetime as dt

import pytest

from conftest import check_against_sql, data_dir
from dohyo.plans import predictions as P

CASES = [
    (P.latest_predictions, P.LATEST_PREDICTIONS_SQL),
    (P.vote_counts, P.VOTE_COUNTS_SQL),
    (P.vote_share, P.VOTE_SHARE_SQL),
    (P.own_vote, P.OWN_VOTE_SQL),
    (P.graded_predictions, P.GRADED_PREDICTIONS_SQL),
    (P.user_prediction_stats, P.USER_PREDICTION_STATS_SQL),
    (P.leaderboard, P.LEADERBOARD_SQL),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.classification_metrics, P.CLASSIFICATION_METRICS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_prediction_jobs_match_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale), f"{job.__name__}@{scale}")
