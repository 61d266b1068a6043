"""Athletes' ratings against a direct solution."""

import numpy as np
import pytest

from conftest import data_dir, duck
from dohyo.operators.strength import ratings
from dohyo.plans import matchups


def _direct(bouts):
    """(bouts, wins, rating) of every athlete by Newton's method on whole matrices."""
    ids = np.unique([b[:2] for b in bouts])
    won, lost = (np.searchsorted(ids, [b[i] for b in bouts]) for i in (0, 1))
    s = np.zeros(len(ids))
    for _ in range(50):
        q = 1 / (1 + np.exp(s[won] - s[lost]))
        g, h = s.copy(), np.eye(len(ids))
        np.add.at(g, won, -q)
        np.add.at(g, lost, q)
        for a, b, sign in ((won, won, 1), (lost, lost, 1), (won, lost, -1), (lost, won, -1)):
            np.add.at(h, (a, b), sign * q * (1 - q))
        s -= np.linalg.solve(h, g)
    count = lambda at: np.bincount(at, minlength=len(ids))
    return {i: (n, w, r) for i, n, w, r in zip(ids.tolist(), count(won) + count(lost), count(won), 1500 + 400 / np.log(10) * s)}


def _same(rows, want):
    assert {r.rikishi_id for r in rows} == set(want)
    for r in rows:
        bouts, wins, rating = want[r.rikishi_id]
        assert (r.bouts, r.wins) == (bouts, wins) and r.rating == pytest.approx(rating, rel=1e-3)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ratings_match_direct_solution(spark, scale):
    bouts = duck(data_dir(scale)).execute("""
        SELECT w, CASE WHEN w = east_id THEN west_id ELSE east_id END FROM (
          SELECT east_id, west_id, max(CASE WHEN winner_id IN (east_id, west_id) THEN winner_id END) AS w
          FROM bout_records GROUP BY basho_id, division, day, match_no, east_id, west_id) WHERE w IS NOT NULL""").fetchall()
    _same(matchups.athlete_strength(spark, data_dir(scale)).collect(), _direct(bouts))


def test_separate_groups_and_one_sided_records(spark):
    """One athlete who never loses, two groups that never meet, and no bouts at all."""
    rows = [(1, 2, 1)] * 40 + [(3, 1, 1), (2, 3, 3), (2, 3, 2), (8, 9, 9)]
    bouts = spark.createDataFrame(rows, "east_id long, west_id long, winner_id long")
    _same(ratings(bouts).collect(), _direct([(w, e + x - w) for e, x, w in rows]))
    assert ratings(bouts.limit(0)).count() == 0
