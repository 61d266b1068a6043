"""Jobs: athlete form series (rolling form, running ratio, recent pace)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY
from dohyo.operators import bouts as B
from dohyo.operators import form
from dohyo.sources.tables import read_table


def _decided_sides(spark: SparkSession, base_dir: str, dated: bool = True) -> DataFrame:
    bouts = B.decided_bouts(read_table(spark, base_dir, "bout_records"), with_kimarite=False)
    if dated:
        bouts = B.with_calendar_date(bouts).filter(F.col("match_date").isNotNull())
    return B.athlete_sides(bouts, carry=["match_date"] if dated else [])


def rolling_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win ratio of each athlete over the 183 days up to and including each
    decided bout (the bout and its whole day counted)."""
    out = form.rolling_form(_decided_sides(spark, base_dir), days=183, include_day=True)
    return out.select(*BOUT_KEY, "side", "rikishi_id", F.col("wins").alias("wins_183d"),
                      F.col("bouts").alias("bouts_183d"), "form")


def rolling_form_leakfree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win ratio over the 183 days before the bout's day (day itself
    excluded), safe as a model feature."""
    out = form.rolling_form(_decided_sides(spark, base_dir), days=183, include_day=False)
    return out.select(*BOUT_KEY, "side", "rikishi_id", F.col("wins").alias("wins_prior"),
                      F.col("bouts").alias("bouts_prior"), "form")


def running_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career series per athlete: running wins, losses and win/loss ratio
    after every decided bout."""
    sides = _decided_sides(spark, base_dir, dated=False)
    out = form.running_series(sides, order_blocks=["basho_id", "day"],
                              order_within=["match_no", "division", "opponent_id", "east_id"])
    ratio = F.when(F.col("cum_losses") == 0, F.col("cum_wins").cast("double")) \
        .otherwise(F.col("cum_wins") / F.col("cum_losses"))
    return out.select("rikishi_id", *BOUT_KEY, "seq", "cum_wins", "cum_losses", ratio.alias("ratio"))


def recent_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins of each athlete in their last five decided bouts."""
    return form.recent_pace(_decided_sides(spark, base_dir, dated=False), 5) \
        .select("rikishi_id", "bouts", "wins", "pace")


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_DECIDED_SIDES_SQL = """
b AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         max(CASE WHEN winner_id = east_id OR winner_id = west_id THEN winner_id END) AS winner_id
  FROM bout_records GROUP BY ALL),
dd AS (
  SELECT *, CASE WHEN day BETWEEN 1 AND 31 THEN CAST(try_strptime(substr(basho_id, 1, 4) || '-' || substr(basho_id, 5, 2)
            || '-' || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y-%m-%d') AS DATE) END AS d
  FROM b WHERE winner_id IS NOT NULL),
s AS (
  SELECT basho_id, division, day, match_no, east_id, west_id, 'east' AS side, east_id AS rikishi_id,
         west_id AS opponent_id, CAST(winner_id = east_id AS INT) AS won, d FROM dd
  UNION ALL
  SELECT basho_id, division, day, match_no, east_id, west_id, 'west', west_id, east_id,
         CAST(winner_id = west_id AS INT), d FROM dd)
"""

ROLLING_FORM_SQL = "WITH " + _DECIDED_SIDES_SQL + """,
w AS (
  SELECT *, sum(won) OVER r AS wins_183d, count(*) OVER r AS bouts_183d FROM s WHERE d IS NOT NULL
  WINDOW r AS (PARTITION BY rikishi_id ORDER BY d RANGE BETWEEN INTERVAL 183 DAYS PRECEDING AND CURRENT ROW))
SELECT basho_id, division, day, match_no, east_id, west_id, side, rikishi_id, wins_183d, bouts_183d,
       CAST((200 * wins_183d + bouts_183d) // (2 * bouts_183d) AS DOUBLE) / 100 AS form
FROM w
"""

ROLLING_FORM_LEAKFREE_SQL = "WITH " + _DECIDED_SIDES_SQL + """,
w AS (
  SELECT *, coalesce(sum(won) OVER r, 0) AS wins_prior, count(*) OVER r AS bouts_prior FROM s WHERE d IS NOT NULL
  WINDOW r AS (PARTITION BY rikishi_id ORDER BY d RANGE BETWEEN INTERVAL 183 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT basho_id, division, day, match_no, east_id, west_id, side, rikishi_id, wins_prior, bouts_prior,
       CASE WHEN bouts_prior > 0 THEN CAST((200 * wins_prior + bouts_prior) // (2 * bouts_prior) AS DOUBLE) / 100 END AS form
FROM w
"""

RUNNING_RATIO_SQL = "WITH " + _DECIDED_SIDES_SQL + """,
w AS (
  SELECT *, row_number() OVER o AS seq, sum(won) OVER o AS cum_wins FROM s
  WINDOW o AS (PARTITION BY rikishi_id ORDER BY basho_id, day, match_no, division, opponent_id, east_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT rikishi_id, basho_id, division, day, match_no, east_id, west_id, CAST(seq AS INT) AS seq,
       CAST(cum_wins AS BIGINT) AS cum_wins, CAST(seq - cum_wins AS BIGINT) AS cum_losses,
       CASE WHEN seq - cum_wins = 0 THEN CAST(cum_wins AS DOUBLE) ELSE cum_wins / (seq - cum_wins) END AS ratio
FROM w
"""

RECENT_PACE_SQL = "WITH " + _DECIDED_SIDES_SQL + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY rikishi_id
            ORDER BY basho_id DESC, day DESC, match_no DESC, division DESC, opponent_id DESC, east_id DESC) AS rn FROM s)
SELECT rikishi_id, CAST(count(*) AS INT) AS bouts, CAST(sum(won) AS INT) AS wins, sum(won) / count(*) AS pace
FROM r WHERE rn <= 5 GROUP BY rikishi_id
"""
