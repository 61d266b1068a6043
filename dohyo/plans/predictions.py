"""Jobs: fans' predictions (prediction table, counts, shares, grading,
user statistics, leaderboard, pick quality)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY, bout_text_id, js_round_percent
from dohyo.operators import predictions as P
from dohyo.sources.tables import read_table


def _picks(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.current_picks(read_table(spark, base_dir, "vote_events"))


def _graded(spark: SparkSession, base_dir: str) -> DataFrame:
    results = P.results_by_text_id(read_table(spark, base_dir, "bout_records"))
    return P.grade(_picks(spark, base_dir), results)


def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current pick per bout (latest vote wins)."""
    return _picks(spark, base_dir)


def vote_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users currently backing each candidate of each bout."""
    return P.vote_counts(_picks(spark, base_dir))


def vote_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """East/west percent of current picks for every voted bout."""
    counts = P.vote_counts(_picks(spark, base_dir))
    bouts = (read_table(spark, base_dir, "bout_records").select(*BOUT_KEY).distinct()
             .withColumn("match_id", bout_text_id()))
    joined = bouts.join(counts, "match_id")
    per_bout = joined.groupBy(*BOUT_KEY).agg(
        F.sum(F.when(F.col("predicted_winner") == F.col("east_id"), F.col("votes")).otherwise(0)).cast("long").alias("east_votes"),
        F.sum(F.when(F.col("predicted_winner") == F.col("west_id"), F.col("votes")).otherwise(0)).cast("long").alias("west_votes"))
    east_pct = F.coalesce(js_round_percent("east_votes", F.col("east_votes") + F.col("west_votes")), F.lit(50))
    return (per_bout.withColumn("east_pct", east_pct.cast("int"))
            .withColumn("west_pct", (100 - F.col("east_pct")).cast("int")))


def own_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current pick next to that bout's counts."""
    picks = _picks(spark, base_dir)
    counts = P.vote_counts(picks)
    totals = counts.groupBy("match_id").agg(F.sum("votes").cast("long").alias("match_votes"))
    return (picks.join(counts, ["match_id", "predicted_winner"])
            .join(totals, "match_id")
            .select("user_id", "match_id", F.col("predicted_winner").alias("own_pick"),
                    F.col("votes").alias("same_pick"), "match_votes"))


def graded_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current prediction graded against the bout's result."""
    return _graded(spark, base_dir).select("user_id", "match_id", "predicted_winner", "winner_id", "is_correct")


def _user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _graded(spark, base_dir)
    return g.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("is_correct")).alias("correct"),
        F.count_if(~F.col("is_correct")).alias("incorrect"))


def user_prediction_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: predictions, correct, incorrect and the correct ratio."""
    users = read_table(spark, base_dir, "site_users").select("user_id", "username")
    out = users.join(_user_counts(spark, base_dir), "user_id", "left")
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("predictions", "correct", "incorrect")]
    return (out.select("user_id", "username", *filled)
            .withColumn("ratio", F.try_divide(F.col("correct"), F.col("predictions")).cast("double")))


def leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` users by correct predictions (ties by user id)."""
    users = read_table(spark, base_dir, "site_users").select("user_id", "username")
    correct = _user_counts(spark, base_dir).select("user_id", "correct")
    ranked = (users.join(correct, "user_id", "left")
              .withColumn("correct", F.coalesce("correct", F.lit(0)).cast("long"))
              .orderBy(F.col("correct").desc(), F.col("user_id")).limit(k))
    # ``k`` rows at most: numbering them in one partition is bounded work.
    w = Window.orderBy(F.col("correct").desc(), F.col("user_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("position"), "user_id", "username", "correct")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fans' picks vs results, west side positive: rows actual 0/1."""
    return P.confusion_matrix(spark, P.confusion_counts(_graded(spark, base_dir)))


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, specificity and F1 of fans' picks."""
    return P.classification_metrics(P.confusion_counts(_graded(spark, base_dir)))


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_PICKS_SQL = """
picks AS (
  SELECT user_id, match_id, predicted_winner, prediction_time, vote_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, match_id ORDER BY prediction_time DESC, vote_id DESC) AS rn
    FROM vote_events) WHERE rn = 1)
"""

_RESULTS_SQL = """
bouts AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         max(CASE WHEN winner_id = east_id OR winner_id = west_id THEN winner_id END) AS winner_id
  FROM bout_records GROUP BY ALL),
res AS (
  SELECT match_id, winner_id, east_id, west_id FROM (
    SELECT basho_id || CAST(day AS VARCHAR) || CAST(match_no AS VARCHAR) || CAST(east_id AS VARCHAR)
             || CAST(west_id AS VARCHAR) AS match_id, winner_id, east_id, west_id,
           row_number() OVER (PARTITION BY basho_id || CAST(day AS VARCHAR) || CAST(match_no AS VARCHAR)
             || CAST(east_id AS VARCHAR) || CAST(west_id AS VARCHAR)
             ORDER BY winner_id DESC, east_id DESC, west_id DESC) AS rn
    FROM bouts WHERE winner_id IS NOT NULL) WHERE rn = 1),
graded AS (
  SELECT p.*, r.winner_id, r.east_id AS r_east, r.west_id AS r_west,
         CASE WHEN r.winner_id IS NOT NULL THEN p.predicted_winner = r.winner_id END AS is_correct
  FROM picks p LEFT JOIN res r USING (match_id))
"""

LATEST_PREDICTIONS_SQL = "WITH " + _PICKS_SQL + "SELECT * FROM picks"

VOTE_COUNTS_SQL = "WITH " + _PICKS_SQL + """
SELECT match_id, predicted_winner, count(*) AS votes FROM picks GROUP BY ALL
"""

VOTE_SHARE_SQL = "WITH " + _PICKS_SQL + """,
b AS (SELECT DISTINCT basho_id, division, day, match_no, east_id, west_id,
        basho_id || CAST(day AS VARCHAR) || CAST(match_no AS VARCHAR) || CAST(east_id AS VARCHAR)
          || CAST(west_id AS VARCHAR) AS match_id FROM bout_records),
v AS (
  SELECT b.basho_id, b.division, b.day, b.match_no, b.east_id, b.west_id,
         CAST(sum(CASE WHEN p.predicted_winner = b.east_id THEN 1 ELSE 0 END) AS BIGINT) AS east_votes,
         CAST(sum(CASE WHEN p.predicted_winner = b.west_id THEN 1 ELSE 0 END) AS BIGINT) AS west_votes
  FROM b JOIN picks p USING (match_id) GROUP BY ALL)
SELECT *, CASE WHEN east_votes + west_votes = 0 THEN 50
               ELSE CAST(floor(100.0 * east_votes / (east_votes + west_votes) + 0.5) AS INT) END AS east_pct,
          100 - CASE WHEN east_votes + west_votes = 0 THEN 50
               ELSE CAST(floor(100.0 * east_votes / (east_votes + west_votes) + 0.5) AS INT) END AS west_pct
FROM v
"""

OWN_VOTE_SQL = "WITH " + _PICKS_SQL + """
SELECT user_id, match_id, predicted_winner AS own_pick,
       count(*) OVER (PARTITION BY match_id, predicted_winner) AS same_pick,
       count(*) OVER (PARTITION BY match_id) AS match_votes
FROM picks
"""

GRADED_PREDICTIONS_SQL = "WITH " + _PICKS_SQL + "," + _RESULTS_SQL + """
SELECT user_id, match_id, predicted_winner, winner_id, is_correct FROM graded
"""

USER_PREDICTION_STATS_SQL = "WITH " + _PICKS_SQL + "," + _RESULTS_SQL + """,
c AS (SELECT user_id, count(*) AS predictions, count(*) FILTER (WHERE is_correct) AS correct,
             count(*) FILTER (WHERE NOT is_correct) AS incorrect FROM graded GROUP BY user_id)
SELECT u.user_id, u.username, CAST(coalesce(predictions, 0) AS BIGINT) AS predictions,
       CAST(coalesce(correct, 0) AS BIGINT) AS correct, CAST(coalesce(incorrect, 0) AS BIGINT) AS incorrect,
       CASE WHEN coalesce(predictions, 0) > 0 THEN correct / predictions END AS ratio
FROM site_users u LEFT JOIN c USING (user_id)
"""

LEADERBOARD_SQL = "WITH " + _PICKS_SQL + "," + _RESULTS_SQL + """,
c AS (SELECT user_id, count(*) FILTER (WHERE is_correct) AS correct FROM graded GROUP BY user_id),
u AS (SELECT u.user_id, u.username, CAST(coalesce(c.correct, 0) AS BIGINT) AS correct
      FROM site_users u LEFT JOIN c USING (user_id))
SELECT CAST(row_number() OVER (ORDER BY correct DESC, user_id) AS INT) AS position, user_id, username, correct
FROM u ORDER BY correct DESC, user_id LIMIT 10
"""

_CONFUSION_SQL = """,
named AS (
  SELECT CAST(winner_id = r_west AS INT) AS actual, CAST(predicted_winner = r_west AS INT) AS predicted
  FROM graded WHERE winner_id IS NOT NULL AND predicted_winner IN (r_east, r_west))
"""

CONFUSION_MATRIX_SQL = "WITH " + _PICKS_SQL + "," + _RESULTS_SQL + _CONFUSION_SQL + """
SELECT a.actual, CAST(count(n.predicted) FILTER (WHERE n.predicted = 0) AS BIGINT) AS pred_0,
       CAST(count(n.predicted) FILTER (WHERE n.predicted = 1) AS BIGINT) AS pred_1
FROM (SELECT 0 AS actual UNION ALL SELECT 1) a LEFT JOIN named n USING (actual) GROUP BY a.actual
"""

CLASSIFICATION_METRICS_SQL = "WITH " + _PICKS_SQL + "," + _RESULTS_SQL + _CONFUSION_SQL + """,
m AS (SELECT CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS BIGINT) AS tn,
             CAST(count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS BIGINT) AS tp FROM named),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM m)
SELECT tn, fp, fn, tp, CASE WHEN tn + fp + fn + tp > 0 THEN (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       precision, recall, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""
