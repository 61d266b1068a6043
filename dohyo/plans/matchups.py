"""Jobs on pairs of athletes: records against each other and model features
of a match-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY
from dohyo.operators.bouts import decided_bouts
from dohyo.operators.lake import exact_stats
from dohyo.operators.strength import ratings
from dohyo.operators.style import CLASSES, specialist_labels
from dohyo.sources.tables import read_table


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record of every pair of athletes that ever met: bouts, the wins of each,
    and their latest meeting. One hash aggregate over the decided bouts."""
    bouts = decided_bouts(read_table(spark, base_dir, "bout_records"), with_kimarite=False)
    low, high = F.least("east_id", "west_id"), F.greatest("east_id", "west_id")
    latest = F.max(F.struct("basho_id", "day", "match_no", "division", "east_id", "winner_id")).alias("last")
    return (bouts.groupBy(low.alias("low_id"), high.alias("high_id"))
            .agg(F.count("*").alias("bouts"), F.count_if(F.col("winner_id") == low).alias("low_wins"),
                 F.count_if(F.col("winner_id") == high).alias("high_wins"), latest)
            .select("low_id", "high_id", "bouts", "low_wins", "high_wins", F.col("last.basho_id").alias("last_basho_id"),
                    F.col("last.day").alias("last_day"), F.col("last.winner_id").alias("last_winner_id")))


def athlete_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """All athletes rated on one scale from who beat whom, so that athletes
    who never met can be compared."""
    return ratings(decided_bouts(read_table(spark, base_dir, "bout_records"), with_kimarite=False))


def matchup_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decided bout, both athletes' specialist flags, career win rate and
    top-division wins per tournament. The per-athlete table is built once and
    joined once per side."""
    bouts = decided_bouts(read_table(spark, base_dir, "bout_records"))
    stats = exact_stats(read_table(spark, base_dir, "career_stats"))
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    athletes = specialist_labels(bouts).join(stats, "rikishi_id", "full").select(
        "rikishi_id", *[(F.col("label") == c).cast("int").alias(c) for c in CLASSES],
        ratio("total_wins", "total_matches").alias("win_rate"), ratio("makuuchi_wins", "makuuchi_basho").alias("top_wins"))
    out = bouts.select(*BOUT_KEY)
    for side in ("west", "east"):
        own = athletes.select(*[F.col(c).alias(f"{side}_id" if c == "rikishi_id" else f"{side}_{c}") for c in athletes.columns])
        out = out.join(own, f"{side}_id", "left")
    names = [*CLASSES[:2], "other", "win_rate", "top_wins"]
    return out.select(*BOUT_KEY, *[f"{side}_{n}" for side in ("west", "east") for n in names])


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_DECIDED_SQL = """
b AS (SELECT basho_id, division, day, match_no, east_id, west_id, max(struct_pack(w := winner_id, k := kimarite)) AS r
      FROM bout_records WHERE winner_id = east_id OR winner_id = west_id GROUP BY ALL)
"""

HEAD_TO_HEAD_SQL = "WITH " + _DECIDED_SQL + """
SELECT least(east_id, west_id) AS low_id, greatest(east_id, west_id) AS high_id, count(*) AS bouts,
       count(*) FILTER (WHERE r.w = least(east_id, west_id)) AS low_wins,
       count(*) FILTER (WHERE r.w = greatest(east_id, west_id)) AS high_wins,
       arg_max(basho_id, (basho_id, day, match_no, division, east_id)) AS last_basho_id,
       arg_max(day, (basho_id, day, match_no, division, east_id)) AS last_day,
       arg_max(r.w, (basho_id, day, match_no, division, east_id)) AS last_winner_id
FROM b GROUP BY 1, 2
"""
