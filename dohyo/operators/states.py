"""Athletes' states by day: record, form, size, rank and titles as they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dohyo.operators.bouts import athlete_sides


def athlete_states(bouts: DataFrame, measurements: DataFrame, rank_history: DataFrame, tournaments: DataFrame,
                   form_days: int = 183) -> DataFrame:
    """One row per athlete and day with a bout, and one for the day after the
    last bout of all.

    Everything known of an athlete becomes one row per day, so the windows
    below hold days and not bouts. Results and sizes count from the day after
    on, ranks from their own date on, and titles from the following month on.
    ``bouts`` has results and ``match_date``.
    """
    sides = athlete_sides(bouts, carry=["match_date"]).filter("rikishi_id IS NOT NULL")
    fought = sides.groupBy("rikishi_id", F.col("match_date").alias("state_date")).agg(F.count("won").alias("n"), F.sum("won").alias("w"))
    after = F.date_add(bouts.agg(F.max("match_date")).scalar(), 1)
    asked = fought.unionByName(fought.select("rikishi_id").distinct().withColumn("state_date", after), allowMissingColumns=True)
    sizes = measurements.groupBy("rikishi_id", F.col("measurement_date").alias("state_date")).agg(
        F.max("height_cm").alias("h"), F.max("weight_kg").alias("kg"))
    ranks = rank_history.groupBy("rikishi_id", F.col("rank_date").alias("state_date")).agg(F.max("rank_value").alias("rank"))
    month = F.add_months(F.try_to_date(F.concat("basho_id", F.lit("01")), "yyyyMMdd"), 1)
    titles = (tournaments.select("basho_id", F.explode("yusho").alias("t")).select("basho_id", "t.type", "t.rikishi_id").distinct()
              .groupBy("rikishi_id", month.alias("state_date")).agg(F.count("*").alias("won_titles")))
    known = asked.withColumn("asked", F.lit(True))
    for part in (sizes, ranks, titles):
        known = known.unionByName(part, allowMissingColumns=True)
    days = (known.groupBy("rikishi_id", "state_date").agg(*[F.max(c).alias(c) for c in ("n", "w", "h", "kg", "rank", "won_titles", "asked")])
            .withColumn("number", F.unix_date("state_date")))
    athlete = Window.partitionBy("rikishi_id").orderBy("number")
    before, recent = athlete.rowsBetween(Window.unboundedPreceding, -1), athlete.rangeBetween(-form_days, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0))
    return days.select(
        "rikishi_id", "state_date", total("n", before).alias("bouts"), total("w", before).alias("wins"),
        total("n", recent).alias("form_bouts"), total("w", recent).alias("form_wins"),
        F.last("h", True).over(before).alias("height_cm"), F.last("kg", True).over(before).alias("weight_kg"),
        F.last("rank", True).over(athlete).alias("rank_value"), total("won_titles", athlete).alias("titles"), "asked").filter("asked").drop("asked")
