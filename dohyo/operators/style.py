"""Fighting style: technique classes, style profiles and class win rates.

All statistics are per-athlete hash aggregates over distinct decided bouts
(map-side partial aggregation keeps a hot athlete to one partial row per
input partition), followed by joins on athlete id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dohyo.functions.columns import technique_class

CLASSES = ["oshi", "yotsu", "other"]


def winning_classes(decided: DataFrame) -> DataFrame:
    """(rikishi_id = winner, class) for decided bouts with a real technique."""
    return (decided.withColumn("class", technique_class("kimarite"))
            .filter(F.col("class").isNotNull())
            .select(F.col("winner_id").alias("rikishi_id"), "class"))


def style_profile(decided: DataFrame) -> DataFrame:
    """Per athlete: wins by class, shares, Shannon entropy (natural log,
    0 ln 0 = 0) and the specialist label (strict majority share, else
    'other')."""
    counts = winning_classes(decided).groupBy("rikishi_id").agg(
        *[F.count_if(F.col("class") == c).alias(c) for c in CLASSES])
    total = F.col("oshi") + F.col("yotsu") + F.col("other")
    out = counts.withColumn("total", total)
    for c in CLASSES:
        out = out.withColumn(f"{c}_pct", F.col(c) / F.col("total"))
    plogp = [F.when(F.col(f"{c}_pct") > 0, F.col(f"{c}_pct") * F.log(F.col(f"{c}_pct"))).otherwise(F.lit(0.0))
             for c in CLASSES]
    # 0.0 - x (not -x) so an entropy of zero is +0.0, never -0.0.
    out = out.withColumn("entropy", F.lit(0.0) - (plogp[0] + plogp[1] + plogp[2]))
    o, y, t = F.col("oshi_pct"), F.col("yotsu_pct"), F.col("other_pct")
    label = (F.when((o > y) & (o > t), F.lit("oshi"))
             .when((y > o) & (y > t), F.lit("yotsu"))
             .otherwise(F.lit("other")))
    return out.withColumn("specialist", label)


def specialist_labels(decided: DataFrame) -> DataFrame:
    return style_profile(decided).select("rikishi_id", F.col("specialist").alias("label"))


def class_rates(sides: DataFrame, labels: DataFrame) -> DataFrame:
    """Win rate of each athlete against opponents of each style label.
    ``sides`` has one row per decided bout and athlete (``opponent_id``,
    ``won``); bouts against unlabelled opponents are left out."""
    opp = labels.select(F.col("rikishi_id").alias("opponent_id"), F.col("label").alias("opponent_class"))
    return (sides.join(opp, "opponent_id")
            .groupBy("rikishi_id", "opponent_class")
            .agg(F.count(F.lit(1)).alias("bouts"), F.sum("won").cast("long").alias("wins"))
            .withColumn("win_rate", F.col("wins") / F.col("bouts")))
