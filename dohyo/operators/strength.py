"""Strengths of athletes on one scale, from who beat whom."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dohyo.session import work_path


def _written(df: DataFrame) -> DataFrame:
    path = work_path(df.sparkSession, "strength")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def strengths(bouts: DataFrame, within: float = 0.004) -> DataFrame:
    """(rikishi_id, bouts, wins, strength) for decided ``bouts``.

    The strengths s are those that make ln(1 + exp(s_loser - s_winner)) over
    all bouts plus half of every s squared smallest. They are found by
    conjugate gradients: a step looks at each pair that ever met and adds up,
    per athlete, by how much results and strengths disagree. Steps are as long
    as the curvature at hand suggests; one that goes too far is taken again
    with the greatest curvature there can be, which always improves.

    No athlete's strength is further from the solution than the largest
    gradient that remains, since pairs only pull on each other; the steps end
    when that is ``within`` the wanted distance.
    """
    own = lambda a, b: F.struct(F.col(f"{a}_id").alias("i"), F.col(f"{b}_id").alias("j"), (F.col("winner_id") == F.col(f"{a}_id")).cast("long").alias("won"))
    pairs = _written(bouts.select(F.inline(F.array(own("east", "west"), own("west", "east")))).groupBy("i", "j")
                     .agg(F.count("*").alias("n"), F.sum("won").alias("won")))
    g, p, scale = F.col("g"), F.col("p"), 1 + F.col("bouts") / 4  # makes athletes with many and few bouts comparable
    chance = 1 / (1 + F.exp(F.col("t") - F.col("s")))

    def met(state: DataFrame) -> DataFrame:
        """Every pair with the strength and direction of both: s, p and t, q."""
        other = state.select(F.col("i").alias("j"), F.col("s").alias("t"), F.col("p").alias("q"))
        return pairs.join(state.select("i", "s", "p"), "i").join(other, "j")

    def moved(state: DataFrame, step: float) -> DataFrame:
        there = state.withColumns({"s": F.col("s") + step * p, "old": g})
        pull = met(there).groupBy("i").agg(F.sum(F.col("n") * chance - F.col("won")).alias("pull"))
        return _written(there.join(pull, "i").withColumn("g", F.col("pull") + F.col("s")).select(state.columns))

    zero = F.lit(0.0)
    start = pairs.groupBy("i").agg(F.sum("n").alias("bouts"), F.sum("won").alias("wins"))
    state = _written(start.withColumns({"s": zero, "g": F.col("bouts") / 2 - F.col("wins"), "p": zero, "old": zero}))
    before = None
    while True:
        largest, size, change, ahead = state.agg(F.max(F.abs(g)), F.sum(g * g / scale), F.sum(g * (g - F.col("old")) / scale), F.sum(g * p)).first()
        if largest is None or largest <= within:
            return state.select(F.col("i").alias("rikishi_id"), "bouts", "wins", F.col("s").alias("strength"))
        if before and ahead > -before[1] / 2 and before[2]:
            state, before = moved(*before[2]), (*before[:2], None)
            continue
        beta = max(0.0, change / before[0]) if before else 0.0
        beta = beta if beta * ahead < size else 0.0
        turned, slope = state.withColumn("p", beta * p - g / scale), beta * ahead - size
        bend = F.col("n") * (p - F.col("q")) ** 2 / 2
        here, most = met(turned).agg(F.sum(bend * chance * (1 - chance)), F.sum(bend / 4)).first()
        own_bend = turned.agg(F.sum(p * p)).first()[0]
        before = size, slope, (turned, -slope / (most + own_bend))
        state = moved(turned, -slope / (here + own_bend))


def ratings(bouts: DataFrame) -> DataFrame:
    """Strengths as ratings: 1500 on average, 400 more mean ten times the odds."""
    return strengths(bouts).select("rikishi_id", "bouts", "wins", (1500 + 400 / math.log(10) * F.col("strength")).alias("rating"))
