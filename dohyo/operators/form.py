"""Form over time: rolling win ratios, running career series, recent pace.

Athlete-level windows are the skew risk here: one athlete may appear in a
large share of all bouts. None of these operators sorts a whole athlete's
history in one task:

* rolling windows first collapse bouts to one row per (athlete, day), so a
  window partition holds at most one row per competition day;
* running series are computed per (athlete, tournament, day) block and
  stitched with per-athlete prefix offsets over the (small) block table;
* "last N" uses ``row_number() <= N``, which Spark turns into a partial
  per-partition top-N before the shuffle (WindowGroupLimit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import ratio_half_up


def rolling_form(sides: DataFrame, days: int = 183, include_day: bool = True,
                 date_col: str = "match_date") -> DataFrame:
    """Wins and bouts of the same athlete over a trailing window of ``days``.

    ``sides`` has one row per decided bout and athlete (``rikishi_id``,
    ``won``, ``date_col``). With ``include_day`` the window is ``[d-days, d]``
    (the bout itself and every bout of day d counted); without, it is
    ``[d-days, d-1]`` so no result of day d can leak into the feature.
    Adds ``wins``, ``bouts`` and ``form`` (2 decimals, halves up; null when
    there is no bout in the window).
    """
    daily = (sides.groupBy("rikishi_id", date_col)
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("won").alias("_w"))
             .withColumn("_day", F.unix_date(F.col(date_col))))
    upper = 0 if include_day else -1
    w = Window.partitionBy("rikishi_id").orderBy("_day").rangeBetween(-days, upper)
    windowed = daily.select("rikishi_id", date_col,
                            F.coalesce(F.sum("_w").over(w), F.lit(0)).cast("long").alias("wins"),
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("bouts"))
    return (sides.join(windowed, ["rikishi_id", date_col])
            .withColumn("form", ratio_half_up("wins", "bouts", 2)))


def running_series(sides: DataFrame, order_blocks: list[str], order_within: list[str],
                   part: str = "rikishi_id") -> DataFrame:
    """Running wins and losses per athlete in a total order.

    The order is ``order_blocks`` then ``order_within``; rows are grouped in
    blocks of equal ``order_blocks`` values, numbered and summed inside each
    block, and shifted by the totals of all earlier blocks of the athlete.
    Adds ``seq``, ``cum_wins`` and ``cum_losses``.
    """
    blocks = (sides.groupBy(part, *order_blocks)
              .agg(F.count(F.lit(1)).alias("_bn"), F.sum("won").alias("_bw")))
    earlier = Window.partitionBy(part).orderBy(*order_blocks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(part, *order_blocks,
                            F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_on"),
                            F.coalesce(F.sum("_bw").over(earlier), F.lit(0)).alias("_ow"))
    inner = Window.partitionBy(part, *order_blocks).orderBy(*order_within)
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sides.select("*", F.row_number().over(inner).alias("_rn"),
                        F.sum("won").over(running).alias("_rw"))
    return (rows.join(offsets, [part, *order_blocks])
            .withColumn("seq", (F.col("_on") + F.col("_rn")).cast("int"))
            .withColumn("cum_wins", (F.col("_ow") + F.col("_rw")).cast("long"))
            .withColumn("cum_losses", (F.col("seq") - F.col("cum_wins")).cast("long"))
            .drop("_on", "_ow", "_rn", "_rw"))


def last_n(sides: DataFrame, n: int, order_desc: list[str], part: str = "rikishi_id") -> DataFrame:
    """The last ``n`` rows per athlete (newest first by ``order_desc``)."""
    w = Window.partitionBy(part).orderBy(*[F.col(c).desc() for c in order_desc])
    return sides.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def recent_pace(sides: DataFrame, n: int = 5) -> DataFrame:
    """Wins in each athlete's last ``n`` decided bouts."""
    order = ["basho_id", "day", "match_no", "division", "opponent_id", "east_id"]
    return (last_n(sides, n, order)
            .groupBy("rikishi_id")
            .agg(F.count(F.lit(1)).cast("int").alias("bouts"), F.sum("won").cast("int").alias("wins"))
            .withColumn("pace", F.col("wins") / F.col("bouts")))
