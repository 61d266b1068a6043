"""Distinct bouts and their results from crawled bout records.

Crawled records repeat bouts (each bout is listed in both athletes' files) and
a bout in progress may appear as an open and as a decided version. Every
bout-level job therefore starts from :func:`bout_results`: one row per bout
key with the decided result, if any. The grouping is a hash aggregate with a
map-side partial step, so repeats collapse before the shuffle and no single
bout key can be hot (a key has at most a handful of versions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY, calendar_date


def decided_row() -> Column:
    """A record is decided when its winner is one of the two athletes."""
    return (F.col("winner_id") == F.col("east_id")) | (F.col("winner_id") == F.col("west_id"))


def bout_results(records: DataFrame, with_ranks: bool = False, with_names: bool = False,
                 with_kimarite: bool = True) -> DataFrame:
    """One row per bout key: ``winner_id`` of the decided version (largest
    winner id when versions disagree), null when the bout is open; the
    ``decided`` flag; and ``kimarite`` of that version (largest technique on
    ties) unless ``with_kimarite`` is false.

    Without the technique the aggregate buffer is a single long, so Spark
    runs it as a hash aggregate; the (winner, technique) pair needs a struct
    maximum over a string, which Spark evaluates as a sort aggregate.
    ``with_ranks`` adds ``east_rank``/``west_rank`` (smallest non-null text of
    the versions) and ``with_names`` the smallest ring names.
    """
    if with_kimarite:
        aggs = [F.max(F.when(decided_row(), F.struct(F.col("winner_id").alias("w"),
                                                     F.col("kimarite").alias("k")))).alias("_res")]
    else:
        aggs = [F.max(F.when(decided_row(), F.col("winner_id"))).alias("_w")]
    if with_ranks:
        aggs += [F.min("east_rank").alias("east_rank"), F.min("west_rank").alias("west_rank")]
    if with_names:
        aggs += [F.min("east_shikona").alias("east_shikona"), F.min("west_shikona").alias("west_shikona")]
    extra = (["east_rank", "west_rank"] if with_ranks else []) + \
            (["east_shikona", "west_shikona"] if with_names else [])
    grouped = records.groupBy(*BOUT_KEY).agg(*aggs)
    if with_kimarite:
        result = [F.col("_res.w").alias("winner_id"), F.col("_res.k").alias("kimarite"),
                  F.col("_res").isNotNull().alias("decided")]
    else:
        result = [F.col("_w").alias("winner_id"), F.col("_w").isNotNull().alias("decided")]
    return grouped.select(*BOUT_KEY, *result, *extra)


def decided_bouts(records: DataFrame, **kw) -> DataFrame:
    """Bouts with a decided result only."""
    return bout_results(records, **kw).filter(F.col("decided"))


def open_bouts(records: DataFrame, **kw) -> DataFrame:
    """Bouts without any decided version."""
    return bout_results(records, **kw).filter(~F.col("decided"))


def with_calendar_date(df: DataFrame, name: str = "match_date") -> DataFrame:
    return df.withColumn(name, calendar_date("basho_id", "day"))


def athlete_sides(bouts: DataFrame, carry: list[str] | None = None,
                  ranks: bool = False, names: bool = False) -> DataFrame:
    """Each bout seen from each of its two athletes (one scan, two rows per
    bout via ``inline``): ``side``, ``rikishi_id``, ``opponent_id`` and, for
    decided bouts, ``won`` (1/0). ``carry`` lists extra bout columns to keep.
    """
    carry = carry or []

    def side(name: str, own: str, other: str) -> Column:
        fields = [F.lit(name).alias("side"), F.col(f"{own}_id").alias("rikishi_id"),
                  F.col(f"{other}_id").alias("opponent_id"),
                  F.when(F.col("winner_id").isNotNull(),
                         (F.col("winner_id") == F.col(f"{own}_id")).cast("int")).alias("won")]
        if ranks:
            fields += [F.col(f"{own}_rank").alias("own_rank"), F.col(f"{other}_rank").alias("opponent_rank")]
        if names:
            fields += [F.col(f"{own}_shikona").alias("shikona")]
        return F.struct(*fields)

    return bouts.select(*BOUT_KEY, *[c for c in carry if c not in BOUT_KEY],
                        F.inline(F.array(side("east", "east", "west"), side("west", "west", "east"))))
