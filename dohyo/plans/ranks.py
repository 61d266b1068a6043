"""Jobs: rank order, rank resolution, roster, climber, stables, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import normalise_text, shift_basho, side_flag
from dohyo.operators import ranks as R
from dohyo.sources.tables import read_table


def rank_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rank name numbered from best to worst (value, then East before
    West, then name)."""
    return R.rank_order(read_table(spark, base_dir, "rank_history")) \
        .select("rank_name", "rank_value", "side_flag", "rank_order")


def resolve_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank value of every rank text seen on bouts, matching names after
    normalising white space and case."""
    rec = read_table(spark, base_dir, "bout_records")
    texts = (rec.select(F.explode(F.array("east_rank", "west_rank")).alias("rank_text"))
             .filter(F.col("rank_text").isNotNull()).distinct()
             .withColumn("normalised", normalise_text("rank_text")))
    values = (read_table(spark, base_dir, "rank_history")
              .select(normalise_text("rank_name").alias("normalised"), "rank_value")
              .filter((F.col("normalised") != "") & F.col("rank_value").isNotNull())
              .groupBy("normalised").agg(F.min("rank_value").alias("rank_value")))
    return texts.join(values, "normalised", "left").select("rank_text", "normalised", "rank_value")


def ranked_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athletes ranked 101-499 in the month two months before the latest
    tournament, one row each, in rank order."""
    # First day of the month two months before the latest tournament, as a
    # scalar subquery: the month becomes a date range pushed to the scan.
    month = read_table(spark, base_dir, "tournaments").agg(
        F.try_to_date(F.concat(shift_basho(F.max("basho_id"), -2), F.lit("01")), "yyyyMMdd")).scalar()
    hist = read_table(spark, base_dir, "rank_history")
    rows = hist.filter((F.col("rank_date") >= month) & (F.col("rank_date") < F.add_months(month, 1)) &
                       F.col("rank_value").between(101, 499) & (F.col("rank_name") != ""))
    best = (rows.groupBy("rikishi_id")
            .agg(F.min(F.struct("rank_value", "rank_name")).alias("_b"))
            .select("rikishi_id", F.col("_b.rank_name").alias("rank_name"),
                    F.col("_b.rank_value").alias("rank_value")))
    w = read_table(spark, base_dir, "wrestlers").select(F.col("id").alias("rikishi_id"), "shikona_en", "heya")
    # The roster is one tournament's ranked athletes (a few hundred at most),
    # so numbering it in a single ordered window is bounded work.
    order = Window.orderBy("rank_value", side_flag("rank_name"), "rank_name", "rikishi_id")
    return (best.join(w, "rikishi_id", "left")
            .select(F.row_number().over(order).cast("int").alias("position"),
                    "rikishi_id", "rank_name", "rank_value", "shikona_en", "heya"))


def fast_climber(spark: SparkSession, base_dir: str) -> DataFrame:
    """The athlete with the largest gain in rank order over the year before
    the newest rank date."""
    hist = read_table(spark, base_dir, "rank_history")
    order = R.rank_order(hist).select("rank_name", "rank_order")
    recent = R.latest_in_window(hist.select("rikishi_id", "rank_name", "rank_date").distinct(), 365)
    fl = R.first_last_ranks(recent).filter(F.col("rows") >= 2)
    first = order.select(F.col("rank_name").alias("first_rank"), F.col("rank_order").alias("first_order"))
    last = order.select(F.col("rank_name").alias("last_rank"), F.col("rank_order").alias("last_order"))
    scored = (fl.join(first, "first_rank").join(last, "last_rank")
              .withColumn("gain", (F.col("first_order") - F.col("last_order")).cast("int")))
    return (scored.orderBy(F.col("gain").desc(), F.col("rikishi_id")).limit(1)
            .select("rikishi_id", "first_rank", "last_rank", "first_order", "last_order", "gain"))


def heya_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stable: members, ranked members and their mean rank order."""
    order = R.rank_order(read_table(spark, base_dir, "rank_history"))
    return R.heya_stats(read_table(spark, base_dir, "wrestlers"), order) \
        .select("heya", "members", "ranked", "mean_order")


def heya_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stables by strength score 3000 minus mean rank order, with members."""
    stats = R.heya_stats(read_table(spark, base_dir, "wrestlers"),
                         R.rank_order(read_table(spark, base_dir, "rank_history")))
    scored = stats.filter(F.col("ranked") > 0).withColumn("score", F.lit(3000.0) - F.col("mean_order"))
    # One row per stable: a bounded set, numbered in one ordered window.
    w = Window.orderBy(F.col("score").desc(), "heya")
    return scored.select(F.row_number().over(w).cast("int").alias("position"), "heya", "members", "score")


def history_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's rank history newest first."""
    hist = read_table(spark, base_dir, "rank_history").distinct()
    w = Window.partitionBy("rikishi_id").orderBy(F.col("rank_date").desc(),
                                                 F.col("rank_value").asc_nulls_last(), "rank_name")
    return hist.select("rikishi_id", F.row_number().over(w).cast("int").alias("position"),
                       "rank_date", "rank_name", "rank_value")


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_RANK_ORDER_SQL = """
names AS (
  SELECT rank_name, min(rank_value) AS rank_value FROM rank_history
  WHERE rank_name <> '' AND rank_value IS NOT NULL GROUP BY rank_name),
ro AS (
  SELECT rank_name, rank_value,
         CASE WHEN suffix(rank_name, 'East') THEN 0 WHEN suffix(rank_name, 'West') THEN 1 ELSE 2 END AS side_flag
  FROM names),
rank_order AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rank_value = 0, rank_value, side_flag, rank_name) AS INT) AS rank_order
  FROM ro)
"""

RANK_ORDER_SQL = "WITH " + _RANK_ORDER_SQL + "SELECT rank_name, CAST(rank_value AS INT) AS rank_value, CAST(side_flag AS INT) AS side_flag, rank_order FROM rank_order"

RESOLVE_RANK_SQL = """
WITH t AS (
  SELECT DISTINCT rank_text FROM (SELECT east_rank AS rank_text FROM bout_records UNION ALL
                                  SELECT west_rank FROM bout_records) WHERE rank_text IS NOT NULL),
n AS (SELECT rank_text, lower(trim(regexp_replace(rank_text, '\\s+', ' ', 'g'))) AS normalised FROM t),
v AS (SELECT lower(trim(regexp_replace(rank_name, '\\s+', ' ', 'g'))) AS normalised, min(rank_value) AS rank_value
      FROM rank_history WHERE rank_value IS NOT NULL GROUP BY 1)
SELECT rank_text, normalised, rank_value FROM n LEFT JOIN v USING (normalised)
"""

RANKED_ROSTER_SQL = """
WITH target AS (
  SELECT strftime(CAST(strptime(max(basho_id) || '01', '%Y%m%d') AS DATE) - INTERVAL 2 MONTH, '%Y%m') AS ym
  FROM tournaments),
rows AS (
  SELECT h.* FROM rank_history h, target
  WHERE strftime(h.rank_date, '%Y%m') = target.ym AND h.rank_value BETWEEN 101 AND 499 AND h.rank_name <> ''),
best AS (
  SELECT rikishi_id, rank_name, rank_value FROM (
    SELECT *, row_number() OVER (PARTITION BY rikishi_id ORDER BY rank_value, rank_name) AS rn FROM rows)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY b.rank_value,
         CASE WHEN suffix(b.rank_name, 'East') THEN 0 WHEN suffix(b.rank_name, 'West') THEN 1 ELSE 2 END,
         b.rank_name, b.rikishi_id) AS INT) AS position,
       b.rikishi_id, b.rank_name, b.rank_value, w.shikona_en, w.heya
FROM best b LEFT JOIN wrestlers w ON w.id = b.rikishi_id
"""

FAST_CLIMBER_SQL = "WITH " + _RANK_ORDER_SQL + """,
h AS (SELECT DISTINCT rikishi_id, rank_name, rank_date FROM rank_history),
recent AS (SELECT * FROM h WHERE rank_date BETWEEN (SELECT max(rank_date) FROM h) - INTERVAL 365 DAY
                                              AND (SELECT max(rank_date) FROM h)),
fl AS (
  SELECT rikishi_id, count(*) AS n,
         arg_min(rank_name, (rank_date, rank_name)) AS first_rank,
         min(rank_name) FILTER (WHERE rank_date = (SELECT max(rank_date) FROM recent r2 WHERE r2.rikishi_id = recent.rikishi_id)) AS last_rank
  FROM recent GROUP BY rikishi_id)
SELECT rikishi_id, first_rank, last_rank, f.rank_order AS first_order, l.rank_order AS last_order,
       CAST(f.rank_order - l.rank_order AS INT) AS gain
FROM fl JOIN rank_order f ON f.rank_name = fl.first_rank JOIN rank_order l ON l.rank_name = fl.last_rank
WHERE n >= 2
ORDER BY gain DESC, rikishi_id LIMIT 1
"""

HEYA_STATS_SQL = "WITH " + _RANK_ORDER_SQL + """
SELECT coalesce(w.heya, 'Unknown') AS heya, count(*) AS members, count(o.rank_order) AS ranked,
       coalesce(avg(o.rank_order), 0.0) AS mean_order
FROM wrestlers w LEFT JOIN rank_order o ON o.rank_name = w.current_rank GROUP BY 1
"""

HEYA_RANKING_SQL = "WITH " + _RANK_ORDER_SQL + """,
s AS (
  SELECT coalesce(w.heya, 'Unknown') AS heya, count(*) AS members, count(o.rank_order) AS ranked,
         avg(o.rank_order) AS mean_order
  FROM wrestlers w LEFT JOIN rank_order o ON o.rank_name = w.current_rank GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY 3000.0 - mean_order DESC, heya) AS INT) AS position, heya, members,
       3000.0 - mean_order AS score
FROM s WHERE ranked > 0
"""

HISTORY_LISTING_SQL = """
WITH h AS (SELECT DISTINCT * FROM rank_history)
SELECT rikishi_id, CAST(row_number() OVER (PARTITION BY rikishi_id ORDER BY rank_date DESC,
         rank_value ASC NULLS LAST, rank_name) AS INT) AS position, rank_date, rank_name, rank_value
FROM h
"""


def _newest_first(df: DataFrame, date_col: str, tie: list[str]) -> DataFrame:
    """Distinct rows numbered per athlete, newest first (bounded per athlete:
    one row per measurement, name change or prize)."""
    w = Window.partitionBy("rikishi_id").orderBy(F.col(date_col).desc(), *[F.col(c).asc_nulls_last() for c in tie])
    return df.distinct().withColumn("position", F.row_number().over(w).cast("int"))


def measurement_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's height and weight history, newest first."""
    m = read_table(spark, base_dir, "measurements").select("rikishi_id", "measurement_date", "height_cm", "weight_kg")
    return _newest_first(m, "measurement_date", ["height_cm", "weight_kg"]).select(
        "rikishi_id", "position", "measurement_date", "height_cm", "weight_kg")


def shikona_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's ring-name changes, newest first."""
    r = read_table(spark, base_dir, "ring_names").select("rikishi_id", "change_date", "shikona_en", "shikona_jp")
    return _newest_first(r, "change_date", ["shikona_en", "shikona_jp"]).select(
        "rikishi_id", "position", "change_date", "shikona_en", "shikona_jp")


def prize_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's special prizes with the tournament's dates, newest
    tournament first."""
    t = read_table(spark, base_dir, "tournaments")
    p = (t.select("basho_id", F.substring_index("start_date", "T", 1).alias("start_date"),
                  F.explode("special_prizes").alias("p"))
         .filter(F.col("p.rikishi_id").isNotNull())
         .select(F.col("p.rikishi_id").alias("rikishi_id"), "basho_id",
                 F.try_to_date("start_date", "yyyy-MM-dd").alias("start_date"), F.col("p.type").alias("prize")))
    return _newest_first(p, "basho_id", ["prize"]).select("rikishi_id", "position", "basho_id", "start_date", "prize")


def rikishi_listing(spark: SparkSession, base_dir: str, page: int = 1, limit: int = 500) -> DataFrame:
    """One page of the athlete list by id (page from 1; limit default 500,
    at most 1000), with the total number of athletes on every row."""
    page = page if isinstance(page, int) and page >= 1 else 1
    limit = limit if isinstance(limit, int) and 1 <= limit <= 1000 else 500
    w = read_table(spark, base_dir, "wrestlers")
    total = w.agg(F.count(F.lit(1))).scalar()
    rows = w.select("id", "shikona_en", "current_rank", "heya").orderBy("id").offset((page - 1) * limit).limit(limit)
    # One page (at most 1000 rows): numbering it in one window is bounded.
    pos = Window.orderBy("id")
    return rows.select((F.row_number().over(pos) + (page - 1) * limit).cast("int").alias("position"),
                       "id", "shikona_en", "current_rank", "heya", total.alias("total"))


MEASUREMENT_HISTORY_SQL = """
SELECT rikishi_id, CAST(row_number() OVER (PARTITION BY rikishi_id ORDER BY measurement_date DESC,
         height_cm ASC NULLS LAST, weight_kg ASC NULLS LAST) AS INT) AS position, measurement_date, height_cm, weight_kg
FROM (SELECT DISTINCT rikishi_id, measurement_date, height_cm, weight_kg FROM measurements)
"""

SHIKONA_HISTORY_SQL = """
SELECT rikishi_id, CAST(row_number() OVER (PARTITION BY rikishi_id ORDER BY change_date DESC,
         shikona_en ASC NULLS LAST, shikona_jp ASC NULLS LAST) AS INT) AS position, change_date, shikona_en, shikona_jp
FROM (SELECT DISTINCT rikishi_id, change_date, shikona_en, shikona_jp FROM ring_names)
"""

PRIZE_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT x.rikishi_id AS rikishi_id, basho_id,
                  CAST(try_strptime(split_part(start_date, 'T', 1), '%Y-%m-%d') AS DATE) AS start_date, x.type AS prize
           FROM (SELECT basho_id, start_date, unnest(special_prizes) AS x FROM tournaments) WHERE x.rikishi_id IS NOT NULL)
SELECT rikishi_id, CAST(row_number() OVER (PARTITION BY rikishi_id ORDER BY basho_id DESC, prize ASC NULLS LAST) AS INT)
       AS position, basho_id, start_date, prize
FROM p
"""

RIKISHI_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INT) AS position, id, shikona_en, current_rank, heya,
       (SELECT count(*) FROM wrestlers) AS total
FROM wrestlers ORDER BY id LIMIT 500
"""
