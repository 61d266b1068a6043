"""Jobs: site roll-ups (home page statistics, listings, athlete summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY, DIVISIONS, js_round_percent, normalise_text
from dohyo.operators import ranks as R
from dohyo.operators.bouts import athlete_sides, bout_results, decided_bouts, decided_row, open_bouts
from dohyo.operators.lake import exact_stats, stats_file_id
from dohyo.operators.ordering import blocked_position
from dohyo.operators.retention import retain_tokens as retained
from dohyo.sources.tables import read_table


def _records(spark, base_dir):
    return read_table(spark, base_dir, "bout_records")


def enrich_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bouts of the latest tournament with both athletes' display details."""
    rec = _records(spark, base_dir)
    latest = rec.agg(F.max("basho_id")).scalar()
    bouts = bout_results(rec.filter(F.col("basho_id") == latest), with_names=True, with_kimarite=False)
    wr = read_table(spark, base_dir, "wrestlers")
    stats = exact_stats(read_table(spark, base_dir, "career_stats"))
    out = bouts
    for s in ("east", "west"):
        w = wr.select(F.col("id").alias(f"{s}_id"), F.trim("shikona_en").alias(f"_{s}_name"),
                      F.col("heya").alias(f"{s}_heya"), F.col("height").alias(f"{s}_height"),
                      F.col("weight").alias(f"{s}_weight"))
        st = stats.select(F.col("rikishi_id").alias(f"{s}_id"), F.col("total_wins").alias(f"{s}_wins"),
                          F.col("total_losses").alias(f"{s}_losses"))
        name = F.when(F.col(f"_{s}_name") != "", F.col(f"_{s}_name")).otherwise(F.col(f"{s}_shikona"))
        out = out.join(w, f"{s}_id", "left").join(st, f"{s}_id", "left").withColumn(f"{s}_name", name)
    return out.select(*BOUT_KEY, *[f"{s}_{c}" for s in ("east", "west")
                                   for c in ("name", "heya", "height", "weight", "wins", "losses")])


def missing_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athletes and tournaments referenced by bouts but absent from their
    tables, as placeholder rows (kind, ref, name)."""
    rec = _records(spark, base_dir)
    refs = rec.select(F.inline(F.array(
        F.struct(F.col("east_id").alias("id"), F.col("east_shikona").alias("name")),
        F.struct(F.col("west_id").alias("id"), F.col("west_shikona").alias("name"))))).filter(F.col("id").isNotNull())
    known = read_table(spark, base_dir, "wrestlers").select("id")
    missing = refs.join(known, "id", "left_anti")
    named = (missing.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("n"), "name")).alias("_b")))
    athletes = named.select(F.lit("rikishi").alias("kind"), F.col("id").cast("string").alias("ref"),
                            F.col("_b.name").alias("name"))
    tourn = (rec.select("basho_id").filter(F.col("basho_id").isNotNull()).distinct()
             .join(read_table(spark, base_dir, "tournaments").select("basho_id"), "basho_id", "left_anti")
             .select(F.lit("basho").alias("kind"), F.col("basho_id").alias("ref"),
                     F.lit(None).cast("string").alias("name")))
    return athletes.unionByName(tourn)


def win_loss_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career wins, losses and bouts per athlete, each bout counted once."""
    sides = athlete_sides(decided_bouts(_records(spark, base_dir), with_kimarite=False))
    return (sides.groupBy("rikishi_id")
            .agg(F.sum("won").cast("long").alias("wins"), F.count_if(F.col("won") == 0).alias("losses"))
            .withColumn("bouts", F.col("wins") + F.col("losses")))


def point_lookup(spark: SparkSession, base_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Athlete rows for a list of ids (missing ids give no row)."""
    ids = sorted(set([7, 8, 0] if ids is None else ids))
    return (read_table(spark, base_dir, "wrestlers").filter(F.col("id").isin(ids))
            .select("id", "shikona_en", "current_rank", "heya", "shusshin", "height", "weight"))


def upcoming_by_rikishi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each athlete's next open bout (either side) with its opponent."""
    sides = athlete_sides(open_bouts(_records(spark, base_dir), with_kimarite=False))
    first = F.min(F.struct("basho_id", "day", "match_no", "division", "side", "opponent_id")).alias("_n")
    return (sides.groupBy("rikishi_id").agg(first)
            .select("rikishi_id", "_n.basho_id", "_n.division", "_n.day", "_n.match_no", "_n.side",
                    "_n.opponent_id"))


def division_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bouts per tournament and division, decided and open."""
    return (bout_results(_records(spark, base_dir), with_kimarite=False)
            .groupBy("basho_id", "division")
            .agg(F.count(F.lit(1)).alias("bouts"), F.count_if("decided").alias("decided"))
            .withColumn("open", F.col("bouts") - F.col("decided")))


def division_rank(col: str = "division"):
    """Sort key for divisions: the six in fixed order, then any other."""
    pos = F.array_position(F.array(*[F.lit(d) for d in DIVISIONS]), F.col(col))
    return [F.when(pos == 0, 1).otherwise(0), pos, F.col(col)]


def group_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display order of each tournament's bouts: newest day first, divisions
    in rank order, then match number."""
    keys = _records(spark, base_dir).select(*BOUT_KEY).distinct()
    out = blocked_position(keys, part=["basho_id"], block_order=[F.col("day").desc(), *division_rank()],
                           block_cols=["day", "division"], within_order=["match_no", "east_id", "west_id"])
    return out.select(*BOUT_KEY, "position")


def basho_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournaments for the archive page in id order, missing text as ''."""
    t = read_table(spark, base_dir, "tournaments")
    # The tournament calendar is small and fixed (six a year): one window.
    w = Window.orderBy("basho_id")
    return t.select(F.row_number().over(w).cast("int").alias("position"), "basho_id",
                    *[F.coalesce(c, F.lit("")).alias(c) for c in ("location", "start_date", "end_date")])


def avg_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average weight and height over all athletes (2 decimals, 0.0 if none)."""
    return read_table(spark, base_dir, "wrestlers").agg(
        F.coalesce(F.round(F.avg("weight"), 2), F.lit(0.0)).alias("average_weight_kg"),
        F.coalesce(F.round(F.avg("height"), 2), F.lit(0.0)).alias("average_height_cm"))


def champion_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Height and weight of the most recent top-division champion."""
    t = read_table(spark, base_dir, "tournaments")
    entries = (t.select("basho_id", F.posexplode("yusho").alias("pos", "y"))
               .filter((F.col("y.type") == "Makuuchi") & F.col("y.rikishi_id").isNotNull()))
    champ = (entries.agg(F.max(F.struct("basho_id", "pos", F.col("y.rikishi_id").alias("rikishi_id"))).alias("_c"))
             .filter(F.col("_c").isNotNull())
             .select("_c.basho_id", "_c.rikishi_id"))
    w = read_table(spark, base_dir, "wrestlers").select(F.col("id").alias("rikishi_id"), "height", "weight")
    return (champ.join(w, "rikishi_id", "left")
            .select("basho_id", "rikishi_id",
                    F.coalesce(F.round("height", 2), F.lit(0.0)).alias("height_cm"),
                    F.coalesce(F.round("weight", 2), F.lit(0.0)).alias("weight_kg")))


def shusshin_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athletes per birthplace with the top six marked."""
    counts = (read_table(spark, base_dir, "wrestlers")
              .groupBy(F.coalesce("shusshin", F.lit("Unknown")).alias("shusshin"))
              .agg(F.count(F.lit(1)).alias("athletes")))
    # Birthplaces are bounded by geography, not by data volume: one window.
    w = Window.orderBy(F.col("athletes").desc(), "shusshin")
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .withColumn("top6", F.col("position") <= 6))


def recent_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decided top-division bouts of the most recent completed day."""
    rec = _records(spark, base_dir)
    tmax = read_table(spark, base_dir, "tournaments").agg(F.max("basho_id")).scalar()
    decided = rec.filter(decided_row())
    # One scalar subquery for the chosen tournament, so the filter below is
    # pushed to the Parquet scan.
    target = decided.agg(
        F.when(F.max(F.when((F.col("division") == "Makuuchi") & (F.col("basho_id") == tmax), 1)) == 1, tmax)
        .otherwise(F.coalesce(F.max(F.when(~F.col("basho_id").eqNullSafe(tmax), F.col("basho_id"))), tmax))).scalar()
    bouts = bout_results(rec.filter((F.col("division") == "Makuuchi") & (F.col("basho_id") == target)))
    days = bouts.groupBy("day").agg(F.max(F.col("decided").cast("int")).alias("done"))
    current = days.agg(F.max("day")).scalar()
    done = days.filter(F.col("done") == 1)
    day = F.coalesce(done.filter(F.col("day") < current).agg(F.max("day")).scalar(),
                     done.agg(F.max("day")).scalar())
    return (bouts.filter(F.col("decided") & (F.col("day") == day))
            .select("basho_id", "day", "match_no", "east_id", "west_id", "winner_id", "kimarite"))


def highlighted_match(spark: SparkSession, base_dir: str, unknown_order: int = 9999) -> DataFrame:
    """The featured open bout of the latest tournament with open bouts: the
    best (lowest) average rank order of its two athletes."""
    rec = _records(spark, base_dir)
    opened = open_bouts(rec.withColumn("east_rank", normalise_text("east_rank"))
                        .withColumn("west_rank", normalise_text("west_rank")), with_ranks=True,
                        with_kimarite=False)
    latest = opened.agg(F.max("basho_id")).scalar()
    opened = opened.filter(F.col("basho_id") == latest)
    order = R.rank_order(read_table(spark, base_dir, "rank_history"), normalised=True)
    out = opened
    for s in ("east", "west"):
        o = order.select(F.col("rank_name").alias(f"{s}_rank"), F.col("rank_order").alias(f"_{s}"))
        out = out.join(o, f"{s}_rank", "left").withColumn(f"{s}_order", F.coalesce(f"_{s}", F.lit(unknown_order)))
    out = out.withColumn("avg_order", (F.col("east_order") + F.col("west_order")) / 2.0)
    return (out.orderBy("avg_order", "day", "match_no", "division", "east_id", "west_id").limit(1)
            .select(*BOUT_KEY, F.col("east_order").cast("int"), F.col("west_order").cast("int"), "avg_order"))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """User rows with the favourite athlete's name and stable."""
    w = read_table(spark, base_dir, "wrestlers").select(
        F.col("id").alias("favorite_rikishi"), F.col("shikona_en").alias("favorite_shikona"),
        F.col("heya").alias("favorite_heya"))
    return (read_table(spark, base_dir, "site_users").join(w, "favorite_rikishi", "left")
            .select("user_id", "username", "country", "created_at", "favorite_rikishi",
                    "favorite_shikona", "favorite_heya"))


def retain_tokens(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Login tokens that the daily clean-up keeps. The newest token's time
    stands for today, so a run on the same table gives the same rows."""
    tokens = read_table(spark, base_dir, "refresh_tokens")
    return retained(tokens, tokens.agg(F.max("created_at")).scalar(), days)


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_RESULTS_SQL = """
b AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         max(CASE WHEN winner_id = east_id OR winner_id = west_id THEN winner_id END) AS winner_id,
         arg_max(kimarite, (winner_id, kimarite)) FILTER (WHERE winner_id = east_id OR winner_id = west_id) AS kimarite
  FROM bout_records GROUP BY ALL)
"""

ENRICH_MATCHES_SQL = """
WITH k AS (
  SELECT basho_id, division, day, match_no, east_id, west_id, min(east_shikona) AS es, min(west_shikona) AS ws
  FROM bout_records WHERE basho_id = (SELECT max(basho_id) FROM bout_records) GROUP BY ALL),
st AS (SELECT DISTINCT TRY_CAST(regexp_extract(source_file, '^rikishi_(\\d+)\\.json$', 1) AS BIGINT) AS id,
              total_wins, total_losses FROM career_stats WHERE regexp_matches(source_file, '^rikishi_\\d+\\.json$'))
SELECT k.basho_id, k.division, k.day, k.match_no, k.east_id, k.west_id,
       CASE WHEN trim(we.shikona_en) <> '' THEN trim(we.shikona_en) ELSE k.es END AS east_name,
       we.heya AS east_heya, we.height AS east_height, we.weight AS east_weight,
       se.total_wins AS east_wins, se.total_losses AS east_losses,
       CASE WHEN trim(ww.shikona_en) <> '' THEN trim(ww.shikona_en) ELSE k.ws END AS west_name,
       ww.heya AS west_heya, ww.height AS west_height, ww.weight AS west_weight,
       sw.total_wins AS west_wins, sw.total_losses AS west_losses
FROM k LEFT JOIN wrestlers we ON we.id = k.east_id LEFT JOIN wrestlers ww ON ww.id = k.west_id
       LEFT JOIN st se ON se.id = k.east_id LEFT JOIN st sw ON sw.id = k.west_id
"""

MISSING_REFS_SQL = """
WITH r AS (SELECT east_id AS id, east_shikona AS name FROM bout_records UNION ALL
           SELECT west_id, west_shikona FROM bout_records),
m AS (SELECT id, name, count(*) AS n FROM r WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM wrestlers) GROUP BY ALL),
best AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, name) AS rn FROM m) WHERE rn = 1)
SELECT 'rikishi' AS kind, CAST(id AS VARCHAR) AS ref, name FROM best
UNION ALL
SELECT DISTINCT 'basho', basho_id, CAST(NULL AS VARCHAR) FROM bout_records
WHERE basho_id IS NOT NULL AND basho_id NOT IN (SELECT basho_id FROM tournaments)
"""

WIN_LOSS_RECORDS_SQL = "WITH " + _RESULTS_SQL + """,
s AS (SELECT east_id AS rikishi_id, CAST(winner_id = east_id AS INT) AS won FROM b WHERE winner_id IS NOT NULL
      UNION ALL SELECT west_id, CAST(winner_id = west_id AS INT) FROM b WHERE winner_id IS NOT NULL)
SELECT rikishi_id, CAST(sum(won) AS BIGINT) AS wins, count(*) FILTER (WHERE won = 0) AS losses, count(*) AS bouts
FROM s GROUP BY rikishi_id
"""

POINT_LOOKUP_SQL = """
SELECT id, shikona_en, current_rank, heya, shusshin, height, weight FROM wrestlers WHERE id IN (7, 8, 0)
"""

UPCOMING_BY_RIKISHI_SQL = "WITH " + _RESULTS_SQL + """,
s AS (SELECT east_id AS rikishi_id, basho_id, division, day, match_no, 'east' AS side, west_id AS opponent_id
      FROM b WHERE winner_id IS NULL
      UNION ALL SELECT west_id, basho_id, division, day, match_no, 'west', east_id FROM b WHERE winner_id IS NULL)
SELECT rikishi_id, basho_id, division, day, match_no, side, opponent_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rikishi_id ORDER BY basho_id, day, match_no, division, side, opponent_id) AS rn
  FROM s) WHERE rn = 1
"""

DIVISION_COUNTS_SQL = "WITH " + _RESULTS_SQL + """
SELECT basho_id, division, count(*) AS bouts, count(winner_id) AS decided, count(*) - count(winner_id) AS open
FROM b GROUP BY ALL
"""

GROUP_BY_DAY_SQL = """
WITH k AS (SELECT DISTINCT basho_id, division, day, match_no, east_id, west_id FROM bout_records)
SELECT *, CAST(row_number() OVER (PARTITION BY basho_id ORDER BY day DESC,
    CASE WHEN list_position(['Makuuchi', 'Juryo', 'Makushita', 'Sandanme', 'Jonidan', 'Jonokuchi'], division) IS NULL THEN 1 ELSE 0 END,
    list_position(['Makuuchi', 'Juryo', 'Makushita', 'Sandanme', 'Jonidan', 'Jonokuchi'], division), division,
    match_no, east_id, west_id) AS INT) AS position
FROM k
"""

BASHO_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY basho_id) AS INT) AS position, basho_id, coalesce(location, '') AS location,
       coalesce(start_date, '') AS start_date, coalesce(end_date, '') AS end_date
FROM tournaments
"""

AVG_STATS_SQL = """
SELECT coalesce(round(avg(weight), 2), 0.0) AS average_weight_kg, coalesce(round(avg(height), 2), 0.0) AS average_height_cm
FROM wrestlers
"""

CHAMPION_STATS_SQL = """
WITH e AS (SELECT basho_id, u.pos, u.y FROM (SELECT basho_id, unnest(yusho) AS y, generate_subscripts(yusho, 1) AS pos
                                             FROM tournaments) u),
c AS (SELECT basho_id, y.rikishi_id AS rikishi_id FROM e WHERE y.type = 'Makuuchi' AND y.rikishi_id IS NOT NULL
      ORDER BY basho_id DESC, pos DESC LIMIT 1)
SELECT c.basho_id, c.rikishi_id, coalesce(round(w.height, 2), 0.0) AS height_cm, coalesce(round(w.weight, 2), 0.0) AS weight_kg
FROM c LEFT JOIN wrestlers w ON w.id = c.rikishi_id
"""

SHUSSHIN_COUNTS_SQL = """
WITH c AS (SELECT coalesce(shusshin, 'Unknown') AS shusshin, count(*) AS athletes FROM wrestlers GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY athletes DESC, shusshin) AS INT) AS position,
       row_number() OVER (ORDER BY athletes DESC, shusshin) <= 6 AS top6
FROM c
"""

RECENT_MATCHES_SQL = "WITH " + _RESULTS_SQL + """,
tmax AS (SELECT max(basho_id) AS t FROM tournaments),
tt AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM b, tmax WHERE b.basho_id = tmax.t AND division = 'Makuuchi'
                                  AND winner_id IS NOT NULL) THEN (SELECT t FROM tmax)
                   ELSE coalesce((SELECT max(basho_id) FROM b, tmax WHERE winner_id IS NOT NULL AND basho_id IS DISTINCT FROM tmax.t),
                                 (SELECT t FROM tmax)) END AS t),
m AS (SELECT * FROM b WHERE division = 'Makuuchi' AND basho_id = (SELECT t FROM tt)),
c AS (SELECT max(day) AS c FROM m),
done AS (SELECT DISTINCT day FROM m WHERE winner_id IS NOT NULL),
target AS (SELECT coalesce((SELECT max(day) FROM done WHERE day < (SELECT c FROM c)), (SELECT max(day) FROM done)) AS d)
SELECT basho_id, day, match_no, east_id, west_id, winner_id, kimarite FROM m
WHERE winner_id IS NOT NULL AND day = (SELECT d FROM target)
"""

HIGHLIGHTED_MATCH_SQL = """
WITH n AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         min(lower(trim(regexp_replace(east_rank, '\\s+', ' ', 'g')))) AS er,
         min(lower(trim(regexp_replace(west_rank, '\\s+', ' ', 'g')))) AS wr,
         bool_or(coalesce(winner_id = east_id OR winner_id = west_id, false)) AS decided
  FROM bout_records GROUP BY ALL),
o AS (SELECT * FROM n WHERE NOT decided AND basho_id = (SELECT max(basho_id) FROM n WHERE NOT decided)),
names AS (SELECT lower(trim(regexp_replace(rank_name, '\\s+', ' ', 'g'))) AS rank_name, min(rank_value) AS rank_value
          FROM rank_history WHERE rank_value IS NOT NULL GROUP BY 1 HAVING rank_name <> ''),
ro AS (SELECT rank_name, row_number() OVER (ORDER BY rank_value = 0, rank_value,
          CASE WHEN suffix(rank_name, 'east') THEN 0 WHEN suffix(rank_name, 'west') THEN 1 ELSE 2 END, rank_name) AS ord
       FROM names)
SELECT basho_id, division, day, match_no, east_id, west_id, CAST(coalesce(e.ord, 9999) AS INT) AS east_order,
       CAST(coalesce(w.ord, 9999) AS INT) AS west_order, (coalesce(e.ord, 9999) + coalesce(w.ord, 9999)) / 2.0 AS avg_order
FROM o LEFT JOIN ro e ON e.rank_name = o.er LEFT JOIN ro w ON w.rank_name = o.wr
ORDER BY avg_order, day, match_no, division, east_id, west_id LIMIT 1
"""

USER_PROFILES_SQL = """
SELECT u.user_id, u.username, u.country, u.created_at, u.favorite_rikishi, w.shikona_en AS favorite_shikona,
       w.heya AS favorite_heya
FROM site_users u LEFT JOIN wrestlers w ON w.id = u.favorite_rikishi
"""


def win_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career win percentage per athlete from the crawled career totals,
    rounded to a whole percent (halves up)."""
    stats = read_table(spark, base_dir, "career_stats").withColumn("rikishi_id", stats_file_id())
    best = (stats.filter(F.col("rikishi_id").isNotNull()).groupBy("rikishi_id")
            .agg(F.max(F.struct("total_matches", "source_file", "total_wins", "total_losses")).alias("_b")))
    w, lo = F.col("_b.total_wins"), F.col("_b.total_losses")
    return best.select("rikishi_id", w.alias("wins"), lo.alias("losses"), js_round_percent(w, w + lo).alias("win_pct"))


WIN_PCT_SQL = """
WITH s AS (SELECT DISTINCT *, TRY_CAST(nullif(regexp_extract(source_file, 'rikishi_(\\d+)\\.json', 1), '') AS BIGINT) AS rikishi_id
           FROM career_stats),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rikishi_id ORDER BY total_matches DESC NULLS LAST,
                                                   source_file DESC) AS rn FROM s WHERE rikishi_id IS NOT NULL) WHERE rn = 1)
SELECT rikishi_id, total_wins AS wins, total_losses AS losses,
       CASE WHEN total_wins + total_losses > 0 THEN CAST(floor(100.0 * total_wins / (total_wins + total_losses) + 0.5) AS INT) END AS win_pct
FROM b
"""


def career_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete and tournament fought: wins and losses of its decided
    bouts and the rank held that tournament (rank history row of the
    tournament month; several: smallest value, then name)."""
    sides = athlete_sides(decided_bouts(_records(spark, base_dir), with_kimarite=False))
    record = sides.groupBy("rikishi_id", "basho_id").agg(
        F.sum("won").cast("long").alias("wins"), F.count_if(F.col("won") == 0).alias("losses"))
    ranks = (read_table(spark, base_dir, "rank_history")
             .select("rikishi_id", F.date_format("rank_date", "yyyyMM").alias("basho_id"), "rank_value", "rank_name")
             .groupBy("rikishi_id", "basho_id")
             .agg(F.min(F.struct(F.col("rank_value").isNull().alias("_n"), "rank_value", "rank_name")).alias("_r")))
    return (record.join(ranks, ["rikishi_id", "basho_id"], "left")
            .select("rikishi_id", "basho_id", F.col("_r.rank_name").alias("rank_name"),
                    F.col("_r.rank_value").alias("rank_value"), "wins", "losses"))


CAREER_TIMELINE_SQL = """
WITH b AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         max(CASE WHEN winner_id = east_id OR winner_id = west_id THEN winner_id END) AS winner_id
  FROM bout_records GROUP BY ALL),
s AS (SELECT east_id AS rikishi_id, basho_id, CAST(winner_id = east_id AS INT) AS won FROM b WHERE winner_id IS NOT NULL
      UNION ALL SELECT west_id, basho_id, CAST(winner_id = west_id AS INT) FROM b WHERE winner_id IS NOT NULL),
rec AS (SELECT rikishi_id, basho_id, CAST(sum(won) AS BIGINT) AS wins, count(*) FILTER (WHERE won = 0) AS losses
        FROM s GROUP BY ALL),
r AS (SELECT rikishi_id, basho_id, rank_name, rank_value FROM (
        SELECT rikishi_id, strftime(rank_date, '%Y%m') AS basho_id, rank_name, rank_value,
               row_number() OVER (PARTITION BY rikishi_id, strftime(rank_date, '%Y%m')
                                  ORDER BY rank_value IS NULL, rank_value, rank_name) AS rn
        FROM rank_history) WHERE rn = 1)
SELECT rec.rikishi_id, rec.basho_id, r.rank_name, r.rank_value, rec.wins, rec.losses
FROM rec LEFT JOIN r USING (rikishi_id, basho_id)
"""

RETAIN_TOKENS_SQL = """
WITH t AS (SELECT max(created_at) - INTERVAL 30 DAY AS cut FROM refresh_tokens)
SELECT r.* FROM refresh_tokens r, t
WHERE NOT coalesce(revoked AND created_at < cut, false) AND NOT coalesce(expires_at < cut, false)
"""
