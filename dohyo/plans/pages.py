"""Jobs: page documents (tournament pages, athlete pages, the home page,
the featured-bout card) and the tournament award views behind them.

Pages are nested (maps keyed by date or division, ordered lists), but no page
gathers an unbounded group into one row: tournament pages are stored as one
section per (tournament, division, day), athlete pages keep their bout list
in one chunk per (athlete, tournament), and the home page only nests
bounded top lists. Whole documents are assembled per key at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dohyo.functions.columns import BOUT_KEY, DIVISIONS, PRIZES, bout_text_id, calendar_date, iso_date
from dohyo.operators import predictions as PR
from dohyo.operators.bouts import athlete_sides, bout_results
from dohyo.plans import ranks as RK
from dohyo.plans import site as SI
from dohyo.plans import style as ST
from dohyo.session import work_path
from dohyo.sources.tables import read_table
from dohyo.sources.versions import VersionedTable


def _ids_of(awards: str, kind: str):
    picked = F.filter(F.col(awards), lambda a: (a["type"] == kind) & a["rikishi_id"].isNotNull())
    return F.coalesce(F.array_sort(F.transform(picked, lambda a: a["rikishi_id"])),
                      F.array().cast("array<bigint>"))


def basho_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament: title holders by division and special-prize winners
    by prize, as sorted id lists (a projection, no shuffle)."""
    t = read_table(spark, base_dir, "tournaments")
    return t.select("basho_id", iso_date("start_date").alias("start_date"), iso_date("end_date").alias("end_date"),
                    *[_ids_of("yusho", d).alias(d.lower()) for d in DIVISIONS],
                    *[_ids_of("special_prizes", p).alias(p.lower().replace("-", "_")) for p in PRIZES])


def _title_entries(t: DataFrame) -> DataFrame:
    return (t.select("basho_id", F.posexplode("yusho").alias("pos", "y"))
            .filter(F.col("y.type").isNotNull() & F.col("y.rikishi_id").isNotNull())
            .select("basho_id", "pos", F.col("y.type").alias("division"), F.col("y.rikishi_id").alias("rikishi_id")))


def title_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of each title holder per tournament and division (the
    athlete's ring name, else the id as text)."""
    e = _title_entries(read_table(spark, base_dir, "tournaments"))
    last = (e.groupBy("basho_id", "division").agg(F.max(F.struct("pos", "rikishi_id")).alias("_l"))
            .select("basho_id", "division", F.col("_l.rikishi_id").alias("rikishi_id")))
    w = read_table(spark, base_dir, "wrestlers").select(F.col("id").alias("rikishi_id"), "shikona_en")
    return (last.join(w, "rikishi_id", "left")
            .select("basho_id", "division", "rikishi_id",
                    F.coalesce("shikona_en", F.col("rikishi_id").cast("string")).alias("name")))


def titles_won(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournaments in which each athlete both fought and won a division title."""
    e = _title_entries(read_table(spark, base_dir, "tournaments")).filter(F.col("division").isin(*DIVISIONS))
    fought = (read_table(spark, base_dir, "bout_records")
              .select("basho_id", F.explode(F.array("east_id", "west_id")).alias("rikishi_id")).distinct())
    return e.join(fought, ["basho_id", "rikishi_id"], "left_semi").select("rikishi_id", "basho_id", "division").distinct()


def sections_from_bouts(bouts: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Tournament page sections from bout results (``bout_results`` with the
    technique): one row per (tournament, division, date 'YYYY-MM-DD'), bouts
    ordered by match number; the date is the tournament start plus day - 1,
    else the calendar rule."""
    start = tournaments.select("basho_id", iso_date("start_date").alias("_s"))
    dated = (bouts.join(start, "basho_id", "left")
             .withColumn("d", F.coalesce(F.date_add("_s", F.col("day") - 1), calendar_date()))
             .filter(F.col("d").isNotNull()))
    entry = F.struct("match_no", "east_id", "west_id", F.coalesce("winner_id", F.lit(0)).alias("winner_id"),
                     F.coalesce("kimarite", F.lit("")).alias("kimarite"))
    return (dated.groupBy("basho_id", "division", F.date_format("d", "yyyy-MM-dd").alias("date"))
            .agg(F.array_sort(F.collect_list(entry)).alias("bouts")))


def basho_page_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournament pages as sections: one row per (tournament, division, date
    'YYYY-MM-DD') holding that day's bouts ordered by match number."""
    return sections_from_bouts(bout_results(read_table(spark, base_dir, "bout_records")),
                               read_table(spark, base_dir, "tournaments"))


def basho_pages(sections: DataFrame) -> DataFrame:
    """Whole tournament documents ``{division: {date: [bout, ...]}}``; filter
    ``sections`` to the tournaments being served before calling."""
    by_division = sections.groupBy("basho_id", "division").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "bouts"))).alias("days"))
    return by_division.groupBy("basho_id").agg(
        F.map_from_entries(F.collect_list(F.struct("division", "days"))).alias("days"))


def flatten_sections(sections: DataFrame) -> DataFrame:
    """Tournament page sections back to one row per bout entry."""
    return (sections.select("basho_id", "division", F.to_date("date").alias("match_date"),
                            F.posexplode("bouts").alias("p", "b"))
            .select("basho_id", "division", "match_date", (F.col("p") + 1).cast("int").alias("position"),
                    "b.match_no", "b.east_id", "b.west_id", "b.winner_id"))


def flatten_basho_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the tournament pages and flatten them back into one row per bout
    entry with division, date and position in the day's list."""
    return flatten_sections(basho_page_sections(spark, base_dir))


def _by_date(df: DataFrame, key: str, date_col: str, fields: list[str], name: str) -> DataFrame:
    """Map date text -> list of entries per athlete (dates may repeat)."""
    per_day = (df.groupBy(key, F.date_format(date_col, "yyyy-MM-dd").alias("_d"))
               .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_v")))
    return per_day.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_d", "_v"))).alias(name))


def chunks_from_bouts(bouts: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Athlete-page bout chunks from bout results (with technique and ranks):
    one row per (athlete, tournament), page key -> bout seen from that athlete."""
    start = tournaments.select("basho_id", iso_date("start_date").alias("_s"))
    sides = athlete_sides(bouts.join(start, "basho_id", "left"), carry=["_s", "kimarite", "winner_id"], ranks=True)
    d = F.coalesce(F.date_add("_s", F.col("day") - 1), calendar_date())
    keyed = sides.withColumn("page_key", F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(":match_number:"),
                                                  F.col("match_no").cast("string")))
    entry = F.struct("division", "day", "match_no", "side", "opponent_id", "own_rank", "opponent_rank",
                     "winner_id", "kimarite",
                     F.when(F.col("won").isNull(), F.lit("")).when(F.col("won") == 1, F.lit("Win"))
                     .otherwise(F.lit("Loss")).alias("result"))
    per_key = keyed.filter(F.col("page_key").isNotNull()).groupBy("rikishi_id", "basho_id", "page_key") \
        .agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return per_key.groupBy("rikishi_id", "basho_id").agg(
        F.map_from_entries(F.collect_list(F.struct("page_key", "_e"))).alias("matches"))


def rikishi_bout_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athlete-page bout lists, one chunk per (athlete, tournament): page key
    'YYYY-MM-DD:match_number:N' -> bout seen from that athlete."""
    return chunks_from_bouts(bout_results(read_table(spark, base_dir, "bout_records"), with_ranks=True),
                             read_table(spark, base_dir, "tournaments"))


def build_rikishi_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One page per athlete: profile, rank/size/name histories by date,
    prizes and titles by tournament, the upcoming bout, and the number of
    bout chunks (stored per tournament by :func:`rikishi_bout_chunks`)."""
    w = read_table(spark, base_dir, "wrestlers")
    profile = w.select(F.col("id").alias("rikishi_id"), F.struct(*[c for c in w.columns]).alias("rikishi"))
    ranks = _by_date(read_table(spark, base_dir, "rank_history").distinct(), "rikishi_id", "rank_date",
                     ["rank_name", "rank_value"], "rank_history")
    sizes = _by_date(read_table(spark, base_dir, "measurements").distinct(), "rikishi_id", "measurement_date",
                     ["height_cm", "weight_kg"], "measurement_history")
    names = _by_date(read_table(spark, base_dir, "ring_names").distinct(), "rikishi_id", "change_date",
                     ["shikona_en", "shikona_jp"], "shikona_changes")
    t = read_table(spark, base_dir, "tournaments")
    prizes = (t.select("basho_id", F.explode("special_prizes").alias("p"))
              .filter(F.col("p.rikishi_id").isNotNull())
              .groupBy(F.col("p.rikishi_id").alias("rikishi_id"), "basho_id")
              .agg(F.array_sort(F.collect_list("p.type")).alias("_v"))
              .groupBy("rikishi_id").agg(F.map_from_entries(F.collect_list(F.struct("basho_id", "_v"))).alias("special_prizes")))
    titles = (titles_won(spark, base_dir).groupBy("rikishi_id", "basho_id")
              .agg(F.array_sort(F.collect_list("division")).alias("_v"))
              .groupBy("rikishi_id").agg(F.map_from_entries(F.collect_list(F.struct("basho_id", "_v"))).alias("division_wins")))
    upcoming = SI.upcoming_by_rikishi(spark, base_dir).select(
        "rikishi_id", F.struct("basho_id", "division", "day", "match_no", "side", "opponent_id").alias("upcoming_match"))
    chunks = rikishi_bout_chunks(spark, base_dir).groupBy("rikishi_id").agg(F.count(F.lit(1)).alias("bout_chunks"))
    page = profile
    for part in (ranks, sizes, names, prizes, titles, upcoming, chunks):
        page = page.join(part, "rikishi_id", "left")
    return page.select("rikishi_id", F.to_json(F.struct(*[c for c in page.columns if c != "rikishi_id"])).alias("page"))


def _collect(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """One-row frame with all rows of a bounded roll-up as a sorted array."""
    cols = order or df.columns
    fields = cols + [c for c in df.columns if c not in cols]
    return df.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def build_homepage(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The home-page document (one row) from the roster, fastest climber,
    recent and featured bouts, stable, birthplace, technique and size
    roll-ups, upserted by its marker into the document table."""
    avg = SI.avg_stats(spark, base_dir)
    parts = {
        "top_rikishi": _collect(RK.ranked_roster(spark, base_dir), "v", ["position"]),
        "fast_climber": _collect(RK.fast_climber(spark, base_dir), "v"),
        "recent_matches": _collect(SI.recent_matches(spark, base_dir), "v", ["day", "match_no", "east_id", "west_id"]),
        "highlighted_match": _collect(SI.highlighted_match(spark, base_dir), "v"),
        "heya_stats": _collect(RK.heya_stats(spark, base_dir), "v", ["heya"]),
        "shusshin_counts": _collect(SI.shusshin_counts(spark, base_dir).filter("top6"), "v", ["position"]),
        "kimarite_usage": _collect(ST.technique_usage(spark, base_dir), "v", ["kimarite"]),
        "avg_stats": avg.select(F.struct(*avg.columns).alias("v")),
        "champion": _collect(SI.champion_stats(spark, base_dir), "v"),
    }
    # Each part is a one-row roll-up; scalar subqueries place them side by side.
    doc = read_table(spark, base_dir, "tournaments").agg(F.max("basho_id").alias("latest_basho"))
    doc = doc.select("latest_basho", *[p.scalar().alias(k) for k, p in parts.items()])
    doc = doc.select(F.lit("homepage").alias("marker"), F.to_json(F.struct(*doc.columns)).alias("document"),
                     F.current_timestamp().alias("updated_at"))
    table = VersionedTable(spark, store or work_path(spark, "documents"), doc.schema)
    version = (table.latest_version() or 0) + 1
    updated = table.read().join(doc.select("marker"), "marker", "left_anti").unionByName(doc)
    table.commit(updated, version)
    return table.read().filter(F.col("marker") == "homepage")


def featured_bout_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """The featured open bout with both athletes' details, the fans' vote
    shares and the model's pick."""
    from dohyo.plans import model as MO
    hi = SI.highlighted_match(spark, base_dir)
    details = SI.enrich_matches(spark, base_dir)
    card = hi.join(details, BOUT_KEY, "left").withColumn("match_id", bout_text_id())
    picks = PR.current_picks(read_table(spark, base_dir, "vote_events"))
    votes = (picks.join(card.select("match_id", "east_id", "west_id"), "match_id")
             .groupBy("match_id").agg(
                 F.count_if(F.col("predicted_winner") == F.col("east_id")).alias("east_votes"),
                 F.count_if(F.col("predicted_winner") == F.col("west_id")).alias("west_votes")))
    scored = MO.score_new_bouts(spark, base_dir).join(hi.select(*BOUT_KEY), BOUT_KEY, "left_semi")
    out = card.join(votes, "match_id", "left").join(scored, BOUT_KEY, "left")
    ev, wv = F.coalesce("east_votes", F.lit(0)), F.coalesce("west_votes", F.lit(0))
    east_pct = F.when(ev + wv == 0, F.lit(50)).otherwise(F.floor(F.lit(100.0) * ev / (ev + wv) + 0.5)).cast("int")
    return out.select(*BOUT_KEY, "east_name", "east_heya", "east_wins", "east_losses", "west_name", "west_heya",
                      "west_wins", "west_losses", "avg_order", ev.alias("east_votes"), wv.alias("west_votes"),
                      east_pct.alias("east_pct"), (100 - east_pct).alias("west_pct"), "p_west", "predicted_winner")


def birthplace_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athletes per birthplace with the map coordinates that the gazetteer
    (``places``) gives for it; places without coordinates are dropped."""
    counts = (read_table(spark, base_dir, "wrestlers").filter(F.col("shusshin").isNotNull())
              .groupBy("shusshin").agg(F.count(F.lit(1)).alias("athletes")))
    located = read_table(spark, base_dir, "places").dropna().groupBy(F.col("place").alias("shusshin")).agg(
        F.min(F.struct("latitude", "longitude")).alias("at"))
    return counts.join(located, "shusshin").select("shusshin", "athletes", "at.latitude", "at.longitude")


# The same results stated in SQL (DuckDB, raw tables as views), checked by the tests.
_AWARD_SQL = "coalesce(list_sort([x.rikishi_id FOR x IN {col} IF x.type = '{kind}' AND x.rikishi_id IS NOT NULL]), [])"
_ISO = "CAST(try_strptime(split_part({c}, 'T', 1), '%Y-%m-%d') AS DATE)"

BASHO_AWARDS_SQL = "SELECT basho_id, " + _ISO.format(c="start_date") + " AS start_date, " + \
    _ISO.format(c="end_date") + " AS end_date, " + \
    ", ".join(_AWARD_SQL.format(col="yusho", kind=d) + f" AS {d.lower()}" for d in DIVISIONS) + ", " + \
    ", ".join(_AWARD_SQL.format(col="special_prizes", kind=p) + f" AS {p.lower().replace('-', '_')}" for p in PRIZES) + \
    " FROM tournaments"

TITLE_NAMES_SQL = """
WITH e AS (SELECT basho_id, u.pos, u.y FROM (SELECT basho_id, unnest(yusho) AS y, generate_subscripts(yusho, 1) AS pos
                                             FROM tournaments) u WHERE y.type IS NOT NULL AND y.rikishi_id IS NOT NULL),
l AS (SELECT basho_id, y.type AS division, arg_max(y.rikishi_id, pos) AS rikishi_id FROM e GROUP BY ALL)
SELECT l.basho_id, l.division, l.rikishi_id, coalesce(w.shikona_en, CAST(l.rikishi_id AS VARCHAR)) AS name
FROM l LEFT JOIN wrestlers w ON w.id = l.rikishi_id
"""

TITLES_WON_SQL = """
WITH e AS (SELECT basho_id, unnest(yusho) AS y FROM tournaments),
f AS (SELECT DISTINCT basho_id, east_id AS rikishi_id FROM bout_records UNION SELECT DISTINCT basho_id, west_id FROM bout_records)
SELECT DISTINCT y.rikishi_id AS rikishi_id, e.basho_id, y.type AS division FROM e
WHERE y.rikishi_id IS NOT NULL AND y.type IN ('Makuuchi', 'Juryo', 'Makushita', 'Sandanme', 'Jonidan', 'Jonokuchi')
  AND EXISTS (SELECT 1 FROM f WHERE f.basho_id = e.basho_id AND f.rikishi_id = y.rikishi_id)
"""

FLATTEN_BASHO_DAYS_SQL = """
WITH b AS (
  SELECT basho_id, division, day, match_no, east_id, west_id,
         coalesce(max(CASE WHEN winner_id = east_id OR winner_id = west_id THEN winner_id END), 0) AS winner_id
  FROM bout_records GROUP BY ALL),
d AS (SELECT b.*, coalesce(CAST(try_strptime(split_part(t.start_date, 'T', 1), '%Y-%m-%d') AS DATE) + CAST(day - 1 AS INTEGER),
                           CASE WHEN day BETWEEN 1 AND 31 THEN CAST(try_strptime(substr(basho_id, 1, 4) || '-' || substr(basho_id, 5, 2)
                             || '-' || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y-%m-%d') AS DATE) END) AS match_date
      FROM b LEFT JOIN tournaments t USING (basho_id))
SELECT basho_id, division, match_date,
       CAST(row_number() OVER (PARTITION BY basho_id, division, match_date ORDER BY match_no, east_id, west_id, winner_id) AS INT) AS position,
       match_no, east_id, west_id, winner_id
FROM d WHERE match_date IS NOT NULL
"""


def award_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per athlete: titles won by division and special prizes by kind, the
    counters kept on athlete rows when a tournament closes."""
    t = read_table(spark, base_dir, "tournaments")
    titles = (t.select(F.explode("yusho").alias("a")).filter(F.col("a.rikishi_id").isNotNull())
              .select(F.col("a.rikishi_id").alias("rikishi_id"), F.col("a.type").alias("kind"), F.lit("title").alias("award")))
    prizes = (t.select(F.explode("special_prizes").alias("a")).filter(F.col("a.rikishi_id").isNotNull())
              .select(F.col("a.rikishi_id").alias("rikishi_id"), F.col("a.type").alias("kind"), F.lit("prize").alias("award")))
    both = titles.unionByName(prizes)
    return both.groupBy("rikishi_id").agg(
        F.count_if(F.col("award") == "title").alias("yusho_count"),
        *[F.count_if((F.col("award") == "title") & (F.col("kind") == d)).alias(f"{d.lower()}_yusho") for d in DIVISIONS],
        F.count_if(F.col("award") == "prize").alias("sansho_count"),
        *[F.count_if((F.col("award") == "prize") & (F.col("kind") == p)).alias(p.lower().replace("-", "_")) for p in PRIZES])


AWARD_COUNTS_SQL = """
WITH a AS (SELECT unnest(yusho) AS x, 'title' AS award FROM tournaments
           UNION ALL SELECT unnest(special_prizes), 'prize' FROM tournaments),
b AS (SELECT x.rikishi_id AS rikishi_id, x.type AS kind, award FROM a WHERE x.rikishi_id IS NOT NULL)
SELECT rikishi_id, count(*) FILTER (WHERE award = 'title') AS yusho_count, """ + ", ".join(
    f"count(*) FILTER (WHERE award = 'title' AND kind = '{d}') AS {d.lower()}_yusho" for d in DIVISIONS) + """,
       count(*) FILTER (WHERE award = 'prize') AS sansho_count, """ + ", ".join(
    f"count(*) FILTER (WHERE award = 'prize' AND kind = '{p}') AS {p.lower().replace('-', '_')}" for p in PRIZES) + """
FROM b GROUP BY rikishi_id
"""

BIRTHPLACE_MAP_SQL = """
SELECT w.shusshin, count(*) AS athletes, any_value(p.latitude) AS latitude, any_value(p.longitude) AS longitude
FROM wrestlers w JOIN places p ON p.place = w.shusshin
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL GROUP BY w.shusshin
"""
