"""Column-level expressions: dates, bout identifiers, classes, ratios.

Everything here returns a ``Column`` built from Spark built-ins so it stays
inside whole-stage code generation. ANSI mode is on, so every parse uses a
``try_*`` form and bad input becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bout is identified by these six columns (tournament, division, day, order
# within the day, and both athletes).
BOUT_KEY = ["basho_id", "division", "day", "match_no", "east_id", "west_id"]

# The six divisions, top first; this is also the display order of divisions.
DIVISIONS = ["Makuuchi", "Juryo", "Makushita", "Sandanme", "Jonidan", "Jonokuchi"]

# Winning techniques of the belt-fighting style (yotsu-zumo).
YOTSU_TECHNIQUES = [
    "yorikiri", "yoritaoshi", "uwatenage", "shitatenage", "uwatedashinage",
    "shitatedashinage", "tsuridashi", "tsuriotoshi", "kimedashi", "kimetaoshi",
    "sotogake", "uchigake", "kakenage", "kubinage", "kotenage", "tottari",
    "uwatehineri", "shitatehineri", "kainahineri", "ashitori", "susoharai", "susotori",
]

# Winning techniques of the pushing and thrusting style (oshi-zumo).
OSHI_TECHNIQUES = [
    "oshidashi", "oshitaoshi", "tsukidashi", "tsukiotoshi", "tsukitaoshi",
    "hatakikomi", "hikiotoshi", "abisetaoshi", "hikkake", "okuridashi",
    "okuritaoshi", "okurihikiotoshi",
]

# Special prizes as they are spelled in tournament records.
PRIZES = ["Shukun-sho", "Kanto-sho", "Gino-sho"]

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(basho_id="basho_id", day="day") -> Column:
    """Date with the tournament id's year and month and ``day`` as the day of
    the month; null when that date does not exist (day 31 of a 30-day month)."""
    b, d = _c(basho_id), _c(day)
    text = F.concat_ws("-", F.substring(b, 1, 4), F.substring(b, 5, 2),
                       F.lpad(d.cast("string"), 2, "0"))
    return F.when(d.between(1, 31) & b.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def iso_date(text) -> Column:
    """DATE from the ``yyyy-MM-dd`` text before any 'T'; null when invalid."""
    t = _c(text)
    return F.try_to_date(F.substring_index(t, "T", 1), "yyyy-MM-dd")


def debut_date(text) -> Column:
    """Debut as DATE: six digits ``YYYYMM`` give the first of that month,
    anything else is read as an ISO date."""
    t = _c(text)
    month_form = F.try_to_date(F.concat(t, F.lit("01")), "yyyyMMdd")
    return F.when(t.rlike(r"^[0-9]{6}$"), month_form).otherwise(iso_date(t))


def completed_years(start, end) -> Column:
    """Whole years from ``start`` to ``end`` (an anniversary on 29 February
    falls on 28 February in common years)."""
    return F.floor(F.months_between(_c(end), _c(start), False) / 12).cast("int")


def bout_text_id(basho_id="basho_id", day="day", match_no="match_no",
                 east_id="east_id", west_id="west_id") -> Column:
    """The bout's digits: tournament, day, match number, east and west ids
    joined without padding (the id fans vote on). Null when a part is null."""
    return F.concat(_c(basho_id).cast("string"), _c(day).cast("string"), _c(match_no).cast("string"),
                    _c(east_id).cast("string"), _c(west_id).cast("string"))


def canonical_id(**parts) -> Column:
    """The bout's digits as BIGINT; null when they exceed the 64-bit range."""
    return bout_text_id(**parts).try_cast("bigint")


def silver_match_id(match_date="match_date", match_no="match_no") -> Column:
    """``yyyyMMdd`` of the match date followed by the match number, as BIGINT.
    Not unique: all divisions of one day share it."""
    return F.concat(F.date_format(_c(match_date), "yyyyMMdd"), _c(match_no).cast("string")).try_cast("bigint")


def technique_class(kimarite="kimarite") -> Column:
    """Style class of a winning technique: 'yotsu', 'oshi' or 'other'; null for
    an empty technique or the 'NA' placeholder."""
    k = _c(kimarite)
    return (F.when(k.isNull() | k.isin("", "NA"), F.lit(None).cast("string"))
            .when(k.isin(*YOTSU_TECHNIQUES), F.lit("yotsu"))
            .when(k.isin(*OSHI_TECHNIQUES), F.lit("oshi"))
            .otherwise(F.lit("other")))


def normalise_text(c) -> Column:
    """Runs of white space to one space, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_c(c), r"\s+", " ")))


def side_flag(name, east: str = "East", west: str = "West") -> Column:
    """0 for a rank name ending in East, 1 for West, 2 otherwise."""
    n = _c(name)
    return F.when(n.endswith(east), 0).when(n.endswith(west), 1).otherwise(2)


def int_div(a, b) -> Column:
    """Floor division of two non-negative integers, exact (no double rounding)."""
    a, b = _c(a).cast("long"), _c(b).cast("long")
    return F.when(b != 0, ((a - F.pmod(a, b)) / b).cast("long"))


def ratio_half_up(num, den, places: int = 2) -> Column:
    """``num / den`` rounded to ``places`` decimals with halves rounded up on
    the exact fraction (integer arithmetic, so 1/8 gives 0.13); null when
    ``den`` is 0 or null."""
    n, d = _c(num).cast("long"), _c(den).cast("long")
    scale = 10 ** places
    return int_div(n * (2 * scale) + d, d * 2).cast("double") / float(scale)


def js_round_percent(part, whole) -> Column:
    """``floor(100 * part / whole + 0.5)`` as INT; null when ``whole`` is 0."""
    p, w = _c(part).cast("double"), _c(whole).cast("double")
    return F.when(w != 0, F.floor(F.lit(100.0) * p / w + F.lit(0.5))).cast("int")


def shift_basho(basho_id, months: int) -> Column:
    """Tournament id ``YYYYMM`` moved by ``months`` (year wraps)."""
    first = F.try_to_date(F.concat(_c(basho_id), F.lit("01")), "yyyyMMdd")
    return F.date_format(F.add_months(first, months), "yyyyMM")


def empty_to_null(c) -> Column:
    t = F.trim(_c(c))
    return F.when(t != "", t)


def split_tags(tags) -> Column:
    """Comma list -> array of trimmed, non-empty items in order; [] for null."""
    items = F.transform(F.split(F.coalesce(_c(tags), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != "")


def json_elements(text) -> Column:
    """The elements of a JSON array: their ``text``, and whether each is an
    ``object`` (and not, say, a string that holds one)."""
    values = F.try_variant_get(F.try_parse_json(_c(text)), "$", "array<variant>")
    objects = F.transform(values, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    return F.arrays_zip(F.from_json(_c(text), "array<string>").alias("text"), objects.alias("object"))


def first_non_empty(*cols) -> Column:
    """First value that is neither null nor blank, trimmed (alias fields of
    one entity, e.g. image url chains or id spellings)."""
    return F.coalesce(*[empty_to_null(c) for c in cols])


def display_name(en, jp) -> Column:
    """'English (Japanese)', or the English name alone without a Japanese one."""
    e, j = _c(en), _c(jp)
    return F.when(empty_to_null(j).isNull(), e).otherwise(F.concat(e, F.lit(" ("), j, F.lit(")")))


def match_title(east, east_rank, west, west_rank) -> Column:
    """'east (rank) vs. west (rank)' with empty ranks left out."""
    def part(n, r):
        return F.when(empty_to_null(r).isNull(), _c(n)).otherwise(F.concat(_c(n), F.lit(" ("), _c(r), F.lit(")")))
    return F.concat(part(east, east_rank), F.lit(" vs. "), part(west, west_rank))


def predicted_side(pick, east_id, west_id, east_name=None, west_name=None) -> Column:
    """'west' or 'east' from a model/fan pick given as 1/0, an id or a name."""
    p = _c(pick).cast("string")
    side = (F.when(p == _c(west_id).cast("string"), F.lit("west"))
            .when(p == _c(east_id).cast("string"), F.lit("east"))
            .when(p.try_cast("int") == 1, F.lit("west"))
            .when(p.try_cast("int") == 0, F.lit("east")))
    if east_name is not None and west_name is not None:
        name = F.lower(F.trim(p))
        side = (side.when(name == F.lower(F.trim(_c(west_name))), F.lit("west"))
                .when(name == F.lower(F.trim(_c(east_name))), F.lit("east")))
    return side


def local_stamp(tz: str = "America/Los_Angeles") -> Column:
    """Refresh time stamp in the site's local time zone."""
    return F.from_utc_timestamp(F.current_timestamp(), tz)


def add_prefix(df, prefix: str, keep: list[str] | None = None):
    """Every column renamed ``prefix + name`` (except ``keep``)."""
    keep = keep or []
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])
