"""Mix sources to target weights by entropy balancing.

Among all document rates that give every source its target of words, the
closest to one copy each (in relative entropy, two copies at most) is an
exponential tilt in the document's size: min(2, exp(a * size)). One tilt ``a``
per source solves the convex dual; Newton steps find all of them at once on a
table of distinct sizes. Rates are then rounded to whole copies so that each
source still meets its target to within about one document.

Everything is DataFrame operations; rounding works on histograms, so a source
that holds most documents is never gathered or sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from dohyo.llm.batches import documents, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BINS = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Add ``place`` (order by code point, null last) and ``target`` to
    ``sources`` (source, source_size).

    Sources share ``share`` times all words by their weights; what would lift
    one above ``most`` times its size goes to the others, again by weight.
    With sources in the order in which they fill up, the level at which the
    words run out is the largest of: words left / weights left. There is one
    row per source here.
    """
    ordered = sources.withColumn("place", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))))
    weighed = ordered.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1),
        "cap": most * F.col("source_size")})
    filling = W.orderBy(F.col("cap") / F.col("weight"), "place")
    left = (share * F.sum("source_size").over(W.partitionBy())
            - F.coalesce(F.sum("cap").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(W.partitionBy()))
            .select("source", "source_size", "place",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def tilts(sizes: DataFrame, sources: DataFrame, most: int = MOST, tolerance: float = 1e-4) -> DataFrame:
    """(place, tilt) for every source with words.

    ``sizes`` counts documents ``n`` by place and size; ``sources`` has place,
    source_size and target. Newton steps on the logarithm of the words taken,
    kept inside a shrinking bracket; every step is one small aggregation.
    Rounding to whole copies makes up for what ``tolerance`` leaves.
    """
    worded = sizes.filter("size > 0")
    ratio = F.col("target") / F.col("source_size")
    state = (worded.groupBy("place").agg(F.min("size").alias("least")).join(sources.select("place", "target", "source_size"), "place")
             .select("place", "target", (ratio > most * (1 - tolerance)).alias("full"),
                     F.when(ratio < 1, F.log(ratio) / F.col("least")).otherwise(0.0).alias("low"),
                     F.when(ratio < 1, 0.0).otherwise(F.log(F.lit(float(most))) / F.col("least")).alias("high"))
             .select("place", "target", "low", "high", F.when(F.col("full"), F.col("high")).otherwise(0.0).alias("tilt")))
    state = stored(state, "mixing/tilts")
    while True:
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
        free = F.when(rate < most, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0)
        now = (worded.join(state, "place").groupBy("place", "target", "tilt", "low", "high")
               .agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"), F.sum(free).alias("slope")))
        error = F.log(F.col("taken") / F.col("target"))
        step = (now.withColumn("error", F.abs(error))
                .withColumn("low", F.when(error <= 0, F.col("tilt")).otherwise(F.col("low")))
                .withColumn("high", F.when(error >= 0, F.col("tilt")).otherwise(F.col("high")))
                .withColumn("next", F.when(F.col("slope") > 0, F.col("tilt") - error * F.col("taken") / F.col("slope")))
                .withColumn("next", F.when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
                            .otherwise((F.col("low") + F.col("high")) / 2)))
        settled = (F.col("error") < tolerance) | (F.col("high") - F.col("low") < 1e-15)
        state = stored(step.select("place", "target", F.when(settled, F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                                   "low", "high", settled.alias("settled")), "mixing/tilts")
        if state.filter(~F.col("settled")).isEmpty():
            return state.select("place", "tilt")


def _cuts(rated: DataFrame) -> DataFrame:
    """(place, cut): documents whose ``key`` is at most ``cut`` take one copy
    more, which brings each source as near to its target as whole documents
    allow. Two histograms of the keys, coarse and then fine, find the cut."""
    spare = rated.groupBy("place").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("left"))
    open_ = rated.filter("key IS NOT NULL").withColumns({"coarse": F.expr(f"key div {BINS}"), "fine": F.expr(f"key % {BINS}")})
    running = lambda bin_: F.sum("words").over(W.partitionBy("place").orderBy(bin_))
    coarse = (open_.groupBy("place", "coarse").agg(F.sum("size").alias("words")).withColumn("sum", running("coarse")).join(spare, "place")
              .groupBy("place", "left").agg(F.min(F.when(F.col("sum") > F.col("left"), F.col("coarse"))).alias("coarse"),
                                            F.max(F.when(F.col("sum") <= F.col("left"), F.col("sum"))).alias("used"))
              .select("place", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"), "coarse"))
    fine = (open_.join(coarse, ["place", "coarse"]).groupBy("place", "fine").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
            .withColumn("sum", running("fine")).filter(F.col("sum") - F.col("words") / 2 <= F.col("left"))
            .groupBy("place").agg(F.max("fine").alias("fine")))
    return coarse.join(fine, "place", "left").select(
        "place", F.when(F.col("coarse").isNull(), F.lit(BINS * BINS))
        .otherwise(F.col("coarse") * BINS + F.coalesce("fine", F.lit(-1))).alias("cut"))


def _copied(rows: DataFrame, sized: DataFrame, share: float, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add source_size, target, taken and copies to ``rows`` (id, source, size
    and anything else), given id, source and size of all as a stored table.
    What is joined to the rows has one row per source."""
    sources = stored(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most)
                     .withColumnRenamed("source", "name"), "mixing/sources")
    placed = lambda of: of.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sizes = stored(placed(sized).groupBy("place", "size").agg(F.count("*").alias("n")), "mixing/histogram")
    tilt = tilts(sizes, sources, most)
    rate = F.least(F.lit(float(most)), F.exp(F.coalesce("tilt", F.lit(0.0)) * F.col("size")))
    part = F.col("rate") - F.col("copies")
    # Of two documents the one with the larger part left is more likely to come first.
    luck = F.pmod(F.xxhash64("id", "size"), F.lit(1 << 30)) / float(1 << 30) / part
    rated = lambda of: (placed(of).join(tilt, "place", "left").withColumn("rate", rate)
                        .withColumn("copies", F.floor(F.col("rate")))
                        .withColumn("key", F.when((part > 0) & (F.col("size") > 0), F.floor(luck / (1 + luck) * (BINS * BINS)))))
    cuts = stored(_cuts(rated(sized)), "mixing/cuts")
    more = F.coalesce(F.col("key") <= F.col("cut"), F.lit(False)).cast("long")
    return (rated(rows).join(cuts, "place", "left").withColumn("copies", F.col("copies") + more)
            .withColumn("taken", F.col("size") * F.col("copies")))


FACTS = ["size", "source_size", "target", "taken", "copies"]


def mix(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
        share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often the mix takes every document.

    Returns (id, size, source_size, target, taken, copies), one row per input
    row. Size counts words; null and empty texts have none and take none. A
    null source is a source of its own, ordered last. Ties are settled by the
    hash of the id, so reruns agree; rows with the same id and size share it.
    """
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(text).alias("size")), "mixing/sizes")
    return _copied(sized, sized, share, weights, most).select(F.col("id").alias(id_column), *FACTS)


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                    share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``docs`` with the facts of ``mix`` in columns of their own, which
    replace columns of the same names."""
    kept = [c for c in docs.columns if c not in FACTS]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"))
    return _copied(rows, stored(rows.drop("row"), "mixing/sizes"), share, weights, most).select("row.*", *FACTS)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents, with the words each contributes."""
    return mix(documents(spark, base_dir))
