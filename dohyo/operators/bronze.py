"""Raw crawled match lists: JSON files into typed bout records, with what
cannot be read set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dohyo.functions.columns import calendar_date, json_elements

NUMBERS = {"day": "day", "matchNo": "match_no", "eastId": "east_id", "westId": "west_id"}
TEXTS = {"eastShikona": "east_shikona", "eastRank": "east_rank", "westShikona": "west_shikona", "westRank": "west_rank", "kimarite": "kimarite"}
RECORD = "struct<" + ",".join(f"{name}:string" for name in ["bashoId", "division", *NUMBERS, *TEXTS, "winnerId"]) + ">"


def parsed_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of crawled ``files`` (path, content), and the files that hold no
    list of records. Each record keeps its raw ``text``, its fields as text in
    ``r``, and whether it is ``good``.

    A file is one JSON object with an array ``records``. A good record has a
    six-digit tournament id, a division as text, and whole numbers (or their
    digits) for day, match and both athletes.
    """
    # The cast-free parse rejects files that are cut off.
    whole = F.when(F.try_parse_json("content").isNotNull(), F.get_json_object("content", "$.records"))
    listed = files.select("path", "content", whole.alias("records")).withColumn("count", F.json_array_length("records"))
    texts = listed.filter("count IS NOT NULL").select("path", F.explode(json_elements("records")).alias("e")).select("path", "e.*")
    division = F.schema_of_variant(F.try_variant_get(F.try_parse_json("text"), "$.division", "variant"))
    fields = texts.withColumn("r", F.when(F.col("object"), F.from_json("text", RECORD))).drop("object")
    digits = [F.col(f"r.{name}").rlike("^-?[0-9]+$") & F.col(f"r.{name}").try_cast("bigint" if "Id" in name else "int").isNotNull() for name in NUMBERS]
    good = F.col("r.bashoId").rlike("^[0-9]{6}$") & (division == "STRING")
    for test in digits:
        good = good & test
    return fields.withColumn("good", F.coalesce(good, F.lit(False))), listed.filter("count IS NULL").select("path", "content")


def typed_bouts(records: DataFrame) -> DataFrame:
    """Distinct good records with typed columns and the calendar date."""
    kinds = {"day": "int", "match_no": "int"}
    columns = [F.col("r.bashoId").alias("basho_id"), F.col("r.division").alias("division")]
    columns += [F.col(f"r.{name}").cast(kinds.get(to, "bigint")).alias(to) for name, to in NUMBERS.items()]
    columns += [F.col(f"r.{name}").alias(to) for name, to in TEXTS.items()]
    typed = records.filter("good").select(*columns, F.col("r.winnerId").try_cast("bigint").alias("winner_id")).distinct()
    order = ["basho_id", "division", "day", "match_no", "east_id", "east_shikona", "east_rank", "west_id", "west_shikona", "west_rank", "kimarite", "winner_id"]
    return typed.select(*order, calendar_date().alias("match_date"))
