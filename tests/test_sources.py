"""Bronze JSON snapshots: explicit schema, quarantine, envelope, file keys."""

import json

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from dohyo.sources.tables import flatten_records, read_bronze_json, split_corrupt, with_file_key

RECORD = StructType([StructField("bashoId", StringType()), StructField("day", LongType()),
                     StructField("eastId", LongType()), StructField("westId", LongType()),
                     StructField("winnerId", LongType())])
SCHEMA = StructType([StructField("records", ArrayType(RECORD))])


def test_bronze_json_round_trip(spark, tmp_path):
    # Snapshot files are made up for the test; one is deliberately broken.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "rikishi_7.json").write_text(json.dumps(
        {"records": [{"bashoId": "202601", "day": 1, "eastId": 7, "westId": 8, "winnerId": 7},
                     {"bashoId": "202601", "day": 2, "eastId": 9, "westId": 7, "winnerId": 0}]}, indent=2))
    (tmp_path / "rikishi_8.json").write_text(json.dumps(
        {"records": [{"bashoId": "202601", "day": 1, "eastId": 7, "westId": 8, "winnerId": 7}]}, indent=2))
    (tmp_path / "rikishi_9.json").write_text('{"records": [ {"bashoId": "2026')
    (tmp_path / "notes.txt").write_text("not a snapshot")
    raw = with_file_key(read_bronze_json(spark, str(tmp_path), SCHEMA), r"rikishi_(\d+)\.json", "rikishi_id")
    good, bad = split_corrupt(raw)
    quarantined = bad.collect()
    assert len(quarantined) == 1 and quarantined[0]._corrupt_record.startswith('{"records"')
    rows = flatten_records(good).select("rikishi_id", "day", "eastId", "winnerId").collect()
    assert sorted(tuple(r) for r in rows) == [("7", 1, 7, 7), ("7", 2, 9, 0), ("8", 1, 7, 7)]
