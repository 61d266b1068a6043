"""Form series against equivalent SQL and hand-checked small cases."""

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, data_dir
from dohyo.plans import form as P

CASES = [
    (P.rolling_form, P.ROLLING_FORM_SQL),
    (P.rolling_form_leakfree, P.ROLLING_FORM_LEAKFREE_SQL),
    (P.running_ratio, P.RUNNING_RATIO_SQL),
    (P.recent_pace, P.RECENT_PACE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_form_matches_sql(spark, job, sql, scale):
    check_against_sql(spark, job, sql, data_dir(scale), f"{job.__name__}@{scale}")


def test_half_up_rounding(spark):
    from dohyo.functions.columns import ratio_half_up
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0), (29, 200)], "w long, n long")
    got = [r[0] for r in df.select(ratio_half_up("w", "n")).collect()]
    assert got == [0.13, 0.33, 0.67, 0.0, None, 0.15]


def test_leakfree_never_uses_own_result(spark, tmp_path):
    # Flip the result of every bout on one day: the leak-free form of that
    # day's bouts must not change.
    base = data_dir("sf0.001")
    rec = spark.read.parquet(f"{base}/bout_records.parquet")
    target = rec.agg(F.max("basho_id")).first()[0]
    flipped = rec.withColumn(
        "winner_id",
        F.when((F.col("basho_id") == target) & (F.col("day") == 3) & (F.col("winner_id") == F.col("east_id")),
               F.col("west_id"))
        .when((F.col("basho_id") == target) & (F.col("day") == 3) & (F.col("winner_id") == F.col("west_id")),
              F.col("east_id"))
        .otherwise(F.col("winner_id")))
    alt = tmp_path / "alt"
    alt.mkdir()
    flipped.write.parquet(str(alt / "bout_records.parquet"))
    a = P.rolling_form_leakfree(spark, base).filter((F.col("basho_id") == target) & (F.col("day") == 3))
    b = P.rolling_form_leakfree(spark, str(alt)).filter((F.col("basho_id") == target) & (F.col("day") == 3))
    assert sorted(a.collect()) == sorted(b.collect())
