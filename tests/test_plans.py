"""Physical-plan properties that matter at scale: pruned scans, pushed
filters, hash (not sort) aggregation on the hot paths, no cartesian products."""

import pytest

from conftest import data_dir
from dohyo.plans import form, predictions, site


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [form.rolling_form, form.running_ratio, predictions.latest_predictions,
                                 predictions.vote_counts, site.win_loss_records])
def test_hot_paths_use_hash_aggregation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rolling_form_scan_is_pruned(spark):
    text = _formatted(form.rolling_form(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("kimarite" not in s and "shikona" not in s for s in schemas)


@pytest.mark.parametrize("job", [site.recent_matches, site.enrich_matches])
def test_latest_tournament_filter_reaches_scan(spark, job):
    text = _formatted(job(spark, data_dir("sf0.001")))
    assert "EqualTo(basho_id,ScalarSubquery" in text
