"""The append-only insight store, repeated runs, scans under filters and logged reports."""

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import monitoring, publishing, training
from tidemark.plans.context import MarketData
from tidemark.sources.insight_store import InsightStore
from tidemark.sources.tables import scan_table


@pytest.fixture
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_runs_only_add_files_and_a_stopped_run_is_not_seen(spark, small_dir, tmp_path, monkeypatch):
    md, path = MarketData(spark, small_dir), str(tmp_path / "store")
    store = InsightStore(spark, path)
    store.create(md.tables.insights(), md.tables.insight_factors())
    assert sorted(store.insights().collect()) == sorted(md.tables.insights().collect())
    assert store.factors().exceptAll(md.tables.insight_factors()).isEmpty() and store.factors().count() == md.tables.insight_factors().count()

    def result():
        return sorted(map(tuple, monitoring.stored_predictions(store).collect()), key=str)

    day, before, stored = md.latest_date, files(path), result()
    with monkeypatch.context() as broken:
        def stop(*_):
            raise KeyboardInterrupt
        broken.setattr(store, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            monitoring.publish_days(spark, small_dir, [day], store)
    assert result() == stored
    monitoring.publish_days(spark, small_dir, [day], store)
    once = result()
    assert once != stored and {r[:2] for r in stored} <= {r[:2] for r in once}
    monitoring.publish_days(spark, small_dir, [day], store)
    assert result() == once
    after = files(path)
    assert before.items() <= after.items() and len(after) > len(before)
    ids = store.factors().agg(F.count("*"), F.count_distinct("factor_id")).first()
    assert ids[0] == ids[1] and store.runs().count() == 3


def test_filled_gaps_leave_nothing_to_fill(spark, small_dir, tmp_path):
    md, path = MarketData(spark, small_dir), str(tmp_path / "store")
    added = monitoring.backfill_missing_insights(spark, small_dir, path).count()
    store = InsightStore(spark, path)
    assert added == monitoring.publishing_gaps(spark, small_dir).agg(F.sum("n_missing")).first()[0] > 0
    old = md.tables.insights()
    assert store.insights().count() == old.count() + added and old.exceptAll(store.insights()).isEmpty()
    assert store.factors().count() == md.tables.insight_factors().count() + 3 * added
    assert monitoring.fill_gaps(md, store).isEmpty()


def test_a_run_without_any_success_changes_nothing(spark, small_dir, tmp_path):
    md, store = MarketData(spark, small_dir), InsightStore(spark, str(tmp_path / "store"))
    store.create(md.tables.insights(), md.tables.insight_factors())
    fresh = publishing.insight_records(spark, small_dir).withColumn("confidence", F.lit(None).cast("double"))
    with pytest.raises(RuntimeError, match="every insight failed"):
        store.publish(fresh, publishing.insight_factor_rows(spark, small_dir))
    assert store.runs().count() == 1 and sorted(store.insights().collect()) == sorted(md.tables.insights().collect())


def test_filters_reach_the_scan_and_skip_nulls(spark, small_dir):
    plan = monitoring.filtered_table_scan(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(trading_date" in plan.split("PushedFilters")[1] and "updated_at" not in plan.split("ReadSchema")[1]
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (3, "b")], "n int, s string")
    both = [("n", "gt", 1), ("s", "neq", "a")]
    for filters in (both, both[::-1]):
        assert [tuple(r) for r in scan_table(rows, ["s", "n"], filters).collect()] == [("b", 3)]
    assert scan_table(rows).count() == 4
    with pytest.raises(ValueError):
        scan_table(rows, None, [("n", "like", 1)])


def test_reports_are_logged_and_old_bars_stay_unread(spark, small_dir, caplog, monkeypatch):
    with caplog.at_level(logging.INFO, "tidemark"):
        kept = training.build_training_dataset(spark, small_dir).count()
        training.feature_matrix(spark, small_dir)
        monkeypatch.setattr(MarketData, "_price_profile", property(lambda _: pytest.fail("reads the whole log")))
        publishing.scoring_features(spark, small_dir, dt.date(2026, 6, 30))
    assert f"'rows_kept': {kept}" in caplog.text
    assert "test rows:" in caplog.text and "train rows:" in caplog.text and "assets without all features:" in caplog.text
