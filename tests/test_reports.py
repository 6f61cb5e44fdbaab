"""Approximate reports stay close to the exact ones, and reports read no more than they need."""

import pytest

from tidemark.plans import market, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approximate_summary_is_close_to_the_exact_one(spark, sf_dir):
    exact = training.dataset_summary(spark, sf_dir).first().asDict()
    approx = training.approx_dataset_summary(spark, sf_dir).first().asDict()
    assert approx.pop("approx_assets_kept") == pytest.approx(exact.pop("assets_kept"), rel=0.05)
    assert approx == exact


def test_binned_auc_is_close_to_the_exact_one(spark, sf_dir):
    exact, binned = (next(v for k, v in q(spark, sf_dir).first().asDict().items() if "auc" in k)
                     for q in (training.test_roc_auc, training.test_roc_auc_binned))
    assert binned == pytest.approx(exact, abs=0.01)


def test_sector_leaders_scan_the_price_log_once(spark, sf_dir):
    assert _plan(market.sector_daily_leaders(spark, sf_dir)).count("FileScan parquet") == 2  # prices and assets


def test_summary_does_not_join_assets(spark, sf_dir):
    assert "Join" not in _plan(training.dataset_summary(spark, sf_dir))
