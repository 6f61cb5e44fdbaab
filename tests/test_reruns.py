"""Results follow changed inputs and survive lost state."""

import os
import shutil
from tidemark.plans import training
from tidemark.sources.tables import MarketTables


def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_dataset_follows_bars_appended_behind_a_uri(spark, tmp_path):
    tables = MarketTables(spark, small())
    uri = f"file://{tmp_path}"
    tables.assets().write.parquet(f"{uri}/assets.parquet")
    bars = tables.asset_prices()
    bars.where("trading_date < '2026-06-01'").write.parquet(f"{uri}/asset_prices.parquet")
    before = training.build_training_dataset(spark, uri).count()
    path = training.run_dataset_job(spark, uri)
    assert training.run_dataset_job(spark, uri) == path
    bars.where("trading_date >= '2026-06-01'").write.mode("append").parquet(f"{uri}/asset_prices.parquet")
    assert training.build_training_dataset(spark, uri).count() > before
