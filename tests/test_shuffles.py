"""Rows are shuffled while they are short: before they get their features, not after."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.plans import market, monitoring, training
from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.sources.insight_store import InsightStore
from tidemark.sources.tables import ASSET_PRICES_SCHEMA, ASSETS_SCHEMA, INSIGHT_FACTORS_SCHEMA, INSIGHTS_SCHEMA


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    """Made-up tables: 70 daily bars of 12 assets, the last without a row among the assets, and one published prediction."""
    folder = str(tmp_path_factory.mktemp("market"))
    bars = spark.range(12 * 70).select(
        (F.col("id") % 12).alias("asset_id"), F.expr("date_add(date'2024-01-01', cast(id div 12 as int))").alias("trading_date"),
        (F.lit(50.0) + F.hash("id") % 20).alias("close_price"), (F.lit(1000.0) + F.col("id") % 7).alias("volume"))
    bars = bars.withColumns({"high_price": F.col("close_price") + 1, "low_price": F.col("close_price") - 1,
                             "source": F.lit("eod"), "updated_at": F.col("trading_date").cast("timestamp")})
    assets = spark.range(11).withColumns({"symbol": F.concat(F.lit("S"), "id"), "sector": F.concat(F.lit("sector"), F.col("id") % 3)})
    published = spark.sql("SELECT 'one' AS insight_id, 1 AS asset_id, 'predictive' AS insight_type, date'2024-03-01' AS event_date, "
                          "timestamp'2024-03-01 20:00:00' AS created_at, 1 AS factor_id, 'technical' AS factor_type, 'rsi_14' AS factor_name")
    for name, schema, rows in (("asset_prices", ASSET_PRICES_SCHEMA, bars), ("assets", ASSETS_SCHEMA, assets),
                               ("insights", INSIGHTS_SCHEMA, published), ("insight_factors", INSIGHT_FACTORS_SCHEMA, published)):
        rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def shuffles_of(column, text):
    """How many shuffles in a plan move a column."""
    return sum(f"{column}#" in moved for moved in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", text))


def test_dataset_is_stored_in_order_without_moving_features(spark, market_dir, monkeypatch, capsys):
    write, given = sinks.write_dataset, []
    monkeypatch.setattr(sinks, "write_dataset", lambda df, path: (given.append(df), write(df, path)))
    path = training.run_dataset_job(spark, market_dir, scratch_path(spark, "ordered-dataset"))
    text = plan(given[0].orderBy("asset_id", "trading_date"), capsys)
    assert shuffles_of("close_price", text) and not shuffles_of("ma_50", text)
    files = sorted(spark.read.parquet(path).inputFiles())
    keys = [tuple(r.values()) for f in files
            for r in pq.read_table(f.removeprefix("file://"), columns=["asset_id", "trading_date"]).to_pylist()]
    assert keys and keys == sorted(keys)


def test_summary_of_the_stored_dataset_is_that_of_the_job(spark, market_dir, caplog):
    caplog.set_level("INFO", logger=training.__name__)
    training.build_training_dataset(spark, market_dir)
    assert str(training.dataset_summary(spark, market_dir).first().asDict()) in caplog.text


def test_missing_predictions_compute_their_features_once(spark, market_dir, monkeypatch, capsys):
    publish, given = InsightStore.publish, []
    monkeypatch.setattr(InsightStore, "publish", lambda store, *tables: (given.extend(tables), publish(store, *tables))[1])
    assert monitoring.backfill_missing_insights(spark, market_dir).count()
    assert len(given) == 2 and not any("Window" in plan(table, capsys) for table in given)
