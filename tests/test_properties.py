"""Laws: input order and partitioning do not matter, no feature looks ahead,
and publishing is idempotent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import indicators as ind
from tidemark.operators.bars import current_bars
from tidemark.plans import publishing
from tidemark.plans.context import MarketData
from tidemark.session import scratch_path
from tidemark.sources.tables import read_asset_prices


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_and_partitioning_do_not_change_features(spark, sf_dir):
    raw = MarketData(spark, sf_dir).raw_prices()
    base = ind.compute_features(current_bars(raw))
    shuffled = raw.repartition(13).orderBy(F.rand(7))
    again = ind.compute_features(current_bars(shuffled))
    assert _sorted_rows(base) == _sorted_rows(again)


def test_changing_a_bar_changes_no_earlier_feature(spark, sf_dir):
    bars = MarketData(spark, sf_dir).bars().where(F.col("asset_id") == 10001)
    dates = sorted(r[0] for r in bars.select("trading_date").collect())
    cut = dates[len(dates) // 2]
    before = ind.compute_features(bars)
    changed = bars.withColumn(
        "close_price", F.when(F.col("trading_date") >= cut, F.col("close_price") * 3)
        .otherwise(F.col("close_price")))
    after = ind.compute_features(changed)
    prev_day = max(d for d in dates if d < cut)
    keep = [c for c in before.columns if c not in ("target_next_return", "target_next_direction")]
    early = F.col("trading_date") < cut
    assert _sorted_rows(before.where(early).select(keep)) == _sorted_rows(after.where(early).select(keep))
    targets = F.col("trading_date") < prev_day
    assert _sorted_rows(before.where(targets)) == _sorted_rows(after.where(targets))


def test_publishing_twice_equals_once(spark, sf_dir):
    first = publishing.stand_in_publish(spark, sf_dir)
    once_ins = spark.read.parquet(first.insights_path)
    once_fac = spark.read.parquet(first.factors_path)
    second = publishing.stand_in_publish(spark, sf_dir, existing_insights=once_ins,
                                         existing_factors=once_fac)
    twice_ins = spark.read.parquet(second.insights_path)
    twice_fac = spark.read.parquet(second.factors_path)
    cols = [c for c in once_ins.columns if c != "created_at"]
    assert _sorted_rows(once_ins.select(cols)) == _sorted_rows(twice_ins.select(cols))
    fcols = [c for c in once_fac.columns if c != "factor_id"]
    assert _sorted_rows(once_fac.select(fcols)) == _sorted_rows(twice_fac.select(fcols))
    assert twice_fac.select("factor_id").distinct().count() == twice_fac.count()


def test_upsert_keeps_ids_and_other_types(spark, sf_dir):
    md = MarketData(spark, sf_dir)
    existing = md.tables.insights()
    run = publishing.stand_in_publish(spark, sf_dir)
    written = spark.read.parquet(run.insights_path)
    hist = F.col("insight_type") != "predictive"
    assert _sorted_rows(existing.where(hist)) == _sorted_rows(written.where(hist))
    pred = existing.where(~hist).select("asset_id", "event_date", F.col("insight_id").alias("old"))
    matched = run.ids.join(pred, ["asset_id", "event_date"])
    assert matched.where(F.col("insight_id") != F.col("old")).count() == 0
    assert written.select("insight_id").distinct().count() == written.count()
    factors = spark.read.parquet(run.factors_path)
    per = factors.join(run.ids.select("insight_id"), "insight_id").groupBy("insight_id").count()
    assert per.where("count != 3").count() == 0
    orphans = md.tables.insight_factors().join(existing.select("insight_id"), "insight_id", "left_anti")
    assert _sorted_rows(orphans) == _sorted_rows(factors.join(orphans.select("factor_id"), "factor_id")
                                                 .select(orphans.columns))


def test_point_in_time_ignores_later_bars(spark, sf_dir):
    raw = MarketData(spark, sf_dir).raw_prices()
    as_of = dt.date(2026, 6, 30)
    later = raw.where(F.col("trading_date") > as_of).withColumn("close_price", F.col("close_price") * 2)
    edited = raw.where(F.col("trading_date") <= as_of).unionByName(later)
    path = scratch_path(spark, "edited")
    edited.write.parquet(os.path.join(path, "asset_prices.parquet"))
    md_dir = path
    MarketData(spark, sf_dir).assets().write.parquet(os.path.join(md_dir, "assets.parquet"))
    a = publishing.point_in_time_features(spark, sf_dir)
    b = publishing.point_in_time_features(spark, md_dir)
    assert _sorted_rows(a) == _sorted_rows(b)
    assert read_asset_prices(spark, os.path.join(md_dir, "asset_prices.parquet")).count() == raw.count()
