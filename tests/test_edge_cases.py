"""Hand-computed edge cases on small series built by the tests themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cross_section as xs
from tidemark.operators import indicators as ind
from tidemark.operators import split as sp
from tidemark.operators.bars import current_bars
from tidemark.operators.dataset import drop_incomplete

BAR_SCHEMA = ("asset_id bigint, trading_date date, open_price double, high_price double, "
              "low_price double, close_price double, adjusted_close double, volume double")
D0 = dt.date(2025, 1, 1)


def series(spark, closes, asset=1, volumes=None):
    rows = []
    for i, c in enumerate(closes):
        v = 10.0 if volumes is None else volumes[i]
        hi = None if c is None else c + 1.0
        lo = None if c is None else c - 1.0
        rows.append((asset, D0 + dt.timedelta(days=i), c, hi, lo, c, c, v))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def features(spark, closes, **kw):
    return ind.compute_features(series(spark, closes, **kw)).orderBy("trading_date").collect()


def test_rising_series(spark):
    rows = features(spark, [100.0 + i for i in range(60)])
    assert rows[3]["ma_5"] is None and rows[4]["ma_5"] == 102.0
    assert rows[48]["ma_50"] is None and rows[49]["ma_50"] == 124.5
    assert rows[13]["rsi_14"] is None and rows[14]["rsi_14"] == 100.0
    assert rows[19]["volatility_20d"] is None and rows[20]["volatility_20d"] is not None
    kept = [r for r in rows if r["ma_50"] is not None and r["volatility_20d"] is not None
            and r["target_next_return"] is not None]
    assert len(kept) == 10


def test_falling_and_flat_series(spark):
    falling = features(spark, [200.0 - i for i in range(60)])
    assert all(r["rsi_14"] == 0.0 for r in falling[14:])
    assert all(r["target_next_direction"] == 0 for r in falling)
    flat = features(spark, [100.0] * 60)
    assert all(r["rsi_14"] is None for r in flat)
    assert all(r["target_next_direction"] == 0 for r in flat)
    assert all(r["volatility_5d"] == 0.0 for r in flat[6:])


def test_zigzag_rsi(spark):
    closes, c = [], 100.0
    for i in range(60):
        closes.append(c)
        c += 2.0 if i % 2 == 0 else -1.0
    rows = features(spark, closes)
    assert all(r["rsi_14"] == pytest.approx(200.0 / 3.0) for r in rows[14:])


def test_missing_close_blanks_full_windows(spark):
    closes = [100.0 + i for i in range(100)]
    closes[30] = None
    rows = features(spark, closes)
    assert rows[79]["ma_50"] is None and rows[80]["ma_50"] is not None
    assert rows[31]["return_1d"] is None and rows[30]["target_next_return"] is None
    kept = [r for r in rows if r["ma_50"] is not None and r["volatility_20d"] is not None
            and r["target_next_return"] is not None]
    assert len(kept) == 19


def test_zero_volume_changes(spark):
    rows = features(spark, [100.0, 101.0, 102.0], volumes=[10.0, 0.0, 5.0])
    assert [r["volume_change_1d"] for r in rows] == [None, -1.0, None]


def test_zero_close_gives_null_ratios(spark):
    rows = features(spark, [100.0, 0.0, 50.0])
    assert rows[1]["return_1d"] == -1.0 and rows[2]["return_1d"] is None
    assert rows[1]["high_low_range"] is None and rows[1]["target_next_return"] is None


def test_current_bars_keep_latest_version_and_drop_nan(spark):
    ts = dt.datetime(2025, 1, 2, 1, 0)
    raw = spark.createDataFrame([
        (1, D0, 1.0, 1.0, 1.0, 10.0, None, None, "live", ts),
        (1, D0, 1.0, 1.0, 1.0, 11.0, 11.0, float("nan"), "eod", ts + dt.timedelta(hours=5)),
        (1, D0, 1.0, 1.0, 1.0, 11.0, 11.0, float("nan"), "eod", ts + dt.timedelta(hours=5)),
        (2, D0, 1.0, 1.0, 1.0, 12.0, 12.0, 5.0, "eod", ts),
    ], "asset_id bigint, trading_date date, open_price double, high_price double, low_price double, "
       "close_price double, adjusted_close double, volume double, source string, updated_at timestamp")
    rows = {r["asset_id"]: r for r in current_bars(raw).collect()}
    assert len(rows) == 2 and rows[1]["close_price"] == 11.0 and rows[1]["volume"] is None


def test_cross_section_example(spark):
    df = spark.createDataFrame(
        [(1, D0, "tech", 0.02), (2, D0, "tech", 0.04), (3, D0, "tech", None),
         (4, D0, "energy", -0.03), (5, D0, None, 0.01)],
        "asset_id bigint, trading_date date, sector string, return_1d double")
    for broadcast in (True, False):
        out = {r["asset_id"]: r for r in xs.add_cross_sectional_features(df, broadcast).collect()}
        assert out[1]["market_return_1d"] == pytest.approx(0.01)
        assert out[1]["sector_return_1d"] == pytest.approx(0.03)
        assert out[4]["sector_return_1d"] == pytest.approx(-0.03)
        assert out[4]["relative_return_vs_sector"] == pytest.approx(0.0)
        assert out[5]["sector_return_1d"] is None and out[5]["market_return_1d"] == pytest.approx(0.01)


def test_split_counts_distinct_dates(spark):
    rows = [(a, D0 + dt.timedelta(days=i)) for i in range(20) for a in range(1 + i % 3)]
    df = spark.createDataFrame(rows, "asset_id bigint, trading_date date")
    s = sp.split_date(df).first()
    assert s["n_dates"] == 20 and s["split_index"] == 17
    assert s["split_date"] == D0 + dt.timedelta(days=17)
    sided = sp.time_split(df)
    dates = sided.groupBy("side").agg(F.count_distinct("trading_date").alias("n")).collect()
    assert {r["side"]: r["n"] for r in dates} == {"train": 17, "test": 3}


def test_split_of_empty_dataset(spark):
    df = spark.createDataFrame([], "asset_id bigint, trading_date date")
    s = sp.split_date(df).first()
    assert s["n_dates"] == 0 and s["split_date"] is None


def test_dataset_filter_keeps_other_nulls(spark):
    df = ind.compute_features(series(spark, [100.0 + i for i in range(60)], volumes=[None] * 60))
    kept = drop_incomplete(df).collect()
    assert len(kept) == 10 and all(r["volume_ma_20"] is None for r in kept)


def test_normalize_prices_parses_text_and_rejects_malformed(spark):
    from tidemark.operators.bars import normalize_prices
    # made-up text rows for the test, one with an unparsable price
    good = spark.createDataFrame([("7", "2026-01-05", "10.5", None)],
                                 "asset_id string, trading_date string, close_price string, volume string")
    row = normalize_prices(good).first()
    assert (row["asset_id"], row["trading_date"].isoformat(), row["close_price"], row["volume"]) == \
        (7, "2026-01-05", 10.5, None)
    assert dict(normalize_prices(good).dtypes)["trading_date"] == "date"
    bad = spark.createDataFrame([("7", "2026-01-05", "ten", "1")],
                                "asset_id string, trading_date string, close_price string, volume string")
    with pytest.raises(Exception, match="malformed close_price"):
        normalize_prices(bad).collect()


def test_means_join_spreads_a_large_sector(spark):
    # made-up bars: one date with a sector that holds nearly every asset, and bars without a sector
    bars = spark.range(2000).select(
        F.col("id").alias("asset_id"), F.lit("2026-01-05").cast("date").alias("trading_date"),
        F.when(F.col("id") % 100 == 1, None).when(F.col("id") % 100 == 2, "Energy").otherwise("Technology").alias("sector"),
        (F.col("id") % 7 / 100).alias("return_1d"))
    spread, whole = (xs.attach_daily_means(bars, broadcast) for broadcast in (False, True))
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = xs.attach_daily_means(bars, False).where("sector = 'Technology'") \
            .groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(parts) > 3 and max(r["count"] for r in parts) < 1200
