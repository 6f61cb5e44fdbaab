"""Queries over current bars: indicators, cross-sectional means and leaders.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame
over the tables stored in ``data_dir``. The ``*_SQL`` constants restate each
result in DuckDB SQL over views named like the tables; the tests compare the
two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import asset_window
from tidemark.operators import cross_section as xs
from tidemark.operators import indicators as ind
from tidemark.plans.context import MarketData
from tidemark.plans.reference_sql import (
    CURRENT_BARS_CTE, FEATURE_COLUMNS_SQL, cross_section_ctes, features_ctes, with_ctes,
)

KEY = ["asset_id", "trading_date"]

_FEAT_PREFIX = with_ctes(CURRENT_BARS_CTE, features_ctes())
_XS_PREFIX = with_ctes(CURRENT_BARS_CTE, features_ctes(), cross_section_ctes())


# -- current bars and the asset dimension ------------------------------------

def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per asset and trading date, from the log of versions."""
    return MarketData(spark, data_dir).bars()


CURRENT_BARS_SQL = with_ctes(CURRENT_BARS_CTE) + "SELECT * FROM cur"


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset dimension's five attributes, exactly as stored."""
    return MarketData(spark, data_dir).assets()


ASSET_DIMENSION_SQL = "SELECT id, symbol, sector, industry, country FROM assets"


def bars_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with symbol, sector, industry and country; unknown assets keep NULLs."""
    md = MarketData(spark, data_dir)
    return md.with_assets(md.bars())


BARS_WITH_ASSETS_SQL = with_ctes(CURRENT_BARS_CTE) + """SELECT cur.*, a.symbol, a.sector,
  a.industry, a.country FROM cur LEFT JOIN assets a ON cur.asset_id = a.id"""


# -- per-asset indicators ----------------------------------------------------

def _indicator(spark: SparkSession, data_dir: str, op, columns: list[str],
               value_columns: list[str]) -> DataFrame:
    bars = MarketData(spark, data_dir).bars(value_columns=value_columns)
    return op(bars).select(*KEY, *columns)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple returns over 1, 5, 10 and 20 bars for every current bar."""
    return _indicator(spark, data_dir, ind.returns,
                      ["return_1d", "return_5d", "return_10d", "return_20d"], ["close_price"])


DAILY_RETURNS_SQL = _FEAT_PREFIX + \
    "SELECT asset_id, trading_date, return_1d, return_5d, return_10d, return_20d FROM feat"


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of the close over 5, 10, 20 and 50 bars (full windows only)."""
    return _indicator(spark, data_dir, ind.moving_averages,
                      ["ma_5", "ma_10", "ma_20", "ma_50"], ["close_price"])


MOVING_AVERAGES_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, ma_5, ma_10, ma_20, ma_50 FROM feat"


def price_vs_ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each close from its own 20-bar moving average."""
    return _indicator(spark, data_dir, ind.price_vs_ma, ["price_vs_ma20"], ["close_price"])


PRICE_VS_MA20_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, price_vs_ma20 FROM feat"


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of one-bar returns over 5 and 20 bars."""
    return _indicator(spark, data_dir, ind.volatility,
                      ["volatility_5d", "volatility_20d"], ["close_price"])


RETURN_VOLATILITY_SQL = _FEAT_PREFIX + \
    "SELECT asset_id, trading_date, volatility_5d, volatility_20d FROM feat"


def volume_change_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of volume against the previous bar."""
    return _indicator(spark, data_dir, ind.volume_change, ["volume_change_1d"], ["volume"])


VOLUME_CHANGE_1D_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, volume_change_1d FROM feat"


def volume_ma_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume over the last 20 bars (full windows only)."""
    return _indicator(spark, data_dir, ind.volume_ma, ["volume_ma_20"], ["volume"])


VOLUME_MA_20_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, volume_ma_20 FROM feat"


def volume_vs_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume relative to its 20-bar average, the average including the bar."""
    return _indicator(spark, data_dir, ind.volume_vs_avg, ["volume_vs_avg"], ["volume"])


VOLUME_VS_AVG_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, volume_vs_avg FROM feat"


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar relative strength index from simple means of gains and losses."""
    return _indicator(spark, data_dir, ind.rsi, ["rsi_14"], ["close_price"])


RSI_14_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, rsi_14 FROM feat"


def high_low_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's high-low range relative to its close."""
    return _indicator(spark, data_dir, ind.high_low_range, ["high_low_range"],
                      ["high_price", "low_price", "close_price"])


HIGH_LOW_RANGE_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, high_low_range FROM feat"


def next_day_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each close to the asset's next bar's close (regression target)."""
    return _indicator(spark, data_dir, ind.next_return, ["target_next_return"], ["close_price"])


NEXT_DAY_RETURN_SQL = _FEAT_PREFIX + "SELECT asset_id, trading_date, target_next_return FROM feat"


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar direction label: 1 if the next close is higher, else 0."""
    return _indicator(spark, data_dir, ind.next_direction, ["target_next_direction"],
                      ["close_price"])


NEXT_DAY_DIRECTION_SQL = _FEAT_PREFIX + \
    "SELECT asset_id, trading_date, target_next_direction FROM feat"


def per_asset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight bar columns and all eighteen per-asset features."""
    return ind.compute_features(MarketData(spark, data_dir).bars())


PER_ASSET_FEATURES_SQL = _FEAT_PREFIX + f"SELECT {FEATURE_COLUMNS_SQL} FROM feat"


# -- cross-sectional ---------------------------------------------------------

def _returns_with_sector(md: MarketData, as_of=None, flag_last: bool = False) -> DataFrame:
    """Current bars' one-bar returns with symbol and sector attached."""
    bars = md.bars(as_of=as_of, value_columns=["close_price"])
    w = asset_window()
    cols = {"return_1d": F.try_divide(F.col("close_price"), F.lag("close_price").over(w)) - 1}
    if flag_last:
        cols["_is_last"] = F.lead("trading_date").over(w).isNull()
    r = bars.withColumns(cols)
    return md.with_assets(r, ["symbol", "sector"])


def market_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted mean one-bar return across all assets per trading date."""
    bars = MarketData(spark, data_dir).bars(value_columns=["close_price"])
    return xs.market_daily_return(ind.returns(bars, (1,)))


MARKET_DAILY_RETURN_SQL = _FEAT_PREFIX + """SELECT trading_date, avg(return_1d) AS market_return_1d,
  count(return_1d) AS n_returns FROM feat GROUP BY trading_date"""


def sector_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted mean one-bar return per trading date and sector."""
    md = MarketData(spark, data_dir)
    return xs.sector_daily_return(_returns_with_sector(md))


SECTOR_DAILY_RETURN_SQL = _FEAT_PREFIX + """SELECT f.trading_date, a.sector,
  avg(f.return_1d) AS sector_return_1d, count(f.return_1d) AS n_returns
FROM feat f JOIN assets a ON f.asset_id = a.id
WHERE a.sector IS NOT NULL GROUP BY f.trading_date, a.sector"""


def relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's return minus its date's market mean and its sector mean."""
    md = MarketData(spark, data_dir)
    r = xs.add_cross_sectional_features(_returns_with_sector(md), broadcast=md.broadcast_means)
    return r.select(*KEY, "return_1d", *xs.CROSS_SECTIONAL_FEATURES)


RELATIVE_RETURNS_SQL = _XS_PREFIX + """SELECT asset_id, trading_date, return_1d, market_return_1d,
  sector_return_1d, relative_return_vs_market, relative_return_vs_sector FROM xs"""


def cross_sectional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 35-column feature table for every current bar."""
    return MarketData(spark, data_dir).feature_table()


CROSS_SECTIONAL_FEATURES_SQL = _XS_PREFIX + f"""SELECT {FEATURE_COLUMNS_SQL}, id, symbol, sector,
  industry, country, market_return_1d, sector_return_1d, relative_return_vs_market,
  relative_return_vs_sector FROM xs"""


def sector_outperformers(md: MarketData, as_of: dt.date | str | None = None) -> DataFrame:
    """Assets whose latest bar on or before as_of beat their sector's mean."""
    as_of = md.resolve_as_of(as_of)
    r = xs.add_cross_sectional_features(
        _returns_with_sector(md, as_of=as_of, flag_last=True), broadcast=md.broadcast_means)
    return (r.where(F.col("_is_last") & (F.col("relative_return_vs_sector") > 0))
            .select("asset_id", "symbol", "sector", "trading_date", "return_1d",
                    "sector_return_1d", "relative_return_vs_sector"))


def sector_outperformers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which assets beat their sector on their latest bar, and by how much."""
    return sector_outperformers(MarketData(spark, data_dir))


SECTOR_OUTPERFORMERS_LATEST_SQL = _XS_PREFIX + """SELECT asset_id, symbol, sector, trading_date,
  return_1d, sector_return_1d, relative_return_vs_sector
FROM xs QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY trading_date DESC) = 1
  AND relative_return_vs_sector > 0"""


def sector_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date and sector, the asset with the highest one-bar return.

    A grouped ``max`` over a (return, -asset_id) ordering picks the leader
    with the smallest id on ties. The same pass gives the sector's mean, and all of
    it is pre-combined map-side.
    """
    r = _returns_with_sector(MarketData(spark, data_dir))
    r = r.where(F.col("sector").isNotNull() & F.col("return_1d").isNotNull())
    best = F.max(F.struct(
        F.col("return_1d").alias("r"), (-F.col("asset_id")).alias("neg_id"), F.col("asset_id").alias("asset_id")))
    g = r.groupBy("trading_date", "sector").agg(
        best.alias("b"), F.avg("return_1d").alias("sector_return_1d"), F.count(F.lit(1)).alias("n_assets"))
    return g.select("trading_date", "sector", F.col("b.asset_id").alias("asset_id"),
                    F.col("b.r").alias("return_1d"), "sector_return_1d",
                    (F.col("b.r") - F.col("sector_return_1d")).alias("relative_return_vs_sector"), "n_assets")


SECTOR_DAILY_LEADERS_SQL = _XS_PREFIX + """, ranked AS (
  SELECT trading_date, sector, asset_id, return_1d, sector_return_1d, relative_return_vs_sector,
    count(*) OVER (PARTITION BY trading_date, sector) AS n_assets,
    row_number() OVER (PARTITION BY trading_date, sector ORDER BY return_1d DESC, asset_id) AS rn
  FROM xs WHERE sector IS NOT NULL AND return_1d IS NOT NULL)
SELECT trading_date, sector, asset_id, return_1d, sector_return_1d, relative_return_vs_sector,
  n_assets FROM ranked WHERE rn = 1"""
