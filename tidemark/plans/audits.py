"""Audit queries over the bar log, the dimension and the published insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality
from tidemark.plans import publishing, training
from tidemark.plans.context import MarketData
from tidemark.plans.reference_sql import (
    CURRENT_BARS_CTE, DATASET_PREFIX, cross_section_ctes, features_ctes, lookback_ctes,
    scoring_ctes, with_ctes,
)
from tidemark.session import scratch_path
from tidemark.sources import sinks


def sorted_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars stored as price series in (asset, date) order.

    The series are written sorted and read back in that order.
    """
    path = scratch_path(spark, "price-series")
    sinks.write_dataset(MarketData(spark, data_dir).bars(), path)
    return sinks.read_dataset(spark, path).orderBy("asset_id", "trading_date")


SORTED_PRICE_SERIES_SQL = with_ctes(CURRENT_BARS_CTE) + "SELECT * FROM cur ORDER BY asset_id, trading_date"


def bar_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-dates delivered more than once, and which source is current."""
    return quality.bar_version_conflicts(MarketData(spark, data_dir).raw_prices())


BAR_VERSION_CONFLICTS_SQL = """SELECT asset_id, trading_date, count(*) AS n_rows,
  count(DISTINCT updated_at) AS n_versions, min(updated_at) AS first_updated_at,
  max(updated_at) AS last_updated_at, arg_max(source, updated_at) AS current_source
FROM asset_prices GROUP BY asset_id, trading_date HAVING count(*) > 1"""


def orphan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that have bars but no row in the asset dimension."""
    md = MarketData(spark, data_dir)
    return quality.orphan_bars(md.bars(value_columns=[]), md.assets())


ORPHAN_BARS_SQL = with_ctes(CURRENT_BARS_CTE) + """SELECT asset_id, count(*) AS n_bars,
  min(trading_date) AS first_date, max(trading_date) AS last_date FROM cur
WHERE asset_id NOT IN (SELECT id FROM assets) GROUP BY asset_id"""


def bar_defects_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, current bars whose close or volume is missing or zero."""
    bars = MarketData(spark, data_dir).bars(value_columns=["close_price", "volume"])
    return quality.bar_defects(bars)


BAR_DEFECTS_PER_ASSET_SQL = with_ctes(CURRENT_BARS_CTE) + """SELECT asset_id, count(*) AS n_bars,
  count(*) FILTER (WHERE close_price IS NULL) AS null_close,
  count(*) FILTER (WHERE close_price = 0) AS zero_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume,
  count(*) FILTER (WHERE volume = 0) AS zero_volume FROM cur GROUP BY asset_id"""


def orphan_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor rows whose insight no longer exists."""
    t = MarketData(spark, data_dir).tables
    return quality.orphan_factors(t.insight_factors(), t.insights())


ORPHAN_FACTORS_SQL = """SELECT factor_id, insight_id, factor_type, factor_name FROM insight_factors
WHERE insight_id NOT IN (SELECT insight_id FROM insights)"""


def duplicate_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors stored more than once for the same insight and name."""
    return quality.duplicate_factor_rows(MarketData(spark, data_dir).tables.insight_factors())


DUPLICATE_FACTOR_ROWS_SQL = """SELECT insight_id, factor_name, count(*) AS n_rows,
  count(DISTINCT (factor_type, factor_value, weight, explanation)) AS n_distinct,
  min(factor_id) AS first_factor_id
FROM insight_factors GROUP BY insight_id, factor_name HAVING count(*) > 1"""


def latest_predictive_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's latest published prediction with its factors nested."""
    t = MarketData(spark, data_dir).tables
    return quality.latest_predictive_insight(t.insights(), t.insight_factors())


LATEST_PREDICTIVE_INSIGHT_SQL = """WITH li AS (
  SELECT asset_id, insight_id, event_date, title, confidence, model_version FROM insights
  WHERE insight_type = 'predictive'
  QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY event_date DESC) = 1
), fd AS (
  SELECT DISTINCT insight_id, factor_name, factor_value, weight, explanation FROM insight_factors
  WHERE insight_id IN (SELECT insight_id FROM li)
), fl AS (
  SELECT insight_id, list({'factor_name': factor_name, 'factor_value': factor_value,
    'weight': weight, 'explanation': explanation}
    ORDER BY weight DESC NULLS LAST, factor_name, factor_value NULLS FIRST,
      explanation NULLS FIRST) AS factors
  FROM fd GROUP BY insight_id)
SELECT li.*, coalesce(fl.factors, []) AS factors FROM li LEFT JOIN fl USING (insight_id)"""


def train_serve_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time scoring features against the training dataset on the same bars."""
    scoring = publishing.point_in_time_features(spark, data_dir)
    dataset = training.training_dataset(spark, data_dir)
    return quality.feature_consistency(scoring, dataset)


def _diff_sql(c: str) -> str:
    s, d = f"s.{c}", f"d.{c}"
    return (f"CASE WHEN {s} IS NULL AND {d} IS NULL THEN NULL "
            f"WHEN {s} IS NULL OR {d} IS NULL OR abs({s} - {d}) > 1e-9 THEN '{c}' END")


_FEATURES = ["return_1d", "return_5d", "return_10d", "return_20d", "price_vs_ma20", "volatility_5d",
             "volatility_20d", "volume_change_1d", "volume_vs_avg", "rsi_14", "high_low_range",
             "market_return_1d", "sector_return_1d", "relative_return_vs_market",
             "relative_return_vs_sector"]
_DIFF_LIST = "list_filter([" + ", ".join(_diff_sql(c) for c in _FEATURES) + "], lambda x: x IS NOT NULL)"

TRAIN_SERVE_CONSISTENCY_SQL = DATASET_PREFIX.rstrip("\n") + ",\n" + ",\n".join([
    lookback_ctes(f"DATE '{publishing.POINT_IN_TIME_AS_OF}'", p="lb"),
    features_ctes("lbbars", p="lb"), cross_section_ctes("lbfeat", p="lb"), scoring_ctes("lb"),
]) + f""", dif AS (
  SELECT s.asset_id, s.trading_date, {_DIFF_LIST} AS differing
  FROM lbscore s JOIN ds d ON s.asset_id = d.asset_id AND s.trading_date = d.trading_date)
SELECT asset_id, trading_date, CAST(len(differing) AS INTEGER) AS n_differing, differing FROM dif"""
