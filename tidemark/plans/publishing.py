"""The publishing job: score each asset's latest bar and upsert explained insights.

Scoring reads only the 180-day calendar lookback ending on the as-of date
(by default the latest delivered trading date), computes the same features
as training over it, keeps each asset's latest bar and drops assets missing
a required feature. Each scored asset yields one predictive insight and
three factor rows; the job stages those fresh records, rewrites the
insights table with an upsert and then the factors table with a
replacement, and fails only when no record succeeded and some failed.

The stand-in queries use ``prob_up = 1 - rsi_14 / 100`` and fixed
importances instead of a model, so every value they publish is exact.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as bar_ops
from tidemark.operators import insights as ins
from tidemark.operators import publish as pub
from tidemark.plans.context import DEFAULT_LOOKBACK_DAYS, MarketData
from tidemark.plans.reference_sql import CURRENT_BARS_CTE, lookback_ctes, scoring_prefix, with_ctes
from tidemark.session import scratch_path
from tidemark.sources import sinks
from tidemark.sources.insight_store import InsightStore

log = logging.getLogger(__name__)

# The backfill date of the point-in-time query.
POINT_IN_TIME_AS_OF = "2026-06-30"

_SCORING_COLS = """asset_id, symbol, sector, trading_date, return_1d, return_5d, return_10d, return_20d,
  price_vs_ma20, volatility_5d, volatility_20d, volume_change_1d, volume_vs_avg, rsi_14,
  high_low_range, market_return_1d, sector_return_1d, relative_return_vs_market,
  relative_return_vs_sector"""


# -- bars for scoring --------------------------------------------------------

def lookback_bars(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                  days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Current bars within the calendar lookback ending on as_of (adjusted close omitted)."""
    md = MarketData(spark, data_dir)
    bars = md.bars(as_of=md.resolve_as_of(as_of), lookback_days=days,
                   value_columns=["open_price", "high_price", "low_price", "close_price", "volume"])
    return bars


LOOKBACK_BARS_SQL = with_ctes(CURRENT_BARS_CTE, lookback_ctes()) + """SELECT asset_id, trading_date,
  open_price, high_price, low_price, close_price, volume FROM lbbars"""


def latest_bar_per_asset(spark: SparkSession, data_dir: str,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """Each asset's most recent current bar on or before as_of, however old."""
    md = MarketData(spark, data_dir)
    return bar_ops.latest_per_asset(md.bars(as_of=md.resolve_as_of(as_of)))


LATEST_BAR_PER_ASSET_SQL = with_ctes(CURRENT_BARS_CTE) + """SELECT * FROM cur
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY trading_date DESC) = 1"""


def stale_assets(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Assets whose latest bar is older than as_of, and how many days old it is."""
    md = MarketData(spark, data_dir)
    day = md.resolve_as_of(as_of)
    latest = bar_ops.latest_per_asset(md.bars(as_of=day, value_columns=[]))
    return ins.stale_assets(latest, day, DEFAULT_LOOKBACK_DAYS)


STALE_ASSETS_SQL = with_ctes(CURRENT_BARS_CTE) + """, p AS (SELECT max(trading_date) AS as_of FROM asset_prices),
l AS (SELECT asset_id, max(trading_date) AS last_date FROM cur GROUP BY asset_id)
SELECT asset_id, last_date, CAST(p.as_of - last_date AS INTEGER) AS days_stale,
  (p.as_of - last_date) <= 180 AS in_lookback FROM l, p WHERE last_date < p.as_of"""


# -- scoring features --------------------------------------------------------

def latest_rows(md: MarketData, as_of: dt.date | str | None = None,
                days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Each asset's latest lookback row with features, attributes and means."""
    day = md.resolve_as_of(as_of)
    bars = md.bars(as_of=day, lookback_days=days)
    return ins.latest_feature_rows(bars, md.assets(), md.with_assets, md.means_fit(days + 1))


def scoring_features(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each eligible asset's latest complete feature vector from the lookback only.

    The number of assets left out for a missing feature is logged.
    """
    latest = latest_rows(MarketData(spark, data_dir), as_of)
    log.info("assets without all features: %d", ins.rejected_assets(latest).count())
    return ins.scoring_features(latest)


SCORING_FEATURES_SQL = scoring_prefix() + f"SELECT {_SCORING_COLS} FROM lbscore"


def rejected_assets(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Assets whose latest lookback bar lacks a required feature, and which ones."""
    return ins.rejected_assets(latest_rows(MarketData(spark, data_dir), as_of))


_MISSING = ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in
    ["return_1d", "return_5d", "return_10d", "return_20d", "price_vs_ma20", "volatility_5d",
     "volatility_20d", "rsi_14", "high_low_range", "market_return_1d", "sector_return_1d",
     "relative_return_vs_market", "relative_return_vs_sector"])

REJECTED_ASSETS_SQL = scoring_prefix() + f"""SELECT asset_id, symbol, trading_date,
  list_filter([{_MISSING}], lambda x: x IS NOT NULL) AS missing
FROM lblatest WHERE asset_id NOT IN (SELECT asset_id FROM lbscore)"""


def point_in_time_features(spark: SparkSession, data_dir: str,
                           as_of: dt.date | str = POINT_IN_TIME_AS_OF) -> DataFrame:
    """The scoring features as they stood on a past date, blind to later bars."""
    return scoring_features(spark, data_dir, as_of)


POINT_IN_TIME_FEATURES_SQL = scoring_prefix(f"DATE '{POINT_IN_TIME_AS_OF}'") + \
    f"SELECT {_SCORING_COLS} FROM lbscore"


# -- explained records (stand-in scores) ------------------------------------

def stand_in_scored(md: MarketData, as_of=None) -> DataFrame:
    return ins.direction_confidence(ins.stand_in_probability(
        ins.scoring_features(latest_rows(md, as_of))))


def direction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted direction and confidence per scored asset (one half counts as up)."""
    return stand_in_scored(MarketData(spark, data_dir)).select(
        "asset_id", "trading_date", "prob_up", "direction", "confidence")


_STAND_IN_CTE = """, si AS (SELECT *, 1.0 - rsi_14 / 100.0 AS prob_up FROM lbscore),
dc AS (SELECT *, CASE WHEN prob_up >= 0.5 THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN prob_up >= 0.5 THEN prob_up ELSE 1 - prob_up END AS confidence FROM si)
"""

DIRECTION_CONFIDENCE_SQL = scoring_prefix() + _STAND_IN_CTE + \
    "SELECT asset_id, trading_date, prob_up, direction, confidence FROM dc"


def feature_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored asset's fifteen feature values described in plain sentences."""
    return ins.feature_explanations(scoring_features(spark, data_dir))


def _describe_sql(name: str, v: str) -> str:
    p2 = f"printf('%+.2f%%', {v} * 100)"
    a2 = f"printf('%.2f%%', abs({v}) * 100)"
    verb = f"CASE WHEN {v} > 0 THEN 'outperformed' ELSE 'underperformed' END"
    return f"""CASE {name}
    WHEN 'market_return_1d' THEN 'Overall market moved ' || {p2} || ' today.'
    WHEN 'sector_return_1d' THEN 'This stock''s sector averaged ' || {p2} || ' today.'
    WHEN 'relative_return_vs_market' THEN 'Stock ' || {verb} || ' the market by ' || {a2} || ' today.'
    WHEN 'relative_return_vs_sector' THEN 'Stock ' || {verb} || ' its sector by ' || {a2} || ' today.'
    WHEN 'volatility_20d' THEN '20-day volatility is at ' || printf('%.4f', {v}) || '.'
    WHEN 'volatility_5d' THEN '5-day volatility is at ' || printf('%.4f', {v}) || '.'
    WHEN 'volume_vs_avg' THEN 'Volume is ' || printf('%+.1f%%', {v} * 100) || ' vs its 20-day average.'
    WHEN 'rsi_14' THEN 'RSI(14) is at ' || printf('%.0f', {v}) || '.'
    WHEN 'return_1d' THEN 'Closed ' || {p2} || ' today.'
    WHEN 'return_5d' THEN 'Up ' || {p2} || ' over the last 5 days.'
    ELSE {name} || ' = ' || printf('%.4f', {v}) END"""


_LONG_CTE = """, lng AS (UNPIVOT lbscore ON return_1d, return_5d, return_10d, return_20d, price_vs_ma20,
  volatility_5d, volatility_20d, volume_change_1d, volume_vs_avg, rsi_14, high_low_range,
  market_return_1d, sector_return_1d, relative_return_vs_market, relative_return_vs_sector
  INTO NAME feature VALUE value)
"""

FEATURE_EXPLANATIONS_SQL = scoring_prefix() + _LONG_CTE + \
    f"SELECT asset_id, feature, value, {_describe_sql('feature', 'value')} AS explanation FROM lng"


def insight_factor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three explained factor records per scored asset (stand-in importances)."""
    top = ins.top_features(ins.stand_in_importances(spark))
    return ins.factor_rows(scoring_features(spark, data_dir), top).drop("factor_rank")


_FACTOR_ROWS_SELECT = f"""SELECT asset_id,
  'model_feature' AS factor_type, feature AS factor_name, printf('%.4f', value) AS factor_value,
  CASE feature WHEN 'volume_vs_avg' THEN 15 / 120.0 WHEN 'return_5d' THEN 14 / 120.0
    ELSE 13 / 120.0 END AS weight,
  {_describe_sql('feature', 'value')} AS explanation
FROM lng WHERE feature IN ('volume_vs_avg', 'return_5d', 'high_low_range')"""

INSIGHT_FACTOR_ROWS_SQL = scoring_prefix() + _LONG_CTE + _FACTOR_ROWS_SELECT


def insight_records(spark: SparkSession, data_dir: str,
                    model_version: str = ins.DEFAULT_MODEL_VERSION) -> DataFrame:
    """One predictive insight record per scored asset (stand-in scores)."""
    return ins.insight_records(stand_in_scored(MarketData(spark, data_dir)), model_version)


def records_sql(model_version: str = ins.DEFAULT_MODEL_VERSION, source: str = "dc") -> str:
    label = "coalesce(symbol, CAST(asset_id AS VARCHAR))"
    c = "printf('%.0f%%', confidence * 100)"
    return f"""SELECT asset_id, 'predictive' AS insight_type, trading_date AS event_date,
  {label} || ': model leans ' || direction || ' for tomorrow (' || {c} || ')' AS title,
  'Model predicts ' || {label} || ' is more likely to move ' || direction || ' tomorrow (' || {c}
    || ' confidence), based on today''s price/volume patterns and market conditions. '
    || 'This is a statistical estimate from historical patterns, not financial advice.' AS summary,
  CAST(printf('%.4f', confidence) AS DOUBLE) AS confidence, '{model_version}' AS model_version
FROM {source}"""


INSIGHT_RECORDS_SQL = scoring_prefix() + _STAND_IN_CTE + records_sql()


# -- the publishing job ------------------------------------------------------

@dataclass
class PublishRun:
    """Locations and reports of one publishing run."""
    insights_path: str
    factors_path: str | None
    fresh: DataFrame           # the staged fresh insight records
    ids: DataFrame             # asset_id, event_date, insight_id of each fresh record
    status: DataFrame          # succeeded, failed, status
    rejected: DataFrame


def publish(spark: SparkSession, existing_insights: DataFrame, existing_factors: DataFrame,
            fresh_insights: DataFrame, fresh_factors: DataFrame, out_dir: str,
            rejected: DataFrame | None = None, stop_after_insights: bool = False,
            fail_on_failure: bool = True) -> PublishRun:
    """Stage the fresh records, upsert the insights table, replace the factors.

    The fresh records are written once to a staging folder so both table
    writes and the reports read the same rows. Each table is written as a
    complete new copy under out_dir. ``stop_after_insights`` ends the run
    between the two writes, as a crash would; running again with the
    written insights and the old factors repairs the factors.
    """
    stage = os.path.join(out_dir, "_staged")
    sinks.write_table(fresh_insights, os.path.join(stage, "insights"))
    sinks.write_table(fresh_factors, os.path.join(stage, "factors"))
    fresh = sinks.read_dataset(spark, os.path.join(stage, "insights"))
    fresh_f = sinks.read_dataset(spark, os.path.join(stage, "factors"))

    ins_path = os.path.join(out_dir, "insights")
    sinks.write_table(pub.upsert_insights(existing_insights, fresh), ins_path)
    written = sinks.read_dataset(spark, ins_path)
    ids = pub.upserted_ids(written, fresh)
    results = fresh.join(ids, pub.INSIGHT_KEY, "left")
    status = pub.run_status(results)
    if stop_after_insights:
        return PublishRun(ins_path, None, fresh, ids, status, rejected)

    fac_path = os.path.join(out_dir, "insight_factors")
    sinks.write_table(pub.replace_factors(existing_factors, fresh_f, ids), fac_path)
    row = status.first()
    log.info("published insights: %s succeeded, %s failed", row["succeeded"], row["failed"])
    if rejected is not None:
        log.info("assets without a prediction: %d", rejected.count())
    if fail_on_failure and row["status"] == "failure":
        raise RuntimeError(f"every insight failed to publish ({row['failed']} failed)")
    return PublishRun(ins_path, fac_path, fresh, ids, status, rejected)


def stand_in_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     existing_insights: DataFrame | None = None,
                     existing_factors: DataFrame | None = None,
                     stop_after_insights: bool = False) -> PublishRun:
    """The publishing job with stand-in scores and importances."""
    md = MarketData(spark, data_dir)
    latest = latest_rows(md)
    scoring = ins.scoring_features(latest)
    scored = ins.direction_confidence(ins.stand_in_probability(scoring))
    top = ins.top_features(ins.stand_in_importances(spark))
    return publish(
        spark,
        existing_insights if existing_insights is not None else md.tables.insights(),
        existing_factors if existing_factors is not None else md.tables.insight_factors(),
        ins.insight_records(scored), ins.factor_rows(scoring, top).drop("factor_rank"),
        out_dir or scratch_path(spark, "publish"),
        rejected=ins.rejected_assets(latest), stop_after_insights=stop_after_insights)


def stand_in_store(spark: SparkSession, data_dir: str) -> InsightStore:
    """The stored tables as an append-only store, with one run of stand-in predictions on top."""
    md = MarketData(spark, data_dir)
    store = InsightStore(spark, scratch_path(spark, "insight-store"))
    store.create(md.tables.insights(), md.tables.insight_factors())
    scoring = ins.scoring_features(latest_rows(md))
    top = ins.top_features(ins.stand_in_importances(spark))
    store.publish(ins.insight_records(ins.direction_confidence(ins.stand_in_probability(scoring))),
                  ins.factor_rows(scoring, top).drop("factor_rank"))
    return store


def upsert_predictive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predictive insight after upserting the fresh records (ids kept)."""
    return stand_in_store(spark, data_dir).insights() \
        .where(F.col("insight_type") == pub.PREDICTIVE).select(*pub.INSIGHT_COLUMNS[:-1])


def replace_insight_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor rows of every upserted insight after the replacement."""
    store = stand_in_store(spark, data_dir)
    return store.factors().join(store.insights(run=1).select("asset_id", "insight_id"), "insight_id").select(
        "asset_id", "insight_id", "factor_type", "factor_name", "factor_value", "weight",
        "explanation")


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Succeeded and failed records of a publishing run and the run's status."""
    return stand_in_publish(spark, data_dir).status


def _published(spark: SparkSession, run: PublishRun) -> DataFrame:
    written = sinks.read_dataset(spark, run.insights_path)
    factors = sinks.read_dataset(spark, run.factors_path)
    names = pub.factor_names_in_rank_order(factors)
    rows = run.ids.join(written.where(F.col("insight_type") == pub.PREDICTIVE)
                        .select("insight_id", "title", "confidence"), "insight_id", "left")
    return (rows.join(names, "insight_id", "left")
            .select("asset_id", "insight_id", "event_date", "title", "confidence",
                    F.coalesce("factor_names", F.array().cast("array<string>")).alias("factor_names")))


def predictive_insights_stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publishing job end to end with stand-in scores and importances."""
    return _published(spark, stand_in_publish(spark, data_dir))


def rerun_predictive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped between its two writes, restarted, then run once more.

    The result must equal a single clean run: same ids, three factors each.
    """
    md = MarketData(spark, data_dir)
    first = stand_in_publish(spark, data_dir, stop_after_insights=True)
    second = stand_in_publish(
        spark, data_dir, existing_insights=sinks.read_dataset(spark, first.insights_path),
        existing_factors=md.tables.insight_factors())
    third = stand_in_publish(
        spark, data_dir, existing_insights=sinks.read_dataset(spark, second.insights_path),
        existing_factors=sinks.read_dataset(spark, second.factors_path))
    factors = sinks.read_dataset(spark, third.factors_path)
    counts = factors.groupBy("insight_id").agg(F.count(F.lit(1)).alias("n_factors"))
    return (third.ids.join(counts, "insight_id", "left")
            .select("asset_id", "event_date", "insight_id",
                    F.coalesce("n_factors", F.lit(0)).cast("bigint").alias("n_factors")))


# Reference SQL of the publishing job with stand-in scores. New insight ids
# follow the library's rule: SHA-256 of type|asset|date, grouped like a UUID.
_PUBLISH_PREFIX = scoring_prefix() + _STAND_IN_CTE + _LONG_CTE + f""", rec AS ({records_sql()}),
old AS (SELECT * FROM insights WHERE insight_type = 'predictive'),
hashed AS (SELECT asset_id, event_date, sha256('predictive|' || CAST(asset_id AS VARCHAR) || '|'
  || CAST(event_date AS VARCHAR)) AS h FROM rec),
ids AS (SELECT r.asset_id, r.event_date, coalesce(o.insight_id, substr(h, 1, 8) || '-'
    || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
    || substr(h, 21, 12)) AS insight_id
  FROM hashed r LEFT JOIN old o ON o.asset_id = r.asset_id AND o.event_date = r.event_date),
fac AS ({_FACTOR_ROWS_SELECT})
"""

UPSERT_PREDICTIVE_INSIGHTS_SQL = _PUBLISH_PREFIX + """SELECT i.insight_id, r.asset_id,
  r.insight_type, r.event_date, r.title, r.summary, r.confidence, r.model_version
FROM rec r JOIN ids i ON i.asset_id = r.asset_id AND i.event_date = r.event_date
UNION ALL
SELECT insight_id, asset_id, insight_type, event_date, title, summary, confidence, model_version
FROM old o WHERE NOT EXISTS (
  SELECT 1 FROM rec r WHERE r.asset_id = o.asset_id AND r.event_date = o.event_date)"""

REPLACE_INSIGHT_FACTORS_SQL = _PUBLISH_PREFIX + """SELECT f.asset_id, i.insight_id, f.factor_type,
  f.factor_name, f.factor_value, f.weight, f.explanation
FROM fac f JOIN ids i ON i.asset_id = f.asset_id"""

RUN_STATUS_SQL = _PUBLISH_PREFIX + """, s AS (SELECT
  count(*) FILTER (WHERE asset_id IS NOT NULL AND confidence IS NOT NULL) AS succeeded,
  count(*) FILTER (WHERE asset_id IS NULL OR confidence IS NULL) AS failed FROM rec)
SELECT succeeded, failed,
  CASE WHEN succeeded = 0 AND failed > 0 THEN 'failure' ELSE 'success' END AS status FROM s"""

PREDICTIVE_INSIGHTS_STAND_IN_SQL = _PUBLISH_PREFIX + """, names AS (SELECT asset_id,
  list(factor_name ORDER BY weight DESC) AS factor_names FROM fac GROUP BY asset_id)
SELECT r.asset_id, i.insight_id, r.event_date, r.title, r.confidence,
  coalesce(n.factor_names, []) AS factor_names
FROM rec r JOIN ids i ON i.asset_id = r.asset_id AND i.event_date = r.event_date
LEFT JOIN names n ON n.asset_id = r.asset_id"""

RERUN_PREDICTIVE_INSIGHTS_SQL = _PUBLISH_PREFIX + """, n AS (SELECT asset_id, count(*) AS n_factors
  FROM fac GROUP BY asset_id)
SELECT i.asset_id, i.event_date, i.insight_id, coalesce(n.n_factors, 0) AS n_factors
FROM ids i LEFT JOIN n ON n.asset_id = i.asset_id"""
