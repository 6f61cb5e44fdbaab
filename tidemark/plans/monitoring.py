"""Publishing over several days, and what became of published predictions.

``publish_days`` repeats the daily publishing run for a list of dates on an append-only store. The
reports show on which dates predictions are missing, and how often published ones came true.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import indicators
from tidemark.operators import insights as ins
from tidemark.operators.publish import PREDICTIVE
from tidemark.operators.split import REQUIRED_FEATURES, all_present, fill_neutral, require_features
from tidemark.plans.context import DEFAULT_LOOKBACK_DAYS, MarketData
from tidemark.plans.publishing import latest_rows, records_sql
from tidemark.plans.reference_sql import (
    CURRENT_BARS_CTE, cross_section_ctes, features_ctes, lookback_ctes, scoring_ctes, with_ctes)
from tidemark.session import scratch_path
from tidemark.sources.insight_store import InsightStore
from tidemark.sources.tables import scan_table

log = logging.getLogger(__name__)

SCANNED_COLUMNS = ["asset_id", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume"]
# A week of trading.
RUN_DAYS = 5


def filtered_table_scan(spark: SparkSession, data_dir: str, days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The raw bar versions of the last ``days`` calendar days, as delivered, in the columns that scoring reads."""
    md = MarketData(spark, data_dir)
    filters = [("trading_date", "gte", md.latest_date - dt.timedelta(days=days))] if md.latest_date else []
    return scan_table(md.raw_prices(), SCANNED_COLUMNS, filters)


FILTERED_TABLE_SCAN_SQL = """SELECT asset_id, trading_date, open_price, high_price, low_price, close_price, volume
FROM asset_prices WHERE trading_date >= (SELECT max(trading_date) FROM asset_prices) - 180"""


def published_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: published predictions, how many have an outcome by now, and how many of those were right.

    The direction is the last ``up`` or ``down`` in the title. A prediction without one, or on a bar with no next close, has no
    outcome yet; it is counted but not judged.
    """
    md = MarketData(spark, data_dir)
    predictions = md.tables.insights().where(F.col("insight_type") == PREDICTIVE)
    said = F.filter(F.split("title", " "), lambda w: w.isin("up", "down"))
    predictions = predictions.select(
        "asset_id", F.col("event_date").alias("trading_date"), "model_version", F.nanvl("confidence", F.lit(None)).alias("confidence"),
        F.try_element_at(said, F.lit(-1)).alias("predicted"))
    # Outcomes look forward only, so older bars are never read.
    first = predictions.agg(F.min("trading_date")).scalar()
    raw = md.raw_prices().where(F.col("trading_date") >= first)
    bars = indicators.next_direction(indicators.next_return(md.current(raw, ["close_price"])))
    outcomes = bars.where(F.col("target_next_return").isNotNull()).select(
        "asset_id", "trading_date", F.when(F.col("target_next_direction") == 1, "up").otherwise("down").alias("actual"))
    judged = predictions.join(outcomes, ["asset_id", "trading_date"], "left")
    resolved = F.col("predicted").isNotNull() & F.col("actual").isNotNull()

    def share(condition: Column) -> Column:
        return F.avg(F.when(resolved, condition.cast("double")))

    up = share(F.col("actual") == "up")
    return judged.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.count_if(resolved).alias("n_resolved"),
        share(F.col("predicted") == F.col("actual")).alias("accuracy"),
        F.avg(F.when(resolved, F.col("confidence"))).alias("mean_confidence"),
        F.greatest(up, 1 - up).alias("baseline_accuracy"),
    ).withColumn("improvement", F.col("accuracy") - F.col("baseline_accuracy"))


PUBLISHED_PREDICTION_ACCURACY_SQL = with_ctes(CURRENT_BARS_CTE, features_ctes()) + """, p AS (
  SELECT i.model_version, CASE WHEN isnan(i.confidence) THEN NULL ELSE i.confidence END AS confidence,
    list_filter(string_split(i.title, ' '), lambda w: w IN ('up', 'down'))[-1] AS predicted,
    CASE WHEN f.target_next_return IS NULL THEN NULL WHEN f.target_next_return > 0 THEN 'up' ELSE 'down' END AS actual
  FROM insights i LEFT JOIN feat f ON f.asset_id = i.asset_id AND f.trading_date = i.event_date
  WHERE i.insight_type = 'predictive'),
s AS (SELECT model_version, count(*) AS n_predictions,
    count(*) FILTER (WHERE predicted IS NOT NULL AND actual IS NOT NULL) AS n_resolved,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    avg(confidence) FILTER (WHERE predicted IS NOT NULL AND actual IS NOT NULL) AS mean_confidence,
    avg(CAST(actual = 'up' AS INTEGER)) FILTER (WHERE predicted IS NOT NULL) AS up FROM p GROUP BY model_version)
SELECT model_version, n_predictions, n_resolved, accuracy, mean_confidence, greatest(up, 1 - up) AS baseline_accuracy,
  accuracy - greatest(up, 1 - up) AS improvement FROM s"""


def publishing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading date: bars with all features that a prediction needs, and how many of them have one."""
    md = MarketData(spark, data_dir)
    bars = md.feature_table().select("asset_id", "trading_date", all_present(REQUIRED_FEATURES).alias("scorable"))
    published = md.tables.insights().where(F.col("insight_type") == PREDICTIVE).select(
        "asset_id", F.col("event_date").alias("trading_date"), F.lit(True).alias("published")).distinct()
    days = bars.join(published, ["asset_id", "trading_date"], "left").groupBy("trading_date").agg(
        F.count_if("scorable").alias("n_scorable"),
        F.count_if(F.col("scorable") & F.coalesce("published", F.lit(False))).alias("n_published"))
    return days.withColumns({"n_missing": F.col("n_scorable") - F.col("n_published"),
                             "coverage": F.try_divide("n_published", "n_scorable")})


PUBLISHING_GAPS_SQL = with_ctes(CURRENT_BARS_CTE, features_ctes(), cross_section_ctes()) + f""", b AS (
  SELECT trading_date, asset_id, {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED_FEATURES)} AS scorable FROM xs),
d AS (SELECT trading_date, count(*) FILTER (WHERE scorable) AS n_scorable,
    count(*) FILTER (WHERE scorable AND EXISTS (SELECT 1 FROM insights i WHERE i.insight_type = 'predictive'
      AND i.asset_id = b.asset_id AND i.event_date = b.trading_date)) AS n_published
  FROM b GROUP BY trading_date)
SELECT trading_date, n_scorable, n_published, n_scorable - n_published AS n_missing,
  CASE WHEN n_scorable > 0 THEN n_published / n_scorable END AS coverage FROM d"""


def publish_days(spark: SparkSession, data_dir: str, days: list[dt.date], store: InsightStore) -> list[tuple[int, int, str]]:
    """One publishing run per date, oldest first, each on the tables that the one before left in ``store``.

    A run sees no bar after its date. Returns every run's counts and status; a run in which every insight fails ends the job.
    """
    md = MarketData(spark, data_dir)
    top = ins.top_features(ins.stand_in_importances(spark))
    statuses = []
    for day in sorted(days):
        latest = latest_rows(md, as_of=day)
        scoring = ins.scoring_features(latest)
        records = ins.insight_records(ins.direction_confidence(ins.stand_in_probability(scoring)))
        statuses.append(store.publish(records, ins.factor_rows(scoring, top).drop("factor_rank")))
        log.info("%s: %d insights succeeded, %d failed (%s); assets without a prediction: %d",
                 day, *statuses[-1], ins.rejected_assets(latest).count())
    return statuses


def daily_predictive_insights(spark: SparkSession, data_dir: str, run_days: int = RUN_DAYS, store_path: str | None = None) -> DataFrame:
    """Publish on each of the latest trading dates in turn, and list every predictive insight that is then stored."""
    md = MarketData(spark, data_dir)
    store = InsightStore(spark, store_path or scratch_path(spark, "insight-store"))
    store.create(md.tables.insights(), md.tables.insight_factors())
    latest = md.raw_prices().select("trading_date").distinct().orderBy(F.desc("trading_date")).limit(run_days)
    publish_days(spark, data_dir, [r[0] for r in latest.collect()], store)
    return stored_predictions(store)


def stored_predictions(store: InsightStore) -> DataFrame:
    """Every predictive insight with the number of its factors."""
    counts = store.factors().groupBy("insight_id").agg(F.count(F.lit(1)).alias("n_factors"))
    return store.insights().where(F.col("insight_type") == PREDICTIVE).join(counts, "insight_id", "left").select(
        "asset_id", "event_date", "insight_id", "title", "confidence", F.coalesce("n_factors", F.lit(0)).alias("n_factors"))


def fill_gaps(md: MarketData, store: InsightStore) -> DataFrame:
    """Publish a prediction for every scorable bar without one, and return the added insights.

    A bar's features look back only, so later bars change nothing, and insights that are there stay as they are.
    """
    top = ins.top_features(ins.stand_in_importances(md.spark))
    published = store.insights().where(F.col("insight_type") == PREDICTIVE).select("asset_id", F.col("event_date").alias("trading_date"))
    missing = require_features(fill_neutral(md.feature_table())).join(published, ["asset_id", "trading_date"], "left_anti")
    # Both tables need these bars: stored once, their features are computed once.
    path = scratch_path(md.spark, "missing-predictions")
    missing.select("asset_id", "trading_date", "symbol", *{"rsi_14": 1, **dict(top)}).write.parquet(path)
    bars = md.spark.read.parquet(path)
    records = ins.insight_records(ins.direction_confidence(ins.stand_in_probability(bars)))
    factors = ins.factor_rows(bars, top, ("asset_id", "trading_date")).drop("factor_rank")
    store.publish(records, factors.withColumnRenamed("trading_date", "event_date"))
    return store.insights(run=store.runs().agg(F.max("run")).first()[0])


def backfill_missing_insights(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Add the predictions that are missing on any date, and list them with their factors' values."""
    md = MarketData(spark, data_dir)
    store = InsightStore(spark, store_path or scratch_path(spark, "insight-store"))
    store.create(md.tables.insights(), md.tables.insight_factors())
    added = fill_gaps(md, store)
    names = [name for name, _ in ins.top_features(ins.stand_in_importances(spark))]
    values = store.factors().groupBy("insight_id").agg(
        F.array(*(F.max(F.when(F.col("factor_name") == name, F.col("factor_value"))) for name in names)).alias("factor_values"))
    return added.join(values, "insight_id").select("asset_id", "event_date", "insight_id", "title", "confidence", "factor_values")


BACKFILL_MISSING_INSIGHTS_SQL = with_ctes(CURRENT_BARS_CTE, features_ctes(), cross_section_ctes()) + f""", m AS (
  SELECT *, CASE WHEN 1.0 - rsi_14 / 100.0 >= 0.5 THEN 'up' ELSE 'down' END AS direction,
    greatest(1.0 - rsi_14 / 100.0, 1 - (1.0 - rsi_14 / 100.0)) AS confidence,
    [printf('%.4f', coalesce(volume_vs_avg, 0.0)), printf('%.4f', return_5d), printf('%.4f', high_low_range)] AS factor_values,
    sha256('predictive|' || CAST(asset_id AS VARCHAR) || '|' || CAST(trading_date AS VARCHAR)) AS h
  FROM xs WHERE {' AND '.join(f'{c} IS NOT NULL' for c in REQUIRED_FEATURES)} AND NOT EXISTS (SELECT 1 FROM insights i
    WHERE i.insight_type = 'predictive' AND i.asset_id = xs.asset_id AND i.event_date = xs.trading_date)),
rec AS ({records_sql(source='m')})
SELECT r.asset_id, r.event_date, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12)) AS insight_id,
  r.title, r.confidence, m.factor_values FROM rec r JOIN m ON m.asset_id = r.asset_id AND m.trading_date = r.event_date"""


def _run_ctes(k: int) -> str:
    """The records of the run on the k-th latest trading date, as the table rec{k}."""
    p, as_of = f"r{k}", f"(SELECT DISTINCT trading_date FROM asset_prices ORDER BY trading_date DESC LIMIT 1 OFFSET {k})"
    return ",\n".join([
        lookback_ctes(as_of, p=p), features_ctes(f"{p}bars", p), cross_section_ctes(f"{p}feat", p), scoring_ctes(p),
        f"""{p}dc AS (SELECT *, CASE WHEN 1.0 - rsi_14 / 100.0 >= 0.5 THEN 'up' ELSE 'down' END AS direction,
  greatest(1.0 - rsi_14 / 100.0, 1 - (1.0 - rsi_14 / 100.0)) AS confidence FROM {p}score)""",
        f"rec{k} AS ({records_sql(source=f'{p}dc')})"])


DAILY_PREDICTIVE_INSIGHTS_SQL = with_ctes(CURRENT_BARS_CTE, *(_run_ctes(k) for k in range(RUN_DAYS))) + f""", runs AS (
{' UNION ALL '.join(f'SELECT {k} AS k, asset_id, event_date, title, confidence FROM rec{k}' for k in range(RUN_DAYS))}),
fresh AS (SELECT *, sha256('predictive|' || CAST(asset_id AS VARCHAR) || '|' || CAST(event_date AS VARCHAR)) AS h FROM runs
  QUALIFY row_number() OVER (PARTITION BY asset_id, event_date ORDER BY k) = 1),
old AS (SELECT i.*, (SELECT count(*) FROM insight_factors f WHERE f.insight_id = i.insight_id) AS n_factors
  FROM insights i WHERE insight_type = 'predictive')
SELECT coalesce(f.asset_id, o.asset_id) AS asset_id, coalesce(f.event_date, o.event_date) AS event_date,
  coalesce(o.insight_id, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))) AS insight_id,
  CASE WHEN f.asset_id IS NULL THEN o.title ELSE f.title END AS title,
  CASE WHEN f.asset_id IS NULL THEN o.confidence ELSE f.confidence END AS confidence,
  CASE WHEN f.asset_id IS NULL THEN o.n_factors ELSE 3 END AS n_factors
FROM fresh f FULL JOIN old o ON o.asset_id = f.asset_id AND o.event_date = f.event_date"""
