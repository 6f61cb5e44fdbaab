"""Explanations of unusually large past price moves, published beside the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.context import MarketData
from tidemark.plans.reference_sql import CURRENT_BARS_CTE, cross_section_ctes, features_ctes, with_ctes
from tidemark.session import scratch_path
from tidemark.sources.insight_store import InsightStore

HISTORICAL = "historical"
# A move counts as unusual beyond this many of the asset's usual daily moves.
NOTABLE_MOVE = 3.0
PARTS = {"market_part": "the whole market", "sector_part": "its sector beyond the market", "own_part": "the asset itself"}


def notable_moves(features: DataFrame, times: float = NOTABLE_MOVE) -> DataFrame:
    """The bars whose return exceeds ``times`` the volatility up to the bar before, split into parts that add up to it.

    Where the sector's mean is unknown, its part is null and counts to the asset's own.
    """
    usual = F.lag("volatility_20d").over(Window.partitionBy("asset_id").orderBy("trading_date"))
    moves = features.withColumn("usual", usual).where(F.abs("return_1d") > times * F.col("usual"))
    return moves.select(
        "asset_id", "symbol", F.col("trading_date").alias("event_date"), "return_1d",
        F.col("market_return_1d").alias("market_part"),
        (F.col("sector_return_1d") - F.col("market_return_1d")).alias("sector_part"),
        F.when(F.col("sector_return_1d").isNull(), F.col("relative_return_vs_market"))
        .otherwise(F.col("relative_return_vs_sector")).alias("own_part"))


def _percent(value: Column) -> Column:
    return F.format_string("%+.2f%%", 100 * value)


def move_insights(moves: DataFrame) -> DataFrame:
    """One insight per move. It reports what happened, so it has neither confidence nor model."""
    label = F.coalesce("symbol", F.col("asset_id").cast("string"))
    known = [F.when(F.col(part).isNotNull(), F.concat(_percent(F.col(part)), F.lit(f" from {source}"))) for part, source in PARTS.items()]
    return moves.select(
        "asset_id", F.lit(HISTORICAL).alias("insight_type"), "event_date",
        F.concat(label, F.lit(" moved "), _percent(F.col("return_1d")), F.lit(" in a day")).alias("title"),
        F.concat(F.lit("An unusually large move: "), F.concat_ws(", ", *known), F.lit(".")).alias("summary"),
        F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("string").alias("model_version"))


def move_factors(moves: DataFrame) -> DataFrame:
    """One factor per known part of each move, weighted by its share of all parts' sizes."""
    sizes = sum(F.coalesce(F.abs(part), F.lit(0.0)) for part in PARTS)
    parts = F.array(*(F.struct(F.lit(part).alias("name"), F.col(part).alias("value"), F.lit(source).alias("source")) for part, source in PARTS.items()))
    rows = moves.select("asset_id", "event_date", sizes.alias("sizes"), F.explode(parts).alias("part")).where("part.value IS NOT NULL")
    value = F.col("part.value")
    return rows.select(
        "asset_id", "event_date", F.lit("return_part").alias("factor_type"), F.col("part.name").alias("factor_name"),
        F.format_string("%.4f", value).alias("factor_value"), F.try_divide(F.abs(value), "sizes").alias("weight"),
        F.concat(_percent(value), F.lit(" came from "), F.col("part.source")).alias("explanation"))


def explain_moves(md: MarketData, store: InsightStore, times: float = NOTABLE_MOVE) -> DataFrame:
    """Publish an insight for every notable move that has none, and return all moves with ``is_new``.

    The moves are stored first, as what is new depends on the insights from before the run.
    """
    known = store.insights().where(F.col("insight_type") == HISTORICAL).select("asset_id", "event_date", F.lit(False).alias("is_new")).distinct()
    path = scratch_path(md.spark, "notable-moves")
    notable_moves(md.feature_table(), times).join(known, ["asset_id", "event_date"], "left") \
        .withColumn("is_new", F.coalesce("is_new", F.lit(True))).write.parquet(path)
    moves = md.spark.read.parquet(path)
    fresh = moves.where("is_new")
    if not fresh.isEmpty():
        store.publish(move_insights(fresh), move_factors(fresh), HISTORICAL)
    return moves.drop("symbol")


def historical_insights(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Every unusually large past move with what the market, the sector and the asset itself contributed."""
    md = MarketData(spark, data_dir)
    store = InsightStore(spark, store_path or scratch_path(spark, "insight-store"))
    store.create(md.tables.insights(), md.tables.insight_factors())
    return explain_moves(md, store)


HISTORICAL_INSIGHTS_SQL = with_ctes(CURRENT_BARS_CTE, features_ctes(), cross_section_ctes()) + f""", u AS (
  SELECT *, lag(volatility_20d) OVER (PARTITION BY asset_id ORDER BY trading_date) AS usual FROM xs)
SELECT asset_id, trading_date AS event_date, return_1d, market_return_1d AS market_part,
  sector_return_1d - market_return_1d AS sector_part,
  CASE WHEN sector_return_1d IS NULL THEN relative_return_vs_market ELSE relative_return_vs_sector END AS own_part,
  NOT EXISTS (SELECT 1 FROM insights i WHERE i.insight_type = '{HISTORICAL}' AND i.asset_id = u.asset_id
    AND i.event_date = u.trading_date) AS is_new
FROM u WHERE abs(return_1d) > {NOTABLE_MOVE} * usual"""
