"""Data-quality audits of the bar log, the asset dimension and published insights.

All audits are grouped aggregates or anti-joins. Per-asset audits first
reduce the bars to one row per asset, so the join with the dimension
handles one row per asset rather than one per bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.split import FEATURE_COLUMNS


def bar_version_conflicts(raw: DataFrame) -> DataFrame:
    """Asset-dates delivered more than once: rows, distinct versions, current source."""
    g = raw.groupBy("asset_id", "trading_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("updated_at").alias("n_versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.max_by("source", "updated_at").alias("current_source"))
    return g.where(F.col("n_rows") > 1)


def per_asset_span(bars: DataFrame) -> DataFrame:
    return bars.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"))


def orphan_bars(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Assets with current bars but no dimension row, with bar count and date range."""
    span = per_asset_span(bars)
    return span.join(assets.select(F.col("id").alias("asset_id")), "asset_id", "left_anti")


def bar_defects(bars: DataFrame) -> DataFrame:
    """Per asset: bars, and bars with a missing or zero close or volume."""
    c, v = F.col("close_price"), F.col("volume")
    return bars.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(c.isNull()).alias("null_close"),
        F.count_if(c == 0).alias("zero_close"),
        F.count_if(v.isNull()).alias("null_volume"),
        F.count_if(v == 0).alias("zero_volume"))


def orphan_factors(factors: DataFrame, insights: DataFrame) -> DataFrame:
    """Factor rows whose insight no longer exists."""
    return (factors.join(insights.select("insight_id"), "insight_id", "left_anti")
            .select("factor_id", "insight_id", "factor_type", "factor_name"))


def duplicate_factor_rows(factors: DataFrame) -> DataFrame:
    """(insight, factor name) pairs stored more than once, with distinct contents."""
    content = F.struct("factor_type", "factor_value", "weight", "explanation")
    g = factors.groupBy("insight_id", "factor_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(content).alias("n_distinct"),
        F.min("factor_id").alias("first_factor_id"))
    return g.where(F.col("n_rows") > 1)


def latest_predictive_insight(insights: DataFrame, factors: DataFrame) -> DataFrame:
    """Each asset's most recent predictive insight with its distinct factors nested.

    Factors are first restricted to the latest insights with a semi-join,
    then collected per insight; an insight carries only a handful of
    factor rows, so each collected list is small.
    """
    pred = insights.where(F.col("insight_type") == "predictive")
    w = Window.partitionBy("asset_id").orderBy(F.col("event_date").desc())
    latest = (pred.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
              .select("asset_id", "insight_id", "event_date", "title", "confidence", "model_version"))
    mine = factors.join(latest.select("insight_id"), "insight_id", "left_semi")
    keyed = F.struct(
        F.col("weight").isNull().alias("k0"), (-F.col("weight")).alias("k1"),
        F.col("factor_name").alias("factor_name"), F.col("factor_value").alias("factor_value"),
        F.col("weight").alias("weight"), F.col("explanation").alias("explanation"))
    nested = mine.groupBy("insight_id").agg(F.sort_array(F.collect_set(keyed)).alias("_f"))

    def out_struct(x):
        return F.struct(
            x["factor_name"].alias("factor_name"), x["factor_value"].alias("factor_value"),
            x["weight"].alias("weight"), x["explanation"].alias("explanation"))

    factor_type = "array<struct<factor_name:string,factor_value:string,weight:double,explanation:string>>"
    return (latest.join(nested, "insight_id", "left")
            .select("asset_id", "insight_id", "event_date", "title", "confidence", "model_version",
                    F.coalesce(F.transform("_f", out_struct), F.array().cast(factor_type))
                    .alias("factors")))


def differs(a: Column, b: Column, tol: float = 1e-9) -> Column:
    """True when exactly one side is NULL or both differ by more than tol."""
    return (F.when(a.isNull() & b.isNull(), F.lit(False))
            .when(a.isNull() | b.isNull(), F.lit(True))
            .otherwise(F.abs(a - b) > tol))


def feature_consistency(scoring: DataFrame, dataset: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Scoring rows also present in the dataset, with the features whose values differ."""
    s = scoring.select("asset_id", "trading_date", *[F.col(c).alias(f"s_{c}") for c in FEATURE_COLUMNS])
    d = dataset.select("asset_id", "trading_date", *[F.col(c).alias(f"d_{c}") for c in FEATURE_COLUMNS])
    j = s.join(d, ["asset_id", "trading_date"])
    flags = F.array(*[F.when(differs(F.col(f"s_{c}"), F.col(f"d_{c}"), tol), F.lit(c))
                      for c in FEATURE_COLUMNS])
    names = F.filter(flags, lambda x: x.isNotNull())
    return j.select("asset_id", "trading_date", names.alias("differing")).select(
        "asset_id", "trading_date", F.size("differing").cast("int").alias("n_differing"), "differing")
