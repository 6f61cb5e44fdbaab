"""Scoring features and the explained prediction records built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import text
from tidemark.functions.columns import asset_window
from tidemark.operators import cross_section as xs
from tidemark.operators import indicators
from tidemark.operators.split import (
    FEATURE_COLUMNS, REQUIRED_FEATURES, all_present, fill_neutral,
)

SCORING_COLUMNS = ["asset_id", "symbol", "sector", "trading_date", *FEATURE_COLUMNS]
FACTOR_TYPE = "model_feature"
TOP_N_FACTORS = 3
INSIGHT_TYPE = "predictive"
DEFAULT_MODEL_VERSION = "gbt_direction_v3"


def latest_feature_rows(lookback_bars: DataFrame, assets: DataFrame,
                        attach_assets, broadcast_means: bool) -> DataFrame:
    """Each asset's latest lookback bar with all features and the means.

    Features and cross-sectional means are computed over every lookback bar
    first; only then is the latest bar per asset kept, with no fall-back to
    an earlier bar. ``attach_assets`` joins symbol and sector.
    """
    feats = indicators.compute_features(lookback_bars)
    feats = feats.withColumn("_is_last", F.lead("trading_date").over(asset_window()).isNull())
    enriched = attach_assets(feats, ["symbol", "sector"])
    full = xs.add_cross_sectional_features(enriched, broadcast=broadcast_means)
    return fill_neutral(full.where("_is_last").drop("_is_last"))


def scoring_features(latest: DataFrame) -> DataFrame:
    """Eligible assets: latest rows whose 13 non-volume features are all present."""
    return latest.where(all_present(REQUIRED_FEATURES)).select(*SCORING_COLUMNS)


def missing_features(columns=REQUIRED_FEATURES) -> Column:
    """Names of the NULL features, in model order."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def rejected_assets(latest: DataFrame) -> DataFrame:
    """Assets whose latest lookback bar lacks a required feature, with the names."""
    return (latest.where(~all_present(REQUIRED_FEATURES))
            .select("asset_id", "symbol", "trading_date", missing_features().alias("missing")))


def stand_in_probability(df: DataFrame) -> DataFrame:
    """Model-free scores for exact tests: prob_up = 1 - rsi_14 / 100."""
    return df.withColumn("prob_up", F.lit(1.0) - F.col("rsi_14") / F.lit(100.0))


def direction_confidence(scored: DataFrame, prob: str = "prob_up") -> DataFrame:
    """direction 'up' when p >= 0.5 (one half counts as up), confidence of that direction."""
    p = F.col(prob)
    up = p >= 0.5
    return scored.withColumns({
        "direction": F.when(up, F.lit("up")).otherwise(F.lit("down")),
        "confidence": F.when(up, p).otherwise(F.lit(1.0) - p),
    })


def feature_long(scoring: DataFrame, features=FEATURE_COLUMNS, keys=("asset_id",)) -> DataFrame:
    """(asset_id, feature, value) for each scored asset and model feature; other keys name the scored row more closely."""
    return scoring.unpivot(list(keys), list(features), "feature", "value")


def feature_explanations(scoring: DataFrame) -> DataFrame:
    """Each scored asset's feature values as plain sentences."""
    long = feature_long(scoring)
    return long.select("asset_id", "feature", "value",
                       text.describe_feature(F.col("feature"), F.col("value")).alias("explanation"))


def stand_in_importances(spark) -> DataFrame:
    """Fixed importances for model-free tests: (position * 7) mod 16 for positions 1..15."""
    rows = [(i + 1, name, ((i + 1) * 7) % 16) for i, name in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "position int, feature string, importance bigint")


def top_features(importances: DataFrame, k: int = TOP_N_FACTORS) -> list[tuple[str, float]]:
    """The k most important features (ties by position) with their weights.

    The weight is the importance over the total of all features; the table
    has one row per model feature, so collecting it is bounded.
    """
    rows = importances.select("position", "feature", "importance").collect()
    total = sum(r["importance"] for r in rows)
    ranked = sorted(rows, key=lambda r: (-r["importance"], r["position"]))[:k]
    return [(r["feature"], (r["importance"] / total) if total else None) for r in ranked]


def factor_rows(scoring: DataFrame, top: list[tuple[str, float]], keys=("asset_id",)) -> DataFrame:
    """Three explained factor records per scored asset, from the global top features."""
    names = [name for name, _ in top]
    weights = F.create_map(*[x for name, w in top for x in (F.lit(name), F.lit(w).cast("double"))])
    rank = F.create_map(*[x for i, (name, _) in enumerate(top) for x in (F.lit(name), F.lit(i + 1))])
    long = feature_long(scoring, names, keys)
    v = F.col("value")
    return long.select(
        *keys,
        F.lit(FACTOR_TYPE).alias("factor_type"),
        F.col("feature").alias("factor_name"),
        text.fixed(v, 4).alias("factor_value"),
        weights[F.col("feature")].alias("weight"),
        text.describe_feature(F.col("feature"), v).alias("explanation"),
        rank[F.col("feature")].alias("factor_rank"),
    )


def insight_records(scored: DataFrame, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One predictive insight per scored asset: title, summary, rounded confidence.

    The label is the stored symbol, or the asset id when there is none; the
    event date is the bar's own date.
    """
    label = F.coalesce(F.col("symbol"), F.col("asset_id").cast("string"))
    d, c = F.col("direction"), F.col("confidence")
    return scored.select(
        "asset_id",
        F.lit(INSIGHT_TYPE).alias("insight_type"),
        F.col("trading_date").alias("event_date"),
        text.insight_title(label, d, c).alias("title"),
        text.insight_summary(label, d, c).alias("summary"),
        text.round_half_even_exact(c, 4).alias("confidence"),
        F.lit(model_version).alias("model_version"),
    )


def stale_assets(latest_bars: DataFrame, as_of: dt.date, lookback_days: int = 180) -> DataFrame:
    """Assets whose latest bar is before as_of, with days of staleness."""
    day = F.lit(as_of).cast("date")
    return (latest_bars.where(F.col("trading_date") < day)
            .select("asset_id", F.col("trading_date").alias("last_date"),
                    F.datediff(day, F.col("trading_date")).alias("days_stale"))
            .withColumn("in_lookback", F.col("days_stale") <= lookback_days))
