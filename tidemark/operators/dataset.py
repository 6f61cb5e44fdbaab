"""The labelled training dataset and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cross_section import CROSS_SECTIONAL_FEATURES
from tidemark.operators.indicators import PER_ASSET_FEATURES
from tidemark.sources.tables import ASSET_COLUMNS, BAR_COLUMNS

# The 35 dataset columns, in stored order.
DATASET_COLUMNS = [*BAR_COLUMNS, *PER_ASSET_FEATURES, *ASSET_COLUMNS, *CROSS_SECTIONAL_FEATURES]

# A row needs a full 50-bar history, a full 20-bar volatility and a target.
REQUIRED_FOR_TRAINING = ["ma_50", "volatility_20d", "target_next_return"]


def complete_rows_condition(required=REQUIRED_FOR_TRAINING):
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def drop_incomplete(df: DataFrame, required=REQUIRED_FOR_TRAINING) -> DataFrame:
    """Keep rows with complete rolling history and a next-bar target."""
    return df.where(complete_rows_condition(required))


def build_dataset(feature_table: DataFrame) -> DataFrame:
    """Training rows: the 35-column feature table filtered to complete rows.

    The filter comes after the cross-sectional means, which are taken over
    every current bar.
    """
    return drop_incomplete(feature_table).select(*DATASET_COLUMNS)


def dataset_summary(raw: DataFrame, feature_table: DataFrame) -> DataFrame:
    """One row: raw_rows, bars_loaded, rows_dropped, rows_kept, first_date,
    last_date, assets_kept.

    One aggregate over the feature table answers everything but the raw row
    count, which is a scalar subquery over the version log.
    """
    kept = complete_rows_condition()
    s = feature_table.agg(
        F.count(F.lit(1)).alias("bars_loaded"),
        F.count_if(kept).alias("rows_kept"),
        F.min(F.when(kept, F.col("trading_date"))).alias("first_date"),
        F.max(F.when(kept, F.col("trading_date"))).alias("last_date"),
        F.count_distinct(F.when(kept, F.col("asset_id"))).alias("assets_kept"),
    )
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    return s.select(
        raw_rows.alias("raw_rows"), "bars_loaded",
        (F.col("bars_loaded") - F.col("rows_kept")).alias("rows_dropped"),
        "rows_kept", "first_date", "last_date", "assets_kept")


def stored_dataset_summary(raw: DataFrame, bars: DataFrame, dataset: DataFrame) -> DataFrame:
    """``dataset_summary`` of a dataset that is already built, without computing any feature again."""
    s = dataset.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.count_distinct("asset_id").alias("assets_kept"))
    loaded = bars.agg(F.count(F.lit(1))).scalar()
    return s.select(
        raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"), loaded.alias("bars_loaded"),
        (loaded - F.col("rows_kept")).alias("rows_dropped"), "rows_kept", "first_date", "last_date", "assets_kept")


def approx_dataset_summary(raw: DataFrame, feature_table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_summary`` with the distinct-asset count from HyperLogLog++.

    With a relative standard deviation of 1% the estimate stays well within
    5% of the exact count, and the sketch merges map-side in fixed memory
    instead of shuffling every distinct id.
    """
    kept = complete_rows_condition()
    s = feature_table.agg(
        F.count(F.lit(1)).alias("bars_loaded"),
        F.count_if(kept).alias("rows_kept"),
        F.min(F.when(kept, F.col("trading_date"))).alias("first_date"),
        F.max(F.when(kept, F.col("trading_date"))).alias("last_date"),
        F.approx_count_distinct(F.when(kept, F.col("asset_id")), rsd).alias("approx_assets_kept"),
    )
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    return s.select(
        raw_rows.alias("raw_rows"), "bars_loaded",
        (F.col("bars_loaded") - F.col("rows_kept")).alias("rows_dropped"),
        "rows_kept", "first_date", "last_date",
        F.col("approx_assets_kept").cast("double").alias("approx_assets_kept"))


def asset_coverage(dataset: DataFrame) -> DataFrame:
    """Per asset: rows contributed, date range and share of up labels."""
    return dataset.groupBy("asset_id", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.avg("target_next_direction").alias("up_share"),
    ).select("asset_id", "symbol", "n_rows", "first_date", "last_date", "up_share")


def label_balance(dataset: DataFrame) -> DataFrame:
    """Per trading date: rows, up labels and their share."""
    return dataset.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("target_next_direction").cast("bigint").alias("n_up"),
    ).withColumn("up_share", F.col("n_up") / F.col("n_rows"))
