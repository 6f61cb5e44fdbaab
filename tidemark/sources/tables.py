"""Declared schemas and readers for the market tables.

Every reader applies a declared schema, so a drifted file fails at the
boundary instead of deep inside a job, and selects only the columns a job
needs so that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_VALUE_COLUMNS = [
    "open_price", "high_price", "low_price", "close_price", "adjusted_close", "volume",
]
BAR_COLUMNS = ["asset_id", "trading_date", *BAR_VALUE_COLUMNS]
ASSET_COLUMNS = ["id", "symbol", "sector", "industry", "country"]

ASSETS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("exchange", T.StringType()),
])

ASSET_PRICES_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType(), False),
    T.StructField("trading_date", T.DateType(), False),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("adjusted_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("source", T.StringType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
])

INSIGHTS_SCHEMA = T.StructType([
    T.StructField("insight_id", T.StringType(), False),
    T.StructField("asset_id", T.LongType(), False),
    T.StructField("insight_type", T.StringType(), False),
    T.StructField("event_date", T.DateType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
])

INSIGHT_FACTORS_SCHEMA = T.StructType([
    T.StructField("factor_id", T.LongType(), False),
    T.StructField("insight_id", T.StringType(), False),
    T.StructField("factor_type", T.StringType(), False),
    T.StructField("factor_name", T.StringType(), False),
    T.StructField("factor_value", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("explanation", T.StringType()),
])

SCHEMAS = {
    "assets": ASSETS_SCHEMA,
    "asset_prices": ASSET_PRICES_SCHEMA,
    "insights": INSIGHTS_SCHEMA,
    "insight_factors": INSIGHT_FACTORS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema, optionally projected."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


_OPS = {
    "eq": lambda c, v: c == v,
    "neq": lambda c, v: c != v,
    "gt": lambda c, v: c > v,
    "gte": lambda c, v: c >= v,
    "lt": lambda c, v: c < v,
    "lte": lambda c, v: c <= v,
    "in": lambda c, v: c.isin(list(v)),
}


def scan_table(df: DataFrame, columns: Sequence[str] | None = None,
               filters: Iterable[tuple[str, str, object]] | None = None) -> DataFrame:
    """Project and filter a table with ANDed ``(column, op, value)`` triples.

    ``op`` is one of eq, neq, gt, gte, lt, lte, in. Filters are plain column
    predicates, so Catalyst pushes them into the Parquet or JDBC scan.
    """
    cond: Column | None = None
    for name, op, value in filters or ():
        if op not in _OPS:
            raise ValueError(f"unsupported filter operator {op!r}")
        term = _OPS[op](F.col(name), F.lit(value) if op != "in" else value)
        cond = term if cond is None else cond & term
    if cond is not None:
        df = df.where(cond)
    return df.select(*columns) if columns else df


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """The asset dimension with the five attributes the jobs use."""
    return read_table(spark, path, ASSETS_SCHEMA, ASSET_COLUMNS)


def read_asset_prices(spark: SparkSession, path: str) -> DataFrame:
    """The raw log of delivered bar versions, every column."""
    return read_table(spark, path, ASSET_PRICES_SCHEMA)


def read_insights(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INSIGHTS_SCHEMA)


def read_insight_factors(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INSIGHT_FACTORS_SCHEMA)


class MarketTables:
    """The four market tables stored under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def assets(self) -> DataFrame:
        return read_assets(self.spark, self.path("assets"))

    def asset_prices(self) -> DataFrame:
        return read_asset_prices(self.spark, self.path("asset_prices"))

    def insights(self) -> DataFrame:
        return read_insights(self.spark, self.path("insights"))

    def insight_factors(self) -> DataFrame:
        return read_insight_factors(self.spark, self.path("insight_factors"))
