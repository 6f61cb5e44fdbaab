"""Writers: datasets, models' companion tables and replaced tables.

Tables are replaced by writing a complete new copy to a fresh location and
reading from there; a path is never overwritten while it is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_dataset(df: DataFrame, path: str, sort_by=("asset_id", "trading_date")) -> None:
    """Overwrite a Parquet dataset, rows stored in (asset, date) order."""
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
