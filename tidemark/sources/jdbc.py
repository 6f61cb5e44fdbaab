"""Relational-database sources: the asset and price tables over JDBC.

Reads are split into parallel partitions on a numeric or date column
between known bounds, so each executor fetches one range; the predicate
and column list of the caller are pushed into the generated SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.bars import normalize_prices
from tidemark.sources.tables import ASSET_COLUMNS, BAR_COLUMNS


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Read a database table, in ``num_partitions`` ranges of ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_assets_jdbc(spark: SparkSession, url: str, options: Mapping[str, str] | None = None,
                     **partitioning) -> DataFrame:
    """The asset dimension's five attributes from the database."""
    return read_jdbc(spark, url, "assets", options, **partitioning).select(*ASSET_COLUMNS)


def read_prices_jdbc(spark: SparkSession, url: str, first_date, last_date,
                     options: Mapping[str, str] | None = None, num_partitions: int = 64) -> DataFrame:
    """Price bars from the database, split by trading date into parallel ranges,
    with the log's declared types (malformed values fail the read)."""
    df = read_jdbc(spark, url, "asset_prices", options, partition_column="trading_date",
                   lower_bound=first_date, upper_bound=last_date, num_partitions=num_partitions)
    keep = [c for c in df.columns if c in (*BAR_COLUMNS, "source", "updated_at", "vwap", "trade_count")]
    return normalize_prices(df.select(*keep))
