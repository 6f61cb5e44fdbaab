"""Operators on daily bars: current versions, lookback, latest bar, assets.

The raw price table is a log of delivered versions (live snapshots,
end-of-day bars, corrections, backfills). Everything downstream works on
*current bars*: the latest-delivered version of each (asset, trading date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null
from tidemark.sources.tables import BAR_VALUE_COLUMNS

# Largest dimension table that joins may broadcast; above it they shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def normalize_prices(df: DataFrame) -> DataFrame:
    """Give a bar source the log's declared types: dates as dates, prices and
    volume as doubles, the asset id as a long.

    Sources such as a database may deliver decimals or text. A value that
    does not parse fails the job (whatever the session's ANSI setting)
    instead of turning into a silent NULL; a NULL stays NULL.
    """
    casts = {"asset_id": "bigint", "trading_date": "date",
             **{c: "double" for c in BAR_VALUE_COLUMNS}, "updated_at": "timestamp"}
    return df.withColumns({c: strict_cast(c, t) for c, t in casts.items() if c in df.columns})


def strict_cast(column: str, type_name: str):
    """CAST that raises on a malformed non-NULL value."""
    value = F.col(column).try_cast(type_name)
    bad = F.col(column).isNotNull() & value.isNull()
    message = F.concat(F.lit(f"malformed {column}: "), F.col(column).cast("string"))
    return F.when(bad, F.raise_error(message).cast(type_name)).otherwise(value)


def current_bars(raw: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """One row per (asset_id, trading_date): the version with the latest updated_at.

    Grouping on the full bar key spreads an asset with many snapshots over
    all its dates, and per-column ``max_by`` keeps fixed-width aggregation
    buffers, so Spark combines versions map-side with a hash aggregate
    before the shuffle. Identical repeats collapse; NaN becomes NULL.
    """
    cols = value_columns if value_columns is not None else BAR_VALUE_COLUMNS
    if not cols:
        return raw.select("asset_id", "trading_date").distinct()
    latest = raw.groupBy("asset_id", "trading_date").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in cols])
    return latest.select(
        "asset_id", "trading_date",
        *[nan_to_null(c).alias(c) if _is_double(raw, c) else F.col(c) for c in cols])


def _is_double(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def until(df: DataFrame, as_of: dt.date | str | None, column: str = "trading_date") -> DataFrame:
    """Rows dated on or before as_of (all rows when as_of is None)."""
    if as_of is None:
        return df
    return df.where(F.col(column) <= F.lit(as_of).cast("date"))


def lookback_window(df: DataFrame, as_of: dt.date | str, days: int = 180,
                    column: str = "trading_date") -> DataFrame:
    """Rows with as_of - days <= date <= as_of (calendar days, both ends kept).

    Applied to the raw version log before deduplication, the predicate is on
    the grouping key, so it is pushed into the Parquet scan.
    """
    end = F.lit(as_of).cast("date")
    return df.where(F.col(column).between(F.date_sub(end, days), end))


def latest_per_asset(df: DataFrame, order: str = "trading_date") -> DataFrame:
    """Each asset's most recent row, however old (top-1 per group)."""
    w = Window.partitionBy("asset_id").orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count against max_rows.

    The count of a stored dimension table comes from Parquet footers. Above
    the limit the join is left to the planner (shuffle join).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def attach_assets(bars: DataFrame, assets: DataFrame, attributes: list[str] | None = None,
                  keep_id: bool = False, broadcast: bool | None = None,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join asset attributes onto bars by asset id; unknown assets keep NULLs.

    ``assets`` carries ``id`` plus attributes. With keep_id the dimension's
    ``id`` column is kept (NULL when the asset has no row). ``broadcast``
    True or False states whether the dimension is known to be small; None
    checks its row count against max_broadcast_rows.
    """
    attrs = attributes if attributes is not None else [c for c in assets.columns if c != "id"]
    ids = [F.col("id").alias("_dim_id")] + ([F.col("id")] if keep_id else [])
    dim = assets.select(*ids, *attrs)
    if broadcast is None:
        dim = broadcast_if_small(dim, max_broadcast_rows)
    elif broadcast:
        dim = F.broadcast(dim)
    return bars.join(dim, bars["asset_id"] == dim["_dim_id"], "left").drop("_dim_id")
