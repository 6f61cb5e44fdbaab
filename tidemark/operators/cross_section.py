"""Cross-sectional features: market and sector mean returns per trading date.

The means are computed with a grouped aggregate, not a window over each
date: Spark pre-aggregates (sum, count) map-side, so only one small partial
row per (task, date, sector) is shuffled, however many assets trade on a
date. The resulting table has one row per (date, sector) - its size follows
the calendar and the sector list, not the number of assets - and is joined
back to the bars, broadcast when its checked size bound allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ratio

CROSS_SECTIONAL_FEATURES = [
    "market_return_1d", "sector_return_1d",
    "relative_return_vs_market", "relative_return_vs_sector",
]

# Largest (date, sector) means table that is broadcast to the bars.
DEFAULT_MEANS_BROADCAST_ROWS = 5_000_000
# Keys that the bars of one date and sector are dealt out to in a join without a broadcast.
JOIN_SALTS = 16


def market_daily_return(df: DataFrame, ret: str = "return_1d") -> DataFrame:
    """Equal-weighted mean return per date over every bar with a return."""
    return df.groupBy("trading_date").agg(
        F.avg(ret).alias("market_return_1d"), F.count(ret).alias("n_returns"))


def sector_daily_return(df: DataFrame, ret: str = "return_1d") -> DataFrame:
    """Equal-weighted mean return per (date, sector); a NULL sector has no mean."""
    return (df.where(F.col("sector").isNotNull())
            .groupBy("trading_date", "sector")
            .agg(F.avg(ret).alias("sector_return_1d"), F.count(ret).alias("n_returns")))


def daily_means(df: DataFrame, ret: str = "return_1d") -> DataFrame:
    """(trading_date, sector, market_return_1d, sector_return_1d) for every
    (date, sector) present, the NULL sector included with a NULL sector mean.

    Market means are re-derived from the per-sector partial sums, so the
    bars are aggregated once for both.
    """
    parts = df.groupBy("trading_date", "sector").agg(
        F.sum(ret).alias("_sum"), F.count(ret).alias("_n"))
    by_date = Window.partitionBy("trading_date")
    return parts.select(
        "trading_date", "sector",
        ratio(F.sum("_sum").over(by_date), F.sum("_n").over(by_date)).alias("market_return_1d"),
        F.when(F.col("sector").isNotNull(), ratio("_sum", "_n")).alias("sector_return_1d"),
    )


def means_row_bound(n_dates: int, n_sectors: int) -> int:
    """Upper bound on the rows of ``daily_means``: every date with every
    sector plus the NULL sector."""
    return n_dates * (n_sectors + 1)


def attach_daily_means(df: DataFrame, broadcast: bool, ret: str = "return_1d", salts: int = JOIN_SALTS) -> DataFrame:
    """Join each row to its date's market mean and its (date, sector) mean.

    The sector key matches NULL to NULL so that bars without a sector still
    receive the market mean; their sector mean is NULL by construction. Without a broadcast, the assets of
    a date and sector are dealt out to ``salts`` keys, each with its own copy of
    the means, so that no task receives all bars of a very large sector.
    """
    means = daily_means(df, ret).withColumnsRenamed(
        {"trading_date": "_m_date", "sector": "_m_sector"})
    if broadcast:
        cond = (df["trading_date"] == means["_m_date"]) & df["sector"].eqNullSafe(means["_m_sector"])
        return df.join(F.broadcast(means), cond, "left").drop("_m_date", "_m_sector")
    means = means.withColumn("_m_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    bars = df.withColumn("_salt", F.pmod(F.hash("asset_id"), F.lit(salts)))
    cond = ((bars["trading_date"] == means["_m_date"]) & bars["sector"].eqNullSafe(means["_m_sector"])
            & (bars["_salt"] == means["_m_salt"]))
    return bars.join(means.hint("merge"), cond, "left").drop("_m_date", "_m_sector", "_m_salt", "_salt")


def relative_return_columns(ret: str = "return_1d") -> dict[str, Column]:
    return {
        "relative_return_vs_market": F.col(ret) - F.col("market_return_1d"),
        "relative_return_vs_sector": F.col(ret) - F.col("sector_return_1d"),
    }


def add_cross_sectional_features(df: DataFrame, broadcast: bool = True) -> DataFrame:
    """Add the market and sector means and the two relative returns.

    The means are taken over every row of ``df`` - warm-up bars, last bars
    and assets without a dimension row included - so callers filter after.
    """
    return attach_daily_means(df, broadcast).withColumns(relative_return_columns())
