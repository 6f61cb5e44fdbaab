"""Per-asset technical indicators over each asset's current-bar series.

Every indicator is a window over ``partitionBy(asset_id).orderBy(trading_date)``
with row frames, so offsets count bars rather than calendar days. All windows
share one partitioning and one sort: Spark shuffles the bars by asset once
and evaluates the stacked window expressions on the sorted partitions.

Rolling values are defined only over complete windows (n non-null inputs),
and every ratio is NULL on a NULL or zero denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    asset_window, change, full_mean, full_stddev, positive_part, ratio,
)

RETURN_PERIODS = (1, 5, 10, 20)
MA_WINDOWS = (5, 10, 20, 50)
VOLATILITY_WINDOWS = (5, 20)
RSI_WINDOW = 14
VOLUME_WINDOW = 20

# The eighteen per-asset columns, in dataset order.
PER_ASSET_FEATURES = [
    "return_1d", "return_5d", "return_10d", "return_20d",
    "ma_5", "ma_10", "ma_20", "ma_50", "price_vs_ma20",
    "volatility_5d", "volatility_20d",
    "volume_change_1d", "volume_ma_20", "volume_vs_avg",
    "rsi_14", "high_low_range", "target_next_return", "target_next_direction",
]

CLOSE = "close_price"


def returns(df: DataFrame, periods: Sequence[int] = RETURN_PERIODS) -> DataFrame:
    """return_{n}d = close / close n bars earlier - 1."""
    w = asset_window()
    return df.withColumns({
        f"return_{n}d": change(CLOSE, F.lag(CLOSE, n).over(w)) for n in periods})


def moving_averages(df: DataFrame, windows: Sequence[int] = MA_WINDOWS) -> DataFrame:
    """ma_{n} = mean of the last n closes including the current one (full windows)."""
    w = asset_window()
    return df.withColumns({f"ma_{n}": full_mean(CLOSE, w, n) for n in windows})


def price_vs_ma(df: DataFrame, n: int = 20) -> DataFrame:
    """price_vs_ma{n} = close / ma_n - 1."""
    w = asset_window()
    return df.withColumn(f"price_vs_ma{n}", change(CLOSE, full_mean(CLOSE, w, n)))


def volatility(df: DataFrame, windows: Sequence[int] = VOLATILITY_WINDOWS,
               return_col: str = "return_1d") -> DataFrame:
    """volatility_{n}d = sample standard deviation of the last n one-bar returns."""
    w = asset_window()
    if return_col not in df.columns:
        df = returns(df, (1,))
    return df.withColumns({f"volatility_{n}d": full_stddev(return_col, w, n) for n in windows})


def volume_change(df: DataFrame, n: int = 1) -> DataFrame:
    """volume_change_{n}d = volume / volume n bars earlier - 1."""
    w = asset_window()
    return df.withColumn(f"volume_change_{n}d", change("volume", F.lag("volume", n).over(w)))


def volume_ma(df: DataFrame, n: int = VOLUME_WINDOW) -> DataFrame:
    """volume_ma_{n} = mean of the last n volumes (full windows)."""
    return df.withColumn(f"volume_ma_{n}", full_mean("volume", asset_window(), n))


def volume_vs_avg(df: DataFrame, n: int = VOLUME_WINDOW) -> DataFrame:
    """volume / its n-bar mean (which includes the current bar) - 1."""
    return df.withColumn("volume_vs_avg", change("volume", full_mean("volume", asset_window(), n)))


def rsi_expr(gain, loss):
    """100 - 100 / (1 + gain / loss): 100 when only gains, NULL when flat."""
    return (F.when(loss == 0, F.when(gain > 0, F.lit(100.0)))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)))


def rsi(df: DataFrame, n: int = RSI_WINDOW) -> DataFrame:
    """rsi_{n} from *simple* n-bar means of gains and losses (not Wilder's smoothing)."""
    w = asset_window()
    delta = F.col(CLOSE) - F.lag(CLOSE, 1).over(w)
    staged = df.withColumn("_delta", delta)
    gain = full_mean(positive_part("_delta"), w, n)
    loss = full_mean(positive_part(-F.col("_delta")), w, n)
    # Both means need all n deltas; count on the delta itself guards both.
    complete = F.count("_delta").over(w.rowsBetween(-(n - 1), 0)) == n
    return staged.withColumn(f"rsi_{n}", F.when(complete, rsi_expr(gain, loss))).drop("_delta")


def high_low_range(df: DataFrame) -> DataFrame:
    """(high - low) / close."""
    return df.withColumn("high_low_range", ratio(F.col("high_price") - F.col("low_price"), CLOSE))


def next_return(df: DataFrame) -> DataFrame:
    """target_next_return = next bar's close / close - 1 (NULL on the last bar)."""
    w = asset_window()
    return df.withColumn("target_next_return", change(F.lead(CLOSE, 1).over(w), CLOSE))


def next_direction(df: DataFrame) -> DataFrame:
    """target_next_direction = 1 if the next return is positive, else 0 (never NULL)."""
    if "target_next_return" not in df.columns:
        df = next_return(df)
    return df.withColumn(
        "target_next_direction",
        F.when(F.col("target_next_return") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"))


def compute_features(bars: DataFrame) -> DataFrame:
    """Add all eighteen per-asset columns to current bars, in dataset order.

    Two layers of window expressions: the first reads the bars, the second
    reads first-layer outputs (returns for volatility, deltas for RSI). Both
    layers use the same window spec, so the plan has one shuffle and one sort.
    """
    w = asset_window()
    close = F.col(CLOSE)
    layer1 = bars.withColumns({
        **{f"return_{n}d": change(close, F.lag(close, n).over(w)) for n in RETURN_PERIODS},
        **{f"ma_{n}": full_mean(close, w, n) for n in MA_WINDOWS},
        "volume_change_1d": change("volume", F.lag("volume", 1).over(w)),
        "volume_ma_20": full_mean("volume", w, VOLUME_WINDOW),
        "_delta": close - F.lag(close, 1).over(w),
        "high_low_range": ratio(F.col("high_price") - F.col("low_price"), close),
        "target_next_return": change(F.lead(close, 1).over(w), close),
    })
    gain = full_mean(positive_part("_delta"), w, RSI_WINDOW)
    loss = full_mean(positive_part(-F.col("_delta")), w, RSI_WINDOW)
    complete = F.count("_delta").over(w.rowsBetween(-(RSI_WINDOW - 1), 0)) == RSI_WINDOW
    layer2 = layer1.withColumns({
        "price_vs_ma20": change(close, F.col("ma_20")),
        **{f"volatility_{n}d": full_stddev("return_1d", w, n) for n in VOLATILITY_WINDOWS},
        "volume_vs_avg": change("volume", F.col("volume_ma_20")),
        "rsi_14": F.when(complete, rsi_expr(gain, loss)),
        "target_next_direction": F.when(F.col("target_next_return") > 0, F.lit(1))
                                  .otherwise(F.lit(0)).cast("int"),
    })
    return layer2.select(*bars.columns, *PER_ASSET_FEATURES)
