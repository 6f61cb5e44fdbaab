"""Chronological train/test split and the model's feature matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEST_FRACTION = 0.15

# The model's inputs, in the order that is part of the model's contract.
FEATURE_COLUMNS = [
    "return_1d", "return_5d", "return_10d", "return_20d",
    "price_vs_ma20", "volatility_5d", "volatility_20d",
    "volume_change_1d", "volume_vs_avg", "rsi_14", "high_low_range",
    "market_return_1d", "sector_return_1d",
    "relative_return_vs_market", "relative_return_vs_sector",
]
# Volume can be missing on live snapshots; these two fall back to 0 (no signal).
VOLUME_FEATURES = ["volume_change_1d", "volume_vs_avg"]
REQUIRED_FEATURES = [c for c in FEATURE_COLUMNS if c not in VOLUME_FEATURES]
LABEL = "target_next_direction"
RETURN = "target_next_return"


def split_date(dataset: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """One row: the date at zero-based index floor(N * (1 - f)) of the N sorted
    distinct dates, with n_dates and split_index.

    Counts distinct dates, not rows. The ordered window runs over the
    distinct-date table only, whose size is bounded by the calendar.
    """
    dates = dataset.select("trading_date").distinct()
    ordered = Window.orderBy("trading_date")
    everything = Window.partitionBy()
    ranked = dates.select(
        "trading_date",
        (F.row_number().over(ordered) - 1).alias("idx"),
        F.count(F.lit(1)).over(everything).alias("n"))
    target = F.floor(F.col("n") * F.lit(1.0 - test_fraction))
    picked = ranked.where(F.col("idx") == target).agg(
        F.max("trading_date").alias("split_date"),
        F.max("n").alias("n_dates"),
        F.max("idx").alias("split_index"))
    return picked.select(
        "split_date",
        F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
        F.coalesce("split_index", F.lit(0)).cast("bigint").alias("split_index"))


def side_column(split_day: Column) -> Column:
    """'train' before the split date, 'test' on or after it."""
    return F.when(F.col("trading_date") < split_day, F.lit("train")).otherwise(F.lit("test"))


def time_split(dataset: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Tag every row with its side; the split date arrives as a scalar subquery."""
    day = split_date(dataset, test_fraction).select("split_date").scalar()
    return dataset.withColumn("side", side_column(day))


def split_summary(sided: DataFrame, split_day: Column) -> DataFrame:
    """Two rows (train, test): split date, row count and date range per side."""
    is_train = F.col("side") == "train"
    is_test = F.col("side") == "test"
    s = sided.agg(
        F.count_if(is_train).alias("train_n"),
        F.min(F.when(is_train, F.col("trading_date"))).alias("train_first"),
        F.max(F.when(is_train, F.col("trading_date"))).alias("train_last"),
        F.count_if(is_test).alias("test_n"),
        F.min(F.when(is_test, F.col("trading_date"))).alias("test_first"),
        F.max(F.when(is_test, F.col("trading_date"))).alias("test_last"),
    )
    rows = s.selectExpr(
        "stack(2, 'train', train_n, train_first, train_last, "
        "'test', test_n, test_first, test_last) AS (side, n_rows, first_date, last_date)")
    return rows.select("side", split_day.alias("split_date"),
                       F.col("n_rows").cast("bigint").alias("n_rows"), "first_date", "last_date")


def fill_neutral(df: DataFrame, columns=VOLUME_FEATURES) -> DataFrame:
    """Missing volume features mean "no unusual volume": set them to 0."""
    return df.fillna(0.0, subset=list(columns))


def all_present(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_features(df: DataFrame, required=REQUIRED_FEATURES) -> DataFrame:
    """Keep rows that have every required feature."""
    return df.where(all_present(required))


def usable_rows(df: DataFrame) -> DataFrame:
    """Volume features filled with 0, then rows lacking any other feature dropped."""
    return require_features(fill_neutral(df))


def feature_matrix(sided: DataFrame, features=FEATURE_COLUMNS, label: str = LABEL) -> DataFrame:
    """(asset_id, trading_date, side, features array<double>, label) per usable row."""
    usable = usable_rows(sided)
    return usable.select(
        "asset_id", "trading_date", "side",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("int").alias("label"))


def feature_matrix_report(sided: DataFrame) -> DataFrame:
    """Per side: rows before the feature check, rows kept and rows dropped."""
    filled = fill_neutral(sided)
    ok = all_present(REQUIRED_FEATURES)
    return filled.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_kept"),
        F.count_if(~ok).alias("n_dropped"))
