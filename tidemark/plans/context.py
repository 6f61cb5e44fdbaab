"""Shared inputs of the market jobs: tables, as-of date and join strategy.

``MarketData`` reads the tables under one folder and answers the few
driver-side questions a plan needs before it is built: the default as-of
date (the latest trading date delivered), and whether the asset dimension
and the (date, sector) means table are small enough to broadcast. Those
answers come from one cheap aggregate over the ``trading_date`` column of
the price log and one over the asset dimension.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as bar_ops
from tidemark.operators import cross_section as xs
from tidemark.operators import indicators
from tidemark.sources.tables import ASSET_COLUMNS, MarketTables

DEFAULT_LOOKBACK_DAYS = 180


class MarketData:
    """The market tables of one folder plus the plan decisions derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str,
                 asset_broadcast_rows: int = bar_ops.DEFAULT_BROADCAST_ROWS,
                 means_broadcast_rows: int = xs.DEFAULT_MEANS_BROADCAST_ROWS):
        self.spark = spark
        self.tables = MarketTables(spark, data_dir)
        self.asset_broadcast_rows = asset_broadcast_rows
        self.means_broadcast_rows = means_broadcast_rows

    # -- raw tables -------------------------------------------------------
    def raw_prices(self) -> DataFrame:
        return self.tables.asset_prices()

    def assets(self) -> DataFrame:
        return self.tables.assets()

    # -- profile ----------------------------------------------------------
    @cached_property
    def _price_profile(self) -> tuple[dt.date | None, int]:
        row = self.raw_prices().agg(
            F.max("trading_date").alias("d"),
            F.count_distinct("trading_date").alias("n")).first()
        return row["d"], int(row["n"] or 0)

    @cached_property
    def _asset_profile(self) -> tuple[int, int]:
        row = self.assets().agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("sector").alias("s")).first()
        return int(row["n"] or 0), int(row["s"] or 0)

    @property
    def latest_date(self) -> dt.date | None:
        """The greatest trading date in the price log (the default as-of)."""
        return self._price_profile[0]

    def resolve_as_of(self, as_of: dt.date | str | None) -> dt.date | None:
        if as_of is None:
            return self.latest_date
        return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of

    @property
    def broadcast_assets(self) -> bool:
        return self._asset_profile[0] <= self.asset_broadcast_rows

    @property
    def broadcast_means(self) -> bool:
        return self.means_fit(self._price_profile[1])

    def means_fit(self, n_dates: int) -> bool:
        """Whether the daily means of so many dates are few enough to broadcast."""
        return xs.means_row_bound(n_dates, self._asset_profile[1]) <= self.means_broadcast_rows

    # -- bars -------------------------------------------------------------
    def bars(self, as_of: dt.date | str | None = None, lookback_days: int | None = None,
             value_columns: list[str] | None = None) -> DataFrame:
        """Current bars, optionally limited to dates on or before as_of and to a
        calendar lookback ending there. Date filters are applied to the raw
        log, where they reach the Parquet scan."""
        raw = self.raw_prices()
        if lookback_days is not None:
            raw = bar_ops.lookback_window(raw, as_of, lookback_days)
        elif as_of is not None:
            raw = bar_ops.until(raw, as_of)
        return self.current(raw, value_columns)

    def current(self, raw: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
        """The current bars among the given delivered versions."""
        return bar_ops.current_bars(raw, value_columns)

    def with_assets(self, df: DataFrame, attributes: list[str] | None = None,
                    keep_id: bool = False) -> DataFrame:
        attrs = attributes if attributes is not None else ASSET_COLUMNS[1:]
        return bar_ops.attach_assets(df, self.assets(), attrs, keep_id=keep_id,
                                     broadcast=self.broadcast_assets)

    def feature_table(self, as_of: dt.date | str | None = None,
                      lookback_days: int | None = None, by_range: bool = False) -> DataFrame:
        """Every current bar with the 18 per-asset features, the asset
        attributes (with ``id``) and the four cross-sectional columns.

        With by_range the bars are dealt out by ranges of asset ids. Each range is sorted for the
        windows anyway, so ordering the result by asset and date then moves and sorts nothing again,
        unless the daily means are too many to broadcast."""
        bars = self.bars(as_of, lookback_days)
        feats = indicators.compute_features(bars.repartitionByRange("asset_id") if by_range else bars)
        enriched = self.with_assets(feats, keep_id=True)
        return xs.add_cross_sectional_features(enriched, broadcast=self.broadcast_means)
