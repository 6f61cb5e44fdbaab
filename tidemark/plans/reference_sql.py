"""Building blocks of the DuckDB reference SQL that tests compare queries with.

Each query module states its own reference SQL as top-level constants built
from these common table expressions. They restate the semantics in plain
SQL over views named like the tables: assets, asset_prices, insights and
insight_factors.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# Current bars: the latest-delivered version per (asset_id, trading_date), NaN as NULL.
CURRENT_BARS_CTE = f"""cur AS (
  SELECT asset_id, trading_date,
         {_nn('open_price')}, {_nn('high_price')}, {_nn('low_price')},
         {_nn('close_price')}, {_nn('adjusted_close')}, {_nn('volume')}
  FROM asset_prices
  QUALIFY row_number() OVER (PARTITION BY asset_id, trading_date ORDER BY updated_at DESC) = 1
)"""


def _frame(n: int) -> str:
    return (f"(PARTITION BY asset_id ORDER BY trading_date "
            f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)")


W = "(PARTITION BY asset_id ORDER BY trading_date)"


def _full(agg: str, c: str, n: int) -> str:
    return f"CASE WHEN count({c}) OVER {_frame(n)} = {n} THEN {agg}({c}) OVER {_frame(n)} END"


def features_ctes(source: str = "cur", p: str = "") -> str:
    """CTEs f1, f2 and feat (names prefixed by p) with the 18 per-asset features of ``source``."""
    return f"""{p}f1 AS (
  SELECT *,
    close_price / NULLIF(lag(close_price, 1) OVER {W}, 0) - 1 AS return_1d,
    close_price / NULLIF(lag(close_price, 5) OVER {W}, 0) - 1 AS return_5d,
    close_price / NULLIF(lag(close_price, 10) OVER {W}, 0) - 1 AS return_10d,
    close_price / NULLIF(lag(close_price, 20) OVER {W}, 0) - 1 AS return_20d,
    {_full('avg', 'close_price', 5)} AS ma_5,
    {_full('avg', 'close_price', 10)} AS ma_10,
    {_full('avg', 'close_price', 20)} AS ma_20,
    {_full('avg', 'close_price', 50)} AS ma_50,
    volume / NULLIF(lag(volume, 1) OVER {W}, 0) - 1 AS volume_change_1d,
    {_full('avg', 'volume', 20)} AS volume_ma_20,
    close_price - lag(close_price, 1) OVER {W} AS d,
    (high_price - low_price) / NULLIF(close_price, 0) AS high_low_range,
    lead(close_price, 1) OVER {W} / NULLIF(close_price, 0) - 1 AS target_next_return
  FROM {source}
), {p}f2 AS (
  SELECT *,
    close_price / NULLIF(ma_20, 0) - 1 AS price_vs_ma20,
    {_full('stddev_samp', 'return_1d', 5)} AS volatility_5d,
    {_full('stddev_samp', 'return_1d', 20)} AS volatility_20d,
    volume / NULLIF(volume_ma_20, 0) - 1 AS volume_vs_avg,
    CASE WHEN count(d) OVER {_frame(14)} = 14
         THEN avg(CASE WHEN d > 0 THEN d ELSE 0 END) OVER {_frame(14)} END AS gain,
    CASE WHEN count(d) OVER {_frame(14)} = 14
         THEN avg(CASE WHEN d < 0 THEN -d ELSE 0 END) OVER {_frame(14)} END AS loss
  FROM {p}f1
), {p}feat AS (
  SELECT asset_id, trading_date, open_price, high_price, low_price, close_price,
    adjusted_close, volume, return_1d, return_5d, return_10d, return_20d,
    ma_5, ma_10, ma_20, ma_50, price_vs_ma20, volatility_5d, volatility_20d,
    volume_change_1d, volume_ma_20, volume_vs_avg,
    CASE WHEN loss = 0 THEN (CASE WHEN gain > 0 THEN 100.0 END)
         ELSE 100 - 100 / (1 + gain / loss) END AS rsi_14,
    high_low_range, target_next_return,
    CAST(CASE WHEN target_next_return > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_next_direction
  FROM {p}f2
)"""


def cross_section_ctes(source: str = "feat", p: str = "") -> str:
    """CTEs xa (features + assets with id) and xs (+ the four cross-sectional columns),
    names prefixed by p."""
    return f"""{p}xa AS (
  SELECT f.*, a.id, a.symbol, a.sector, a.industry, a.country
  FROM {source} f LEFT JOIN assets a ON f.asset_id = a.id
), {p}mkt AS (
  SELECT trading_date, avg(return_1d) AS market_return_1d FROM {p}xa GROUP BY trading_date
), {p}sec AS (
  SELECT trading_date, sector, avg(return_1d) AS sector_return_1d
  FROM {p}xa WHERE sector IS NOT NULL GROUP BY trading_date, sector
), {p}xs AS (
  SELECT x.*, m.market_return_1d, s.sector_return_1d,
         x.return_1d - m.market_return_1d AS relative_return_vs_market,
         x.return_1d - s.sector_return_1d AS relative_return_vs_sector
  FROM {p}xa x LEFT JOIN {p}mkt m ON x.trading_date = m.trading_date
  LEFT JOIN {p}sec s ON x.trading_date = s.trading_date AND x.sector = s.sector
)"""


FEATURE_COLUMNS_SQL = """asset_id, trading_date, open_price, high_price, low_price, close_price,
  adjusted_close, volume, return_1d, return_5d, return_10d, return_20d, ma_5, ma_10, ma_20,
  ma_50, price_vs_ma20, volatility_5d, volatility_20d, volume_change_1d, volume_ma_20,
  volume_vs_avg, rsi_14, high_low_range, target_next_return, target_next_direction"""

DATASET_COLUMNS_SQL = FEATURE_COLUMNS_SQL + """, id, symbol, sector, industry, country,
  market_return_1d, sector_return_1d, relative_return_vs_market, relative_return_vs_sector"""

# Training dataset: the cross-sectional feature table with complete history and a target.
DATASET_CTE = f"""ds AS (
  SELECT {DATASET_COLUMNS_SQL} FROM xs
  WHERE ma_50 IS NOT NULL AND volatility_20d IS NOT NULL AND target_next_return IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DATASET_PREFIX = with_ctes(CURRENT_BARS_CTE, features_ctes(), cross_section_ctes(), DATASET_CTE)


def lookback_ctes(as_of_sql: str | None = None, days: int = 180, p: str = "lb") -> str:
    """CTEs {p}params (as_of, default the latest trading date) and {p}bars: the
    current bars inside the calendar lookback ending on as_of."""
    as_of = as_of_sql or "(SELECT max(trading_date) FROM asset_prices)"
    return f"""{p}params AS (SELECT CAST({as_of} AS DATE) AS as_of
), {p}bars AS (
  SELECT cur.* FROM cur, {p}params
  WHERE cur.trading_date BETWEEN {p}params.as_of - {days} AND {p}params.as_of
)"""


def scoring_ctes(p: str = "lb") -> str:
    """CTEs {p}latest (each asset's latest lookback row, volume features filled)
    and {p}score (eligible rows) over the lookback CTEs with the same prefix."""
    return f"""{p}latest AS (
  SELECT asset_id, symbol, sector, trading_date, return_1d, return_5d, return_10d, return_20d,
    price_vs_ma20, volatility_5d, volatility_20d, coalesce(volume_change_1d, 0.0) AS volume_change_1d,
    coalesce(volume_vs_avg, 0.0) AS volume_vs_avg, rsi_14, high_low_range, market_return_1d,
    sector_return_1d, relative_return_vs_market, relative_return_vs_sector
  FROM {p}xs QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY trading_date DESC) = 1
), {p}score AS (
  SELECT * FROM {p}latest
  WHERE return_1d IS NOT NULL AND return_5d IS NOT NULL AND return_10d IS NOT NULL
    AND return_20d IS NOT NULL AND price_vs_ma20 IS NOT NULL AND volatility_5d IS NOT NULL
    AND volatility_20d IS NOT NULL AND rsi_14 IS NOT NULL AND high_low_range IS NOT NULL
    AND market_return_1d IS NOT NULL AND sector_return_1d IS NOT NULL
    AND relative_return_vs_market IS NOT NULL AND relative_return_vs_sector IS NOT NULL
)"""


def scoring_prefix(as_of_sql: str | None = None, p: str = "lb") -> str:
    """WITH clause ending in {p}score: the scoring features as of a date."""
    return with_ctes(CURRENT_BARS_CTE, lookback_ctes(as_of_sql, p=p),
                     features_ctes(f"{p}bars", p=p), cross_section_ctes(f"{p}feat", p=p),
                     scoring_ctes(p))
