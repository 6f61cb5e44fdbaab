"""Column expressions shared by the indicator, feature and report operators.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means "missing" in delivered data; Spark treats it as a number."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either side is NULL or den is zero."""
    return F.try_divide(col(num), col(den))


def change(current: str | Column, base: str | Column) -> Column:
    """Relative change current / base - 1, NULL on a NULL or zero base."""
    return ratio(current, base) - F.lit(1.0)


def asset_window(partition: str = "asset_id", order: str = "trading_date") -> WindowSpec:
    """One asset's series in date order; offsets count bars, not days."""
    return Window.partitionBy(partition).orderBy(order)


def trailing(spec: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n - 1 rows before it."""
    return spec.rowsBetween(-(n - 1), Window.currentRow)


def full_window(agg, c: str | Column, spec: WindowSpec, n: int) -> Column:
    """``agg(c)`` over the trailing n rows, only when all n values are non-null.

    Spark's windowed aggregates skip NULLs and accept partial frames; rolling
    indicators here are defined only over complete windows.
    """
    frame = trailing(spec, n)
    return F.when(F.count(col(c)).over(frame) == n, agg(col(c)).over(frame))


def full_mean(c: str | Column, spec: WindowSpec, n: int) -> Column:
    return full_window(F.avg, c, spec, n)


def full_stddev(c: str | Column, spec: WindowSpec, n: int) -> Column:
    return full_window(F.stddev_samp, c, spec, n)


def positive_part(c: str | Column) -> Column:
    """max(c, 0) that keeps NULL as NULL (``greatest`` would turn it into 0)."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c > 0, c).otherwise(F.lit(0.0))
