"""Ordered operators over independent series.

Every function takes the series ``keys`` (partition) and ``order`` columns
explicitly; frames count rows, not calendar months, so a missing month is
stepped over.  Windows on the same keys and order share one exchange and sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], order: Sequence[str], descending: bool = False) -> WindowSpec:
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    return Window.partitionBy(*keys).orderBy(*cols) if keys else Window.orderBy(*cols)


def _past(keys, order, descending=False) -> WindowSpec:
    return ordered(keys, order, descending).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill_expr(col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The last non-null value at or before the row; leading nulls stay."""
    return F.last(col, ignorenulls=True).over(_past(keys, order))


def backward_fill_expr(col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """The first non-null value at or after the row, as a running window in reverse order."""
    return F.last(col, ignorenulls=True).over(_past(keys, order, descending=True))


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str], suffix: str = "") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": forward_fill_expr(c, keys, order) for c in cols})


def fill_gaps(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    default: float | None = None,
    suffix: str = "",
) -> DataFrame:
    """Forward fill, then backward fill, then ``default`` for what is left."""
    out = {}
    for c in cols:
        parts = [forward_fill_expr(c, keys, order), backward_fill_expr(c, keys, order)]
        if default is not None:
            parts.append(F.lit(float(default)))
        out[f"{c}{suffix}"] = F.coalesce(*parts)
    return df.withColumns(out)


def growth_expr(col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Change from the previous row; 0 on the first row or where either value is null."""
    return F.coalesce(F.col(col) - F.lag(col).over(ordered(keys, order)), F.lit(0.0))


def rolling_mean_expr(col: str, keys: Sequence[str], order: Sequence[str], n: int = 12) -> Column:
    """Trailing mean of the non-null values among this row and the ``n - 1`` before it."""
    return F.avg(col).over(ordered(keys, order).rowsBetween(1 - n, Window.currentRow))


def running_total_expr(col: str, keys: Sequence[str], order: Sequence[str], divisor: float = 1.0) -> Column:
    """Cumulative sum divided by ``divisor``; null on rows whose own value is null."""
    return F.when(F.col(col).isNotNull(), F.sum(col).over(_past(keys, order)) / F.lit(float(divisor)))


def position_expr(keys: Sequence[str], order: Sequence[str]) -> Column:
    """0-based row position within the series."""
    return F.row_number().over(ordered(keys, order)) - 1


def oscillation_expr(
    keys: Sequence[str], order: Sequence[str], amplitude: float = 0.15, period: float = 57.0, phase: float = 0.8
) -> Column:
    """``amplitude * sin(2*pi*t/period + phase)`` with ``t`` the 0-based row position."""
    t = position_expr(keys, order)
    return F.lit(amplitude) * F.sin(F.lit(2 * math.pi) * t / F.lit(float(period)) + F.lit(phase))
