"""Newest-landing selection and keep-first reductions.

Landed series are re-delivered and revised.  The current version of a series
is the rows of its newest landing; a month listed twice in that landing takes
its last line.  Both choices are aggregations (a ``max`` over a struct that
orders by landing, then line), so they combine map-side and a hot series never
gathers its raw rows into one task: the window that follows runs over at most
one row per series and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_landing(
    rows: DataFrame,
    series: Sequence[str],
    period: Sequence[str],
    values: Sequence[str],
    landed_col: str = "landed_at",
    landing_cols: Sequence[str] = ("file",),
    line_col: str = "line_no",
) -> DataFrame:
    """Rows of each series' newest landing, one per period.

    A landing is ``(landed_col, *landing_cols)``; the greatest ``landed_col``
    wins (ties broken by the landing columns).  Within the chosen landing the
    greatest ``line_col`` wins per period.  Output: series, period, values and
    the landing columns, plus ``line_col``.
    """
    landing = [landed_col, *landing_cols]
    best = F.max(F.struct(*[F.col(c) for c in (*landing, line_col, *values)])).alias("_best")
    per_period = rows.groupBy(*series, *period).agg(best)
    newest = F.max(F.struct(*[F.col(f"_best.{c}") for c in landing])).over(Window.partitionBy(*series))
    return (
        per_period.withColumn("_newest", newest)
        .filter(F.struct(*[F.col(f"_best.{c}") for c in landing]) == F.col("_newest"))
        .select(*series, *period, *[F.col(f"_best.{c}").alias(c) for c in (*landing, line_col, *values)])
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row that sorts first by ``order``.

    An aggregation (``min`` of a struct led by the order columns), not a window,
    so it combines map-side.
    """
    first = F.min(F.struct(*[F.col(c) for c in (*order, *columns)])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *columns)])
