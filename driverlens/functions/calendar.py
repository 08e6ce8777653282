"""Calendar expressions: first-of-month dates, month offsets, seasonal terms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; null for a year or month that makes no date."""
    y, m = _col(year), _col(month)
    valid = y.between(1, 9999) & m.between(1, 12)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return _col(year).cast("bigint") * 12 + _col(month) - 1


def months_since_origin_expr(year: Column | str, month: Column | str, origin_year: Column) -> Column:
    """``(year - origin_year) * 12 + month - 1``: January of the origin year is 0."""
    return ((_col(year) - origin_year) * 12 + _col(month) - 1).cast("int")


def cyclic(month: Column | str, period: int = 12) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*month/period``."""
    angle = F.lit(2 * math.pi) * _col(month) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
