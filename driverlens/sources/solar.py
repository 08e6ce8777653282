"""The monthly irradiance series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.functions.calendar import month_start


def solar_by_month(solar: DataFrame, value_col: str = "solar_W_m2") -> DataFrame:
    """One value per listed month: NaN counts as missing, revised listings are averaged."""
    value = F.col(value_col)
    return (
        solar.filter(F.col("month").between(1, 12))
        .withColumn(value_col, F.when(~F.isnan(value), value))
        .groupBy("year", "month")
        .agg(F.avg(value_col).alias(value_col))
        .withColumn("date", month_start("year", "month"))
        .select("year", "month", "date", value_col)
    )
