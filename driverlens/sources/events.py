"""Volcanic event calendar: each event flags a run of months from its start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aerosol proxy levels for flagged and unflagged months.
AEROSOL_FLAGGED = 0.15
AEROSOL_BASELINE = 0.08


def event_months(events: DataFrame, start_col: str = "start_month", months_col: str = "months") -> DataFrame:
    """``(date, events)``: how many events cover each month they touch."""
    start = F.trunc(F.col(start_col), "month")
    last = F.add_months(start, F.col(months_col) - 1)
    return (
        events.filter(F.col(months_col) >= 1)
        .select(F.explode(F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).alias("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).cast("int").alias("events"))
    )


def flag_level(flag: Column, on: float = AEROSOL_FLAGGED, off: float = AEROSOL_BASELINE) -> Column:
    """Aerosol proxy from the event flag."""
    return F.when(flag == 1, F.lit(on)).otherwise(F.lit(off))


def flag_dates(dates: DataFrame, events: DataFrame, date_col: str = "date") -> DataFrame:
    """Attach ``events``, ``volcanic_flag`` and ``aerosol_AOD`` to a table of month dates.

    The event months are bounded by the calendar, so they are broadcast.
    """
    covered = event_months(events).withColumnRenamed("date", date_col)
    return (
        dates.join(F.broadcast(covered), date_col, "left")
        .withColumn("events", F.coalesce("events", F.lit(0)).cast("int"))
        .withColumn("volcanic_flag", (F.col("events") > 0).cast("int"))
        .withColumn("aerosol_AOD", flag_level(F.col("volcanic_flag")))
    )


def event_flags(spark, events: DataFrame, first: str = "1850-01-01", last: str = "2025-12-01") -> DataFrame:
    """Every month from ``first`` to ``last`` with its event count, flag and aerosol proxy."""
    months = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 MONTH"))).alias("date")
    )
    return flag_dates(months, events).select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        "events",
        "volcanic_flag",
        "aerosol_AOD",
    )
