"""Current series: the newest landing of every gas series and grid region.

Also the per-series reports built on them (fills, growth, smoothing, coverage,
the landing inventory).  All per-series windows partition by the series key
and run over one row per period, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driverlens.functions.calendar import month_index, month_start
from driverlens.operators.latest import newest_landing
from driverlens.operators.windows import (
    fill_gaps,
    forward_fill,
    growth_expr,
    rolling_mean_expr,
)
from driverlens.session import materialize
from driverlens.sources import gas, grid

GAS_SERIES = ["site", "gas"]
PERIOD = ["year", "month"]
LANDING = ["landed_at", "file"]
CURRENT_COLUMNS = ["site", "gas", "year", "month", "date", "value", "landed_at"]
# Output column of each gas in the aligned table.
GAS_COLUMNS = {"co2": "co2_ppm", "ch4": "ch4_ppb", "n2o": "n2o_ppb"}
CELL_NAME = r"\Acell_([0-9]+(?:\.[0-9]+)?)([NS])_[0-9]+(?:\.[0-9]+)?[EW]\z"
NEGLIGIBLE = 1e-9  # degrees; smaller results are rounding errors
SOURCE_PREFERENCE = ["primary", "fallback"]  # grid sources, preferred first


def current_from_parsed(parsed: DataFrame) -> DataFrame:
    """Newest landing per (site, gas); the last line wins for a repeated month."""
    newest = newest_landing(parsed, GAS_SERIES, PERIOD, ["value"])
    return newest.withColumn("date", month_start("year", "month")).select(*CURRENT_COLUMNS)


def current_gas_series(lines: DataFrame) -> DataFrame:
    """For each site and gas, the monthly series of its newest landed file.

    Exact re-deliveries do not change a max over (landing, line), so the
    line_id de-duplication shuffle is skipped here.
    """
    return current_from_parsed(gas.parse_gas_lines(lines, dedupe=False))


def align_gas_series(current: DataFrame) -> DataFrame:
    """One row per site and month with each gas as its own column (full outer alignment)."""
    return (
        current.groupBy("site", *PERIOD)
        .agg(*[F.max(F.when(F.col("gas") == g, F.col("value"))).alias(c) for g, c in GAS_COLUMNS.items()])
        .withColumn("date", month_start("year", "month"))
        .select("site", *PERIOD, "date", *GAS_COLUMNS.values())
    )


def regional_target_from_parsed(cells: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Newest landing per (region, source); the primary source when it has rows, else the fallback.

    ``origin`` names columns that tell where a value comes from, such as ``line_id``.
    """
    cells = cells.filter(F.col("source").isin(*SOURCE_PREFERENCE))
    extra = [c for c in origin if c not in LANDING]
    newest = newest_landing(cells, ["region", "source"], PERIOD, ["temp_anomaly_C", *extra])
    rank = F.array_position(F.array(*[F.lit(s) for s in SOURCE_PREFERENCE]), F.col("source"))
    preferred = F.min(rank).over(Window.partitionBy("region"))
    return (
        newest.withColumn("_rank", rank)
        .withColumn("_preferred", preferred)
        .filter(F.col("_rank") == F.col("_preferred"))
        .withColumn("date", month_start("year", "month"))
        .select("region", *PERIOD, "date", "temp_anomaly_C", "source", *origin)
    )


def regional_target(lines: DataFrame) -> DataFrame:
    """One monthly anomaly series per region, preferring the primary source."""
    return regional_target_from_parsed(grid.parse_grid_lines(lines))


def gmean_drivers(lines: DataFrame, site: str = "gmean") -> DataFrame:
    """The aligned gas drivers of one site (the global-mean composite by default)."""
    current = current_gas_series(lines.filter(F.col("site") == site))
    return align_gas_series(current).drop("site", "date")


def site_forward_fill(current: DataFrame) -> DataFrame:
    return forward_fill(current, ["value"], GAS_SERIES, PERIOD, suffix="_filled").select(
        *GAS_SERIES, *PERIOD, "date", "value", "value_filled"
    )


def site_fill_gaps(current: DataFrame) -> DataFrame:
    return fill_gaps(current, ["value"], GAS_SERIES, PERIOD, suffix="_filled").select(
        *GAS_SERIES, *PERIOD, "date", "value", "value_filled"
    )


def site_gas_features(current: DataFrame) -> DataFrame:
    return current.select(
        *GAS_SERIES,
        *PERIOD,
        "date",
        "value",
        growth_expr("value", GAS_SERIES, PERIOD).alias("growth"),
        rolling_mean_expr("value", GAS_SERIES, PERIOD, 12).alias("value_ma12"),
    )


def site_coverage(current: DataFrame) -> DataFrame:
    """Span, months present, gaps and null values of each current series."""
    idx = month_index("year", "month")
    return current.groupBy(*GAS_SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        (F.max(idx) - F.min(idx) + 1 - F.count(F.lit(1))).cast("long").alias("missing_months"),
        F.max("landed_at").alias("landed_at"),
    )


def regional_smoothing(target: DataFrame) -> DataFrame:
    return target.select(
        "region", *PERIOD, "date", "temp_anomaly_C",
        rolling_mean_expr("temp_anomaly_C", ["region"], PERIOD, 12).alias("temp_ma12"),
    )


def hemisphere_means(target: DataFrame) -> DataFrame:
    """Area-weighted monthly means of the grid cells of each hemisphere and the globe, beside the published series.

    A cell's area shrinks with the cosine of its latitude, which its name gives.
    Cells and published series are summed up in the same pass.
    """
    latitude = F.regexp_extract("region", CELL_NAME, 1).try_cast("double")
    half = F.regexp_extract("region", CELL_NAME, 2)
    is_cell = F.coalesce(latitude <= 90, F.lit(False))
    areas = F.when(is_cell, F.array(F.when(half == "N", "NH").otherwise("SH"), F.lit("Global"))).when(F.col("region").isin("NH", "SH", "Global"), F.array("region"))
    value = F.col("temp_anomaly_C")
    weight = F.when(is_cell, F.cos(F.radians(latitude)))
    rows = target.select(*PERIOD, F.explode(areas).alias("area"), weight.alias("weight"), value)
    published = F.max(F.when(F.col("weight").isNull(), value))
    means = rows.groupBy("area", *PERIOD).agg(
        F.count("weight").alias("cells"), (F.sum(F.col("weight") * value) / F.sum("weight")).alias("cells_C"), published.alias("published_C")
    )
    plain = lambda x: F.when(F.abs(x) < NEGLIGIBLE, 0.0).otherwise(x)
    return means.where("cells > 0").select(
        "area", *PERIOD, month_start("year", "month").alias("date"), "cells",
        plain(F.col("cells_C")).alias("cells_C"), plain(F.col("published_C")).alias("published_C"),
        plain(F.col("cells_C") - F.col("published_C")).alias("difference_C"),
    )


def gas_series_history(lines: DataFrame) -> DataFrame:
    """Every value that a month of a site's gas series had, with the time from and to which it was the current one.

    A landing replaces its whole series, so a month it lacks is dropped.  Landings are
    numbered within their series, which takes one row for each; the months are then
    compared with the landing before, each month on its own.
    """
    parsed = gas.parse_gas_lines(lines, dedupe=False)
    last_line = F.max(F.struct("line_no", "value"))["value"]
    months = materialize(parsed.groupBy(*GAS_SERIES, *LANDING, *PERIOD).agg(last_line.alias("value")))
    in_time = Window.partitionBy(*GAS_SERIES).orderBy("landed_at")
    landings = months.groupBy(*GAS_SERIES, "landed_at").agg(F.max("file").alias("file"))
    landings = landings.withColumns({"number": F.row_number().over(in_time), "replaced_at": F.lead("landed_at").over(in_time)})

    month = Window.partitionBy(*GAS_SERIES, *PERIOD).orderBy("number")
    goes_on = (F.lag("number").over(month) == F.col("number") - 1) & F.lag("value").over(month).eqNullSafe(F.col("value"))
    shown = months.join(landings, [*GAS_SERIES, *LANDING]).withColumn("starts", ~F.coalesce(goes_on, F.lit(False)))
    spans = shown.withColumn("span", F.count_if("starts").over(month)).groupBy(*GAS_SERIES, *PERIOD, "span")
    return spans.agg(
        F.max("value").alias("value"), F.min("landed_at").alias("valid_from"), F.max_by("replaced_at", "number").alias("valid_to")
    ).drop("span")


def landing_inventory(lines: DataFrame) -> DataFrame:
    """Each landed file with its line counts by kind, parsed span and whether it is current."""
    classified = gas.classify_gas_lines(lines).dropDuplicates(["line_id"])
    landing = ["file", "landed_at"]
    kind = F.col("kind")
    data = kind == gas.DATA
    date = F.when(data, month_start("year", "month"))
    per_landing = classified.groupBy(*landing).agg(
        F.first("site").alias("site"),
        F.first("gas").alias("gas"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == gas.COMMENT, 1)).alias("comment_lines"),
        F.count(F.when(kind == gas.BLANK, 1)).alias("blank_lines"),
        F.count(F.when(data, 1)).alias("data_rows"),
        F.count(F.when(~kind.isin(gas.COMMENT, gas.BLANK, gas.DATA), 1)).alias("rejected"),
        F.count(F.when(data & F.col("value").isNull(), 1)).alias("null_values"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    # The current landing of a series is its newest landing with parsed rows.
    with_rows = F.when(F.col("data_rows") > 0, F.struct("landed_at", "file"))
    newest = F.max(with_rows).over(Window.partitionBy(*GAS_SERIES))
    return per_landing.withColumn(
        "is_current", F.coalesce(with_rows == newest, F.lit(False))
    ).select(
        "file", "landed_at", "site", "gas", "lines", "comment_lines", "blank_lines", "data_rows",
        "rejected", "null_values", "first_date", "last_date", "is_current",
    )
