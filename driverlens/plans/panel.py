"""The merged monthly panel: one row per region and month with its drivers.

Drivers are per-period values (global gas means, irradiance, world
indicators), identical for every region of a month.  Fills and event flags
therefore run on a per-period table, one row per month or year, whose size the
calendar bounds, and are joined back by period.  A fill over the whole panel in
``(year, month, region)`` order gives the same values, without funnelling the
panel through a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.functions.calendar import month_start
from driverlens.operators.latest import newest_landing
from driverlens.operators.windows import fill_gaps, forward_fill
from driverlens.plans import series
from driverlens.session import materialize
from driverlens.sources import events as ev
from driverlens.sources import gas, grid
from driverlens.sources import indicators as ind
from driverlens.sources import solar as sol

PANEL_COLUMNS = [
    "year", "month", "region", "date", "temp_anomaly_C", "co2_ppm", "ch4_ppb", "n2o_ppb",
    "solar_W_m2", "co2_emissions_Gt", "land_use_Gt",
]
PREPARED_COLUMNS = PANEL_COLUMNS + ["volcanic_flag", "aerosol_AOD"]
YEARLY = ["co2_emissions_Gt", "land_use_Gt"]
REQUIRED = ["year", "month", "region", "date", "temp_anomaly_C", "co2_ppm"]
OPTIONAL = ["ch4_ppb", "n2o_ppb", "solar_W_m2", "co2_emissions_Gt", "land_use_Gt"]
MIN_ROWS = 1000  # the smallest panel worth modelling


def merge_panel(target: DataFrame, gases: DataFrame, solar: DataFrame, yearly: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Attach drivers to the regional target rows, fill the yearly measures, drop incomplete rows.

    ``target``: region, year, month, temp_anomaly_C.  ``gases``: year, month and
    the gas columns.  ``solar``: year, month, solar_W_m2.  ``yearly``: year and
    the yearly measures.  The target rows decide which rows exist.  ``years``: the
    years of the whole panel, if ``target`` has only some of its regions.
    """
    rows = target.select("year", "month", "region", "temp_anomaly_C")
    # Yearly measures are forward-filled over the years that have panel rows,
    # before incomplete rows are dropped.
    years = (rows.select("year").distinct() if years is None else years).join(yearly, "year", "left")
    years = forward_fill(years, YEARLY, [], ["year"], suffix="")
    panel = (
        rows.join(gases, ["year", "month"], "left")
        .join(solar.select("year", "month", "solar_W_m2"), ["year", "month"], "left")
        .join(years, "year", "left")
        .withColumn("date", month_start("year", "month"))
        .filter(F.col("temp_anomaly_C").isNotNull() & F.col("co2_ppm").isNotNull())
    )
    return panel.select(*PANEL_COLUMNS)


def collect_panel(gas_lines: DataFrame, grid_lines: DataFrame, indicator_rows: DataFrame, solar_monthly: DataFrame) -> DataFrame:
    """The merged panel from the raw landed tables; what it reads twice is written once."""
    return merge_panel(
        materialize(series.regional_target(grid_lines)),
        materialize(series.gmean_drivers(gas_lines)),
        sol.solar_by_month(solar_monthly),
        ind.world_indicators(indicator_rows),
    )


def panel_sources(gas_lines: DataFrame, grid_lines: DataFrame, indicator_rows: DataFrame, site: str = "gmean") -> DataFrame:
    """For each row of the merged panel, the landed lines and the years that its values come from."""
    target = materialize(series.regional_target_from_parsed(grid.parse_grid_lines(grid_lines), ["line_id", "file", "landed_at"]))
    lines = gas.parse_gas_lines(gas_lines.where(F.col("site") == site), dedupe=False)
    lines = newest_landing(lines, series.GAS_SERIES, series.PERIOD, ["value", "line_id"]).where("value is not null")
    names = {g: f"{g}_line_id" for g in series.GAS_COLUMNS}
    ids = (F.max(F.when(F.col("gas") == g, F.col("line_id"))).alias(name) for g, name in names.items())
    known = F.col("gas").isin(*names)
    gases = lines.where(known).groupBy(*series.PERIOD).agg(*ids, F.max("landed_at").alias("gas_landed_at")).where("co2_line_id is not null")

    origin = {"co2_emissions_Gt": "emissions_year", "land_use_Gt": "land_use_year"}
    years = target.select("year").distinct().join(ind.world_indicators(indicator_rows), "year", "left")
    years = years.select("year", *(F.when(F.col(c).isNotNull(), F.col("year")).alias(name) for c, name in origin.items()))
    years = forward_fill(years, list(origin.values()), [], ["year"])
    rows = target.where("temp_anomaly_C is not null").join(gases, series.PERIOD).join(years, "year")
    return rows.select(
        *series.PERIOD, "region", F.col("line_id").alias("target_line_id"), F.col("file").alias("target_file"), *names.values(),
        *origin.values(), F.greatest("landed_at", "gas_landed_at").alias("newest_landed_at"),
    )


def ensure_columns(panel: DataFrame) -> DataFrame:
    """Check the required columns and add missing optional measures as nulls."""
    missing = [c for c in REQUIRED if c not in panel.columns]
    if missing:
        raise ValueError(f"panel lacks required columns: {missing}")
    return panel.withColumns({c: F.lit(None).cast("double") for c in OPTIONAL if c not in panel.columns})


def prepare_panel(panel: DataFrame, eruptions: DataFrame) -> DataFrame:
    """Fill CH4 and N2O forward then backward, yearly measures likewise then 0; add event flags."""
    panel = ensure_columns(panel)
    drivers = ["ch4_ppb", "n2o_ppb", *YEARLY]
    per_date = panel.select("date", *drivers).dropDuplicates(["date"])
    per_date = fill_gaps(per_date, ["ch4_ppb", "n2o_ppb"], [], ["date"])
    per_date = fill_gaps(per_date, YEARLY, [], ["date"], default=0.0)
    per_date = ev.flag_dates(per_date, eruptions).select("date", *drivers, "volcanic_flag", "aerosol_AOD")
    return panel.drop(*drivers).join(per_date, "date", "left").select(*PREPARED_COLUMNS)


def panel_null_profile(panel: DataFrame) -> DataFrame:
    """Rows and non-null counts of every panel column, in one pass."""
    cols = [c for c in PANEL_COLUMNS if c in panel.columns]
    counts = panel.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in cols])
    stacked = counts.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in cols])).alias("s"),
    )
    return stacked.select(
        "s.column_name", "rows", "s.non_null",
        (F.col("s.non_null") < F.col("rows")).alias("any_null"),
        (F.col("s.non_null") == 0).alias("all_null"),
    )


def panel_summary(panel: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Size, regions, dates, span and whether the panel meets ``min_rows``."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).withColumn("meets_minimum", F.col("rows") >= min_rows)
