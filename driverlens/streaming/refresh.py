"""Bring a stored merged panel up to date after new gas, grid or indicator rows land.

The store holds the newest gas and grid landings and the panel.  A refresh merges
the newly landed lines into the landings and builds only those parts of the panel
anew whose regions have new lines.  Values that all regions share, such as the gas
means or irradiance, are kept as digests: only if one of them changed, every part is
built anew.  All of it takes effect in one step, so a run that was stopped can simply
be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.plans import panel as pnl
from driverlens.plans import series
from driverlens.session import discard, materialize
from driverlens.sources import gas, grid, indicators, solar
from driverlens.sources.stage import TableStore
from driverlens.streaming.upsert import GAS_STATE, GRID_STATE, current_gas_view, newest_gas_landings, newest_grid_landings, regional_target_view


def _gmean(gas_state: DataFrame, site: str = "gmean") -> DataFrame:
    return series.align_gas_series(current_gas_view(gas_state.filter(F.col("site") == site))).drop("site", "date")


def _digest(table: DataFrame) -> str:
    """Equal for tables with the same rows, in any order."""
    rows = table.select(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)").alias("h"))
    return str(rows.agg(F.count("*"), F.sum("h")).first()[:])


def refresh_panel(store: TableStore, gas_lines: DataFrame, grid_lines: DataFrame, indicator_rows: DataFrame, solar_monthly: DataFrame) -> DataFrame:
    """Merge newly landed lines into ``store`` and return its refreshed panel.

    ``gas_lines`` and ``grid_lines`` are the lines landed since the last refresh, or
    all of them for an empty store; lines that it has already seen change nothing.
    The yearly and irradiance tables are given whole.  Without any change nothing is
    written.
    """
    before = store.tables()
    gas_state, gas_parts = store.merge(
        before.get("gas_state"), gas.parse_gas_lines(gas_lines, dedupe=False).select(*GAS_STATE), series.GAS_SERIES, newest_gas_landings
    )
    grid_state, regions = store.merge(before.get("grid_state"), grid.parse_grid_lines(grid_lines).select(*GRID_STATE), ["region"], newest_grid_landings)
    # One row per month or year each, whatever the number of regions.
    shared = {
        "gases": _gmean(store.open(gas_state)),
        "solar": solar.solar_by_month(solar_monthly),
        "yearly": indicators.world_indicators(indicator_rows),
        "years": regional_target_view(store.open(grid_state)).select("year").distinct(),
    }
    shared = {name: materialize(table) for name, table in shared.items()}
    digests = {name: _digest(table) for name, table in shared.items()}
    known = {r["name"]: r["digest"] for r in store.open(before["shared"]).collect()} if "shared" in before else {}
    changed = {}
    if digests != known or regions:
        kept, built = {}, regions
        if digests == known:
            kept = {part: folder for part, folder in before["panel"].folders.items() if int(part) not in regions}
        else:
            built = None  # every part
            changed["shared"] = store.write(store.spark.createDataFrame(list(digests.items()), "name string, digest string"))
        panel = store.write(pnl.merge_panel(regional_target_view(store.open(grid_state, built)), **shared), ["region"], grid_state.dealt)
        changed["panel"] = panel._replace(folders={**kept, **panel.folders})
    if gas_parts or "gas_state" not in before:
        changed["gas_state"] = gas_state
    if regions or "grid_state" not in before:
        changed["grid_state"] = grid_state
    if changed:
        store.commit(changed)
    for table in shared.values():
        discard(table)
    return store.read("panel")
