"""Keep current-series tables up to date as landed files stream in.

Each micro-batch is merged into a stage table with ``foreachBatch``, which writes
only the parts of the table that the batch has series of.  The merge is the batch
job's newest-landing rule over the stored and the new rows, so merging a batch once
more changes nothing: after a restart, a replayed batch neither loses nor repeats
rows, and the table in the end equals the batch result over all rows seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from driverlens.functions.calendar import month_start
from driverlens.operators.latest import newest_landing
from driverlens.plans import series
from driverlens.sources import gas, grid
from driverlens.sources.stage import TableStore

GAS_STATE = ["site", "gas", "year", "month", "landed_at", "file", "line_no", "value"]
GRID_STATE = ["region", "source", "year", "month", "landed_at", "file", "line_no", "temp_anomaly_C"]


def newest_gas_landings(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """The newest landing of each site and gas among stored and newly parsed rows."""
    rows = stored.select(*GAS_STATE).unionByName(parsed.select(*GAS_STATE))
    return newest_landing(rows, series.GAS_SERIES, series.PERIOD, ["value"]).select(*GAS_STATE)


def newest_grid_landings(stored: DataFrame, cells: DataFrame) -> DataFrame:
    """The newest landing of each region and source among stored and newly parsed rows."""
    rows = stored.select(*GRID_STATE).unionByName(cells.select(*GRID_STATE))
    return newest_landing(rows, ["region", "source"], series.PERIOD, ["temp_anomaly_C"]).select(*GRID_STATE)


def current_gas_view(state: DataFrame) -> DataFrame:
    return state.withColumn("date", month_start("year", "month")).select(*series.CURRENT_COLUMNS)


def regional_target_view(state: DataFrame) -> DataFrame:
    return series.regional_target_from_parsed(state)


def _merge_batches(stream: DataFrame, store: TableStore, name: str, key: list[str], parse: Callable, combine: Callable, checkpoint: str, available_now: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table, written = store.merge(store.tables().get(name), parse(batch), key, combine)
        if written:
            store.commit({name: table})

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_current_gas_series(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Start the query that merges each batch of gas lines into the table ``gas_state`` of ``store``."""
    parse = lambda batch: gas.parse_gas_lines(batch, dedupe=False).select(*GAS_STATE)
    return _merge_batches(stream, store, "gas_state", series.GAS_SERIES, parse, newest_gas_landings, checkpoint, available_now)


def upsert_regional_target(stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Start the query that merges each batch of grid lines into the table ``grid_state`` of ``store``."""
    parse = lambda batch: grid.parse_grid_lines(batch).select(*GRID_STATE)
    return _merge_batches(stream, store, "grid_state", ["region"], parse, newest_grid_landings, checkpoint, available_now)
