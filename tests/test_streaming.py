"""Streamed ingestion and upserts give the batch results whatever the batch boundaries."""

import datetime as dt
import tempfile

from driverlens import tasks
from driverlens.sources import gas
from tests.frames import diff_frames, to_pandas
from tests.landed import GAS_LINES, GRID_LINES, gas_landing, grid_landing

SCHEMA = "line_id long, file string, site string, gas string, line_no int, line string, landed_at timestamp"


def _landing(file, landed, values, first_id, site="s1"):
    # Made-up landed gas file: a comment header, then monthly lines.
    lines = [(first_id, file, site, "co2", 1, "# header", landed)]
    for i, (y, m, v) in enumerate(values):
        lines.append((first_id + i + 1, file, site, "co2", i + 2, f"{y} {m} {y}.5 {v} 0.1", landed))
    return lines


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _batches():
    old = _landing("a", dt.datetime(2020, 1, 1), [(2000, 1, "1.0"), (2000, 2, "2.0"), (2000, 3, "3.0")], 10)
    new = _landing("b", dt.datetime(2021, 1, 1), [(2000, 1, "1.5"), (2000, 2, "n/a")], 20)
    late_older = _landing("c", dt.datetime(2019, 1, 1), [(1999, 12, "9.0")], 30)
    return [old[:2], old[2:] + new[:1], new[1:] + old[:1], late_older]  # copies and a late, older landing


def _same_from_several_files(spark, name, rows, schema, jobs):
    """Each streaming job gives the rows of its batch job on a table that is a folder of files."""
    tables = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tables}/{name}.parquet")
    for streamed, batch, key in jobs:
        want = to_pandas(batch(spark, tables))
        assert len(want)
        assert not diff_frames(to_pandas(streamed(spark, tables)), want, key)


def test_gas_lines_in_several_files_are_streamed_whole(spark):
    _same_from_several_files(spark, "gas_lines", gas_landing(1, "co2", 2000, range(300, 340)), GAS_LINES, [
        (tasks.ingest_gas_lines_stream, tasks.parse_gas_lines, ["line_id"]),
        (tasks.upsert_current_gas_series, tasks.current_gas_series, ["site", "gas", "year", "month"]),
    ])


def test_grid_lines_in_several_files_are_streamed_whole(spark):
    _same_from_several_files(spark, "grid_lines", grid_landing(1, "Global", 2000, 9), GRID_LINES, [
        (tasks.ingest_grid_lines_stream, tasks.parse_grid_lines, ["region", "year", "month"]),
        (tasks.upsert_regional_target, tasks.regional_target, ["region", "year", "month"]),
    ])
