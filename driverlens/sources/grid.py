"""Landed regional month-grid anomaly tables.

A data row holds a year, twelve monthly cells in hundredths of a degree, then
summary cells.  Headers, footers and titles are recognised by shape alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.functions.text import is_integer, token, tokens
from driverlens.operators.rows import rows_where

PARSED_COLUMNS = ["line_id", "region", "source", "file", "landed_at", "line_no", "year", "month", "temp_anomaly_C"]
QUARANTINE_COLUMNS = ["line_id", "region", "source", "file", "line_no", "line", "reason"]

# Shape of a grid data row and the cell rules.
MIN_TOKENS = 14
YEAR_RANGE = (1800, 2100)
CELL_LIMIT = 999  # cells with |v| >= 999 are flags, not readings
CELL_SCALE = 0.01  # cells are hundredths of a degree


def _with_shape(lines: DataFrame) -> DataFrame:
    # Only lines led by an integer token can be data rows; titles, headers and
    # prose footers are recognised by that and never tokenised.
    candidate = F.col("line").rlike(r"^\s*[+-]?[0-9]+(\s|$)")
    first = token("_t", 1)
    year = first.try_cast("int")
    return (
        lines.withColumn("_t", F.when(candidate, tokens("line")))
        .withColumn("_candidate", F.coalesce(candidate, F.lit(False)))
        .withColumn("_year", year)
        .withColumn(
            "_qualifies",
            F.col("_candidate") & (F.size("_t") >= MIN_TOKENS) & F.coalesce(year.between(*YEAR_RANGE), F.lit(False)),
        )
    )


def parse_grid_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, month) for each readable monthly cell of a qualifying data row."""
    cells = (
        rows_where(_with_shape(lines), F.col("_qualifies"))
        .select(
            "line_id", "region", "source", "file", "landed_at", "line_no",
            F.col("_year").alias("year"),
            F.posexplode(F.slice("_t", 2, 12)).alias("pos", "cell"),
        )
    )
    reading = F.col("cell").try_cast("int")
    return (
        cells.filter(is_integer(F.col("cell")) & (F.abs(reading) < CELL_LIMIT))
        .withColumn("month", (F.col("pos") + 1).cast("int"))
        .withColumn("temp_anomaly_C", reading.cast("double") * F.lit(CELL_SCALE))
        .select(*PARSED_COLUMNS)
    )


def quarantine_grid_lines(lines: DataFrame) -> DataFrame:
    """Lines that start with an integer, like data rows, yet do not qualify as one."""
    reason = F.when(F.size("_t") < MIN_TOKENS, F.lit("too_few_tokens")).otherwise(F.lit("year_out_of_range"))
    return (
        rows_where(_with_shape(lines), F.col("_candidate") & ~F.col("_qualifies"))
        .withColumn("reason", reason)
        .select(*QUARANTINE_COLUMNS)
    )
