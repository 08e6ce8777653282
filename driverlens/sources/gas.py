"""Landed monthly greenhouse-gas files: one raw row per text line.

A data line reads ``year month decimal_date value uncertainty``; files carry
``#`` comment headers.  Each line is classified once, so the parsed table and
the quarantine table always split the non-comment lines between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.functions.calendar import month_start
from driverlens.functions.text import is_decimal_or_nan, is_integer, token, tokens
from driverlens.operators.rows import rows_where

PARSED_COLUMNS = ["line_id", "site", "gas", "file", "landed_at", "line_no", "year", "month", "value"]
QUARANTINE_COLUMNS = ["line_id", "site", "gas", "file", "line_no", "line", "reason"]

# Line kinds, in the order the checks apply.
COMMENT, BLANK, DATA = "comment", "blank", "data"
TOO_FEW_TOKENS, BAD_PERIOD, BAD_VALUE = "too_few_tokens", "bad_period", "bad_value"


def is_comment(line: str = "line"):
    """A line whose first non-blank character is '#'."""
    return F.col(line).rlike(r"^\s*#")


def data_candidates(lines: DataFrame) -> DataFrame:
    """Drop comment lines early: a cheap anchored match, evaluated in the scan."""
    return lines.filter(~is_comment())


def classify_gas_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (comment, blank, data or a rejection reason) and the parsed fields."""
    # Comment headers can be thousands of characters long; they are recognised
    # by their first non-blank character and never tokenised.
    comment = is_comment()
    toks = F.when(~comment, tokens("line"))
    t1, t2, t4 = token("_t", 1), token("_t", 2), token("_t", 4)
    period_ok = is_integer(t1) & is_integer(t2) & t2.try_cast("int").between(1, 12) & t1.try_cast("int").isNotNull()
    kind = (
        F.when(comment, F.lit(COMMENT))
        .when(F.size("_t") == 0, F.lit(BLANK))
        .when(F.size("_t") < 4, F.lit(TOO_FEW_TOKENS))
        .when(~period_ok, F.lit(BAD_PERIOD))
        .when(~is_decimal_or_nan(t4), F.lit(BAD_VALUE))
        .otherwise(F.lit(DATA))
    )
    value = t4.try_cast("double")
    return (
        lines.withColumn("_t", toks)
        .withColumn("kind", kind)
        .withColumn("year", F.when(F.col("kind") == DATA, t1.try_cast("int")))
        .withColumn("month", F.when(F.col("kind") == DATA, t2.try_cast("int")))
        .withColumn("value", F.when((F.col("kind") == DATA) & ~F.isnan(value), value))
        .drop("_t")
    )


def parse_gas_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Data lines as ``(year, month, value)`` rows, every landing kept.

    ``NaN`` gives a null value; sentinel-looking numbers such as -999.99 are kept.
    Re-delivered copies of a line (same ``line_id``) count once when ``dedupe``.
    Aggregations that are insensitive to exact copies can pass ``dedupe=False``
    and skip the shuffle.
    """
    parsed = rows_where(classify_gas_lines(data_candidates(lines)), F.col("kind") == DATA).select(*PARSED_COLUMNS)
    return parsed.dropDuplicates(["line_id"]) if dedupe else parsed


def quarantine_gas_lines_rows(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason, one row per input row (no de-duplication)."""
    return (
        rows_where(classify_gas_lines(data_candidates(lines)), ~F.col("kind").isin(COMMENT, BLANK, DATA))
        .withColumnRenamed("kind", "reason")
        .select(*QUARANTINE_COLUMNS)
    )


def quarantine_gas_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-comment line the parser rejects, with the first reason that applies."""
    return quarantine_gas_lines_rows(lines).dropDuplicates(["line_id"])


def with_month_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", month_start("year", "month"))
