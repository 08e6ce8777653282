"""Tokenising landed text lines with built-in, JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns of the landed files.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"  # optional sign, digits only
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"  # plain decimal, no exponent
NAN_PATTERN = r"^(?i)nan$"  # NaN marks a missing value


def tokens(line: Column | str) -> Column:
    """Split a line on runs of white space, ignoring leading and trailing white space.

    A blank line gives an empty array.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(r"\S+"), 0)


def token(toks: Column | str, position: int) -> Column:
    """1-based token, null when the line is shorter."""
    col = F.col(toks) if isinstance(toks, str) else toks
    return F.get(col, position - 1)


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def is_decimal_or_nan(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN) | text.rlike(NAN_PATTERN), F.lit(False))
