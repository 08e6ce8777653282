"""Column expressions shared by the jobs."""

from driverlens.functions.calendar import cyclic, month_start, months_since_origin_expr
from driverlens.functions.text import INTEGER_PATTERN, DECIMAL_PATTERN, NAN_PATTERN, token, tokens

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "NAN_PATTERN",
    "cyclic",
    "month_start",
    "months_since_origin_expr",
    "token",
    "tokens",
]
