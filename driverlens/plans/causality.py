"""Whether a driver's past helps to predict temperature: Granger causality in every stored panel.

A panel is one monthly series, so the calendar bounds it; panels spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.catalog import TARGET

DRIVERS = ["co2_ppm", "ch4_ppb", "n2o_ppb", "solar_W_m2", "aerosol_AOD"]
LAGS = 12  # an even number: upper_tail relies on it


def upper_tail(f: float, lags: int, rest: int) -> float:
    """The probability that an F-distributed value with an even number ``lags`` and ``rest`` degrees of freedom exceeds ``f``."""
    x, term, total = rest / (rest + lags * f), 1.0, 0.0
    for j in range(lags // 2):
        total += term
        term *= (rest / 2 + j) / (j + 1) * (1 - x)
    return min(1.0, x ** (rest / 2) * total)


def _previous(values: np.ndarray) -> np.ndarray:
    """For each value from the 13th on, the twelve before it, on a common scale."""
    rows = np.lib.stride_tricks.sliding_window_view(values, LAGS)[:-1]
    return (rows - values.mean()) / (values.std() or 1.0)


def _residual(x: np.ndarray, y: np.ndarray) -> tuple[float, bool]:
    """The residual sum of squares of a fit with intercept, and whether its coefficients are unique."""
    x = np.column_stack([np.ones(len(y)), x])
    b, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    return float(np.sum((y - x @ b) ** 2)), rank == x.shape[1]


def helps(y: np.ndarray, x: np.ndarray) -> tuple[float | None, float | None]:
    """The F statistic and its p-value for adding the past of ``x`` to that of ``y``; nulls where no test is possible."""
    n, after = len(y) - LAGS, y[LAGS:]
    rest = n - 2 * LAGS - 1
    if rest <= 0 or x.min() == x.max() or y.min() == y.max():
        return None, None
    own = _previous(y)
    (short, _), (long, unique) = _residual(own, after), _residual(np.column_stack([own, _previous(x)]), after)
    if not unique or long <= 1e-24 * np.sum((after - after.mean()) ** 2):
        return None, None
    f = max(0.0, short - long) / LAGS / (long / rest)
    return f, upper_tail(f, LAGS, rest)


def _test_panel(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["date", "row_id"])
    found = [helps(rows[TARGET].to_numpy(float), rows[d].to_numpy(float)) for d in DRIVERS]
    f, p = zip(*found, strict=True)
    columns = {"panel_id": rows["panel_id"].iloc[0], "driver": DRIVERS, "n": max(0, len(rows) - LAGS)}
    return pd.DataFrame({**columns, "f_statistic": pd.Series(f, dtype=object), "p_value": pd.Series(p, dtype=object)})


def causality_tests(panels: DataFrame, features: DataFrame) -> DataFrame:
    """One row for each ``panel_id`` of ``panels`` and driver; lags count the rows of ``features``, complete months only."""
    schema = "panel_id bigint, driver string, n bigint, f_statistic double, p_value double"
    found = features.select("panel_id", "date", "row_id", TARGET, *DRIVERS).groupBy("panel_id").applyInPandas(_test_panel, schema)
    every = panels.select("panel_id").distinct().withColumn("driver", F.explode(F.array(*map(F.lit, DRIVERS))))
    return every.join(found, ["panel_id", "driver"], "left").fillna(0, ["n"])
