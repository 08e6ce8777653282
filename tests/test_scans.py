"""Running values and lags over blocks equal those of windows and NumPy over whole series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from driverlens.plans import diagnostics as diag


@pytest.fixture(scope="module")
def gappy(spark):
    """A long series, a short one, one without a name and one without values; most values are missing."""
    rng = np.random.default_rng(2)
    rows = [(name, i, float(rng.integers(100)) if rng.random() < share else None) for name, size, share in (("a", 3000, 0.01), ("b", 5, 0.5), (None, 40, 0.3), ("c", 30, 0)) for i in range(size)]
    return spark.createDataFrame(rows, "k string, t int, v double").repartition(5)


@pytest.mark.parametrize("block_rows", [13, 50, 1000])
def test_lagged_correlations_over_blocks_equal_those_of_whole_series(spark, block_rows):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(2, 150)) + 1000
    x[rng.random(150) < 0.2] = np.nan
    y[2:] += np.nan_to_num(x[:-2] - 1000)
    rows = [("a", dt.date(2000 + i // 12, i % 12 + 1, 1), None if np.isnan(x[i]) else float(x[i]), 3.0, float(y[i])) for i in range(150)]
    table = spark.createDataFrame(rows, "region string, date date, d double, same double, temp_anomaly_C double")
    found = {(r["feature"], r["lag"]): r for r in diag.lagged_correlations(table, ["d", "same"], block_rows=block_rows).collect()}
    assert len(found) == 50
    for lag in range(-12, 13):
        early, late = (x[: 150 - lag], y[lag:]) if lag >= 0 else (x[-lag:], y[:lag])
        both = ~np.isnan(early)
        assert found["d", lag]["n"] == both.sum()
        assert found["d", lag]["corr"] == pytest.approx(np.corrcoef(early[both], late[both])[0, 1], abs=1e-10)
        assert found["same", lag]["corr"] is None
