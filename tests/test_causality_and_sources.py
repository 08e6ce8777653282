"""Causality tests on made-up series, and the lines that the merged panel comes from."""

import datetime as dt

import numpy as np
import pytest

from driverlens import tasks
from driverlens.catalog import TARGET
from driverlens.plans import causality
from driverlens.plans import panel as pnl
from tests.landed import GAS_LINES, GRID_LINES, INDICATORS, gas_landing, grid_landing


def test_upper_tail():
    # Closed forms: with 2 degrees of freedom above, (1 + 2f/m)^(-m/2); and half of F(d, d) lies above 1.
    assert causality.upper_tail(3.0, 2, 10) == pytest.approx((1 + 6 / 10) ** -5)
    assert causality.upper_tail(1.0, 12, 12) == pytest.approx(0.5)
    draws = np.random.default_rng(0)
    f = draws.chisquare(12, 400_000) / 12 / (draws.chisquare(40, 400_000) / 40)
    assert causality.upper_tail(1.8, 12, 40) == pytest.approx((f > 1.8).mean(), abs=0.003)


def test_only_a_driver_that_leads_helps(spark):
    rng, rows = np.random.default_rng(2), []
    for panel, months in ((1, 200), (2, 37), (3, 5)):
        x = rng.normal(size=(months, 5))
        y = 0.8 * np.roll(x[:, 0], 3) + rng.normal(scale=0.3, size=months)
        x[:, 4] = 0.05
        rows += [(panel, dt.date(1990 + i // 12, i % 12 + 1, 1), i, float(y[i]), *map(float, x[i])) for i in range(months)]
    features = spark.createDataFrame(rows, f"panel_id bigint, date date, row_id bigint, {TARGET} double, " + ", ".join(f"{d} double" for d in causality.DRIVERS))
    panels = spark.createDataFrame([(p,) for p in (1, 2, 2, 3, 4)], "panel_id bigint")
    found = {(r["panel_id"], r["driver"]): r for r in causality.causality_tests(panels, features.repartition(5)).collect()}
    assert len(found) == 20
    assert {p: found[p, "co2_ppm"]["n"] for p in (1, 2, 3, 4)} == {1: 188, 2: 25, 3: 0, 4: 0}
    assert found[1, "co2_ppm"]["p_value"] < 1e-20 and found[1, "ch4_ppb"]["p_value"] > 1e-3
    assert found[1, "aerosol_AOD"]["f_statistic"] is None
    assert all(r["p_value"] is None for (p, _), r in found.items() if p > 1)

    y, x = (np.array([r[i] for r in rows[:200]]) for i in (3, 5))
    lags = lambda v: [v[12 - k : 200 - k] for k in range(1, 13)]
    rss = lambda *columns: np.linalg.lstsq(np.column_stack([np.ones(188), *columns]), y[12:], rcond=None)[1][0]
    short, long = rss(*lags(y)), rss(*lags(y), *lags(x))
    assert found[1, "ch4_ppb"]["f_statistic"] == pytest.approx((short - long) / 12 / (long / 163))
    assert causality.helps(y, 1e6 * x)[0] == pytest.approx(found[1, "ch4_ppb"]["f_statistic"])


def test_sources_of_a_small_panel(spark):
    gases = gas_landing(1, "co2", 2000, [1.0] * 24) + gas_landing(2, "co2", 2000, [2.0, "NaN"] + [3.0] * 20) + gas_landing(3, "ch4", 2000, [5.0])
    grids = grid_landing(1, "NH", 2000, 2) + grid_landing(4, "NH", 2000, 2)
    indicators = spark.createDataFrame([("World", 2000, 7.0, None), ("World", 2001, None, 1.0)], INDICATORS)
    found = pnl.panel_sources(spark.createDataFrame(gases, GAS_LINES), spark.createDataFrame(grids, GRID_LINES), indicators)
    rows = {(r["year"], r["month"]): r for r in found.collect()}
    assert len(rows) == 21 and (2000, 2) not in rows  # no carbon dioxide in February 2000 and after October 2001
    first, last = rows[2000, 1], rows[2001, 10]
    assert (first["target_line_id"], first["target_file"], first["co2_line_id"], first["ch4_line_id"]) == (grids[2][0], "NH4", gases[24][0], gases[46][0])
    assert first["newest_landed_at"] == dt.datetime(2020, 1, 4) and last["ch4_line_id"] is last["n2o_line_id"] is None
    assert [(r["emissions_year"], r["land_use_year"]) for r in (first, last)] == [(2000, None), (2000, 2001)]


def test_sources_give_the_values_of_the_panel(spark, data_root):
    folder = f"{data_root}/sf0.01"
    panel, found = tasks.collect_panel(spark, folder), tasks.trace_panel_sources(spark, folder)
    key = ["year", "month", "region"]
    lines = tasks.parse_gas_lines(spark, folder).select("line_id", "value")
    for measure in ("co2", "ch4", "n2o"):
        column = next(c for c in panel.columns if c.startswith(measure))
        named = found.join(lines, found[f"{measure}_line_id"] == lines["line_id"], "left").select(*key, "value")
        assert panel.join(named, key).where(f"value <=> {column}").count() == panel.count() == found.count()
    cells = tasks.parse_grid_lines(spark, folder).selectExpr("line_id target_line_id", "month", "temp_anomaly_C value")
    assert panel.join(found, key).join(cells, ["target_line_id", "month"]).where("value = temp_anomaly_C").count() == panel.count()
