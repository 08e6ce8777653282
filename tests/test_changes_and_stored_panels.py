"""Change reports, eruption response, stored panels and donor pairs, against results worked out by hand or in NumPy."""

import datetime as dt
import random

import numpy as np
import pytest
from driverlens.plans import diagnostics, models

EVENTS = "event_id bigint, name string, start_month date, months int, magnitude int"


@pytest.mark.parametrize("rows", [1, 5_000])
def test_every_row_is_the_donor_once_in_each_repeat(spark, rows):
    frame = spark.range(rows).selectExpr("int(id) year", "1 month", "'r' region", "double(id) x")
    found = models.donor_pairs(frame, ["x"], 3).select("rep", "year", "donor").toPandas()
    for _, one in found.groupby("rep"):
        assert sorted(one["year"]) == list(range(rows)) and sorted(d[0] for d in one["donor"]) == list(range(rows))
        assert rows == 1 or (one["year"] != [d[0] for d in one["donor"]]).mean() > 0.99
    assert found.groupby("year")["donor"].apply(lambda d: len({x[0] for x in d})).max() == min(rows, 3)


def _panel(panel, months, flag=None, aerosol=None):
    rng = random.Random(panel)
    value = lambda: rng.uniform(300, 400)
    return [(panel * 1000 + i, panel, dt.date(1990 + i // 12, i % 12 + 1, 1), rng.random(), *(value() for _ in range(3)), value() + 1000, None, 2.0, aerosol, flag) for i in range(months)]


PANEL_SCHEMA = (
    "row_id bigint, panel_id bigint, date date, temp_anomaly_C double, co2_ppm double, ch4_ppb double, n2o_ppb double, "
    "solar_W_m2 double, co2_emissions_Gt double, land_use_Gt double, aerosol_AOD double, volcanic_flag int"
)


def test_group_importance_adds_up_each_method(spark):
    rows = [("a", "GHG", 1.0, 0.5, None, -1.0), ("b", "GHG", 2.0, 0.0, None, 0.5), ("c", "Solar", 1.0, 0.5, None, 0.25)]
    table = spark.createDataFrame(rows, "feature string, category string, linear_std_coef double, random_forest double, gradient_boosting double, permutation double")
    found = {(r.method, r.category): tuple(r[2:]) for r in models.group_importance(table).collect()}
    assert found == {
        ("linear_std_coef", "GHG"): ("human", 2, 3.0, 0.75), ("linear_std_coef", "Solar"): ("natural", 1, 1.0, 0.25),
        ("random_forest", "GHG"): ("human", 2, 0.5, 0.5), ("random_forest", "Solar"): ("natural", 1, 0.5, 0.5),
        ("permutation", "GHG"): ("human", 2, -0.5, None), ("permutation", "Solar"): ("natural", 1, 0.25, None),
    }


def test_residual_trends_step_over_missing_dates_within_a_region(spark):
    rows = [(region, "m", dt.date(2000 + i, 1, 1), float(i) * scale) for region, scale in (("r", 1), ("s", 10)) for i in range(8)]
    long = spark.createDataFrame(rows, "region string, model string, date date, residual double")
    found = {(r.region, r.date.year): r.residual_trend for r in diagnostics.regional_residual_trends(long).collect()}
    assert len(found) == 16 and (found["r", 2001], found["r", 2007], found["s", 2007]) == (0.5, 4.5, 45.0)
