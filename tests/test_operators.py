"""Edge cases of the building blocks, on small rows built here (including odd ones)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from driverlens.operators import stats
from driverlens.operators.windows import fill_gaps, forward_fill, growth_expr, rolling_mean_expr, running_total_expr
from driverlens.plans import diagnostics as diag
from driverlens.plans.linear import regression_scores
from driverlens.sources import events, gas, grid

SERIES = [1.0, 3.0, None, 8.0, 10.0]
GAPPY = [None, 2.0, None, 5.0, None]


def _series(spark, values, key="a"):
    return spark.createDataFrame([(key, i, v) for i, v in enumerate(values)], "k string, t int, v double")


def _col(df, name, order="t"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_forward_fill_keeps_leading_nulls(spark):
    out = forward_fill(_series(spark, GAPPY), ["v"], ["k"], ["t"], suffix="_f")
    assert _col(out, "v_f") == [None, 2.0, 2.0, 5.0, 5.0]


def test_fill_gaps_forward_then_backward(spark):
    out = fill_gaps(_series(spark, GAPPY), ["v"], ["k"], ["t"], suffix="_f")
    assert _col(out, "v_f") == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_fill_gaps_default_on_all_null(spark):
    out = fill_gaps(_series(spark, [None] * 4), ["v"], ["k"], ["t"], default=0.0, suffix="_f")
    assert _col(out, "v_f") == [0.0] * 4


def test_growth_rolling_and_running_total(spark):
    df = _series(spark, SERIES)
    out = df.select(
        "t",
        growth_expr("v", ["k"], ["t"]).alias("g"),
        rolling_mean_expr("v", ["k"], ["t"], 3).alias("m"),
        running_total_expr("v", ["k"], ["t"], 1).alias("c"),
    )
    assert _col(out, "g") == [0.0, 2.0, 0.0, 0.0, 2.0]
    assert _col(out, "m") == [1.0, 2.0, 2.0, 5.5, 9.0]
    assert _col(out, "c") == [1.0, 4.0, None, 12.0, 22.0]


def test_series_never_mix(spark):
    df = _series(spark, [1.0, None], "a").unionByName(_series(spark, [None, 7.0], "b"))
    out = forward_fill(df, ["v"], ["k"], ["t"], suffix="_f")
    got = {(r["k"], r["t"]): r["v_f"] for r in out.collect()}
    assert got == {("a", 0): 1.0, ("a", 1): 1.0, ("b", 0): None, ("b", 1): 7.0}


def test_event_flags_interval_edges(spark):
    cal = spark.createDataFrame([(1, "x", dt.date(1991, 6, 1), 24, 1.0)], "event_id long, name string, start_month date, months int, magnitude double")
    dates = spark.createDataFrame([(dt.date(y, m, 1),) for y, m in [(1991, 5), (1991, 6), (1993, 5), (1993, 6)]], "date date")
    out = events.flag_dates(dates, cal)
    assert _col(out, "volcanic_flag", "date") == [0, 1, 1, 0]
    assert _col(out, "aerosol_AOD", "date") == [0.08, 0.15, 0.15, 0.08]


def test_overlapping_events_do_not_duplicate_months(spark):
    cal = spark.createDataFrame(
        [(1, "x", dt.date(2000, 1, 1), 3, 1.0), (2, "y", dt.date(2000, 2, 1), 3, 1.0)],
        "event_id long, name string, start_month date, months int, magnitude double",
    )
    out = events.event_flags(spark, cal, "2000-01-01", "2000-06-01")
    assert _col(out, "events", "date") == [1, 2, 2, 1, 0, 0]


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([(float(i), 5.0, float(i) * 2) for i in range(5)], "x double, c double, y double")
    out = df.agg(stats.guarded_corr("c", "y").alias("rc"), stats.guarded_corr("x", "y").alias("rx")).first()
    assert out["rc"] is None and out["rx"] == pytest.approx(1.0)


def test_regression_scores_negative_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "a double, p double")
    row = regression_scores(df, "a", "p").first()
    assert row["r2"] == pytest.approx(-0.5) and row["rmse"] == pytest.approx(1.0)


def test_quantile_bins_are_right_closed(spark):
    values = spark.createDataFrame([("f", dt.date(2000, i, 1), float(i), 0.0) for i in range(1, 10)], "feature string, date date, x double, y double")
    edges = diag.quantile_edges(values, ["feature"], bins=4, fallback_bins=2, min_edges=2)
    assert edges.first()["edges"] == [1.0, 3.0, 5.0, 7.0, 9.0]
    bins = diag.assign_bins(values, edges, ["feature"])
    assert _col(bins, "bin", "x") == [1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_single_edge_gives_no_bins(spark):
    values = spark.createDataFrame([("f", dt.date(2000, i, 1), 2.0, 0.0) for i in range(1, 6)], "feature string, date date, x double, y double")
    edges = diag.quantile_edges(values, ["feature"])
    assert edges.first()["edges"] == [2.0]
    assert diag.assign_bins(values, edges, ["feature"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 10, 37, 400, 20000])
def test_exact_quantiles_match_type7(spark, n):
    rng = np.random.default_rng(n)
    xs = np.round(rng.normal(size=n), 2)  # rounding plants ties
    df = spark.createDataFrame([("g", float(x)) for x in xs] + [("g", None)], "g string, x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0] + [k / 25 for k in range(26)]
    got = stats.exact_quantiles(df, ["g"], "x", probs).first()
    assert got["n"] == n
    assert got["quantiles"] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_with_a_hot_value(spark):
    xs = [0.0] * 3000 + list(np.linspace(-1, 1, 6000))
    df = spark.createDataFrame([("g", float(x)) for x in xs], "g string, x double")
    got = stats.exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75]).first()["quantiles"]
    assert got == pytest.approx(list(np.quantile(xs, [0.25, 0.5, 0.75])), abs=1e-12)


def test_box_figures(spark):
    df = spark.createDataFrame([("m", float(v)) for v in [1, 2, 3, 4, 100]], "model string, residual double")
    row = diag.residual_distribution(df).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 4.0, 1)


def test_lagged_correlation_finds_planted_lead(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=20)
    rows = [(dt.date(2000 + i // 12, i % 12 + 1, 1), float(x[i]), None if i < 2 else float(x[i - 2])) for i in range(20)]
    df = spark.createDataFrame(rows, "date date, d double, temp_anomaly_C double")
    out = {r["lag"]: r for r in diag.lagged_correlations(df, ["d"], keys=()).collect()}
    assert len(out) == 25
    assert out[2]["corr"] == pytest.approx(1.0)
    for lag in (-12, -11, -10, -9, 11, 12):
        assert out[lag]["corr"] is None


def test_top_drivers_backfill_and_magnitude(spark):
    scores = spark.createDataFrame([("month_sin", 0.9, "Seasonal"), ("a", 0.5, "GHG"), ("b", -0.7, "GHG")], "feature string, score double, category string")
    assert _col(diag.top_drivers(scores), "feature", "rank") == ["a", "b", "month_sin"]
    assert _col(diag.top_drivers(scores, backfill=False), "feature", "rank") == ["a", "b"]
    coefs = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("month_sin", 3.0)], "feature string, linear_std_coef double")
    top2 = diag.top_by_magnitude(scores, coefs, k=2).filter(F.col("method") == "score")
    assert sorted(_col(top2, "feature", "rank")) == ["b", "month_sin"]


# Made-up landed lines for the parser tests.
GAS_TEXT = [
    "# comment",
    "  2001  1  2001.042  370.50  0.10",
    "  2001  2  2001.125  n/a     0.10",
    "  2001  3  2001.208",
    "  2001  4  2001.292  -9.99   0.10",
    "\t2001\t5\t2001.375\tNaN\t0.1\r",
    "2001 13 2001.9 1.0 0.1",
    "",
]
GRID_TEXT = [
    "Year Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec J-D",
    "2001 35 -12 **** 999 -998 1.5 * * * * * * 40",
    "1700 1 1 1 1 1 1 1 1 1 1 1 1 1",
    "2002 1 2 3",
]


def _gas_lines(spark, texts, file="f", landed=dt.datetime(2020, 1, 1)):
    rows = [(i, file, "s1", "co2", i + 1, t, landed) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file string, site string, gas string, line_no int, line string, landed_at timestamp")


def test_gas_parser_and_quarantine_split_the_lines(spark):
    lines = _gas_lines(spark, GAS_TEXT)
    lines = lines.unionByName(lines)  # a re-delivered batch repeats rows exactly
    parsed = {(r["year"], r["month"]): r["value"] for r in gas.parse_gas_lines(lines).collect()}
    assert parsed == {(2001, 1): 370.5, (2001, 4): -9.99, (2001, 5): None}
    reasons = {r["line_no"]: r["reason"] for r in gas.quarantine_gas_lines(lines).collect()}
    assert reasons == {3: "bad_value", 4: "too_few_tokens", 7: "bad_period"}


def test_grid_parser(spark):
    rows = [(i, "f", "Global", "primary", i + 1, t, dt.datetime(2020, 1, 1)) for i, t in enumerate(GRID_TEXT)]
    lines = spark.createDataFrame(rows, "line_id long, file string, region string, source string, line_no int, line string, landed_at timestamp")
    cells = {(r["year"], r["month"]): r["temp_anomaly_C"] for r in grid.parse_grid_lines(lines).collect()}
    assert cells.keys() == {(2001, 1), (2001, 2), (2001, 5)}
    assert cells[(2001, 1)] == pytest.approx(0.35) and cells[(2001, 5)] == pytest.approx(-9.98)
    reasons = {r["line_no"]: r["reason"] for r in grid.quarantine_grid_lines(lines).collect()}
    assert reasons == {3: "year_out_of_range", 4: "too_few_tokens"}
