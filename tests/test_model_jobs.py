"""The tables of a model run on a small made-up panel, against NumPy and figures worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from driverlens.catalog import CATEGORY, FEATURES, TARGET
from driverlens.plans import diagnostics as diag
from driverlens.plans import jobs, linear, models, yearly
from driverlens.plans import panel as pnl
from driverlens.sources import indicators
from driverlens.sources.stage import TableStore


@pytest.fixture(scope="module")
def run(spark):
    """A run on two regions of ten years in which one feature drives the target."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(240):
        values = dict(zip(FEATURES, rng.normal(size=len(FEATURES)).tolist(), strict=True))
        target = 2.0 * values["ch4_ppb"] - 0.5 * values["month_sin"] + 1 + rng.normal(scale=0.05)
        rows.append((2000 + i // 24, i // 2 % 12 + 1, ("a", "b")[i % 2], float(target), *values.values()))
    schema = f"year int, month int, region string, {TARGET} double, " + ", ".join(f"{f} double" for f in FEATURES)
    features = spark.createDataFrame(rows, schema).withColumn("date", F.make_date("year", "month", F.lit(1)))
    return models.ModelRun.of(features, boosting_rounds=5, trees=20)


def test_linear_fits_rankings_and_scores(run, spark):
    frame = run.frame.toPandas()
    x = frame[list(FEATURES)].to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    train, y = (frame["split"] == "train").to_numpy(), frame[TARGET].to_numpy()
    centred = z[train] - z[train].mean(0)
    predicted = {}
    for name, alpha in (("linear_regression", 0.0), ("ridge_regression", 1.0)):
        b = np.linalg.solve(centred.T @ centred + alpha * np.eye(len(FEATURES)), centred.T @ (y[train] - y[train].mean()))
        assert np.allclose(run.fits[f"pred_{name}"].coefficients, b)
        predicted[name] = y[train].mean() + (z - z[train].mean(0)) @ b
        if not alpha:
            ranked = sorted(zip(-np.abs(b), FEATURES, strict=True))
            found = models.coefficient_importance(run.fits[f"pred_{name}"], spark).orderBy("rank").collect()
            assert [r["feature"] for r in found] == [f for _, f in ranked] and found[0]["linear_std_coef"] == pytest.approx(-ranked[0][0])

    scores = {r["model"]: r for r in jobs.compare_models(run).collect()}
    assert set(scores) == {"linear_regression", "ridge_regression", "random_forest", "gradient_boosting"}
    for name, p in predicted.items():
        error, spread = (y - p)[~train], (y - y[~train].mean())[~train]
        assert scores[name]["n"] == (~train).sum() and scores[name]["rmse"] == pytest.approx(np.sqrt((error**2).mean()))
        assert scores[name]["r2"] == pytest.approx(1 - (error**2).sum() / (spread**2).sum())
    assert scores["random_forest"]["r2"] > 0.7

    long = models.predictions_long(run.predictions())
    one = long.where("model = 'ridge_regression' and region = 'b' and year = 2003 and month = 5").collect()
    at = frame.index[(frame["region"] == "b") & (frame["year"] == 2003) & (frame["month"] == 5)][0]
    assert len(one) == 1 and one[0]["label"] == "Ridge Regression" and one[0]["residual"] == pytest.approx(y[at] - predicted["ridge_regression"][at])
    assert long.count() == 4 * 240


def ridge(rows):
    """Intercept and coefficients of a ridge fit with penalty 1 on the rows of a pandas frame."""
    x, y = rows[[models.Z + f for f in FEATURES]].to_numpy(), rows[TARGET].to_numpy()
    c = x - x.mean(0)
    b = np.linalg.solve(c.T @ c + np.eye(len(FEATURES)), c.T @ (y - y.mean()))
    return y.mean() - x.mean(0) @ b, b


def test_backtest_knows_earlier_years_only(run):
    frame = run.frame.toPandas()
    found = {r["year"]: r for r in yearly.backtest(run.frame).collect()}
    assert sorted(found) == list(range(2001, 2010))
    for year, row in found.items():
        own, (b0, b) = frame[frame["year"] == year], ridge(frame[frame["year"] < year])
        error = own[TARGET] - b0 - own[[models.Z + f for f in FEATURES]].to_numpy() @ b
        assert (row["n_train"], row["n_test"]) == (24 * (year - 2000), 24)
        assert row["rmse"] == pytest.approx(np.sqrt((error**2).mean())) and row["mean_error"] == pytest.approx(error.mean())
        assert row["r2"] == pytest.approx(1 - (error**2).sum() / ((own[TARGET] - own[TARGET].mean()) ** 2).sum())


def test_weights_without_one_year(run):
    # One year is made to say the opposite of the others.
    odd = run.frame.withColumn(TARGET, F.when(F.col("year") == 2004, -F.col(TARGET)).otherwise(F.col(TARGET)))
    frame, found = odd.toPandas(), {r["feature"]: r for r in yearly.weight_stability(odd).collect()}
    without = np.array([ridge(frame[frame["year"] != year])[1] for year in range(2000, 2010)])
    for i, (feature, whole) in enumerate(zip(FEATURES, ridge(frame)[1], strict=True)):
        row, b = found[feature], without[:, i]
        error = np.sqrt(0.9 * ((b - b.mean()) ** 2).sum())
        assert [row[c] for c in ("coefficient", "std_error", "lowest", "highest")] == pytest.approx([whole, error, b.min(), b.max()])
        assert row["decisive_year"] == 2000 + np.abs(b - whole).argmax()
    assert found["ch4_ppb"]["decisive_year"] == 2004
    one = yearly.weight_stability(odd.where("year = 2004")).collect()
    assert len(one) == 21 and all(r["coefficient"] is not None and r["std_error"] is r["decisive_year"] is None for r in one)


def test_contributions_add_up_to_the_mean_prediction(run):
    one_region, fit = run.frame.where("region = 'a'"), run.fits["pred_ridge_regression"]
    found = yearly.contributions(one_region, fit).toPandas()
    assert len(found) == 50 and set(found["category"]) == set(CATEGORY.values()) and set(found["dates"]) == {12}
    predicted = one_region.groupBy("year").agg(F.avg(fit.prediction(models.Z)).alias("p")).toPandas().set_index("year")["p"]
    assert np.allclose(found.groupby("year")["contribution_C"].sum() + fit.intercept, predicted.sort_index())
    first = found[found["year"] == 2000].set_index("category")["contribution_C"]
    assert np.allclose(found["change_C"], found["contribution_C"] - found["category"].map(first))
    assert (found.loc[found["year"] == 2000, "change_C"] == 0).all()


def test_importance_table_puts_all_rankings_side_by_side(run, spark):
    rows = jobs.importance(run, spark).collect()
    assert [r["feature"] for r in rows][0] == "ch4_ppb" and {r["feature"] for r in rows} == set(FEATURES)
    for column in ("linear_std_coef", "random_forest", "gradient_boosting", "permutation"):
        assert max(rows, key=lambda r: r[column])["feature"] == "ch4_ppb"
    assert [r["permutation"] for r in rows] == sorted((r["permutation"] for r in rows), reverse=True)
    assert rows[0]["category"] == "GHG"


def test_a_run_without_rows(run, spark):
    empty = models.ModelRun(run.frame.limit(0))
    assert empty.forest is None and empty.boosting is None and empty.predictions().columns == run.predictions().columns
    assert yearly.backtest(empty.frame).isEmpty() and yearly.weight_stability(empty.frame).isEmpty()
    assert yearly.contributions(empty.frame, empty.fits["pred_ridge_regression"]).isEmpty()
    assert jobs.importance(empty, spark).where("permutation is not null or random_forest is not null").isEmpty()


def test_residual_tables(spark):
    day = lambda m: dt.date(2000, m, 1)
    rows = [("m", day(d), a, a - r, r) for d, a, r in [(1, 5.0, 1.0), (1, 4.0, 3.0), (2, 1.0, -2.0), (4, 2.0, 6.0)]]
    long = spark.createDataFrame(rows, "model string, date date, actual double, predicted double, residual double")
    by_period = diag.residuals_by_period(long)
    assert sorted(map(tuple, by_period.collect())) == [("m", day(1), 2, 2.0), ("m", day(2), 1, -2.0), ("m", day(4), 1, 6.0)]
    smooth = diag.smooth_residuals(by_period, 2).orderBy("date").collect()
    assert [r["residual_smooth"] for r in smooth] == [2.0, 0.0, 2.0]
    assert sorted(diag.value_range(long).first()) == [-4.0, 5.0]


def test_trend_line_runs_through_the_points(spark):
    rows = [(dt.date(2000, m, 1), float(m), 3.0 - 2.0 * m) for m in range(1, 11)]
    features = spark.createDataFrame(rows, f"date date, co2_ppm double, {TARGET} double").withColumn("region", F.lit("Global"))
    line = diag.trend_lines(features, ["co2_ppm"]).toPandas()
    x, y = line["x"].to_numpy(), line["y"].to_numpy()
    assert len(line) == 200 and (x.min(), x.max()) == (1.0, 10.0) and np.allclose(y, 3 - 2 * x)


def test_response_curve_of_known_bins(spark):
    rows = [("f", 1, 1.0, 2.0), ("f", 1, 3.0, 6.0), ("f", 2, 5.0, 7.0)]
    first, second = diag.response_curves(spark.createDataFrame(rows, "feature string, bin int, x double, y double"), ["feature"]).orderBy("bin").collect()
    assert (first["n"], first["x_mean"], first["y_mean"], first["y_se"], first["y_lo"], first["y_hi"]) == (2, 2.0, 4.0, pytest.approx(2.0), pytest.approx(2.0), pytest.approx(6.0))
    assert (second["n"], second["y_mean"], second["y_se"]) == (1, 7.0, None)


def test_optional_measures_may_lack_and_others_not(spark):
    panel = spark.createDataFrame([(2000, 1, "r", dt.date(2000, 1, 1), 0.5, 370.0)], "year int, month int, region string, date date, temp_anomaly_C double, co2_ppm double")
    row = pnl.ensure_columns(panel).first()
    assert row["ch4_ppb"] is None and row["land_use_Gt"] is None and row["co2_ppm"] == 370.0
    with pytest.raises(ValueError, match="co2_ppm"):
        pnl.ensure_columns(panel.drop("co2_ppm"))


@pytest.mark.parametrize(
    ("columns", "found"),
    [
        (["Year", "coal_co2_emissions", "co2_emissions_total", "land_use_emissions"], ("Year", "co2_emissions_total", "land_use_emissions")),
        (["fiscal_year", "consumption_co2_emissions", "coal_co2_emissions", "land_change"], ("fiscal_year", "coal_co2_emissions", "land_change")),
        (["year", "co2", "population"], ("year", "co2", None)),
        (["country"], (None, None, None)),
    ],
)
def test_measures_are_found_by_name(columns, found):
    assert tuple(indicators.resolve_indicator_names(columns).values()) == found


@pytest.mark.parametrize("ensemble", ["boosting", "forest"])
def test_trees_scored_one_by_one_give_the_scores_of_whole_ensembles(run, spark, ensemble):
    model, test = getattr(run, ensemble), models.test_rows(run.frame)
    found = {r["feature"]: r for r in models.permutation_importance(model, test, repeats=2).collect()}
    assert len(found) == len(FEATURES)
    zcols, predicted = [models.Z + f for f in FEATURES], model.getOrDefault("predictionCol")
    pairs = models.donor_pairs(test.select(*models.KEY, TARGET, *zcols), zcols, 2)
    score = lambda rows: {r["rep"]: r["r2"] for r in linear.regression_scores(model.transform(models.assembled(rows)), TARGET, predicted, ["rep"]).collect()}
    whole = score(pairs)
    for i, f in enumerate(FEATURES):
        if f in ("ch4_ppb", "month_sin", "co2_ppm"):
            shuffled = score(pairs.withColumn(zcols[i], F.col("donor")[i]))
            drops = [whole[rep] - shuffled[rep] for rep in (1, 2)]
            assert found[f]["permutation"] == pytest.approx(np.mean(drops), abs=1e-9)
            assert found[f]["permutation_std"] == pytest.approx(np.std(drops), abs=1e-9)


def test_published_runs_are_compared_from_their_snapshots(run, spark, tmp_path):
    features = run.frame.select("year", "month", "region", "date", TARGET, *FEATURES)
    turned = features.withColumn("ch4_ppb", -F.col("ch4_ppb"))
    earlier, latest = (jobs.FittedRun(table.select("date", TARGET), table, run) for table in (features, turned))
    moves = {r["feature"]: r for r in jobs.compare_published_runs(spark, earlier, latest, str(tmp_path)).collect()}
    assert len(moves) == len(FEATURES)
    turn = moves["ch4_ppb"]
    assert (turn["earlier_rank"], turn["latest_rank"], turn["rank_change"]) == (1, 21, -20)
    assert turn["latest_score"] == pytest.approx(-turn["earlier_score"]) and turn["earlier_score"] > 0.9
    for f in set(FEATURES) - {"ch4_ppb"}:
        assert moves[f]["rank_change"] == 1 and moves[f]["latest_score"] == pytest.approx(moves[f]["earlier_score"], abs=1e-12)
    store = TableStore(spark, str(tmp_path))
    old, new = (store.read("features", snapshot) for snapshot in store.snapshots())
    assert old.dtypes == features.dtypes and sorted(old.collect()) == sorted(features.collect()) != sorted(new.collect())
    assert set(store.tables()) == {"panel", "features", "importance", "predictions", "top_drivers"}
