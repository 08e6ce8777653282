"""Linear fits against NumPy closed forms, and the tree-model rankings on a planted driver."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from driverlens import tasks
from driverlens.catalog import FEATURES, TARGET
from driverlens.plans import linear, models


def test_least_squares_matches_minimum_norm_solution(spark, data_root):
    frame = models.modelling_frame(tasks.engineer_features(spark, f"{data_root}/sf0.01"))
    train = models.train_rows(frame).select(TARGET, *[models.Z + f for f in FEATURES]).toPandas()
    fits = models.fit_linear_models(frame)
    fit = fits["pred_linear_regression"]
    X = train[[models.Z + f for f in FEATURES]].to_numpy()
    y = train[TARGET].to_numpy()
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    b, *_ = np.linalg.lstsq(Xc, yc, rcond=None)
    assert np.allclose(fit.coefficients, b, rtol=1e-6, atol=1e-8)
    assert fit.intercept == pytest.approx(y.mean() - X.mean(axis=0) @ b, rel=1e-9)

    ridge = fits["pred_ridge_regression"]
    br = np.linalg.solve(Xc.T @ Xc + np.eye(len(FEATURES)), Xc.T @ yc)
    assert np.allclose(ridge.coefficients, br, rtol=1e-8, atol=1e-10)


def test_singular_design_gets_equal_shares(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    y = 3 * x + 1 + rng.normal(scale=0.01, size=200)
    df = spark.createDataFrame([(float(a), float(a), 0.0, float(b)) for a, b in zip(x, y)], "a double, dup double, zero double, y double")
    fit = linear.fit_least_squares(df, ["a", "dup", "zero"], "y")
    assert fit.coefficients[0] == pytest.approx(fit.coefficients[1], rel=1e-9)
    assert fit.coefficients[0] + fit.coefficients[1] == pytest.approx(3.0, abs=0.01)
    assert fit.coefficients[2] == 0.0


def test_empty_training_rows(spark):
    df = spark.createDataFrame([], "a double, y double")
    fit = linear.fit_least_squares(df, ["a"], "y")
    assert fit.n == 0 and fit.intercept is None


def test_planted_driver_ranks_first(spark):
    # A made-up panel where only one feature drives the target.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        vals = {f: float(rng.normal()) for f in FEATURES}
        target = 2.0 * vals["ch4_ppb"] + float(rng.normal(scale=0.05))
        rows.append((2000 + i // 12, i % 12 + 1, "Global", target, *[vals[f] for f in FEATURES]))
    schema = "year int, month int, region string, temp_anomaly_C double, " + ", ".join(f"{f} double" for f in FEATURES)
    df = spark.createDataFrame(rows, schema).withColumn("date", F.make_date("year", "month", F.lit(1)))
    frame = models.modelling_frame(df)
    train = models.train_rows(frame)
    forest = models.fit_forest(train, trees=20, depth=4)
    boost = models.fit_boosting(train, rounds=10)
    imp = {r["feature"]: r for r in models.impurity_importance(spark, forest, boost).collect()}
    assert max(imp, key=lambda f: imp[f]["random_forest"]) == "ch4_ppb"
    assert sum(r["random_forest"] for r in imp.values()) == pytest.approx(1.0)
    perm = {r["feature"]: r["permutation"] for r in models.permutation_importance(boost, models.test_rows(frame), repeats=3).collect()}
    assert max(perm, key=perm.get) == "ch4_ppb"
    assert abs(perm["month_cos"]) < 0.05


def test_boosting_grows_the_same_trees_from_one_row_for_equal_features(spark):
    # A made-up panel of 30 regions that share the drivers of each month.
    rng, zcols = np.random.default_rng(2), [models.Z + f for f in FEATURES]
    months = rng.normal(size=(50, len(FEATURES)))
    rows = [(float(3 * m[1] - m[4] + rng.normal()), *m.tolist()) for m in months for _ in range(30)]
    train = spark.createDataFrame(rows, f"{TARGET} double, " + ", ".join(f"{z} double" for z in zcols))
    distinct = models.distinct_rows(train).toPandas()
    assert len(distinct) == 50 and set(distinct["weight"]) == {30}
    assert np.average(distinct[TARGET]) == pytest.approx(np.mean([r[0] for r in rows]))

    single = GBTRegressor(featuresCol="features_vec", labelCol=TARGET, predictionCol="single", maxIter=5, maxDepth=4, stepSize=0.025, seed=models.SEED)
    both = single.fit(models.assembled(train)).transform(models.fit_boosting(train, rounds=5).transform(models.assembled(train))).toPandas()
    assert np.allclose(both["single"], both["pred_gradient_boosting"])


def test_forest_grows_from_bootstrap_samples_summed_up_by_equal_features(spark):
    # A made-up panel of 40 regions that share the drivers of each month.
    rng, zcols = np.random.default_rng(4), [models.Z + f for f in FEATURES]
    months = rng.normal(size=(50, len(FEATURES)))
    rows = [(float(3 * m[1] - m[4] + rng.normal()), *m.tolist()) for m in months for _ in range(40)]
    train = spark.createDataFrame(rows, f"{TARGET} double, " + ", ".join(f"{z} double" for z in zcols))
    samples = models.bootstrap_samples(train, 10).toPandas()
    assert len(samples) == 500 and samples.groupby("tree")["weight"].sum().between(1800, 2200).all()
    assert samples["weight"].var() == pytest.approx(40, rel=0.3)  # single rows are drawn, not whole months
    assert np.average(samples[TARGET], weights=samples["weight"]) == pytest.approx(np.mean([r[0] for r in rows]), abs=0.1)

    single = RandomForestRegressor(featuresCol="features_vec", labelCol=TARGET, predictionCol="single", numTrees=10, maxDepth=5, seed=1, featureSubsetStrategy="all")
    both = single.fit(models.assembled(train)).transform(models.fit_forest(train, trees=10, depth=5).transform(models.assembled(train))).toPandas()
    assert np.corrcoef(both["single"], both["pred_random_forest"])[0, 1] > 0.99
    assert np.mean((both["single"] - both["pred_random_forest"]) ** 2) < 0.05

    one = models.fit_forest(spark.createDataFrame(rows[:1], train.schema), trees=10, depth=5)  # some samples of a single row are empty
    assert [t.predict(Vectors.dense(rows[0][1:])) for t in one.trees] == pytest.approx([rows[0][0]] * 10)
