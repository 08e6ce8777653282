"""What a ridge fit of the drivers says year by year.

Sums of products are gathered once for every calendar year.  A fit on any choice of
years is then solved from the sum of theirs, so that leaving out or adding a year
costs no further pass over the rows.  All functions take the modelling frame, and
years are as few as the calendar has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driverlens.catalog import CATEGORY, FEATURES, TARGET
from driverlens.plans import linear
from driverlens.plans.models import RIDGE_ALPHA, Z

NEGLIGIBLE = 1e-9  # smaller differences are rounding errors


def _sums(frame: DataFrame) -> dict[int, np.ndarray]:
    return linear.sums_of_products(frame, [Z + f for f in FEATURES], TARGET, F.col("year"))


def _ridge(sums: np.ndarray) -> linear.LinearFit:
    return linear.solve(linear.moments_of(sums), FEATURES, RIDGE_ALPHA)


def backtest(frame: DataFrame) -> DataFrame:
    """Scores of each year's predictions by a model fitted on all earlier years only; the first year has none."""
    earlier, fits = 0, []
    for year, sums in _sums(frame).items():
        if fits or np.any(earlier):
            fit = _ridge(earlier)
            fits.append((year, fit.n, fit.intercept, list(fit.coefficients)))
        earlier = earlier + sums
    fits = frame.sparkSession.createDataFrame(fits, "year int, n_train bigint, intercept double, weights array<double>")
    terms = F.zip_with(F.array(*(F.col(Z + f) for f in FEATURES)), "weights", lambda z, b: z * b)
    predicted = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    scored = frame.join(F.broadcast(fits), "year").select("year", "n_train", TARGET, predicted.alias("predicted"))
    n, r2, rmse = linear.score_columns(TARGET, "predicted")
    return scored.groupBy("year", "n_train").agg(n.alias("n_test"), r2, rmse, F.avg(F.col(TARGET) - F.col("predicted")).alias("mean_error"))


def weight_stability(frame: DataFrame) -> DataFrame:
    """How far each feature's coefficient moves when one year is left out, as a jackknife error and the year that moves it most."""
    sums = _sums(frame)
    schema = "feature string, coefficient double, std_error double, lowest double, highest double, decisive_year int"
    if not sums:
        return frame.sparkSession.createDataFrame([], schema)
    years = list(sums)
    whole = np.array(_ridge(sum(sums.values())).coefficients)
    if len(years) == 1:
        return frame.sparkSession.createDataFrame([(f, float(b), None, None, None, None) for f, b in zip(FEATURES, whole, strict=True)], schema)
    without = np.array([_ridge(sum(s for other, s in sums.items() if other != year)).coefficients for year in years])
    error = np.sqrt((len(years) - 1) * without.var(axis=0))
    moved = np.abs(without - whole)
    decisive = [years[int(np.argmax(m >= m.max() - NEGLIGIBLE))] if m.max() > NEGLIGIBLE else None for m in moved.T]
    columns = (FEATURES, whole.tolist(), error.tolist(), without.min(axis=0).tolist(), without.max(axis=0).tolist(), decisive)
    return frame.sparkSession.createDataFrame(list(zip(*columns, strict=True)), schema)


def contributions(frame: DataFrame, fit: linear.LinearFit) -> DataFrame:
    """The part of each year's modelled anomaly that each driver category accounts for, and its change since the first year.

    All regions of a date have the same drivers, so a date counts once.  A fit without
    training rows gives no rows.
    """
    weights = dict(zip(fit.features, fit.coefficients, strict=True))
    part = lambda category: sum((F.lit(weights[f] or 0.0) * F.col(Z + f) for f in FEATURES if CATEGORY[f] == category), F.lit(0.0))
    parts = (F.struct(F.lit(c).alias("category"), part(c).alias("value")) for c in dict.fromkeys(CATEGORY.values()))
    dates = frame.where(F.lit(fit.n > 0)).dropDuplicates(["date"]).select("year", F.explode(F.array(*parts)).alias("part"))
    found = dates.groupBy("year", "part.category").agg(F.count("*").alias("dates"), F.avg("part.value").alias("contribution_C"))
    change = F.col("contribution_C") - F.first("contribution_C").over(Window.partitionBy("category").orderBy("year"))
    plain = lambda x: F.when(F.abs(x) < NEGLIGIBLE, 0.0).otherwise(x)
    found = found.withColumn("change_C", plain(change))
    return found.select("year", "category", "dates", plain(F.col("contribution_C")).alias("contribution_C"), "change_C")
