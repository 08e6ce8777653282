"""Least-squares and ridge regression from distributed second moments.

One pass over the training rows produces the means and the centred
(co)variance matrix of features and target, and every fit is solved from it: a
``k x k`` matrix (k = number of features), however many rows there are.  The
intercept is left free (unpenalised) by centring.

- Least squares: the minimum-norm solution ``b = pinv(Cxx) Cxy``, well defined
  when the design is singular (a constant feature, or two features that are
  affine functions of each other).
- Ridge: ``(n Cxx + alpha I) b = n Cxy``; unique for ``alpha > 0``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.operators.stats import varies

# Eigenvalues of the covariance matrix below this fraction of the largest are
# treated as exact zeros (directions the design cannot identify).
RELATIVE_EIGEN_CUTOFF = 1e-11


@dataclass(frozen=True)
class LinearFit:
    features: tuple[str, ...]
    intercept: float | None
    coefficients: tuple[float | None, ...]
    n: int

    def prediction(self, prefix: str = "") -> Column:
        """``b0 + sum(b * x)`` as a column expression over ``prefix + feature`` columns."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.coefficients):
            if b:
                expr = expr + F.lit(float(b)) * F.col(prefix + name)
        return expr.cast("double")

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, None if b is None else float(b)) for f, b in zip(self.features, self.coefficients)]
        rows.append(("intercept", self.intercept))
        return spark.createDataFrame(rows, "feature string, coefficient double")


def sums_of_products(df: DataFrame, features: Sequence[str], target: str, group: Column) -> dict[int, np.ndarray]:
    """For each value of ``group`` (an int), the sums of products of features, target and a leading 1 over complete rows.

    Each task multiplies its rows as blocks of a matrix that has a column of ones, so
    one product holds the count, the sums and the sums of products.  The small
    products are added up by place, and products of groups by whoever needs several.
    The driver gets one matrix for each group, so groups must be few, like years.
    """
    cols = [*features, target]
    size = len(cols) + 1

    def products(batches):
        totals = {}
        for batch in batches:
            groups, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            block = np.column_stack([np.ones(len(batch)), *columns])
            for g in np.unique(groups).tolist():
                own = block[groups == g]
                totals[g] = totals.get(g, 0) + own.T @ own
        for g, total in totals.items():
            places = np.arange(size * size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size * size, g, np.int32)), pa.array(places), pa.array(total.ravel())], ["group", "place", "value"])

    values = (F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols))
    rows = df.na.drop(subset=cols).select(group.cast("int").alias("group"), *values).where("group is not null")
    found = rows.mapInArrow(products, "group int, place bigint, value double").groupBy("group", "place").agg(F.sum("value").alias("value"))
    sums = {}
    for r in found.collect():
        sums.setdefault(r["group"], np.zeros(size * size))[r["place"]] = r["value"]
    return {g: total.reshape(size, size) for g, total in sorted(sums.items())}


def second_moments(df: DataFrame, features: Sequence[str], target: str) -> dict:
    """Count, means and population (co)variances of features and target over complete rows."""
    size = len(features) + 2
    return moments_of(sums_of_products(df, features, target, F.lit(0)).get(0, np.zeros((size, size))))


def moments_of(sums: np.ndarray) -> dict:
    """Count, means and population (co)variances from sums of products.

    Inputs are expected on a standardised scale, where the cancellation in
    ``E[xy] - E[x]E[y]`` is harmless.
    """
    n = int(round(sums[0, 0]))
    means = sums[0, 1:] / max(n, 1)
    return {"n": n, "means": means, "cov": sums[1:, 1:] / max(n, 1) - np.outer(means, means)}


def solve(moments: dict, features: Sequence[str], alpha: float = 0.0) -> LinearFit:
    k = len(features)
    n = moments["n"]
    if n == 0:
        return LinearFit(tuple(features), None, tuple([None] * k), 0)
    cxx = moments["cov"][:k, :k]
    cxy = moments["cov"][:k, k]
    if alpha > 0:
        b = np.linalg.solve(n * cxx + alpha * np.eye(k), n * cxy)
    else:
        vals, vecs = np.linalg.eigh(cxx)
        keep = vals > RELATIVE_EIGEN_CUTOFF * max(vals.max(), 0.0) if vals.max() > 0 else np.zeros(k, bool)
        inv = np.zeros(k)
        inv[keep] = 1.0 / vals[keep]
        b = vecs @ (inv * (vecs.T @ cxy))
    mx, my = moments["means"][:k], moments["means"][k]
    b0 = float(my - mx @ b)
    return LinearFit(tuple(features), b0, tuple(float(x) for x in b), n)


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str, alpha: float = 0.0) -> LinearFit:
    """Fit ``target ~ b0 + X b`` (ridge when ``alpha > 0``) over the complete rows of ``df``."""
    return solve(second_moments(df, features, target), features, alpha)


def regression_scores(scored: DataFrame, actual: str, predicted: str, groups: Sequence[str] = ()) -> DataFrame:
    """``n``, R-squared (null when n = 0 or the target is constant) and RMSE."""
    return scored.groupBy(*groups).agg(*score_columns(actual, predicted))


def score_columns(actual: str, predicted: str) -> list[Column]:
    """The aggregates of ``regression_scores``."""
    a, p = F.col(actual), F.col(predicted)
    both = a.isNotNull() & p.isNotNull()
    err = F.when(both, a - p)
    sse = F.sum(err * err)
    sst = F.count(err) * F.var_pop(F.when(both, a))
    target_varies = varies(F.when(both, a))
    return [
        F.count(err).alias("n"),
        F.when(target_varies, 1 - sse / sst).alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]
