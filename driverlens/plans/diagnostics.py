"""Diagnostics of a model run, each an aggregate query returning a small table.

Feature statistics are computed as one wide aggregation per group (a struct
of partial moments per feature), then exploded into rows, so the feature table
is scanned once instead of once per feature, driver or lag.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.catalog import CATEGORY, FEATURES, NON_PHYSICAL, TARGET
from driverlens.operators.stats import (
    approx_quantiles,
    exact_quantiles,
    guarded_corr,
    guarded_intercept,
    guarded_slope,
    pair_count,
)
from driverlens.operators.latest import keep_first
from driverlens.operators.scans import BLOCK_ROWS, with_neighbours
from driverlens.operators.windows import rolling_mean_expr
from driverlens.session import materialize

GLOBAL = "Global"
LAGS = list(range(-12, 13))
MIN_LAG_PAIRS = 10
BREAK_BINS, FALLBACK_BINS, MIN_EDGES = 25, 9, 4
TREND_POINTS = 200
DECADE_MONTHS = 120


def _explode_structs(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.explode(F.array(*[F.col(n) for n in names])).alias("_s")).select(*keys, "_s.*")


def _catalogue(df: DataFrame, feature_col: str = "feature") -> Column:
    expr = F.lit(None).cast("string")
    for f, cat in CATEGORY.items():
        expr = F.when(F.col(feature_col) == f, F.lit(cat)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- correlations


def feature_correlations(features: DataFrame, groups: Sequence[str] = (), feature_names: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Pearson r of each feature with the target per group, over complete pairs."""
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            guarded_corr(f, target).alias("corr"),
            pair_count(f, target).alias("n"),
        ).alias(f"_{i}")
        for i, f in enumerate(feature_names)
    ]
    wide = features.groupBy(*groups).agg(*structs)
    return _explode_structs(wide, list(groups), [f"_{i}" for i in range(len(feature_names))])


def target_correlations(features: DataFrame) -> DataFrame:
    return feature_correlations(features).select(
        "feature", "corr", F.abs("corr").alias("abs_corr"), "n"
    )


def regional_driver_correlations(features: DataFrame) -> DataFrame:
    return feature_correlations(features, ["region"]).select("region", "feature", "corr", "n")


def _level(score: str) -> Column:
    """A score without its last digits, in which equal scores differ by the order their rows were summed in."""
    return F.round(score, 12)


def top_correlations(correlations: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` strongest absolute correlations; nulls last, ties by feature name."""
    w = Window.orderBy(_level("abs_corr").desc_nulls_last(), F.col("feature"))
    return (
        correlations.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", "corr", "abs_corr")
    )


# ---------------------------------------------------------------- rankings


def driver_scores(correlations: DataFrame) -> DataFrame:
    """Correlation scores as an importance table: score, category and rank."""
    w = Window.orderBy(_level("score").desc_nulls_last(), F.col("feature"))
    return (
        correlations.select("feature", F.col("corr").alias("score"))
        .withColumn("category", _catalogue(correlations))
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def top_features(scores: DataFrame, k: int = 3, score_col: str = "score") -> DataFrame:
    """The ``k`` highest signed scores; null scores never chosen."""
    w = Window.orderBy(_level(score_col).desc(), F.col("feature"))
    return (
        scores.filter(F.col(score_col).isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", F.col(score_col).alias("score"))
    )


def top_drivers(scores: DataFrame, k: int = 3, exclude: Sequence[str] = NON_PHYSICAL, backfill: bool = True, score_col: str = "score") -> DataFrame:
    """The ``k`` best physical drivers; the excluded features only top up a short list."""
    excluded = F.col("feature").isin(*exclude)
    ranked = scores.filter(F.col(score_col).isNotNull())
    if not backfill:
        ranked = ranked.filter(~excluded)
    w = Window.orderBy(excluded.asc(), _level(score_col).desc(), F.col("feature"))
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("rank", "feature", F.col(score_col).alias("score"))
    )


def top_by_magnitude(scores: DataFrame, coefficients: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest |score| features, ranked ascending under each scoring method."""
    pick = Window.orderBy(F.abs(_level("score")).desc_nulls_last(), F.col("feature"))
    kept = scores.withColumn("_pick", F.row_number().over(pick)).filter(F.col("_pick") <= k)
    joined = kept.join(coefficients.select("feature", "linear_std_coef"), "feature", "left")
    long = joined.select(
        "feature",
        "category",
        F.explode(
            F.array(
                F.struct(F.lit("score").alias("method"), F.col("score").alias("value")),
                F.struct(F.lit("linear_std_coef").alias("method"), F.col("linear_std_coef").alias("value")),
            )
        ).alias("_m"),
    ).select("_m.method", "feature", "_m.value", "category")
    w = Window.partitionBy("method").orderBy(F.col("value").asc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int")).select("method", "feature", "value", "rank", "category")


# ---------------------------------------------------------------- trend lines


def trend_lines(features: DataFrame, feature_names: Sequence[str], target: str = TARGET, points: int = TREND_POINTS) -> DataFrame:
    """Least-squares line of the target on each feature, sampled at evenly spaced x."""
    structs = [
        F.struct(
            F.lit(f).alias("feature"),
            guarded_slope(target, f).alias("slope"),
            guarded_intercept(target, f).alias("intercept"),
            F.min(F.col(f).cast("double")).alias("lo"),
            F.max(F.col(f).cast("double")).alias("hi"),
        ).alias(f"_{i}")
        for i, f in enumerate(feature_names)
    ]
    if not structs:
        return features.sparkSession.createDataFrame([], "feature string, i int, x double, y double, slope double, intercept double")
    fits = _explode_structs(features.agg(*structs), [], [f"_{i}" for i in range(len(feature_names))])
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    return (
        fits.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", F.col("lo") + F.col("i") * step)
        .withColumn("y", F.col("intercept") + F.col("slope") * F.col("x"))
        .select("feature", F.col("i").cast("int"), "x", "y", "slope", "intercept")
    )


def regional_trend_lines(features: DataFrame, time_col: str = "months_since_1960", target: str = TARGET) -> DataFrame:
    """Per-region warming trend: slope per decade, intercept, n and r-squared."""
    slope = guarded_slope(target, time_col)
    r = guarded_corr(time_col, target)
    return features.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        (slope * DECADE_MONTHS).alias("slope_per_decade"),
        guarded_intercept(target, time_col).alias("intercept"),
        (r * r).alias("r2"),
    )


# ---------------------------------------------------------------- binned response


def driver_values(features: DataFrame, drivers: Sequence[str], keys: Sequence[str] = ("region",), target: str = TARGET) -> DataFrame:
    """Long table ``(*keys, date, feature, x, y)`` of the chosen drivers, target non-null."""
    rows = features.filter(F.col(target).isNotNull())
    if not drivers:
        return rows.select(*keys, "date", F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("x"), F.col(target).alias("y")).limit(0)
    return rows.select(
        *keys, "date", F.col(target).alias("y"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("feature"), F.col(d).cast("double").alias("x")) for d in drivers])).alias("_d"),
    ).select(*keys, "date", "_d.feature", "_d.x", "y")


def quantile_edges(values: DataFrame, groups: Sequence[str], bins: int = BREAK_BINS, fallback_bins: int = FALLBACK_BINS, min_edges: int = MIN_EDGES) -> DataFrame:
    """Distinct type-7 quantile edges per group: ``bins + 1`` of them, or the fallback set if too few.

    Each group is one series of monthly rows (a region, or the global series),
    so its size is bounded by the calendar and Spark's exact ``percentile``
    (which holds a group's values) is safe here.
    """
    probs = [k / bins for k in range(bins + 1)]
    fallback = [k / fallback_bins for k in range(fallback_bins + 1)]
    x = F.col("x")
    q = values.filter(x.isNotNull() & ~F.isnan(x)).groupBy(*groups).agg(F.percentile(x, probs + fallback).alias("_q"))
    main = F.array_distinct(F.array_sort(F.slice("_q", 1, len(probs))))
    alt = F.array_distinct(F.array_sort(F.slice("_q", len(probs) + 1, len(fallback))))
    return q.select(*groups, F.when(F.size(main) >= min_edges, main).otherwise(alt).alias("edges"))


def quantile_breaks_long(edges: DataFrame, groups: Sequence[str]) -> DataFrame:
    return edges.select(*groups, F.posexplode("edges").alias("pos", "value")).select(
        *groups, (F.col("pos") + 1).cast("int").alias("edge"), "value"
    )


def assign_bins(values: DataFrame, edges: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Right-closed bins: ``e_b < x <= e_(b+1)``, the lowest edge in bin 1; needs two edges."""
    x = F.col("x")
    below = F.size(F.filter("edges", lambda e: e < x))
    # A row of the feature table gives one per driver, so the table's size says little about theirs: they are never broadcast.
    return (
        values.filter(x.isNotNull()).hint("merge")
        .join(edges.filter(F.size("edges") >= 2), list(groups), "inner")
        .withColumn("bin", F.greatest(below, F.lit(1)).cast("int"))
        .drop("edges")
    )


def response_curves(binned: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per bin: n, mean x, mean target and a one-standard-error band."""
    n = F.count(F.lit(1))
    se = F.when(n > 1, F.stddev_samp("y") / F.sqrt(n))
    return (
        binned.groupBy(*groups, "bin")
        .agg(n.alias("n"), F.avg("x").alias("x_mean"), F.avg("y").alias("y_mean"), se.alias("y_se"))
        .withColumn("y_lo", F.col("y_mean") - F.col("y_se"))
        .withColumn("y_hi", F.col("y_mean") + F.col("y_se"))
    )


def global_rows(features: DataFrame, region: str = GLOBAL) -> DataFrame:
    return features.filter(F.col("region") == F.lit(region))


# ---------------------------------------------------------------- lagged correlation


_MOMENTS = "n bigint, x_mean double, y_mean double, xx double, yy double, xy double, x_low double, x_high double, y_low double, y_high double"


def lag_moments(rows: pd.DataFrame, drivers: Sequence[str], lags: Sequence[int], target: str = TARGET) -> pd.DataFrame:
    """The moments of each driver with the target ``lag`` rows later, over the rows that a block owns."""
    rows = rows.sort_values("position")
    own, reach = np.flatnonzero(~rows["borrowed"].to_numpy(bool)), max(map(abs, lags))
    later = np.pad(rows[target].to_numpy(float), reach, constant_values=np.nan)
    y_all = later[own[:, None] + reach + np.asarray(lags)]
    found = []
    for driver in drivers:
        x_all = rows[driver].to_numpy(float)[own, None]
        both = ~np.isnan(x_all) & ~np.isnan(y_all)
        n = both.sum(0)
        x_mean, y_mean = (np.where(both, v, 0).sum(0) / np.maximum(n, 1) for v in (x_all, y_all))
        x, y = np.where(both, x_all - x_mean, 0), np.where(both, y_all - y_mean, 0)
        ends = [f(np.where(both, v, fill), axis=0, initial=fill) for v in (x_all, y_all) for f, fill in ((np.min, np.inf), (np.max, -np.inf))]
        found.append(pd.DataFrame(dict(zip(
            ["feature", "lag", "n", "x_mean", "y_mean", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"],
            [driver, lags, n, x_mean, y_mean, (x * x).sum(0), (y * y).sum(0), (x * y).sum(0), *ends], strict=True,
        ))))
    return pd.concat(found)


def lagged_correlations(
    features: DataFrame, drivers: Sequence[str], keys: Sequence[str] = ("region",), lags: Sequence[int] = LAGS,
    min_pairs: int = MIN_LAG_PAIRS, target: str = TARGET, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``corr(target[t + lag], driver[t])`` per series, positions counted in rows; NaN counts as null.

    A series is cut into blocks that borrow the rows a lag reaches from their
    neighbours.  Each block gives the moments of all its lags at once, and these few
    rows are merged, so a series of any length uses many tasks and no row is copied per lag.
    """
    keys = list(keys)
    names = "".join(f"{k} {features.schema[k].dataType.simpleString()}, " for k in keys)
    if not drivers:
        return features.sparkSession.createDataFrame([], f"{names}feature string, lag int, corr double, n bigint")
    rows = features.select(*keys, "date", *(F.col(c).cast("double").alias(c) for c in (target, *drivers)))
    blocks = with_neighbours(rows, keys, ["date"], max(map(abs, lags)), block_rows).groupBy(*keys, "block")

    def moments(block: pd.DataFrame) -> pd.DataFrame:
        found = lag_moments(block, drivers, lags, target)
        for k in keys:
            found[k] = block[k].iloc[0]
        return found

    found = blocks.applyInPandas(moments, f"{names}feature string, lag int, {_MOMENTS}")
    one = [*keys, "feature", "lag"]
    along = Window.partitionBy(*one)
    mean = lambda side: F.try_divide(F.sum(F.col("n") * F.col(side)).over(along), F.sum("n").over(along))
    apart = found.withColumns({"dx": F.col("x_mean") - mean("x_mean"), "dy": F.col("y_mean") - mean("y_mean")})
    merged = lambda inner, a, b: F.sum(F.col(inner) + F.col("n") * F.col(a) * F.col(b))
    corr = merged("xy", "dx", "dy") / F.sqrt(merged("xx", "dx", "dx") * merged("yy", "dy", "dy"))
    varied = (F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))
    n = F.sum("n")
    return apart.groupBy(*one).agg(F.when((n >= min_pairs) & varied, corr).alias("corr"), n.alias("n"))


# ---------------------------------------------------------------- chart series


def global_series(features: DataFrame, region: str = GLOBAL) -> DataFrame:
    """One row per date: the Global region if present anywhere, else the first region per date."""
    has_global = features.filter(F.col("region") == F.lit(region)).select(F.count(F.lit(1)) > 0).scalar()
    chosen = features.filter(~has_global | (F.col("region") == F.lit(region)))
    per_date = keep_first(chosen, ["date"], ["region"], ["year", "month", TARGET, "co2_ppm", "ch4_ppb", "n2o_ppb"])
    return per_date.select(
        "date", "year", "month", "region", TARGET, "co2_ppm", "ch4_ppb", "n2o_ppb",
        rolling_mean_expr(TARGET, [], ["date"], 12).alias("temp_ma12"),
    )


# ---------------------------------------------------------------- residuals


def residual_distribution(test_long: DataFrame) -> DataFrame:
    """Box-plot figures per model: quartiles, whiskers within 1.5 IQR and outlier count."""
    # As a written table its size is known, so that the rows of a model needn't meet in one task.
    q = materialize(exact_quantiles(test_long, ["model"], "residual", [0.25, 0.5, 0.75], out="_q").select(
        "model", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1")))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    r = F.col("residual")
    figures = test_long.filter(r.isNotNull()).select("model", "residual").join(q, "model").groupBy("model").agg(
        F.min(F.when(r >= lo_fence, r)).alias("lower_whisker"),
        F.max(F.when(r <= hi_fence, r)).alias("upper_whisker"),
        F.count(F.when((r < lo_fence) | (r > hi_fence), 1)).alias("outliers"),
    )
    return q.join(figures, "model", "left").select(
        "model", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def residuals_by_period(test_long: DataFrame) -> DataFrame:
    return test_long.groupBy("model", "date").agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("residual_mean"))


def smooth_residuals(by_period: DataFrame, n: int = 6) -> DataFrame:
    """Trailing mean over this and the ``n - 1`` previous dates present for the model."""
    smooth = rolling_mean_expr("residual_mean", ["model"], ["date"], n) if n > 1 else F.col("residual_mean")
    return by_period.select("model", "date", "residual_mean", smooth.alias("residual_smooth"))


def regional_residual_trends(test_long: DataFrame, n: int = 6) -> DataFrame:
    """Trailing mean residual over this and the ``n - 1`` previous dates of the same region and model."""
    trend = rolling_mean_expr("residual", ["region", "model"], ["date"], n)
    return test_long.select("region", "model", "date", "residual", trend.alias("residual_trend"))


def value_range(test_long: DataFrame) -> DataFrame:
    return test_long.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("low"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("high"),
    )


def approx_residual_quartiles(test_long: DataFrame) -> DataFrame:
    q = approx_quantiles(test_long, ["model", "region"], "residual", [0.25, 0.5, 0.75], out="_q")
    return q.select("model", "region", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_quantile_breaks(values: DataFrame, bins: int = BREAK_BINS) -> DataFrame:
    probs = [k / bins for k in range(bins + 1)]
    q = approx_quantiles(values, ["feature"], "x", probs, out="_q")
    return q.select("feature", F.posexplode("_q").alias("k", "value")).select("feature", F.col("k").cast("int"), "value")
