"""Fitting and scoring the four regressions, and ranking the features.

The modelling frame is the feature table with a split label and z-scored
feature columns (``z_<feature>``) beside the raw ones.  Linear fits come from
distributed second moments (``plans.linear``); the tree ensembles are MLlib
estimators fitted on training rows summed up by equal features.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext, inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.catalog import CATEGORY, FEATURES, MODELS, TARGET
from driverlens.operators.stats import varies
from driverlens.plans import features as feat
from driverlens.plans import linear
from driverlens.plans.trees import Trees
from driverlens.session import discard, materialize

Z = "z_"
KEY = ["year", "month", "region"]
# Raw columns kept beside the predictions.
CONTEXT = ["date", TARGET, "co2_ppm", "ch4_ppb", "solar_W_m2", "aerosol_AOD", "enso_proxy", "volcanic_flag"]
LINEAR_MODELS = ("linear_regression", "ridge_regression")
RIDGE_ALPHA = 1.0
SEED = 42
FOREST = {"numTrees": 200, "maxDepth": 8}
BOOSTING = {"maxIter": 300, "maxDepth": 4, "rate": 0.05}
TREES_AT_ONCE = 8  # trees of a forest that are grown at the same time
PERMUTATION_REPEATS = 10
ORDER_BITS = 12  # leading hash bits that deal rows into buckets when they are numbered


def modelling_frame(features: DataFrame, split: str = "hash", fit_on_train: bool = False) -> DataFrame:
    """Feature table + ``split`` + ``z_<feature>`` columns.

    ``split`` is ``"hash"`` (about 30% of dates, by a hash of the date) or
    ``"chronological"`` (the latest 30% of dates).  The scaler sees all rows
    unless ``fit_on_train``.
    """
    labelled = feat.assign_split(features) if split == "hash" else feat.chronological_split(features)
    zs = labelled.withColumns({Z + f: F.col(f).cast("double") for f in FEATURES})
    basis = zs.filter(F.col("split") == "train") if fit_on_train else zs
    moments = feat.fit_moments(basis, [Z + f for f in FEATURES])
    return feat.apply_moments(zs, moments)


def train_rows(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("split") == "train")


def test_rows(frame: DataFrame) -> DataFrame:
    return frame.filter(F.col("split") == "test")


def fit_linear_models(frame: DataFrame) -> dict[str, linear.LinearFit]:
    """The least-squares and the ridge fit on the training rows, from one pass over them, by prediction column."""
    moments = linear.second_moments(train_rows(frame), [Z + f for f in FEATURES], TARGET)
    return {f"pred_{name}": linear.solve(moments, FEATURES, alpha) for name, alpha in zip(LINEAR_MODELS, (0.0, RIDGE_ALPHA), strict=True)}


def coefficient_importance(fit: linear.LinearFit, spark: SparkSession) -> DataFrame:
    """|coefficient| per feature, ranked descending (ties by name)."""
    table = fit.table(spark).filter(F.col("feature") != "intercept")
    w = Window.orderBy(F.col("linear_std_coef").desc_nulls_last(), F.col("feature"))
    return (
        table.select("feature", F.abs("coefficient").alias("linear_std_coef"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def with_linear_predictions(frame: DataFrame, fits: dict[str, linear.LinearFit]) -> DataFrame:
    return frame.withColumns({col: fit.prediction(Z) for col, fit in fits.items()})


def prediction_table(scored: DataFrame, pred_cols: Sequence[str]) -> DataFrame:
    return scored.select(*KEY, *CONTEXT, "split", *pred_cols)


def predictions_long(predictions: DataFrame) -> DataFrame:
    """One row per observation and model, with a display label and the residual."""
    preds = [c for c in predictions.columns if c.startswith("pred_")]
    long = predictions.select(
        *KEY, "date", "split", F.col(TARGET).alias("actual"),
        F.explode(F.array(*[F.struct(F.lit(c[len("pred_"):]).alias("model"), F.col(c).alias("predicted")) for c in preds])).alias("_p"),
    )
    label = F.initcap(F.regexp_replace("_p.model", "_", " "))
    return long.select(
        *KEY, "date", "split", F.col("_p.model").alias("model"), label.alias("label"), "actual",
        F.col("_p.predicted").alias("predicted"), (F.col("actual") - F.col("_p.predicted")).alias("residual"),
    )


# ---------------------------------------------------------------- tree ensembles


def assembled(frame: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[Z + f for f in FEATURES], outputCol="features_vec", handleInvalid="keep").transform(frame)


def distinct_rows(train: DataFrame) -> DataFrame:
    """One row for each set of equal features, with the mean target and the number of rows as ``weight``.

    The drivers describe the whole world, so all regions share those of a month and a
    panel has about as many sets as months.  Under squared error a set weighs on a
    tree through its size and mean alone, so splits gain what they gain on the single
    rows.  Between equally good splits, rounding may decide otherwise.
    """
    return train.groupBy(*(Z + f for f in FEATURES)).agg(F.avg(TARGET).alias(TARGET), F.count(TARGET).cast("double").alias("weight"))


def bootstrap_samples(train: DataFrame, trees: int, seed: int = SEED) -> DataFrame:
    """The bootstrap sample of each ``tree``, with one row for each set of equal features.

    Every training row is drawn on its own, for each tree a Poisson number of times with
    mean 1.  Tasks add the draws up by set, so that a sample has a set's mean target over
    the drawn rows and their number as ``weight``, and not the rows themselves.
    """
    zcols = [Z + f for f in FEATURES]

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            sets, starts = np.unique(batch["set"].to_numpy(), return_index=True)
            times = rng.poisson(1.0, (len(batch), trees)).astype(float)
            number = np.add.reduceat(times, starts)
            times *= batch[TARGET].to_numpy(float)[:, None]
            total = np.add.reduceat(times, starts)
            columns = {"set": np.repeat(sets, trees), "tree": np.tile(np.arange(trees), len(sets)), "weight": number.ravel(), "total": total.ravel()}
            yield pd.DataFrame(columns)

    rows = train.where(F.col(TARGET).isNotNull()).select(F.xxhash64(*zcols).alias("set"), TARGET).sortWithinPartitions("set")
    draws = rows.mapInPandas(drawn, "set bigint, tree int, weight double, total double").groupBy("set", "tree")
    draws = draws.agg(F.sum("weight").alias("weight"), F.sum("total").alias("total")).where("weight > 0")
    sets = train.select(*zcols).distinct().withColumn("set", F.xxhash64(*zcols))
    return draws.join(sets, "set").select("tree", *zcols, (F.col("total") / F.col("weight")).alias(TARGET), "weight")


def fit_forest(train: DataFrame, trees: int = FOREST["numTrees"], depth: int = FOREST["maxDepth"], seed: int = SEED) -> RandomForestRegressionModel:
    """Random forest; every feature is a split candidate at each node.

    Regions share their drivers, so a bootstrap sample summed up by equal features is
    far smaller than the panel, and the trees are grown from those, several at a time.
    In a tiny panel a sample may stay empty; its tree sees all rows.
    """
    spark = train.sparkSession
    samples = materialize(bootstrap_samples(train, trees, seed).repartitionByRange("tree").sortWithinPartitions("tree"))
    est = DecisionTreeRegressor(featuresCol="features_vec", labelCol=TARGET, weightCol="weight", maxDepth=depth, seed=seed)
    drawn = {r["tree"] for r in samples.select("tree").distinct().collect()}
    sample = lambda tree: samples.where(F.col("tree") == tree) if tree in drawn else distinct_rows(train)
    grow = inheritable_thread_target(spark)(lambda tree: est.fit(assembled(sample(tree))))
    with ThreadPoolExecutor(TREES_AT_ONCE) as pool:
        grown = list(pool.map(grow, range(trees)))
    discard(samples)
    regression = spark.sparkContext._jvm.org.apache.spark.ml.regression
    members = spark.sparkContext._gateway.new_array(regression.DecisionTreeRegressionModel, trees)
    for at, tree in enumerate(grown):
        members[at] = tree._java_obj
    forest = RandomForestRegressionModel(regression.RandomForestRegressionModel(f"forest_{uuid.uuid4().hex}", members, len(FEATURES)))
    for param, value in ((forest.numTrees, trees), (forest.maxDepth, depth), (forest.seed, seed)):
        forest.set(param, value)  # a prediction is the sum over the trees divided by numTrees
    return forest.setFeaturesCol("features_vec").setPredictionCol("pred_random_forest")


def fit_boosting(train: DataFrame, rounds: int = BOOSTING["maxIter"], rate: float = BOOSTING["rate"], depth: int = BOOSTING["maxDepth"], seed: int = SEED):
    """Gradient-boosted trees with squared loss.

    MLlib fits each tree to twice the residual (the gradient of squared error),
    so the step size is half the usual learning rate.
    """
    est = GBTRegressor(
        featuresCol="features_vec", labelCol=TARGET, weightCol="weight", predictionCol="pred_gradient_boosting",
        maxIter=rounds, maxDepth=depth, stepSize=rate / 2, seed=seed, checkpointInterval=10,
    )
    return est.fit(assembled(materialize(distinct_rows(train))))


def impurity_importance(spark: SparkSession, forest, boosting) -> DataFrame:
    rf = forest.featureImportances.toArray() if forest is not None else [None] * len(FEATURES)
    gb = boosting.featureImportances.toArray() if boosting is not None else [None] * len(FEATURES)
    rows = [(f, None if a is None else float(a), None if b is None else float(b)) for f, a, b in zip(FEATURES, rf, gb)]
    return spark.createDataFrame(rows, "feature string, random_forest double, gradient_boosting double")


def _positions(rows: DataFrame) -> DataFrame:
    """Number the rows of each ``rep`` from 1 in the order of their hash ``_h``, without a task that sees them all.

    The leading bits of the hash deal rows into buckets; a row's position is its
    place in its bucket plus the rows in earlier ones.
    """
    rows = rows.withColumn("_bucket", F.shiftright("_h", 64 - ORDER_BITS))
    earlier = Window.partitionBy("rep").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("rep", "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select("rep", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("rep", "_bucket").orderBy("_h", *KEY))
    return rows.withColumn("_place", place).join(F.broadcast(offsets), ["rep", "_bucket"]).withColumn("_pos", F.col("_place") + F.col("_offset"))


def donor_pairs(rows: DataFrame, values: Sequence[str], repeats: int, seed: int = SEED) -> DataFrame:
    """Each row once per repeat with the ``donor`` values of another; every row is the donor exactly once."""
    each = F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("rep")
    own = _positions(rows.withColumns({"rep": F.lit(0), "_h": F.xxhash64(F.lit(seed), F.lit(0), *KEY)}))
    own = own.drop("rep", "_h", "_bucket", "_place", "_offset").select("*", each)
    donors = rows.select(*KEY, F.array(*values).alias("donor"), each).withColumn("_h", F.xxhash64(F.lit(seed), "rep", *KEY))
    # Both sides hold every row once per repeat, far more than the size of the table suggests, so neither is broadcast.
    return own.hint("merge").join(_positions(donors).select("rep", "_pos", "donor"), ["rep", "_pos"]).drop("_pos")


def _shuffled_errors(pairs: DataFrame, trees: Trees, zcols: Sequence[str]) -> DataFrame:
    """Squared error per repeat with each feature ``f`` taken from the donor, and with none as ``f`` -1."""
    splitting = [trees.splitting_on(f) for f in range(len(zcols))]

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            actual, rep = batch[TARGET].to_numpy(float), batch["rep"].to_numpy()
            own, donors = batch[list(zcols)].to_numpy(float), np.array(batch["donor"].tolist(), float)
            shares = trees.shares(own)
            predicted = {-1: shares.sum(1)}
            for f, used in enumerate(splitting):
                swapped = own.copy()
                swapped[:, f] = donors[:, f]
                predicted[f] = predicted[-1] - shares[:, used].sum(1) + trees.shares(swapped, used).sum(1)
            for f, guess in predicted.items():
                sums = pd.Series((actual - guess) ** 2).groupby(rep).sum()
                yield pd.DataFrame({"rep": sums.index, "f": f, "sse": sums.to_numpy()})

    parts = pairs.select("rep", TARGET, *zcols, "donor").mapInPandas(errors, "rep int, f int, sse double")
    return parts.groupBy("rep", "f").agg(F.sum("sse").alias("sse"))


def permutation_importance(model, test: DataFrame, repeats: int = PERMUTATION_REPEATS, seed: int = SEED) -> DataFrame:
    """Drop in test R-squared when one feature's values are shuffled among the test rows.

    Each repeat pairs every row with a random donor row.  A row is scored once by all
    trees; for each feature, only the trees that split on it are scored again with the
    donor's value.  Without a model or test rows the result is empty.
    """
    spark = test.sparkSession
    nothing = spark.createDataFrame([], "feature string, permutation double, permutation_std double")
    if model is None:
        return nothing
    zcols = [Z + f for f in FEATURES]
    rows = test.select(*KEY, F.col(TARGET).cast("double").alias(TARGET), *zcols)
    spread = rows.agg(F.count(TARGET).alias("n"), F.when(varies(F.col(TARGET)), F.count(TARGET) * F.var_pop(TARGET)).alias("sst")).first()
    if not spread["n"]:
        return nothing
    sums = _shuffled_errors(donor_pairs(rows, zcols, repeats, seed), Trees.of(spark, model), zcols)
    unshuffled = F.max(F.when(F.col("f") == -1, F.col("sse"))).over(Window.partitionBy("rep"))
    drops = sums.withColumn("drop", (F.col("sse") - unshuffled) / F.lit(spread["sst"])).where("f >= 0")
    names = F.element_at(F.array(*[F.lit(f) for f in FEATURES]), F.col("f") + 1)
    return drops.groupBy("f").agg(F.avg("drop").alias("permutation"), F.stddev_pop("drop").alias("permutation_std")).select(
        names.alias("feature"), "permutation", "permutation_std"
    )


RANKING_METHODS = ["linear_std_coef", "random_forest", "gradient_boosting", "permutation"]
ORIGINS = {"GHG": "human", "Natural": "natural", "Solar": "natural", "Seasonal": "time", "Temporal": "time"}


def group_importance(importance: DataFrame) -> DataFrame:
    """Total importance of each driver category, and its share, under every ranking method that gave scores."""
    pair = F.explode(F.array(*(F.struct(F.lit(m).alias("method"), F.col(m).alias("score")) for m in RANKING_METHODS))).alias("m")
    origin = F.create_map(*(F.lit(x) for item in ORIGINS.items() for x in item))[F.col("category")]
    totals = importance.select("category", pair).where("m.score is not null").groupBy("m.method", "category").agg(
        F.count("*").alias("features"), F.sum("m.score").alias("importance")
    )
    whole = F.sum("importance").over(Window.partitionBy("method"))
    share = F.when(whole > 0, F.col("importance") / whole)
    return totals.select("method", "category", origin.alias("origin"), "features", "importance", share.alias("share"))


def importance_table(coefficients: DataFrame, impurity: DataFrame, permutation: DataFrame) -> DataFrame:
    """All four rankings side by side with categories, sorted by permutation score."""
    cat = F.lit(None).cast("string")
    for f, c in CATEGORY.items():
        cat = F.when(F.col("feature") == f, F.lit(c)).otherwise(cat)
    return (
        coefficients.select("feature", "linear_std_coef")
        .join(impurity, "feature", "full")
        .join(permutation, "feature", "full")
        .withColumn("category", cat)
        .select("feature", "linear_std_coef", "random_forest", "gradient_boosting", "permutation", "permutation_std", "category")
        .orderBy(F.col("permutation").desc_nulls_last(), "feature")
    )


@dataclass
class ModelRun:
    """One modelling run: each model is fitted when it is first asked for, and there are no trees without training rows."""

    frame: DataFrame
    boosting_rounds: int = BOOSTING["maxIter"]
    trees: int = FOREST["numTrees"]

    @classmethod
    def of(cls, features: DataFrame, **options: int) -> ModelRun:
        return cls(materialize(modelling_frame(features)), **options)

    @cached_property
    def fits(self) -> dict[str, linear.LinearFit]:
        return fit_linear_models(self.frame)

    @cached_property
    def forest(self):
        train = train_rows(self.frame)
        return None if train.isEmpty() else fit_forest(train, trees=self.trees)

    @cached_property
    def boosting(self):
        train = train_rows(self.frame)
        return None if train.isEmpty() else fit_boosting(train, rounds=self.boosting_rounds)

    def predictions(self) -> DataFrame:
        """Every row with the predictions of all four models, null for one that wasn't fitted."""
        scored = with_linear_predictions(self.frame, self.fits)
        trees = {"pred_random_forest": self.forest, "pred_gradient_boosting": self.boosting}
        for column, model in trees.items():
            scored = model.transform(assembled(scored)).drop("features_vec") if model else scored.withColumn(column, F.lit(None).cast("double"))
        return prediction_table(scored, [*self.fits, *trees])
