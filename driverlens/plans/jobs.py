"""End-to-end jobs: modelling, diagnostics, publishing and the whole analysis run.

The stage tables are checkpointed where later steps read them repeatedly;
model fits run as Spark jobs and only coefficients and trees reach the driver.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.catalog import FEATURES, TARGET
from driverlens.plans import changes
from driverlens.plans import diagnostics as diag
from driverlens.plans import features as feat
from driverlens.plans import linear, models
from driverlens.plans import panel as pnl
from driverlens.session import materialize
from driverlens.sources.stage import TableStore
from driverlens.tables import read_table


@dataclass
class RawTables:
    gas_lines: DataFrame
    grid_lines: DataFrame
    indicator_rows: DataFrame
    solar_monthly: DataFrame
    eruption_calendar: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        return cls(*(read_table(spark, tables_dir, n) for n in ("gas_lines", "grid_lines", "indicator_rows", "solar_monthly", "eruption_calendar")))

    def landed_before(self, time: str) -> "RawTables":
        """The tables as they were then; those without landing times are whole."""
        before = F.col("landed_at") < F.to_timestamp(F.lit(time))
        return replace(self, gas_lines=self.gas_lines.where(before), grid_lines=self.grid_lines.where(before))


def build_panel(raw: RawTables) -> DataFrame:
    """The merged panel, written once (it feeds the fills twice)."""
    return materialize(pnl.collect_panel(raw.gas_lines, raw.grid_lines, raw.indicator_rows, raw.solar_monthly))


def build_features(raw: RawTables, panel: DataFrame | None = None) -> DataFrame:
    panel = panel if panel is not None else build_panel(raw)
    prepared = materialize(pnl.prepare_panel(panel, raw.eruption_calendar))
    return materialize(feat.engineer_features(prepared))


def compare_models(run: models.ModelRun) -> DataFrame:
    """Test R-squared and RMSE of every fitted model, side by side."""
    long = models.test_rows(models.predictions_long(run.predictions()))
    return linear.regression_scores(long, "actual", "predicted", ["model"])


def importance(run: models.ModelRun, spark: SparkSession) -> DataFrame:
    coefs = models.coefficient_importance(run.fits["pred_linear_regression"], spark)
    impurity = models.impurity_importance(spark, run.forest, run.boosting)
    perm = models.permutation_importance(run.boosting, models.test_rows(run.frame))
    return models.importance_table(coefs, impurity, perm)


@dataclass
class RankResult:
    features: DataFrame
    importance: DataFrame
    predictions: DataFrame
    metrics: DataFrame


def rank_drivers(
    spark: SparkSession, raw: RawTables, boosting_rounds: int = models.BOOSTING["maxIter"], panel: DataFrame | None = None
) -> RankResult:
    """Features -> four fitted regressions -> importance scores and predictions."""
    features = build_features(raw, panel)
    run = models.ModelRun.of(features, boosting_rounds=boosting_rounds)
    imp = materialize(importance(run, spark))
    preds = materialize(run.predictions())
    metrics = linear.regression_scores(models.test_rows(models.predictions_long(preds)), "actual", "predicted", ["model"])
    return RankResult(features, imp, preds, metrics)


def diagnostics(features: DataFrame, importance_table: DataFrame, predictions: DataFrame) -> dict[str, DataFrame]:
    """All diagnostic tables of a model run, by name."""
    scores = importance_table.select("feature", F.col("permutation").alias("score"), "category")
    top3 = [r["feature"] for r in diag.top_features(scores).orderBy("rank").collect()]
    drivers = [r["feature"] for r in diag.top_drivers(scores).orderBy("rank").collect()]
    test_long = models.test_rows(models.predictions_long(predictions))
    global_values = diag.driver_values(diag.global_rows(features), drivers, keys=())
    edges = diag.quantile_edges(global_values, ["feature"])
    corr = diag.target_correlations(features)
    coef = importance_table.select("feature", "linear_std_coef")
    return {
        "correlations": corr,
        "top_correlations": diag.top_correlations(corr),
        "top_by_magnitude": diag.top_by_magnitude(scores, coef),
        "top_drivers": diag.top_drivers(scores),
        "trend_lines": diag.trend_lines(features, top3),
        "global_series": diag.global_series(features),
        "metrics": linear.regression_scores(test_long, "actual", "predicted", ["model"]),
        "residual_distribution": diag.residual_distribution(test_long),
        "residuals_smooth": diag.smooth_residuals(diag.residuals_by_period(test_long)),
        "value_range": diag.value_range(test_long),
        "split_start": feat.split_start(predictions),
        "quantile_breaks": diag.quantile_breaks_long(edges, ["feature"]),
        "response_curves": diag.response_curves(diag.assign_bins(global_values, edges, ["feature"]), ["feature"]),
        "lagged_correlations": diag.lagged_correlations(diag.global_rows(features), drivers, keys=()),
    }


def write_all(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace stage tables under ``root`` in one step, as CSV with headers, and report the rows read back."""
    written = TableStore(spark, root).replace(tables, "csv")
    return spark.createDataFrame([(name, table.count()) for name, table in written.items()], "table_name string, rows bigint")


class FittedRun(NamedTuple):
    """A run up to its models."""

    panel: DataFrame
    features: DataFrame
    models: models.ModelRun


def fit_run(raw: RawTables, boosting_rounds: int = models.BOOSTING["maxIter"]) -> FittedRun:
    panel = build_panel(raw)
    features = build_features(raw, panel)
    return FittedRun(panel, features, models.ModelRun.of(features, boosting_rounds=boosting_rounds))


def stage_tables(spark: SparkSession, run: FittedRun) -> dict[str, DataFrame]:
    """What a run publishes: panel, features, importance, predictions and top drivers."""
    imp = materialize(importance(run.models, spark))
    scores = imp.select("feature", F.col("permutation").alias("score"))
    return {
        "panel": run.panel,
        "features": run.features,
        "importance": imp,
        "predictions": run.models.predictions(),
        "top_drivers": diag.top_drivers(scores),
    }


def publish_stage_tables(spark: SparkSession, raw: RawTables, root: str, boosting_rounds: int = models.BOOSTING["maxIter"]) -> DataFrame:
    """Replace panel, features, importance, predictions and top drivers together."""
    return write_all(spark, stage_tables(spark, fit_run(raw, boosting_rounds)), root)


def compare_published_runs(spark: SparkSession, earlier: FittedRun, latest: FittedRun, root: str) -> DataFrame:
    """Publish two runs one after the other and report how the driver ranking moved.

    Both are snapshots of one store, so the earlier run stays readable beside the
    latest.  The comparison reads only what was published.
    """
    store, published = TableStore(spark, root), []
    for run in (earlier, latest):
        store.replace(stage_tables(spark, run), "csv")
        published.append(store.snapshots()[-1])
    return changes.ranking_moves(*(diag.target_correlations(store.read("features", snapshot)) for snapshot in published))


def run_analysis(spark: SparkSession, raw: RawTables, root: str, boosting_rounds: int = models.BOOSTING["maxIter"]) -> DataFrame:
    """Collect, model and diagnose in order, stopping at the first failing stage.

    Each stage reads the tables that the one before it wrote under ``root``.
    Returns one row per stage reached: status, rows of its main table, seconds.
    """
    report = []

    def stage_run(name, fn):
        start = time.time()
        try:
            rows = fn()
        except Exception as exc:
            report.append((name, "failed", None, time.time() - start, f"{type(exc).__name__}: {exc}"))
            return False
        report.append((name, "ok", rows, time.time() - start, None))
        return True

    store = TableStore(spark, root)

    def collect():
        return store.replace({"panel": build_panel(raw)})["panel"].count()

    def model():
        found = rank_drivers(spark, raw, boosting_rounds, store.read("panel"))
        return store.replace({"features": found.features, "importance": found.importance, "predictions": found.predictions})["importance"].count()

    def diagnose():
        return len(store.replace(diagnostics(*(store.read(name) for name in ("features", "importance", "predictions")))))

    for name, fn in (("collect", collect), ("model", model), ("diagnose", diagnose)):
        if not stage_run(name, fn):
            break
    return spark.createDataFrame(report, "stage string, status string, rows bigint, seconds double, error string")
