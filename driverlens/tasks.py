"""One function per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw tables as ``<name>.parquet``.  Each function
builds its plan from the raw tables and returns the result DataFrame (lazy
where possible; model fits run when called).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.catalog import TARGET
from driverlens.plans import diagnostics as diag
from driverlens.plans import features as feat
from driverlens.plans import causality, changes, jobs, models
from driverlens.plans import panel as pnl
from driverlens.plans import series, stored, yearly
from driverlens.plans.linear import regression_scores
from driverlens.session import materialize, output_root, work_path
from driverlens.sources import events, gas, grid, indicators, solar
from driverlens.sources.stage import TableStore
from driverlens.streaming import ingest, upsert
from driverlens.tables import input_files, read_table, table_path


log = logging.getLogger(__name__)

#: From when on landed lines count as new in jobs that compare the state before and after them.
NEW_LINES = "2025-07-01T00:00:00Z"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def kept_tables(spark: SparkSession, tables_dir: str) -> TableStore:
    """Where the jobs keep the tables they make of the inputs in ``tables_dir``, by name."""
    return TableStore(spark, output_root(spark, "tables", tables_dir))


def _keep(spark: SparkSession, tables_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace the kept table ``name`` and return it as read back."""
    return kept_tables(spark, tables_dir).replace({name: table})[name]


# ---------------------------------------------------------------- sources


def parse_gas_lines(spark, tables_dir):
    return gas.parse_gas_lines(_t(spark, tables_dir, "gas_lines"))


def quarantine_gas_lines(spark, tables_dir):
    return _keep(spark, tables_dir, "quarantine_gas_lines", gas.quarantine_gas_lines(_t(spark, tables_dir, "gas_lines")))


def current_gas_series(spark, tables_dir):
    return series.current_gas_series(_t(spark, tables_dir, "gas_lines"))


def align_gas_series(spark, tables_dir):
    return series.align_gas_series(current_gas_series(spark, tables_dir))


def parse_grid_lines(spark, tables_dir):
    return grid.parse_grid_lines(_t(spark, tables_dir, "grid_lines"))


def quarantine_grid_lines(spark, tables_dir):
    return _keep(spark, tables_dir, "quarantine_grid_lines", grid.quarantine_grid_lines(_t(spark, tables_dir, "grid_lines")))


def regional_target(spark, tables_dir):
    return series.regional_target(_t(spark, tables_dir, "grid_lines"))


def world_indicators(spark, tables_dir):
    return indicators.world_indicators(_t(spark, tables_dir, "indicator_rows"))


def resolve_indicator_columns(spark, tables_dir):
    return indicators.resolve_indicator_columns(spark, _t(spark, tables_dir, "indicator_rows"))


def quarantine_indicator_rows(spark, tables_dir):
    return _keep(spark, tables_dir, "quarantine_indicator_rows", indicators.quarantine_indicator_rows(_t(spark, tables_dir, "indicator_rows")))


def solar_by_month(spark, tables_dir):
    return solar.solar_by_month(_t(spark, tables_dir, "solar_monthly"))


def event_flags(spark, tables_dir):
    return events.event_flags(spark, _t(spark, tables_dir, "eruption_calendar"))


# ---------------------------------------------------------------- series reports


def site_forward_fill(spark, tables_dir):
    return series.site_forward_fill(current_gas_series(spark, tables_dir))


def site_fill_gaps(spark, tables_dir):
    return series.site_fill_gaps(current_gas_series(spark, tables_dir))


def site_gas_features(spark, tables_dir):
    return series.site_gas_features(current_gas_series(spark, tables_dir))


def site_coverage(spark, tables_dir):
    return series.site_coverage(current_gas_series(spark, tables_dir))


def regional_smoothing(spark, tables_dir):
    return series.regional_smoothing(regional_target(spark, tables_dir))


def hemisphere_means(spark, tables_dir):
    return series.hemisphere_means(regional_target(spark, tables_dir))


def gas_series_history(spark, tables_dir):
    return series.gas_series_history(_t(spark, tables_dir, "gas_lines"))


def landing_inventory(spark, tables_dir):
    return series.landing_inventory(_t(spark, tables_dir, "gas_lines"))


def approx_distinct_series(spark, tables_dir):
    """Approximate distinct sites, site-gas series, regions and entities (about 1% error)."""
    g = _t(spark, tables_dir, "gas_lines")
    r = _t(spark, tables_dir, "grid_lines")
    i = _t(spark, tables_dir, "indicator_rows")
    rsd = 0.01
    return spark.range(1).select(
        g.select(F.approx_count_distinct("site", rsd)).scalar().alias("sites"),
        g.select(F.approx_count_distinct(F.struct("site", "gas"), rsd)).scalar().alias("site_gases"),
        r.select(F.approx_count_distinct("region", rsd)).scalar().alias("regions"),
        i.select(F.approx_count_distinct("country", rsd)).scalar().alias("entities"),
    )


def approx_landing_volume(spark, tables_dir):
    """Per landing day: exact distinct lines, approximate distinct landed files."""
    lines = _t(spark, tables_dir, "gas_lines").select("line_id", "file", "landed_at").dropDuplicates(["line_id"])
    return lines.groupBy(F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.struct("file", "landed_at"), 0.01).alias("landings"),
    )


# ---------------------------------------------------------------- panel and features


def collect_panel(spark, tables_dir):
    """The merged panel, as the table ``panel`` that replaces the one of an earlier run; logs what it holds."""
    raw = jobs.RawTables.load(spark, tables_dir)
    panel = _keep(spark, tables_dir, "panel", pnl.collect_panel(raw.gas_lines, raw.grid_lines, raw.indicator_rows, raw.solar_monthly))
    found = pnl.panel_summary(panel).first()
    log.info("panel: %d rows, %d regions, %s to %s", found["rows"], found["regions"], found["first_date"], found["last_date"])
    if not found["meets_minimum"]:
        log.warning("the panel has %d rows; at least %d are needed for models worth having", found["rows"], pnl.MIN_ROWS)
    return panel


def trace_panel_sources(spark, tables_dir):
    return pnl.panel_sources(*(_t(spark, tables_dir, name) for name in ("gas_lines", "grid_lines", "indicator_rows")))


def panel_null_profile(spark, tables_dir):
    return pnl.panel_null_profile(collect_panel(spark, tables_dir))


def panel_summary(spark, tables_dir):
    return pnl.panel_summary(collect_panel(spark, tables_dir))


def prepare_panel(spark, tables_dir):
    return materialize(pnl.prepare_panel(collect_panel(spark, tables_dir), _t(spark, tables_dir, "eruption_calendar")))


_FEATURES: dict = {}


def engineer_features(spark, tables_dir):
    """The feature table, built once per session and state of the input files.

    Every model and diagnostic job starts from it, so it is a stage table:
    written once, then read by the jobs after it until an input file changes.
    """
    key = (spark.sparkContext.applicationId, input_files(spark, tables_dir))
    if key not in _FEATURES:
        _FEATURES[key] = _keep(spark, tables_dir, "features", feat.engineer_features(prepare_panel(spark, tables_dir)))
    return _FEATURES[key]


def feature_summary(spark, tables_dir):
    return feat.feature_summary(engineer_features(spark, tables_dir))


def standardize_features(spark, tables_dir):
    return feat.standardize_features(engineer_features(spark, tables_dir))


def assign_split(spark, tables_dir):
    return feat.assign_split(engineer_features(spark, tables_dir)).select(*feat.KEY, "date", "split")


def chronological_split(spark, tables_dir):
    return feat.chronological_split(engineer_features(spark, tables_dir)).select(*feat.KEY, "date", "split")


def split_start(spark, tables_dir):
    return feat.split_start(feat.assign_split(engineer_features(spark, tables_dir)))


# ---------------------------------------------------------------- linear models


def _frame(spark, tables_dir, split="hash"):
    return materialize(models.modelling_frame(engineer_features(spark, tables_dir), split))


def fit_linear(spark, tables_dir):
    return models.fit_linear_models(_frame(spark, tables_dir))["pred_linear_regression"].table(spark)


def fit_ridge(spark, tables_dir):
    return models.fit_linear_models(_frame(spark, tables_dir))["pred_ridge_regression"].table(spark)


def coefficient_importance(spark, tables_dir):
    return models.coefficient_importance(models.fit_linear_models(_frame(spark, tables_dir))["pred_linear_regression"], spark)


def _linear_predictions(spark, tables_dir, split="hash"):
    frame = _frame(spark, tables_dir, split)
    fits = models.fit_linear_models(frame)
    return models.prediction_table(models.with_linear_predictions(frame, fits), list(fits))


def linear_prediction_table(spark, tables_dir):
    return _keep(spark, tables_dir, "linear_predictions", _linear_predictions(spark, tables_dir))


def predictions_long(spark, tables_dir):
    return models.predictions_long(linear_prediction_table(spark, tables_dir))


def _test_long(spark, tables_dir):
    return models.test_rows(predictions_long(spark, tables_dir))


def regression_metrics(spark, tables_dir):
    return regression_scores(_test_long(spark, tables_dir), "actual", "predicted", ["model"])


def chronological_holdout_metrics(spark, tables_dir):
    long = models.predictions_long(_linear_predictions(spark, tables_dir, "chronological"))
    scores = regression_scores(models.test_rows(long), "actual", "predicted", ["model"])
    names = spark.createDataFrame([(m,) for m in models.LINEAR_MODELS], "model string")
    return names.join(scores, "model", "left").fillna(0, ["n"])


def residual_distribution(spark, tables_dir):
    return diag.residual_distribution(_test_long(spark, tables_dir))


def residuals_by_period(spark, tables_dir):
    return diag.residuals_by_period(_test_long(spark, tables_dir))


def smooth_residuals(spark, tables_dir):
    return diag.smooth_residuals(residuals_by_period(spark, tables_dir))


def value_range(spark, tables_dir):
    return diag.value_range(_test_long(spark, tables_dir))


def approx_residual_quartiles(spark, tables_dir):
    return diag.approx_residual_quartiles(_test_long(spark, tables_dir))


def backtest_by_year(spark, tables_dir):
    return yearly.backtest(_frame(spark, tables_dir))


def driver_weight_stability(spark, tables_dir):
    return yearly.weight_stability(_frame(spark, tables_dir))


def attribute_warming(spark, tables_dir):
    frame = _frame(spark, tables_dir)
    return yearly.contributions(frame, models.fit_linear_models(frame)["pred_ridge_regression"])


# ---------------------------------------------------------------- correlation diagnostics


def target_correlations(spark, tables_dir):
    return diag.target_correlations(engineer_features(spark, tables_dir))


def top_correlations(spark, tables_dir):
    return diag.top_correlations(target_correlations(spark, tables_dir))


def regional_driver_correlations(spark, tables_dir):
    return diag.regional_driver_correlations(engineer_features(spark, tables_dir))


def driver_scores(spark, tables_dir):
    return diag.driver_scores(target_correlations(spark, tables_dir))


def top_features(spark, tables_dir):
    return diag.top_features(driver_scores(spark, tables_dir))


def top_drivers(spark, tables_dir):
    return diag.top_drivers(driver_scores(spark, tables_dir))


def top_by_magnitude(spark, tables_dir):
    return diag.top_by_magnitude(driver_scores(spark, tables_dir), coefficient_importance(spark, tables_dir))


def _names(df: DataFrame) -> list[str]:
    """Feature names of a top-k table (at most k rows)."""
    return [r["feature"] for r in df.orderBy("rank").select("feature", "rank").collect()]


def trend_lines(spark, tables_dir):
    features = engineer_features(spark, tables_dir)
    chosen = _names(diag.top_features(diag.driver_scores(diag.target_correlations(features))))
    return diag.trend_lines(features, chosen)


def _driver_context(spark, tables_dir):
    features = engineer_features(spark, tables_dir)
    drivers = _names(diag.top_drivers(diag.driver_scores(diag.target_correlations(features))))
    return features, drivers


def quantile_breaks(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    values = diag.driver_values(diag.global_rows(features), drivers, keys=())
    return diag.quantile_breaks_long(diag.quantile_edges(values, ["feature"]), ["feature"])


def _global_bins(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    values = diag.driver_values(diag.global_rows(features), drivers, keys=())
    return diag.assign_bins(values, diag.quantile_edges(values, ["feature"]), ["feature"])


def assign_bins(spark, tables_dir):
    return _global_bins(spark, tables_dir).select("feature", "date", "x", F.col("y").alias(TARGET), "bin")


def response_curves(spark, tables_dir):
    return diag.response_curves(_global_bins(spark, tables_dir), ["feature"])


def regional_response_curves(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    values = diag.driver_values(features, drivers, keys=("region",))
    groups = ["region", "feature"]
    return diag.response_curves(diag.assign_bins(values, diag.quantile_edges(values, groups), groups), groups)


def approx_quantile_breaks(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    return diag.approx_quantile_breaks(diag.driver_values(features, drivers, keys=()))


def lagged_correlations(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    return diag.lagged_correlations(diag.global_rows(features), drivers, keys=())


def regional_lagged_correlations(spark, tables_dir):
    features, drivers = _driver_context(spark, tables_dir)
    return diag.lagged_correlations(features, drivers, keys=("region",))


def global_series(spark, tables_dir):
    return diag.global_series(engineer_features(spark, tables_dir))


def regional_trend_lines(spark, tables_dir):
    return diag.regional_trend_lines(engineer_features(spark, tables_dir))


# ---------------------------------------------------------------- tree models and whole runs

_RUNS: dict = {}


def _model_run(spark, tables_dir) -> "models.ModelRun":
    """The four models, each fitted once per session and state of the input files."""
    key = (spark.sparkContext.applicationId, input_files(spark, tables_dir))
    if key not in _RUNS:
        _RUNS[key] = models.ModelRun.of(engineer_features(spark, tables_dir))
    return _RUNS[key]


def _model_summary(spark, frame, model, name, max_depth):
    """One row on a fitted model; without training rows it has no trees and no scores."""
    train, trees, scores = models.train_rows(frame).count(), 0, (models.test_rows(frame).count(), None, None)
    if model is not None:
        scored = models.test_rows(model.transform(models.assembled(frame)))
        trees, scores = len(model.trees), regression_scores(scored, TARGET, model.getOrDefault("predictionCol")).first()
    return spark.createDataFrame(
        [(name, trees, max_depth, train, *scores)],
        "model string, trees int, max_depth int, train_rows bigint, test_rows bigint, test_r2 double, test_rmse double",
    )


def fit_forest(spark, tables_dir):
    run = _model_run(spark, tables_dir)
    return _model_summary(spark, run.frame, run.forest, "random_forest", models.FOREST["maxDepth"])


def fit_boosting(spark, tables_dir):
    run = _model_run(spark, tables_dir)
    return _model_summary(spark, run.frame, run.boosting, "gradient_boosting", models.BOOSTING["maxDepth"])


def compare_models(spark, tables_dir):
    return jobs.compare_models(_model_run(spark, tables_dir))


def impurity_importance(spark, tables_dir):
    run = _model_run(spark, tables_dir)
    return models.impurity_importance(spark, run.forest, run.boosting)


def permutation_importance(spark, tables_dir):
    run = _model_run(spark, tables_dir)
    return models.permutation_importance(run.boosting, models.test_rows(run.frame))


def importance_table(spark, tables_dir):
    return jobs.importance(_model_run(spark, tables_dir), spark)


def prediction_table(spark, tables_dir):
    return _model_run(spark, tables_dir).predictions()


def rank_drivers(spark, tables_dir):
    return jobs.rank_drivers(spark, jobs.RawTables.load(spark, tables_dir)).importance


def diagnose_drivers(spark, tables_dir):
    """Every diagnostic table of a model run, written as stage tables; reports rows per table."""
    res = jobs.rank_drivers(spark, jobs.RawTables.load(spark, tables_dir))
    tables = jobs.diagnostics(res.features, res.importance, res.predictions)
    return jobs.write_all(spark, tables, output_root(spark, "diagnostics", tables_dir))


def publish_stage_tables(spark, tables_dir):
    return jobs.publish_stage_tables(spark, jobs.RawTables.load(spark, tables_dir), output_root(spark, "stage", tables_dir))


def compare_published_runs(spark, tables_dir, since=NEW_LINES):
    """How the lines landed at or after ``since`` moved the driver ranking of the published run."""
    earlier = jobs.fit_run(jobs.RawTables.load(spark, tables_dir).landed_before(since))
    latest = jobs.FittedRun(collect_panel(spark, tables_dir), engineer_features(spark, tables_dir), _model_run(spark, tables_dir))
    return jobs.compare_published_runs(spark, earlier, latest, output_root(spark, "published", tables_dir))


def run_analysis(spark, tables_dir):
    return jobs.run_analysis(spark, jobs.RawTables.load(spark, tables_dir), output_root(spark, "analysis", tables_dir))


# ---------------------------------------------------------------- changes and stored panels


def series_revision_report(spark, tables_dir):
    return changes.series_revisions(gas.parse_gas_lines(_t(spark, tables_dir, "gas_lines"), dedupe=False))


def panel_change_report(spark, tables_dir, since=NEW_LINES):
    """What the lines landed at or after ``since`` change in the panel built from the earlier ones."""
    lines = [_t(spark, tables_dir, name) for name in ("gas_lines", "grid_lines")]
    yearly = [_t(spark, tables_dir, name) for name in ("indicator_rows", "solar_monthly")]
    earlier = [t.where(F.col("landed_at") < F.to_timestamp(F.lit(since))) for t in lines]
    return changes.panel_changes(pnl.collect_panel(*earlier, *yearly), pnl.collect_panel(*lines, *yearly))


def eruption_response(spark, tables_dir):
    return changes.eruption_response(regional_target(spark, tables_dir), _t(spark, tables_dir, "eruption_calendar"))


def regional_residual_trends(spark, tables_dir):
    return diag.regional_residual_trends(_test_long(spark, tables_dir))


def driver_group_importance(spark, tables_dir):
    return models.group_importance(importance_table(spark, tables_dir))


def engineer_stored_panels(spark, tables_dir):
    features = stored.engineer_panels(_t(spark, tables_dir, "stored_panels"), _t(spark, tables_dir, "eruption_calendar"))
    return _keep(spark, tables_dir, "stored_panel_features", features)


def driver_causality_tests(spark, tables_dir):
    panels = _t(spark, tables_dir, "stored_panels")
    return causality.causality_tests(panels.select("panel_id"), engineer_stored_panels(spark, tables_dir))


def model_stored_panels(spark, tables_dir):
    panels, eruptions = _t(spark, tables_dir, "stored_panels"), _t(spark, tables_dir, "eruption_calendar")
    return stored.model_panels(panels, eruptions, lambda table, name: _keep(spark, tables_dir, name, table))


# ---------------------------------------------------------------- streaming


# A job given the ``root`` of an earlier run goes on where that one stopped; without one it starts afresh.


def _stream_outputs(spark, name, root):
    base = root or work_path(spark, name)
    return ingest.IngestOutputs(f"{base}/parsed", f"{base}/quarantine", f"{base}/checkpoints")


def _landed(spark, tables_dir, name, schema):
    """The landed table ``name`` as a stream, be it one file, several or folders of files."""
    return ingest.line_stream(spark, table_path(tables_dir, f"{name}*"), schema, glob="*")


def ingest_gas_lines_stream(spark, tables_dir, root=None):
    """Stream the landed gas lines through the parser; returns the parsed-row table."""
    out = _stream_outputs(spark, "ingest_gas", root)
    stream = _landed(spark, tables_dir, "gas_lines", ingest.GAS_LINES_SCHEMA)
    ingest.await_all(ingest.ingest_gas_lines(stream, out))
    return spark.read.parquet(out.parsed).select(*gas.PARSED_COLUMNS)


def ingest_grid_lines_stream(spark, tables_dir, root=None):
    """Stream the landed grid lines through the parser; returns the parsed cell table."""
    out = _stream_outputs(spark, "ingest_grid", root)
    stream = _landed(spark, tables_dir, "grid_lines", ingest.GRID_LINES_SCHEMA)
    ingest.await_all(ingest.ingest_grid_lines(stream, out))
    return spark.read.parquet(out.parsed).select(*grid.PARSED_COLUMNS)


def upsert_current_gas_series(spark, tables_dir, root=None):
    """Stream the landed gas lines into the current series of each site and gas."""
    base = root or work_path(spark, "current_gas")
    store = TableStore(spark, f"{base}/table")
    stream = _landed(spark, tables_dir, "gas_lines", ingest.GAS_LINES_SCHEMA)
    upsert.upsert_current_gas_series(stream, store, f"{base}/checkpoint").awaitTermination()
    if "gas_state" not in store.tables():
        return spark.createDataFrame([], "site string, gas string, year int, month int, date date, value double, landed_at timestamp")
    return upsert.current_gas_view(store.read("gas_state"))


def upsert_regional_target(spark, tables_dir, root=None):
    """Stream the landed grid lines into the current target series of each region."""
    base = root or work_path(spark, "regional_target")
    store = TableStore(spark, f"{base}/table")
    stream = _landed(spark, tables_dir, "grid_lines", ingest.GRID_LINES_SCHEMA)
    upsert.upsert_regional_target(stream, store, f"{base}/checkpoint").awaitTermination()
    if "grid_state" not in store.tables():
        return spark.createDataFrame([], "region string, year int, month int, date date, temp_anomaly_C double, source string")
    return upsert.regional_target_view(store.read("grid_state"))
