"""Constant columns over several partitions, source preference, and input that grows during a session."""

import shutil

from driverlens import tasks
from driverlens.operators.stats import guarded_corr, guarded_slope
from driverlens.plans.features import standardize
from driverlens.plans.linear import regression_scores
from driverlens.plans.series import regional_target_from_parsed


def test_constant_column_over_partitions(spark):
    rows = spark.range(0, 438, 1, 3).selectExpr("0.08D c", "id * 0.37D y", "id % 2 region")
    for groups in ([], ["region"]):
        for r in rows.groupBy(*groups).agg(guarded_corr("c", "y").alias("r"), guarded_slope("y", "c").alias("b")).collect():
            assert r["r"] is None and r["b"] is None
        assert all(r["r2"] is None for r in regression_scores(rows, "c", "y", groups).collect())
    assert {r["c"] for r in standardize(rows, ["c"]).collect()} == {0.0}


def test_unknown_source_is_never_preferred(spark):
    schema = "region string, source string, year int, month int, temp_anomaly_C double, landed_at timestamp, line_id bigint, file string, line_no int"
    sources = {"a": ("primary", "fallback", "other"), "b": ("fallback", "other"), "c": ("other",), "d": ("primary",)}
    cells = spark.createDataFrame([(r, s, 2001, 1, 1.0, None, i, s, 1) for r, ss in sources.items() for i, s in enumerate(ss)], schema)
    cells = cells.selectExpr("* except (landed_at)", "timestamp '2024-01-01' landed_at")
    found = {r["region"]: r["source"] for r in regional_target_from_parsed(cells).collect()}
    assert found == {"a": "primary", "b": "fallback", "d": "primary"}


def test_features_follow_new_input(spark, data_root, tmp_path):
    for name in ("gas_lines", "indicator_rows", "solar_monthly", "eruption_calendar"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", tmp_path)
    lines = spark.read.parquet(f"{data_root}/sf0.01/grid_lines.parquet")
    lines.where("region = 'Global'").write.parquet(f"{tmp_path}/grid_lines.parquet")
    assert tasks.engineer_features(spark, str(tmp_path)).select("region").distinct().count() == 1
    lines.where("region = 'NH'").write.mode("append").parquet(f"{tmp_path}/grid_lines.parquet")
    assert tasks.engineer_features(spark, str(tmp_path)).select("region").distinct().count() == 2


def test_holdout_metrics_have_a_row_per_model_without_test_rows(spark, data_root):
    rows = tasks.chronological_holdout_metrics(spark, f"{data_root}/sf0.001").collect()
    assert sorted(r["model"] for r in rows) == ["linear_regression", "ridge_regression"]
