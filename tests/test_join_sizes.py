"""Joins of exploded rows go through a shuffle however small the table looks that the rows come from."""

import datetime as dt

from driverlens.catalog import TARGET
from driverlens.llm.simhash import close_pairs
from driverlens.plans import diagnostics as diag
from driverlens.plans.models import donor_pairs
from driverlens.session import materialize


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_probes_of_close_fingerprints_are_not_broadcast(spark, capsys):
    prints = materialize(spark.createDataFrame([(0,), (7,), (-1,)], "fingerprint long"))
    pairs = close_pairs(prints)
    assert "SortMergeJoin [half" in _plan(pairs, capsys)
    assert {tuple(r) for r in pairs.collect()} == {(0, 7)}


def test_donors_are_not_broadcast(spark, capsys):
    rows = materialize(spark.createDataFrame([(2000, m, "r", float(m)) for m in range(1, 13)], "year int, month int, region string, z double"))
    pairs = donor_pairs(rows, ["z"], repeats=3)
    assert "SortMergeJoin [rep" in _plan(pairs, capsys)
    assert sorted((r["rep"], r["donor"][0]) for r in pairs.collect()) == [(rep, float(m)) for rep in (1, 2, 3) for m in range(1, 13)]


def test_binned_values_are_not_broadcast(spark, capsys):
    dates = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(100)]
    rows = materialize(spark.createDataFrame([(r, d, float(i), 1.0) for r in "ab" for i, d in enumerate(dates)], f"region string, date date, x double, {TARGET} double"))
    values, groups = diag.driver_values(rows, ["x"]), ["region", "feature"]
    binned = diag.assign_bins(values, diag.quantile_edges(values, groups), groups)
    assert "SortMergeJoin [region" in _plan(binned, capsys)
    assert binned.count() == 200 and binned.select("bin").distinct().count() == 25
