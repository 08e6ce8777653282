"""Stage tables change together, keep their types, and are merged by part."""

import datetime as dt

import pytest

from driverlens.plans import panel as pnl
from driverlens.sources.stage import TableStore
from driverlens.streaming.refresh import refresh_panel
from tests import landed
from tests.frames import diff_frames, to_pandas

TYPED = "name string, day date, n int, big bigint, x double, yes boolean, at timestamp"


def typed_rows():
    return [("a", dt.date(2000, 2, 29), 1, 1 << 40, 0.1 + 0.2, True, dt.datetime(2001, 2, 3, 4, 5, 6)), ("b, \"c\"", None, None, None, None, None, None)]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_tables_come_back_with_their_types(spark, tmp_path, fmt):
    table = spark.createDataFrame(typed_rows(), TYPED)
    TableStore(spark, str(tmp_path)).replace({"one": table, "none": table.limit(0)}, fmt)
    later = TableStore(spark, str(tmp_path))
    assert later.read("one").dtypes == table.dtypes == later.read("none").dtypes
    assert sorted(map(tuple, later.read("one").collect())) == sorted(typed_rows()) and later.read("none").isEmpty()
    with pytest.raises(FileNotFoundError):
        later.read("other")


@pytest.mark.parametrize("stop_at", ["first write", "second write", "commit"])
def test_a_stop_leaves_all_tables_old(spark, tmp_path, monkeypatch, stop_at):
    store = TableStore(spark, str(tmp_path))
    rows = lambda n: spark.range(n).toDF("n")
    store.replace({"a": rows(1), "b": rows(1)})
    writes, write = [], TableStore.write

    def stopping(self, *args, **options):
        writes.append(1)
        if stop_at == ("first write", "second write")[len(writes) - 1]:
            raise InterruptedError
        return write(self, *args, **options)

    def stopped(self, changed):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, *(("commit", stopped) if stop_at == "commit" else ("write", stopping)))
        with pytest.raises(InterruptedError):
            store.replace({"a": rows(2), "b": rows(2)})
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    store.replace({"b": rows(3), "a": rows(3)})
    assert (store.read("a").count(), store.read("b").count()) == (3, 3)


def test_a_merge_writes_only_the_parts_of_new_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), parts=8)
    newest = lambda stored, added: stored.union(added).groupBy("k").agg({"v": "max"}).toDF("k", "v")
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    first, _ = store.merge(None, rows(*((f"s{i}", i) for i in range(40))), ["k"], newest)
    store.commit({"t": first})
    other = TableStore(spark, str(tmp_path), parts=3)  # a table keeps the number of parts it was made with
    second, written = other.merge(other.tables()["t"], rows(("s7", 100)), ["k"], newest)
    assert len(written) == 1 and {p for p in first.folders if first.folders[p] != second.folders[p]} == {str(written[0])}
    assert dict(map(tuple, store.open(second).collect())) == {f"s{i}": 100 if i == 7 else i for i in range(40)}
    assert store.open(store.tables()["t"]).where("v = 100").isEmpty()  # not committed
    assert other.merge(second, rows(), ["k"], newest) == (second, [])


def test_refreshed_panel_equals_a_new_one(spark, tmp_path, monkeypatch):
    gas = landed.gas_landing(1, "co2", 2000, range(300, 336)) + landed.gas_landing(1, "ch4", 2000, range(36))
    grid = [row for i in range(9) for row in landed.grid_landing(1, f"r{i}", 2000, 3, cell=i)]
    steps = [
        (gas, grid),
        ([], landed.grid_landing(2, "r3", 2000, 2, cell=50)),  # one region revised, and shorter
        ([], landed.grid_landing(1, "r3", 2000, 3, cell=3)),  # seen before, and older
        (landed.gas_landing(3, "co2", 2000, range(400, 424)), []),  # all regions change; the last year has no gas value
        ([], landed.grid_landing(4, "new", 1998, 5)),
        ([], []),
    ]
    yearly = spark.createDataFrame([("World", 1999, 36.0, 4.0), ("World", 2001, 37.0, None)], landed.INDICATORS)
    solar = spark.createDataFrame([(2000, m, 1361.0 + m) for m in range(1, 13)], landed.SOLAR)
    store, gas_rows, grid_rows, rewritten = TableStore(spark, str(tmp_path), parts=8), [], [], []
    for step, (added_gas, added_grid) in enumerate(steps):
        gas_rows, grid_rows = gas_rows + added_gas, grid_rows + added_grid
        lines = [spark.createDataFrame(r, s) for r, s in ((added_gas, landed.GAS_LINES), (added_grid, landed.GRID_LINES))]
        before = store.tables().get("panel")
        if step == 3:  # stopped just before it takes effect, then started again
            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(TableStore, "commit", lambda *_: (_ for _ in ()).throw(InterruptedError))
                refresh_panel(store, *lines, yearly, solar)
            assert store.tables()["panel"] == before
        found = refresh_panel(store, *lines, yearly, solar)
        whole = [spark.createDataFrame(r, s).dropDuplicates(["line_id"]) for r, s in ((gas_rows, landed.GAS_LINES), (grid_rows, landed.GRID_LINES))]
        wanted = to_pandas(pnl.collect_panel(*whole, yearly, solar))
        assert len(wanted) and not diff_frames(to_pandas(found), wanted, ["year", "month", "region"])
        after = store.tables()["panel"].folders
        rewritten.append([p for p in after if not before or after[p] != before.folders.get(p)])
    assert len(rewritten[1]) == 1 and rewritten[3] == rewritten[0] and not rewritten[5]
    snapshots = len(store.snapshots())
    refresh_panel(store, *(spark.createDataFrame([], s) for s in (landed.GAS_LINES, landed.GRID_LINES)), yearly, solar)
    assert len(store.snapshots()) == snapshots
