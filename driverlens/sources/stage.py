"""Stage tables that change together.

A store keeps tables under one folder.  Every write goes to a new folder; a
snapshot, one small file written last, then names each table's schema and where its
parts lie.  Readers follow the newest snapshot, so a job that stops at any point
leaves all tables old or all new, and never a mix.  Earlier folders are left in
place.  A store has one writer at a time.

Tables that are kept up to date are dealt into parts by a hash of their series, and
a merge writes only the parts that new rows fall into.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driverlens.session import discard, materialize

PARTS = 32
_PART = "_part"


class StageTable(NamedTuple):
    """What a snapshot holds of one table: its format, its schema, and the folder of each part."""

    format: str
    schema: dict
    folders: dict[str, str]
    dealt: int = 1  # into how many parts its rows are dealt


def part_of(series: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*series), F.lit(parts)).cast("int")


class TableStore:
    """The tables under ``root``; see the module's description."""

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, files = self._path(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def snapshots(self) -> list[str]:
        """The complete snapshots, oldest first."""
        return [n for n in self._names(f"{self.root}/snapshots") if n.endswith(".json")]

    def tables(self, snapshot: str | None = None) -> dict[str, StageTable]:
        """Every table of a snapshot by name; the newest one unless named."""
        found = [snapshot] if snapshot else self.snapshots()
        if not found:
            return {}
        text = self.spark.read.text(f"{self.root}/snapshots/{found[-1]}", wholetext=True).first()[0]
        return {name: StageTable(*table) for name, table in json.loads(text).items()}

    def commit(self, changed: dict[str, StageTable]) -> None:
        """Put the ``changed`` tables in force, all at once; others stay as they are."""
        found = self.snapshots()
        number = int(found[-1].split(".")[0]) + 1 if found else 0
        unfinished, files = self._path(f"{self.root}/snapshots/{uuid.uuid4().hex}.unfinished")
        out = files.create(unfinished)
        out.write(json.dumps({**self.tables(), **changed}).encode())
        out.close()
        name = f"{self.root}/snapshots/{number:012d}.json"
        if not files.rename(unfinished, self._path(name)[0]):
            raise FileExistsError(f"another job wrote {name}")

    def write(self, df: DataFrame, series: Sequence[str] = (), dealt: int = 1, fmt: str = "parquet") -> StageTable:
        """Write ``df`` to a new folder, dealt by ``series`` if given; nothing reads it before it is committed."""
        folder, schema = f"{self.root}/tables/{uuid.uuid4().hex}", json.loads(df.schema.json())
        if not series:
            df.write.format(fmt).option("header", True).save(folder)
            return StageTable(fmt, schema, {"0": folder})
        df.withColumn(_PART, part_of(series, dealt)).repartition(_PART).write.partitionBy(_PART).format(fmt).save(folder)
        parts = [n for n in self._names(folder) if n.startswith(f"{_PART}=")]
        return StageTable(fmt, schema, {n.split("=")[1]: f"{folder}/{n}" for n in parts}, dealt)

    def open(self, table: StageTable, parts: Collection[int] | None = None) -> DataFrame:
        """A written table with the column types it had, or only the given ``parts`` of it."""
        schema = StructType.fromJson(table.schema)
        folders = [f for part, f in table.folders.items() if parts is None or int(part) in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(table.format).schema(schema).option("header", True).load(folders)

    def read(self, name: str, snapshot: str | None = None) -> DataFrame:
        """A table as a snapshot has it; the newest one unless named."""
        found = self.tables(snapshot)
        if name not in found:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return self.open(found[name])

    def replace(self, tables: dict[str, DataFrame], fmt: str = "parquet") -> dict[str, DataFrame]:
        """Replace whole tables in one step and return them as read back."""
        written = {name: self.write(df, fmt=fmt) for name, df in tables.items()}
        self.commit(written)
        return {name: self.open(table) for name, table in written.items()}

    def merge(
        self, table: StageTable | None, rows: DataFrame, series: Sequence[str], combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> tuple[StageTable, list[int]]:
        """Merge ``rows`` into ``table``; returns it with the parts written anew.

        ``combine`` gives the new rows of a part from its stored ones and the added
        ones.  Parts without added rows keep their files, and without any a known
        table stays as it is.  Nothing reads the result before it is committed.
        """
        dealt = table.dealt if table else self.parts
        rows = materialize(rows)
        touched = [r[0] for r in rows.select(part_of(series, dealt)).distinct().collect()]
        if touched or not table:
            stored = self.open(table, touched) if table else rows.limit(0)
            written = self.write(combine(stored, rows), series, dealt)
            kept = {part: f for part, f in table.folders.items() if int(part) not in touched} if table else {}
            table = written._replace(folders={**kept, **written.folders})
        discard(rows)
        return table, touched
