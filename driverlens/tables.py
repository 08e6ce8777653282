"""Locating the raw input tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("gas_lines", "grid_lines", "indicator_rows", "solar_monthly", "eruption_calendar")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def input_files(spark: SparkSession, tables_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Path, length and modification time of every file of the raw tables, to tell whether any changed."""
    sc, found = spark.sparkContext, []
    for name in RAW_TABLES:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(sc._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))
