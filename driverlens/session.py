"""Session helpers: recommended settings and the shared working folder.

Jobs that cut lineage or keep streaming progress write into the folder named
by ``spark.checkpoint.dir``.  On a cluster that setting points at shared
storage; where it is unset, a folder beside the warehouse serves instead.
"""

from __future__ import annotations

import uuid
from hashlib import sha256
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


#: The folders of tables that this process wrote.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("driverlens")
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``, or one beside the warehouse where it is unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}-work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's outputs."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def output_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where ``job`` keeps its tables for the inputs in ``tables_dir``: the same place on every run."""
    return f"{checkpoint_root(spark)}/{job}/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared working folder and read it back.

    Used where later steps read a result more than once.  Readers get column
    pruning and filter push-down, and a lost executor costs no recomputation.
    """
    path = work_path(df.sparkSession, "tables")
    df.write.parquet(path)
    # Shuffle files stay on the executors' disks until the driver collects what refers to them.
    df.sparkSession.sparkContext._jvm.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` returned and nothing needs any more."""
    sc = table.sparkSession.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
