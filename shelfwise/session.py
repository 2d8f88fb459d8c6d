"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    and splits skewed join partitions (one lot or one walk-in account can hold
    a large share of all sales).  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  A session without one gets a fresh local folder
    when it runs on one machine; on a cluster that is an error, because each
    executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of one job."""
    base = work_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex[:12]}")


#: Folders written by :func:`stored` and :func:`stored_by` in this process, by the table read back.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
#: Names of the tables that :func:`stored_by` returned.
_named: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the work folder and read it back, so that nothing before it is worked out again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def stored_by(df: DataFrame, name: str, key: str, buckets: int, table: DataFrame | None = None) -> DataFrame:
    """Like :func:`stored`, in buckets by ``key``, so that grouping by it moves no rows of the table.

    With ``table``, which an earlier call returned, the rows are added to it; only the result is then read.
    """
    spark = df.sparkSession
    path = _written.pop(table) if table is not None else new_run_dir(spark, name)
    known = _named.pop(table) if table is not None else os.path.basename(path).replace("-", "_")
    df.write.mode("append").bucketBy(buckets, key).option("path", path).saveAsTable(known)
    found = spark.table(known)
    _written[found], _named[found] = path, known
    return found


def discard(table: DataFrame) -> None:
    """Remove the files of a table that :func:`stored` or :func:`stored_by` returned and that nothing reads any more."""
    spark, path = table.sparkSession, _written.pop(table)
    if table in _named:
        spark.sql(f"DROP TABLE {_named.pop(table)}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
