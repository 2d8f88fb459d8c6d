"""Versioned table snapshots with a commit log.

Parquet files are never updated in place.  A job that changes a table (a
markdown, a pruning, a revenue backfill, a stock replay) writes a new folder
beside the old ones and then commits it under the next free number in the
table's log.  A log entry is created only if its number is free, so versions
have one order for all writers, whatever their clocks say, and a reader sees
a version only when all its files are there.  Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LOG = "_versions"


class StaleVersion(RuntimeError):
    """Another writer committed a version after the one that a change was worked out from."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, or return False if there is one already.  Of several writers, one succeeds."""
    p, fs = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        # Hadoop checks and creates local files in two steps; the operating system does it in one.
        fs.mkdirs(p.getParent())
        try:
            with open(p.toUri().getPath(), "x", encoding="utf-8") as file:
                file.write(text)
        except FileExistsError:
            return False
        return True
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_file(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _log(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Numbers and log files, oldest first."""
    root, fs = _fs(spark, f"{table_dir.rstrip('/')}/{LOG}")
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return [(int(n), f"{table_dir.rstrip('/')}/{LOG}/{n}") for n in sorted(names) if n.isdigit()]


def _folders(spark: SparkSession, table_dir: str, entries: list[tuple[int, str]]) -> list[str]:
    # An empty entry belongs to a writer that was stopped while it committed.
    named = [read_file(spark, entry) for _, entry in entries]
    return [f"{table_dir.rstrip('/')}/{name}" for name in named if name]


def last_version(spark: SparkSession, table_dir: str) -> int:
    """Number of the latest version; 0 for a table without any."""
    return max((number for number, _ in _log(spark, table_dir)), default=0)


def write_snapshot(df: DataFrame, table_dir: str, after: int | None = None) -> str:
    """Write ``df`` as the new latest version under ``table_dir``; return its folder.

    ``after`` is for changes worked out from the table itself: the number of
    the version that was read.  If another one has been committed since, the
    table stays as it is and StaleVersion is raised.
    """
    name = f"data-{uuid.uuid4().hex}"
    path = f"{table_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    commit_version(df.sparkSession, table_dir, name, after)
    return path


def commit_version(spark: SparkSession, table_dir: str, name: str, after: int | None = None) -> None:
    """Make the finished folder ``name`` under ``table_dir`` the latest version; ``after`` as in ``write_snapshot``."""
    number = (last_version(spark, table_dir) if after is None else after) + 1
    while not create_file(spark, f"{table_dir.rstrip('/')}/{LOG}/{number:012d}", name):
        if after is not None:
            raise StaleVersion(f"{table_dir} has changed since version {after}")
        number += 1


def update_snapshot(spark: SparkSession, table_dir: str, change: Callable[[list[str]], DataFrame], attempts: int = 5) -> str:
    """Write what ``change`` makes of the table's versions (folders, oldest first); return the new folder.

    If another writer commits in the meantime, the change is worked out again
    from what is there then, so no update is lost.
    """
    for attempt in range(attempts):
        seen = last_version(spark, table_dir)
        try:
            return write_snapshot(change(versions(spark, table_dir, seen)), table_dir, after=seen)
        except StaleVersion:
            if attempt == attempts - 1:
                raise
    raise ValueError("attempts must be at least 1")


def versions(spark: SparkSession, table_dir: str, until: int | None = None) -> list[str]:
    """Folders of a table's versions, oldest first, up to number ``until``."""
    return _folders(spark, table_dir, [e for e in _log(spark, table_dir) if until is None or e[0] <= until])


def read_snapshot(spark: SparkSession, table_dir: str, version: str | None = None) -> DataFrame:
    """Read one version by its folder (by default the latest)."""
    if version is None:
        entries = _log(spark, table_dir)
        while entries and not version:
            version = next(iter(_folders(spark, table_dir, [entries.pop()])), None)
        if not version:
            raise FileNotFoundError(f"no version under {table_dir}")
    return spark.read.parquet(version)
