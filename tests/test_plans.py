"""Snapshots keep earlier versions; a restarted nightly refresh ends with the same tables."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from shelfwise.operators.features import scored_products
from shelfwise.plans.snapshots import (
    LOG,
    StaleVersion,
    create_file,
    read_snapshot,
    update_snapshot,
    versions,
    write_snapshot,
)


def test_the_last_write_is_the_latest_version(spark, tmp_path):
    folder = f"{tmp_path}/table"
    for i in range(4):
        write_snapshot(spark.range(i, i + 1), folder)
        assert [r.id for r in read_snapshot(spark, folder).collect()] == [i]
    assert [spark.read.parquet(v).first().id for v in versions(spark, folder)] == [0, 1, 2, 3]


def test_writers_at_the_same_time_lose_nothing(spark, tmp_path):
    folder = f"{tmp_path}/total"

    def add_one(done):
        return spark.read.parquet(done[-1]).selectExpr("total + 1 as total") if done else spark.range(1).selectExpr("1 as total")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: update_snapshot(spark, folder, add_one, attempts=50), range(8)))
    assert read_snapshot(spark, folder).first().total == len(versions(spark, folder)) == 8
    with pytest.raises(StaleVersion):
        write_snapshot(spark.range(1), folder, after=7)
    # A writer that stopped inside its commit leaves an empty entry.
    create_file(spark, f"{folder}/{LOG}/{9:012d}", "")
    assert read_snapshot(spark, folder).first().total == 8
    write_snapshot(spark.range(5), folder)
    assert read_snapshot(spark, folder).count() == 5
