"""Folders for intermediate tables: shared ones only, and deleted by the job that wrote them."""

from __future__ import annotations

import pytest

from lendwise.session import configure, is_shared, materialize, tracked_copies
from lendwise.sources.files import path_exists


@pytest.mark.parametrize(
    ("folder", "master", "shared"),
    [
        ("file:/work/spark-warehouse", "local[4]", True),
        ("file:/work/spark-warehouse", "spark://host:7077", False),
        ("file:///work/spark-warehouse", "yarn", False),
        ("/work/spark-warehouse", "yarn", False),
        ("hdfs://names/warehouse", "yarn", True),
    ],
)
def test_a_local_folder_serves_one_machine_only(folder, master, shared):
    assert is_shared(folder, master) is shared


def test_only_tracked_copies_are_deleted(spark):
    outside = materialize(spark.range(3))
    with tracked_copies(spark) as copies:
        first = materialize(outside.selectExpr("id + 1 AS id"))
        last = materialize(first.selectExpr("id * 2 AS id"))
        written = list(copies.paths)
        copies.keep_last()
    after = materialize(last)
    assert [path_exists(spark, path) for path in written] == [False, True]
    assert sorted(r.id for r in after.collect()) == [2, 4, 6]
    assert outside.count() == 3 and copies.paths == written[1:]


def test_written_tables_are_compact(spark, tmp_path):
    configure(spark).range(3).write.parquet(f"{tmp_path}/rows")
    assert list(tmp_path.glob("rows/part-*.zstd.parquet"))


def test_scan_tasks_stay_small_however_large_a_table_is(spark, tmp_path):
    # Random numbers don't compress: some 24 MB in row groups of 4 MB, of which one task could read all.
    numbers = spark.range(3_000_000, numPartitions=1).selectExpr("rand(1) AS x")
    numbers.write.option("parquet.block.size", 4 << 20).parquet(f"{tmp_path}/numbers")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert configure(spark).read.parquet(f"{tmp_path}/numbers").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
