"""Stored tables stay readable while they are replaced, and the export splits large partitions."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stratum.sources import io
from stratum.sources.io import SHUFFLE_CLEANUP_CONF, SourceSet, Warehouse, enough_partitions


def test_an_unread_result_survives_a_rebuild(spark, scratch_dir):
    wh = Warehouse(spark, "one", scratch_dir)
    before = wh.write(spark.range(5), "silver", "numbers")
    wh.write(spark.range(7), "silver", "numbers")
    assert before.count() == 5
    assert wh.read("silver", "numbers").count() == 7


def test_a_failed_write_keeps_the_table(spark, scratch_dir):
    wh = Warehouse(spark, "one", scratch_dir)
    assert not wh.exists("silver", "numbers")
    wh.write(spark.range(5), "silver", "numbers")
    with pytest.raises(Exception):
        wh.write(spark.range(5).selectExpr("raise_error('stop') as id"), "silver", "numbers")
    assert wh.read("silver", "numbers").count() == 5


def test_many_jobs_write_a_table_at_once(spark, scratch_dir):
    wh = Warehouse(spark, "one", scratch_dir)
    with ThreadPoolExecutor(8) as pool:
        counts = list(pool.map(lambda n: wh.write(spark.range(n), "silver", "numbers").count(), range(1, 17)))
    assert counts == list(range(1, 17))
    assert wh.read("silver", "numbers").count() in counts


def test_folders_with_one_name_are_different_data_sets(spark):
    assert SourceSet(spark, "/a/raw").dataset != SourceSet(spark, "/b/raw").dataset


def test_a_large_partition_is_written_by_several_tasks_in_order(spark, scratch_dir):
    wh = Warehouse(spark, "one", scratch_dir)
    rows = spark.range(20000).selectExpr("if(id % 9 = 0, null, 1995) as year", "id as day", "id * 3 as key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = wh.write(rows, "export", "lines", ["year"], ["day", "key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, stored.select("year", "day", "key").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    files = stored.where("year = 1995").selectExpr("input_file_name() as file", "day", "monotonically_increasing_id() as at").collect()
    by_file: dict[str, list] = {}
    for r in sorted(files, key=lambda r: r.at):
        by_file.setdefault(r.file, []).append(r.day)
    assert len(by_file) > 1
    assert all(days == sorted(days) for days in by_file.values())


def test_a_partitioned_write_shuffles_no_rows(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 4).selectExpr("id % 3 as year", "id as day", "spark_partition_id() as task")
    stored = Warehouse(spark, "one", scratch_dir).write(rows, "export", "lines", ["year"], ["day"])
    tasks = stored.selectExpr("input_file_name() as file", "task").distinct().collect()
    assert len(tasks) == len({r.file for r in tasks}) == 12


def test_a_stored_table_leaves_no_shuffle_files(spark, scratch_dir):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        names = disk.getAllFiles().mkString("\n").splitlines()
        return {n for n in names if "/shuffle_" in n}

    before, setting = shuffles(), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    Warehouse(spark, "one", scratch_dir).write(spark.range(20000).selectExpr("id % 1000 as k").groupBy("k").count(), "silver", "numbers")
    end = time.time() + 10
    while shuffles() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == setting


def test_shuffle_partitions_grow_with_the_input(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(io, "PARTITION_BYTES", 1000)
    rows = Warehouse(spark, "a b", scratch_dir).write(spark.range(0, 20000, 1, 2), "silver", "numbers")
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with enough_partitions(spark, [rows, spark.range(3)]):
        tasks = rows.repartition("id")._jdf.queryExecution().optimizedPlan().numPartitions()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions")) > 2 * before
    with enough_partitions(spark, []):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == before
