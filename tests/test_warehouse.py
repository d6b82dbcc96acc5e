"""Tests for warehouse commits, snapshot isolation and partition-level rewrites."""

from pathlib import Path

import pytest

from floorgauge.operators.combine import run_concurrently
from floorgauge.sources.files import Folder
from floorgauge.sources.schema import (
    Table,
    id_partition_expr,
    time_partition_expr,
    unconstrained_fields,
)
from floorgauge.sources.scratch import materialize, scratch_dir, scratch_scope
from floorgauge.sources.warehouse import ConcurrentUpdateError, Warehouse

UNPARTITIONED_TABLE = Table("plain", unconstrained_fields(id="bigint"))
PARTITIONED_TABLE = Table(
    "split", unconstrained_fields(id="bigint", note="string"), partition="id DIV 10"
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_commits_are_atomic_and_old_versions_stay_readable(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(2))
        txn.replace(PARTITIONED_TABLE, spark.range(3).selectExpr("id", "'old' AS note"))
        assert ids(txn.read(UNPARTITIONED_TABLE)) == [0, 1]
        assert UNPARTITIONED_TABLE not in warehouse.snapshot()
    with warehouse.update() as txn:
        txn.append(UNPARTITIONED_TABLE, spark.range(5, 6))
        txn.replace(PARTITIONED_TABLE, PARTITIONED_TABLE.empty(spark))

    assert ids(warehouse.snapshot().read(UNPARTITIONED_TABLE)) == [0, 1, 5]
    assert ids(warehouse.snapshot().read(PARTITIONED_TABLE)) == []
    assert ids(warehouse.snapshot(1).read(PARTITIONED_TABLE)) == [0, 1, 2]


def test_failed_update_commits_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(RuntimeError), warehouse.update() as txn:
        txn.replace(UNPARTITIONED_TABLE, spark.range(2))
        txn.marks["batch"] = 4
        raise RuntimeError("lost the cluster")
    assert warehouse.latest_version() == 0
    assert warehouse.snapshot().marks == {}


def test_concurrent_update_fails_on_second_commit(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as slow_txn:
        slow_txn.replace(UNPARTITIONED_TABLE, spark.range(1))
        with Warehouse(spark, tmp_path).update() as fast_txn:
            fast_txn.replace(UNPARTITIONED_TABLE, spark.range(7, 8))
    assert ids(warehouse.snapshot().read(UNPARTITIONED_TABLE)) == [7]


def test_latest_version_matches_commit_count(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for commit_count in range(18):
        assert warehouse.latest_version() == commit_count
        with warehouse.update():
            pass


def test_only_affected_partitions_are_rewritten(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.update() as txn:
        txn.replace(
            PARTITIONED_TABLE, spark.range(-15, 25).selectExpr("id", "'old' AS note")
        )
    with warehouse.update() as txn:
        changes_df = spark.createDataFrame(
            [(12, "new"), (95, "new")], PARTITIONED_TABLE.ddl
        )
        txn.replace_matching(PARTITIONED_TABLE, changes_df.select("id"), changes_df)

    before_df, after_df = (
        warehouse.snapshot(version).read(PARTITIONED_TABLE) for version in (1, 2)
    )
    assert ids(after_df) == [*range(-15, 25), 95]
    assert ids(after_df.filter("note = 'new'")) == [12, 95]
    replaced_files = set(before_df.inputFiles()) - set(after_df.inputFiles())
    assert {Path(path).parent.name for path in replaced_files} == {"part=1"}


def test_partition_count_is_bounded_for_extreme_ids_and_timestamps(spark):
    df = spark.range(-5000, 5000).selectExpr(
        "id", "xxhash64(id) AS hashed", "timestamp_seconds(id * 10000000) AS moment"
    )
    partition_values = (
        df.orderBy("id")
        .selectExpr(id_partition_expr("hashed"), time_partition_expr("moment"))
        .collect()
    )
    id_partitions, time_partitions = zip(*partition_values)
    assert len(set(id_partitions)) == 64
    assert max(time_partitions) - min(time_partitions) < 1400 and list(
        time_partitions
    ) == sorted(time_partitions)


def test_write_invalidates_cached_highest_key(spark, tmp_path):
    with Warehouse(spark, tmp_path).update() as txn:
        assert txn.highest_key(UNPARTITIONED_TABLE) == 0
        txn.note_highest_key(UNPARTITIONED_TABLE, 5)
        txn.append(UNPARTITIONED_TABLE, spark.range(90, 100))
        assert txn.highest_key(UNPARTITIONED_TABLE) == 99


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert scratch_dir(spark, "same") != scratch_dir(spark, "same")


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    dir_before_scope = scratch_dir(spark, "kept")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: scratch_dir(spark, "passing")] * 2
        )
        assert all(Folder(spark, path).exists() for path in scoped_dirs)
    dir_after_scope = scratch_dir(spark, "kept")
    assert not any(Folder(spark, path).exists() for path in scoped_dirs)
    assert all(
        Folder(spark, path).exists() for path in (dir_before_scope, dir_after_scope)
    )
