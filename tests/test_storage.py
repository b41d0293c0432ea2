"""Tests for table recovery after interrupted writes and for scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from hazegrid.concurrency import run_concurrently
from hazegrid.storage import scratch
from hazegrid.storage.tables import DatePartitionedTable
from hazegrid.storage.workspace import Workspace
from tests.build import day, get_physical_plan, collect_rows

SCHEMA = "key string, value int, obs_date date"


class SimulatedFailure(Exception):
    pass


def test_recovers_upsert_interrupted_during_partition_replacement(
    spark, tmp_path, monkeypatch
):
    initial_df = spark.createDataFrame(
        [("a", 1, day(0)), ("b", 2, day(0)), ("c", 3, day(1))], SCHEMA
    )
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), initial_df.schema, "obs_date"
    )
    table.upsert(initial_df, ["key"])

    def delete_partition_and_fail():
        if (tmp_path / "table.revision/_STATE").exists():
            shutil.rmtree(tmp_path / "table" / f"obs_date={day(0)}")
            raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(table, "publish_revision", delete_partition_and_fail)
        table.upsert(spark.createDataFrame([("a", 9, day(0))], SCHEMA), ["key"])
    assert collect_rows(table.read(), "key", "value") == [("a", 9), ("b", 2), ("c", 3)]


def test_ignores_incomplete_initial_load(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, day(0))], SCHEMA)
    spark.createDataFrame([("half", 0, day(5))], SCHEMA).write.partitionBy(
        "obs_date"
    ).parquet(str(tmp_path / "table"))
    table = DatePartitionedTable(spark, str(tmp_path / "table"), df.schema, "obs_date")
    assert table.read().isEmpty()
    table.upsert(df, ["key"])
    assert collect_rows(table.read()) == collect_rows(df)


def test_rebuilds_stage_only_if_incomplete_stale_or_corrupt(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert workspace.stage("numbers", "v1", lambda: spark.range(1)).count() == 1
    assert workspace.stage("numbers", "v1", lambda: spark.range(2)).count() == 1
    assert workspace.stage("numbers", "v2", lambda: spark.range(3)).count() == 3
    (tmp_path / "numbers/_STAGE").write_text('{"version": "v')
    assert workspace.stage("numbers", "v2", lambda: spark.range(4)).count() == 4
    next((tmp_path / "numbers").glob("part-*")).unlink()
    assert workspace.stage("numbers", "v2", lambda: spark.range(5)).count() == 5


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        (scoped_df,) = scratch.materialize_all(spark.range(3))
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_MAX_ROWS", 10)
    small_join_df, large_join_df = (
        spark.range(100).join(
            scratch.materialize_with_size(spark.range(n)).join_side, "id"
        )
        for n in (10, 11)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small_join_df)
    assert "BroadcastHashJoin" not in get_physical_plan(large_join_df)


def test_concurrent_action_failure_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
