"""Tests that reruns and incremental loads leave already stored data untouched and match a full refresh."""

import json
from datetime import date, datetime, time, timedelta

import pyarrow.compute as pc
import pytest

from hazegrid.plans import ingest
from hazegrid.sources.inputs import read_observations
from hazegrid.storage import by_day, files
from hazegrid.storage.tables import DatePartitionedTable
from hazegrid.storage.workspace import Workspace
from tests.build import NOON, day, append_input_file, get_physical_plan, collect_rows

RAW_INPUTS = ("aod_granules", "met_granules", "ground_files")
HISTORY_INPUTS = ("aod_obs", "met_hourly", "ground_readings", "boundaries")


class SimulatedFailure(Exception):
    pass


def interrupt(*_):
    raise SimulatedFailure


def changed_folders(before, after) -> set[str]:
    changed = {
        f"{path.parent.parent.name}/{path.parent.name}"
        for path, _ in before.items() ^ after.items()
    }
    return {folder for folder in changed if ".revision/" not in folder}


def test_redelivered_file_replaces_its_rows(spark, tmp_path):
    granule = {"path": "C_01JAN2025_0545_A.h5", "latitude": [10.0], "longitude": [70.0]}
    for delay in (0, 1):
        record = granule | {
            "aod": [float(delay)],
            "arrived_at": NOON + timedelta(delay),
        }
        folder = append_input_file(tmp_path / str(delay), "aod_granules", [record])
        cells = ingest.ingest_aod_granules(spark, folder, tmp_path / "out")
    assert collect_rows(cells, "aod") == [(1.0,)]


def test_upsert_interrupted_between_moves_is_recovered(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(
        [(key, day(n)) for key, n in zip("abc", (0, 0, 1))], "key string, obs_date date"
    )
    table = DatePartitionedTable(spark, str(tmp_path / "table"), df.schema, "obs_date")
    original_move = files.move
    table.create(df.filter("key = 'a'"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "move", lambda *args: interrupt(original_move(*args)))
        table.upsert(df.filter("key > 'a'"), ["key"])
    assert collect_rows(table.read()) == collect_rows(df)


def test_stage_rebuilds_only_changed_or_incomplete_partitions(spark, tmp_path):
    batches = []

    def run_stage(versions, failing_day=None):
        def build(days):
            batches.append(list(days))
            if failing_day in days:
                raise SimulatedFailure
            rows = [
                (versions[obs_date], obs_date)
                for obs_date in days
                if versions.get(obs_date, "empty") != "empty"
            ]
            return session.createDataFrame(rows, "version string, obs_date date")

        batches.clear()
        return collect_rows(
            by_day.stage_by_day(
                Workspace(session, tmp_path), "table", versions, build
            ).read()
        )

    session = spark.newSession()
    session.conf.set(by_day.DAYS_PER_STEP_SETTING, "2")
    versions = {day(n): "v1" for n in range(4)}
    with pytest.raises(SimulatedFailure):
        run_stage(versions, failing_day=day(3))
    assert len(run_stage(versions)) == 4 and batches == [[day(2), day(3)]]

    versions = {day(0): "v1", day(1): "v2", day(2): "empty"}
    assert run_stage(versions) == [("v1", day(0)), ("v2", day(1))] and batches == [
        [day(1), day(2)],
        [day(3)],
    ]
    assert len(run_stage(versions)) == 2 and batches == []
    next((tmp_path / "table" / f"obs_date={day(0)}").glob("part-*")).unlink()
    assert len(run_stage(versions)) == 2


def test_completed_stage_reads_selected_days_without_relisting_partitions(
    spark, tmp_path, monkeypatch
):
    df = spark.createDataFrame(
        [(n, day(n)) for n in range(3)], "value int, obs_date date"
    )
    stage = by_day.stage_by_day(
        Workspace(spark, tmp_path),
        "table",
        {day(n): "v1" for n in range(3)},
        lambda _: df,
    )
    monkeypatch.setattr(files, "names_in", interrupt)
    assert collect_rows(stage.read([day(1), day(7)])) == [(1, day(1))]
    assert collect_rows(stage.read([])) == []


def append_scans(folder, days) -> str:
    pixel = {"latitude": 20.0, "longitude": 80.0, "aod": 0.5}
    timestamps = [
        datetime.combine(obs_date, t)
        for obs_date in days
        for t in (time.min, time(9), time(10), time.max)
    ]
    return append_input_file(
        folder, "aod_obs", [pixel | {"obs_time": timestamp} for timestamp in timestamps]
    )


def read_daily_scans(spark, folder) -> by_day.DailyDataset:
    workspace = Workspace(spark, folder / "out")
    df = read_observations(spark, str(folder))
    return by_day.daily_dataset_from_files(
        workspace, "aod_obs", str(folder / "aod_obs.parquet"), df, "obs_time"
    )


def test_consecutive_archive_days_use_range_filter_despite_date_gaps(spark, tmp_path):
    days = [date(1969, 12, 1) + timedelta(2 * n) for n in range(40)]
    append_scans(tmp_path, days)
    archive = read_daily_scans(spark, tmp_path)
    selected_days = days[1:30] + days[31:-1]
    assert sorted(archive.versions) == days
    assert [
        ts.date() for (ts,) in collect_rows(archive.read(selected_days), "obs_time")
    ] == sorted(4 * selected_days)
    assert "INSET" not in get_physical_plan(archive.read(selected_days))


def test_files_each_spanning_all_days_are_not_in_day_order(spark, tmp_path):
    for _ in range(8):
        append_scans(tmp_path, map(day, range(20)))
    assert not read_daily_scans(spark, tmp_path).in_day_order
