"""Tests for streaming with out-of-order input, multiple micro-batches and crash recovery."""

import numpy as np
import pytest
from hazegrid.storage import tables
from hazegrid.storage.tables import DatePartitionedTable
from hazegrid.streaming import daily
from hazegrid.streaming.runner import Pace
from tests.build import (
    NOON,
    day,
    append_input_file,
    get_file_mtimes,
    collect_rows,
    read_input_table,
)


def split_input_randomly(input_dir, name, n_parts=3):
    table = read_input_table(input_dir, name)
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(12).permutation(len(table)), n_parts
        )
    ]


def test_stream_starts_with_empty_source(spark, tmp_path):
    (tmp_path / "met_hourly").mkdir()
    assert daily.stream_daily_met(spark, str(tmp_path), tmp_path / "out").isEmpty()


def make_reading(day_offset, station="a"):
    return {
        "station_name": station,
        "obs_date": day(day_offset),
        "pm25": float(day_offset),
        "received_at": NOON,
    }


def test_compacts_daily_journal_partition_across_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_SMALL_FILES", 2)
    for hour in range(4):
        row = {
            "obs_time": NOON.replace(hour=hour),
            "latitude": 1.0,
            "longitude": 2.0,
            "pblh": 10.0**hour,
        }
        input_dir = append_input_file(tmp_path / "in", "met_hourly", [row])
    daily_met_df = daily.stream_daily_met(
        spark, input_dir, tmp_path / "out", Pace(files_per_batch=1)
    )
    assert collect_rows(daily_met_df, "pblh_mean") == [(1111 / 4,)]
    assert len(get_file_mtimes(tmp_path / "out/met_daily_live_journal")) == 2
