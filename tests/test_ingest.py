"""Tests for file ingestion. All file contents, including the corrupt ones, are synthetic."""

import io
import json
import math
import struct
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest

from hazegrid.errors import SchemaError
from hazegrid.plans import downloads, ingest
from hazegrid.sources.inputs import read_input, read_table
from tests.build import (
    NOON,
    day,
    append_input_file,
    get_file_mtimes,
    collect_rows,
    read_input_table,
)
from tests.compare import assert_same_rows


def granule(
    path,
    aod=(1.0, -999.0, 3.0, math.nan),
    latitude=(10.0, 20.0),
    longitude=(70.0, 80.0),
    arrived_at=NOON,
):
    return {
        "path": path,
        "arrived_at": arrived_at,
        "latitude": latitude,
        "longitude": longitude,
        "aod": aod,
    }


def make_upload(path, content, arrived_at=NOON):
    return {"path": path, "arrived_at": arrived_at, "content": content}


def make_grid_file(n_lat, n_lon, *values, signature=b"AODG"):
    return signature + struct.pack(f"<ii{len(values)}f", n_lat, n_lon, *values)


def make_cube_file(
    *blocks,
    sizes=(2, 1, 1),
    units=b"minutes since 2025-01-01 00:30:00",
    axes=(0, 60, 10, 70),
):
    header = (
        b"METC"
        + struct.pack("<5i", *sizes, len(blocks), len(units))
        + units
        + struct.pack("<4d", *axes)
    )
    return header + b"".join(
        name.ljust(8) + struct.pack("<3f", *values) for name, *values in blocks
    )


def make_npz_file(**arrays):
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def test_aod_ingest_loads_valid_granules_and_quarantines_invalid_ones(spark, tmp_path):
    granules = [
        granule("C_01JAN2025_0545_good.h5"),
        granule("C_01JAN2025_0545_abroad.h5", latitude=(5.0, None)),
        granule("C_01JAN2025_0545_empty.h5", aod=(), longitude=()),
        granule("C_01JAN2025_0545_other.H5"),
        granule("C_01JAN2025_0545_cut.h5", aod=(1.0,)),
        granule("C_01JAN2025_0545_null.h5", aod=None),
        granule("untimed.h5"),
    ]
    cells_df = ingest.ingest_aod_granules(
        spark, append_input_file(tmp_path, "aod_granules", granules), tmp_path / "out"
    )
    assert collect_rows(cells_df, "latitude", "longitude", "aod") == [
        (10, 70, 1),
        (10, 80, None),
        (20, 70, 3),
        (20, 80, None),
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/aod_granules")),
        "path",
        "reason",
    ) == [
        ("C_01JAN2025_0545_cut.h5", "number of values does not match the axes"),
        ("C_01JAN2025_0545_null.h5", "axis or values missing"),
        ("untimed.h5", "no valid scan time in the file name"),
    ]


def test_aod_ingest_is_idempotent_and_preserves_earlier_batches(spark, tmp_path):
    first_dir = append_input_file(
        tmp_path / "first", "aod_granules", [granule("C_01JAN2025_0545_a.h5")]
    )
    second_dir = append_input_file(
        tmp_path / "second", "aod_granules", [granule("C_01JAN2025_0715_b.h5")]
    )
    counts = [
        ingest.ingest_aod_granules(spark, input_dir, tmp_path / "out").count()
        for input_dir in (first_dir, second_dir, first_dir)
    ]
    assert counts == [4, 8, 8]
    assert (tmp_path / "out/aod_obs/scan_date=2025-01-01").is_dir()


def test_met_ingest_flattens_cubes_in_time_lat_lon_order(spark, tmp_path):
    cube = {
        "arrived_at": NOON,
        "time_units": "minutes since 2025-01-01 23:30:00",
        "time_offsets": [0.0, 60.7],
        "lat": [1.0],
        "lon": [2.0, 3.0],
        "pblh": [10.0, None, math.inf, 40.0],
    }
    cubes = [
        cube | {"path": "good.nc4"},
        cube | {"path": "empty.nc4", "time_offsets": [], "pblh": []},
        cube | {"path": "units.nc4", "time_units": "minutes since launch"},
        cube | {"path": "axis.nc4", "lon": [2.0, None]},
        cube | {"path": "cut.nc4", "tlml": [1.0]},
        cube | {"path": "far.nc4", "time_offsets": [0.0, 1e18]},
    ]
    hourly_df = ingest.ingest_met_granules(
        spark, append_input_file(tmp_path, "met_granules", cubes), tmp_path / "out"
    )
    first_time = datetime(2025, 1, 1, 23, 30)
    second_time = datetime(2025, 1, 2, 0, 30)
    assert collect_rows(hourly_df, "obs_time", "longitude", "pblh", "tlml") == [
        (first_time, 2, 10, None),
        (first_time, 3, None, None),
        (second_time, 2, None, None),
        (second_time, 3, 40, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/met_granules"))
    assert collect_rows(quarantined_df, "path") == [
        ("axis.nc4",),
        ("cut.nc4",),
        ("far.nc4",),
        ("units.nc4",),
    ]


def test_csv_ingest_parses_each_file_with_its_own_header(spark, tmp_path):
    quoted_line = '7," Mill, ""A""",70,20,2025-01-01 10:00,NA'
    bad_lines = ["n/a,B,1,2", "2025-01-02,,1,2", "2025-01-02,B,1N,2", "2025-01-02,B,1"]
    uploads = [
        make_upload(
            "a",
            "\N{BYTE ORDER MARK}site,Station_Name,LNG,lat,time,pm25\r\n"
            + quoted_line
            + "\r\n\r\n",
        ),
        make_upload(
            "b", "\n".join(["day,station,lat,lon", "2025-01-02,B,1,2", *bad_lines])
        ),
        make_upload("header only", "station,date,lat,lon"),
        make_upload("empty", ""),
        make_upload("null", None),
    ]
    readings_df = ingest.ingest_ground_csv(
        spark, append_input_file(tmp_path, "ground_files", uploads), tmp_path / "out"
    )
    assert collect_rows(readings_df) == [
        ("a", ' Mill, "A"', date(2025, 1, 1), 20, 70, None),
        ("b", "B", date(2025, 1, 2), 1, 2, None),
    ]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/quarantine/ground_files")),
        "line_no",
        "reason",
    ) == [
        (3, "no valid date"),
        (4, "no station name"),
        (5, "no valid position"),
        (6, "number of fields differs from the header"),
    ]
    report = json.loads((tmp_path / "out/reports/ground_readings.json").read_text())
    assert (
        report["n_stations"],
        report["last_date"],
        report["pm25_missing_share"],
    ) == (2, "2025-01-02", 1)


def test_corrupt_raster_files_get_an_error_status(spark, tmp_path):
    contents = {
        "ok": [make_grid_file(1, 3, 10, 70, 71, 72, 0.5, -999, math.inf)],
        "empty": [None, b""],
        "bad_header": [
            b"AODG",
            make_grid_file(0, 1, 1),
            make_grid_file(1, 1, 1, 1, 1, signature=b"<htm"),
        ],
        "bad_length": [
            make_grid_file(1, 1, 1, 1),
            make_grid_file(2**31 - 1, 2**31 - 1, 1),
        ],
    }
    uploads = [
        make_upload(f"{status}/{n}.grd", content)
        for status in contents
        for n, content in enumerate(contents[status])
    ]
    decoded = ingest.decode_raster_files(
        spark, append_input_file(tmp_path, "raster_files", uploads), tmp_path / "out"
    ).collect()
    assert len(decoded) == len(uploads)
    for row in decoded:
        assert row.path.startswith(row.status)
        assert row[2:] == (
            ([10], [70, 71, 72], [0.5, None, None])
            if row.status == "ok"
            else (None, None, None)
        )
    assert (
        spark.read.parquet(str(tmp_path / "out/quarantine/raster_files")).count()
        == len(uploads) - 1
    )


def test_decoded_raster_values_match_source_files(spark, sample_dir):
    contents = {
        row["path"]: row["content"]
        for row in read_input_table(sample_dir, "raster_files").to_pylist()
    }
    decoded = ingest.decode_raster_files(spark, sample_dir).collect()
    assert {row.path for row in decoded} == {
        path for path in contents if path.endswith(".grd")
    }
    for row in (row for row in decoded if row.status == "ok"):
        raw_values = [
            value for (value,) in struct.iter_unpack("<f", contents[row.path][12:])
        ]
        assert row.latitude + row.longitude + row.aod == [
            x if math.isfinite(x) and x != -999 else None for x in raw_values
        ]


def test_cube_files_are_decoded_block_by_block(spark, tmp_path):
    block = (b"PBLH", 1e15, -999, 1e15)
    blocks = [
        (b"tlml", 0, 1, 2),
        block,
        (b"OTHER", 0, 1, 2),
        (b"PBLH", 0, 1, 2),
        (b"SPEED", math.nan, math.inf, 2),
    ]
    contents = {
        "ok": [make_cube_file(*blocks, units=b" padded ", axes=(0, math.nan, 10, 70))],
        "empty": [None, b""],
        "bad_header": [
            b"METC",
            make_cube_file(),
            make_cube_file(block, units=b""),
            b"<html>" * 9,
        ],
        "bad_length": [
            make_cube_file(block)[:-1],
            make_cube_file(block) + b"x",
            make_cube_file(block, sizes=[2**31 - 1] * 3),
        ],
        "bad_text": [make_cube_file(block, units=b"\xff")],
    }
    uploads = [
        make_upload(f"{status}/{n}.cub", content)
        for status in contents
        for n, content in enumerate(contents[status])
    ]
    decoded = ingest.decode_cube_files(
        spark,
        append_input_file(
            tmp_path, "cube_files", [*uploads, make_upload("a.CUB", b"")]
        ),
    ).collect()
    expected_values = (
        " padded ",
        [0, None],
        [10],
        [70],
        [-999, None],
        None,
        None,
        None,
        None,
        [None, 2],
        None,
    )
    assert len(decoded) == len(uploads)
    for row in decoded:
        assert row.path.startswith(row.status)
        assert row[2:] == (expected_values if row.status == "ok" else (None,) * 11)


def test_download_ingest_reports_every_file_and_is_idempotent(spark, tmp_path):
    raster = make_grid_file(1, 1, 10, 70, 0.5)
    downloaded_files = {
        "aod/_hidden/a:b/C_01JAN2025_0545_A.grd": (raster, "loaded"),
        "aod/C_01JAN2025_0545_abroad.grd": (make_grid_file(1, 1, 0, 0, 0.5), "no_rows"),
        "aod/C_01JAN2025_0545_cut.grd": (raster[:-1], "bad_length"),
        "aod/C_01JAN2025_0545_empty.grd": (b"", "empty"),
        "aod/untimed.grd": (raster, "bad_granule"),
        "aod/.notes": (b"", "ignored"),
        "met/2025/day.cub": (make_cube_file((b"PBLH", 0, 800, 0)), "loaded"),
    }
    for name, (content, _) in downloaded_files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)

    loaded = downloads.ingest_download_folders(
        spark, tmp_path / "raw", tmp_path / "out"
    ).toArrow()
    statuses = {
        f"{row['source_name']}/{row['path']}": row["status"]
        for row in loaded.to_pylist()
    }
    assert (
        statuses == {name: status for name, (_, status) in downloaded_files.items()}
        and len(loaded) == 8
    )
    assert [loaded[name].drop_null().to_pylist() for name in ("aod", "pblh")] == [
        [0.5],
        [800],
    ]
    assert json.loads((tmp_path / "out/reports/aod_downloads.json").read_text()) == {
        "n_files": 6,
        "n_empty": 2,
    }
    assert (
        spark.read.parquet(str(tmp_path / "out/quarantine/aod_granules")).count() == 3
    )

    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert_same_rows(
        downloads.ingest_download_folders(spark, tmp_path / "raw", tmp_path / "out"),
        loaded,
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_schema_validation_reports_all_errors(spark, tmp_path):
    input_dir = append_input_file(
        tmp_path, "ingest_log", pa.table({"path": [1], "extra": ["x"]})
    )
    with pytest.raises(
        SchemaError, match="path is bigint, not string; loaded_at is missing"
    ):
        read_input(spark, input_dir, "ingest_log")


def test_read_input_widens_numeric_types_and_drops_extra_columns(spark, tmp_path):
    coordinates = {"longitude": [70.0], "latitude": [10.0]}
    columns = {
        "aod": pa.array([0.5], pa.float32()),
        **coordinates,
        "obs_time": [NOON],
        "scan_date": [day(0)],
    }
    input_dir = append_input_file(
        tmp_path, "aod_obs", pa.table(columns | {"__index_level_0__": [3]})
    )
    assert collect_rows(read_input(spark, input_dir, "aod_obs")) == [
        (NOON, 10, 70, 0.5, day(0))
    ]
    assert read_table(spark, f"{input_dir}/aod_obs.parquet").columns == list(columns)
