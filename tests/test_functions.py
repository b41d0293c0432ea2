"""Tests comparing column expressions with hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from hazegrid.functions import missing, numeric, physics, seasons, timestamps
from hazegrid.functions.significance import correlation_p_value


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on a column ``x`` holding the given values."""

    def evaluate(expression, values, data_type):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate


def test_missing_value_sentinels_become_null(apply):
    values = [0.5, -999.0, math.nan, math.inf, -math.inf, None, -1.0]
    assert apply(missing.fill_value_to_null, values, "double") == [
        0.5,
        None,
        None,
        None,
        None,
        None,
        -1.0,
    ]
    assert apply(missing.is_cloudy, [0.5, -1.0, None, 0.0], "double") == [
        False,
        True,
        True,
        False,
    ]


def test_rounds_half_to_even(apply):
    assert apply(
        lambda x: numeric.round_half_even(x, 2), [68.125, 69.375, 1.015], "double"
    ) == [68.12, 69.38, 1.01]


def test_clamp_preserves_null(apply):
    assert apply(
        lambda x: numeric.clamp(x, 0.1, 2.0), [0.0, 1.0, 3.0, None], "double"
    ) == [0.1, 1.0, 2.0, None]


@pytest.mark.parametrize(
    ("closed", "expected"),
    [("left", [None, "a", "b", None, None]), ("right", [None, None, "a", "b", None])],
)
def test_bins_are_half_open(apply, closed, expected):
    binned = apply(
        lambda x: numeric.bin_by_edges(x, [0, 1, 2], "ab", closed),
        [-1.0, 0.0, 1.0, 2.0, None],
        "double",
    )
    assert binned == expected


def test_scan_time_is_parsed_from_basename(apply):
    cases = {
        "a_b/CAM_01FEB2023_0545_AOD.h5": datetime(2023, 2, 1, 5, 45),
        "cam_10mar2024_0230_aod.h5": datetime(2024, 3, 10, 2, 30),
        "CAM_29FEB2023_0545_AOD.h5": None,
        "CAM_01FEB2023_2400_AOD.h5": None,
        "CAM_01XYZ2023_0545_AOD.h5": None,
        "CAM_1FEB2023_0545_AOD.h5": None,
        "CAM_01FEB2023_0545.h5": None,
        "CAM_01FEB2023_0545_AOD/junk.h5": None,
    }
    assert apply(timestamps.timestamp_from_name, cases, "string") == list(
        cases.values()
    )


def test_time_origin_is_parsed_after_last_since_keyword(apply):
    cases = {
        "minutes since  2025-01-01 00:30:00 ": datetime(2025, 1, 1, 0, 30),
        "since then, minutes since 2025-01-02 00:00:00": datetime(2025, 1, 2),
        "minutes since 2025-02-30 00:00:00": None,
        "minutes since 2025-01-01": None,
        "2025-01-01 00:30:00": None,
        None: None,
    }
    assert apply(timestamps.time_origin, cases, "string") == list(cases.values())


def test_offsets_are_truncated_toward_zero(apply):
    origin = lit("2025-01-01 00:30:00").cast("timestamp_ntz")
    actual = apply(
        lambda x: timestamps.timestamp_from_offset(origin, x),
        [60.9, -0.9, -30.5, 9e9, 1e300],
        "double",
    )
    assert actual == [
        datetime(2025, 1, 1, 1, 30),
        datetime(2025, 1, 1, 0, 30),
        datetime(2025, 1, 1),
        None,
        None,
    ]


def test_wind_direction_is_the_angle_from_east(apply):
    winds = [
        [1.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [0.0, 0.0],
        [-0.0, -0.0],
        [1.0, -1e-30],
        [None, 1.0],
    ]
    directions = apply(
        lambda x: physics.wind_direction(x[0], x[1]), winds, "array<double>"
    )
    assert directions == [0.0, 90.0, 270.0, 0.0, 0.0, 0.0, None]


def test_aod_increases_at_shorter_wavelengths(apply):
    assert apply(physics.convert_wavelength, [1.0], "double") == [
        pytest.approx(1.222, abs=1e-3)
    ]


def test_season_schemes_differ_in_september(apply):
    assert apply(seasons.season_label, [12, 8, 9], "int") == [
        "winter",
        "monsoon",
        "post_monsoon",
    ]
    assert apply(
        lambda x: seasons.season_code(x, seasons.RAIN_SEASONS), [12, 8, 9], "int"
    ) == [0, 2, 2]


def test_p_values_match_closed_forms(apply):
    large_n = 1e9
    cases = [
        ([0.3, 3.0], 1 - 2 * math.asin(0.3) / math.pi),
        ([-0.3, 4.0], 0.7),
        ([0.5, 6.0], 1 - 0.5 * (1 + 0.75 / 2)),
        ([2 / math.sqrt(large_n), large_n], math.erfc(2 / math.sqrt(2))),
        ([1.0, 12.0], 0.0),
        ([0.0, 12.0], 1.0),
        ([None, 12.0], None),
        ([1.0, 2.0], None),
    ]
    actual = apply(
        lambda x: correlation_p_value(x[0], x[1]),
        [case for case, _ in cases],
        "array<double>",
    )
    assert actual == pytest.approx([p for _, p in cases], abs=1e-9)
