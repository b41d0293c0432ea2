"""Edge-case tests. Expected values are computed by hand to keep them independent of the SQL queries."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col, lit

from hazegrid.functions.timestamps import timestamp_in_dates, timestamp_not_in_dates
from hazegrid.operators import cloud, distributions, features, metrics, profile, ranking
from hazegrid.reports.ensemble import compute_slice_metrics
from hazegrid.sources.schemas import INPUT_SCHEMAS
from tests.build import collect_column, day, collect_rows

PAIRS_SCHEMA = "model string, split_name string, pm25 double, prediction double"


def table(spark, table_name, rows):
    """Create a DataFrame with the input table's schema, filling omitted columns with null."""
    return spark.createDataFrame(list(rows), INPUT_SCHEMAS[table_name]).coalesce(1)


def station_days(name, month, n_cloudy, n_clear, aod=0.5):
    values = [None] * n_cloudy + [aod] * n_clear
    return [
        {"station_name": name, "obs_date": date(2024, month, n + 1), "aod_mean": x}
        for n, x in enumerate(values)
    ]


def make_biased_predictions(model, split, bias):
    """Build prediction rows that overestimate readings of 0 and 20 (variance 100) by ``bias``."""
    return [(model, split, reading, reading + bias) for reading in (0.0, 20.0)]


def test_proxy_features_handle_cloudy_days_zero_divisors_and_stagnation_thresholds(
    spark,
):
    calm_weather = {
        "inversion_proxy_max": 2.0,
        "speed_min": 0.0,
        "speed_mean": 1.9,
        "pblh_min": 499.0,
        "moisture_mean": 8.0,
    }
    rows = [
        calm_weather | {"obs_date": day(0), "aod_mean": 0.5, "pblh_morning_min": 99.0},
        calm_weather
        | {
            "obs_date": day(1),
            "aod_mean": -1.0,
            "pblh_morning_min": 9.0,
            "speed_min": 0.5,
            "speed_mean": 2.0,
        },
        calm_weather
        | {
            "obs_date": day(2),
            "aod_mean": 0.5,
            "pblh_morning_min": -1.0,
            "pblh_min": 500.0,
        },
    ]
    features_df = features.stagnation_features(
        features.aod_interactions(table(spark, "station_days", rows))
    )
    result = collect_rows(
        features_df,
        "obs_date",
        "pm_proxy",
        "aod_x_moisture",
        "trap_score",
        "is_stagnant",
    )
    assert [row[1:] for row in result] == [
        pytest.approx((0.005, 4.0, 0.2, 1)),
        pytest.approx((-1.0, -1.0, 0.4, 0)),
        (None, 4.0, None, 0),
    ]


@pytest.mark.parametrize(
    ("cloudy_in_march", "share", "tier"), [(4, 40.0, 3), (5, 50.0, 1)]
)
def test_region_override_requires_over_40_percent_cloudy_days_outside_monsoon(
    spark, cloudy_in_march, share, tier
):
    non_monsoon_rows = station_days("Town A", 1, 0, 20) + station_days(
        "Town A", 3, cloudy_in_march, 5 - cloudy_in_march
    )
    rows = (
        non_monsoon_rows
        + station_days("Town A", 7, 2, 0)
        + station_days("town b", 1, 0, 3)
    )
    tiers_df = cloud.override_cloudy_region(table(spark, "station_days", rows), "Town")
    assert collect_rows(tiers_df) == [
        ("Town A", 3, True, share, tier),
        ("town b", 3, False, share, 3),
    ]


def test_quality_tier_lower_bounds_are_inclusive(spark):
    rows = [
        row
        for n_cloudy in (7, 8, 12, 19)
        for row in station_days(f"{n_cloudy:02}", 1, n_cloudy, 20 - n_cloudy)
    ]
    assert collect_column(
        cloud.station_quality(table(spark, "station_days", rows)),
        "tier",
        "station_name",
    ) == [3, 2, 1, 0]


def test_climatology_falls_back_to_network_mean_then_default(spark):
    rows = (
        station_days("a", 1, 0, 31, 1.0)
        + station_days("b", 1, 1, 0)
        + station_days("b", 2, 1, 0)
    )
    rows += station_days("c", 1, 5, 9, 3.0)
    assert collect_rows(
        cloud.monthly_aod_climatology(table(spark, "station_days", rows))
    ) == [
        ("a", 1, 31, 1.0, "station", 1.0),
        ("b", 1, 0, 1.45, "month", 0.0),
        ("b", 2, 0, 0.3, "default", 0.0),
        ("c", 1, 9, 3.0, "station", 0.3),
    ]


def test_ranking_breaks_ties_by_name_and_assigns_remainder_to_last_tercile(spark):
    pm25_by_station = {"b": 9.0, "a": 9.0, "c": 5.0, "d": 1.0, "unmeasured": None}
    panel_df = table(
        spark,
        "station_days",
        (
            {"station_name": name, "pm25": pm25}
            for name, pm25 in pm25_by_station.items()
        ),
    )
    ranked = collect_rows(
        ranking.station_ranking(panel_df), "station_rank", "station_name", "band"
    )
    assert ranked == [
        (1, "a", "high"),
        (2, "b", "middle"),
        (3, "c", "low"),
        (4, "d", "low"),
    ]
    assert collect_rows(
        ranking.top_stations(panel_df, 1), "station_name", "n_readings", "pm25_std"
    ) == [("a", 1, None)]


def test_overfit_statuses_and_flags(spark):
    rows = [
        pair
        for bias in range(2, 7)
        for pair in make_biased_predictions(str(bias), "train", 0.0)
        + make_biased_predictions(str(bias), "test", bias)
    ]
    pairs_df = spark.createDataFrame(
        rows + make_biased_predictions("untested", "train", 0.0), PAIRS_SCHEMA
    )
    gaps_df = metrics.overfit_gaps(pairs_df, ["model"])
    assert collect_column(gaps_df, "r2_gap") == pytest.approx(
        [0.04, 0.09, 0.16, 0.25, 0.36]
    )
    assert collect_column(gaps_df, "status", "model") == [
        "OK",
        "OK",
        "WARNING",
        "OVERFIT",
        "OVERFIT",
    ]
    flags = [
        row[1:] for row in collect_rows(metrics.overfit_flags(pairs_df, ["model"]))
    ]
    assert flags == [
        (False, False),
        (True, False),
        (True, False),
        (True, False),
        (True, True),
    ]


def test_slices_require_over_30_pairs_and_bands_are_right_closed(spark):
    clear_september = [("f", date(2024, 9, 1), 0.0, 25.0 * (n % 2)) for n in range(31)]
    cloudy_august = [
        ("f", date(2024, 8, 31), None if n % 2 else -1.0, 600.0) for n in range(30)
    ]
    schema = "feature_set string, obs_date date, aod_mean double, pm25 double"
    perfect_prediction_columns = {"prediction": col("pm25"), "split_name": lit("test")}
    pairs_df = spark.createDataFrame(
        clear_september + cloudy_august, schema
    ).withColumns(perfect_prediction_columns)
    assert collect_rows(metrics.r2_by_slice(pairs_df, [])) == [
        ("season", "post_monsoon", 31, 1.0),
        ("sky", "clear", 31, 1.0),
    ]
    slices_df = compute_slice_metrics(pairs_df).filter(
        col("slice_kind").isin("band", "sky", "split")
    )
    assert collect_rows(slices_df, "slice_name", "n_rows", "r2_flag") == [
        ("0-25", 15, None),
        ("200-600", 30, None),
        ("clear", 31, None),
        ("test", 61, None),
    ]


def test_scorecard_min_max_scales_metrics_and_breaks_ties_by_name(spark):
    bias_by_model = {"b": 1.0, "a": 1.0, "c": 2.0, "d": 5.0}
    pairs_df = spark.createDataFrame(
        [
            pair
            for name, bias in bias_by_model.items()
            for pair in make_biased_predictions(name, "test", bias)
        ],
        PAIRS_SCHEMA,
    )
    scorecard_df = metrics.scorecard(pairs_df, ["split_name"])
    assert collect_column(scorecard_df, "mae_score", "model") == pytest.approx(
        [1, 1, 0.75, 0], abs=1e-6
    )
    assert collect_column(scorecard_df, "r2_score", "model") == pytest.approx(
        [1, 1, 0.875, 0], abs=1e-6
    )
    assert collect_column(scorecard_df, "is_best", "model") == [
        True,
        False,
        False,
        False,
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [("g", float(x)) for x in (-5.1, -5, 10, 12, 15, 18, 20, 35, 35.1)], ["g", "x"]
    )
    assert collect_rows(distributions.box_stats(df, "x", ["g"])) == [
        ("g", 9, 10, 15, 20, -5, 35, 1, 1)
    ]


def test_hexbin_assigns_equidistant_point_to_offset_hexagon(spark):
    points_df = spark.createDataFrame(
        [(0.0, 0.0), (0.25, 0.25), (0.2, 0.25), (4.0, 2.0), (None, 9.0)], ["x", "y"]
    )
    counts_df = distributions.hexbin_counts(points_df, ["x"], "y", gridsize=4)
    assert collect_rows(counts_df) == [("x", 0, 0, 2), ("x", 1, 1, 1), ("x", 8, 4, 1)]


def test_binned_median_excludes_lowest_edge_and_empty_bins(spark):
    points_df = spark.createDataFrame(
        [(0.0, 7.0), (0.5, 1.0), (1.0, 4.0), (1.5, None), (3.0, 9.0)],
        "x double, y double",
    )
    assert collect_rows(
        distributions.binned_median(points_df, "x", "y", [0, 1, 2, 3])
    ) == [(1, 0, 1, 2, 2.5), (3, 2, 3, 1, 9)]


def test_describe_by_includes_all_null_groups(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", None), (None, None)], ["g", "x"]
    )
    assert collect_rows(profile.describe_by(df, "x", ["g"])) == [
        (None, 1, 0, *[None] * 7),
        ("a", 4, 3, 2, 1, 1, 1.5, 2, 2.5, 3),
    ]


def test_panel_completeness_counts_duplicates_gaps_and_null_keys(spark):
    keys = [
        ("a", day(0)),
        ("a", day(0)),
        ("a", day(0)),
        ("a", day(5)),
        ("b", day(5)),
        (None, day(9)),
        ("c", None),
    ]
    audit_df = profile.panel_completeness(
        spark.createDataFrame(keys, "station_name string, obs_date date")
    )
    assert collect_rows(audit_df) == [(7, 2, 2, 2, 3, day(0), day(5), 2, 4, 1, False)]


@pytest.mark.parametrize(
    "chosen", [[], [3], [n for n in range(100) if n % 5 in (0, 1, 3)]]
)
def test_timestamps_are_filtered_by_date(spark, chosen):
    timestamps = [
        datetime.combine(day(n), boundary)
        for n in range(100)
        for boundary in (time.min, time.max)
    ]
    df = table(spark, "aod_obs", ({"obs_time": ts} for ts in timestamps))
    dates = list(map(day, chosen))
    assert collect_column(
        df.filter(timestamp_in_dates("obs_time", dates)), "obs_time"
    ) == [x for x in timestamps if x.date() in dates]
    assert df.filter(
        timestamp_not_in_dates("obs_time", dates)
    ).count() == 200 - 2 * len(dates)
