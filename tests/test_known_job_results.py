"""End-to-end job tests on small input tables with hand-computed expected results."""

import math
from datetime import date, datetime
from statistics import NormalDist

import pytest

from hazegrid.domain import WEATHER_MEASURES
from hazegrid.plans import evaluation, exploration, features, ingest, profiling
from hazegrid.sources.schemas import INPUT_SCHEMAS, LOGGED_MODELS
from tests.build import NOON, day, append_input_file, collect_rows


@pytest.fixture
def store(tmp_path):
    """Provide a function that appends rows to an input table and returns the input directory.

    Rows may be dicts or tuples of values for the table's leading columns.
    """

    def append_rows(name, rows):
        columns = INPUT_SCHEMAS[name].names
        return append_input_file(
            tmp_path,
            name,
            (row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows),
        )

    return append_rows


def make_station_series(name, first_day=0, **columns):
    """Build rows for one station on consecutive days from a list of values per column."""
    rows = enumerate(zip(*columns.values(), strict=True), first_day)
    return [
        {"station_name": name, "obs_date": day(n), **dict(zip(columns, values))}
        for n, values in rows
    ]


def make_prediction_log_rows(feature_set, split, readings, biases, name="A"):
    """Build prediction log rows with a constant bias for each of the four models."""
    predictions = {
        f"pred_{model}": [x + bias for x in readings]
        for model, bias in zip(LOGGED_MODELS, biases)
    }
    labels = {"feature_set": feature_set, "split_name": split}
    return [
        row | labels
        for row in make_station_series(
            name, 100 * (split == "test"), pm25=readings, **predictions
        )
    ]


def collect_columns(df, *sort_columns):
    return (
        df.toArrow()
        .sort_by(
            [
                (name, "ascending")
                for name in sort_columns or ("station_name", "obs_date")
            ]
        )
        .to_pydict()
    )


def test_find_new_granules_matches_ingest_log_on_exact_path(spark, store):
    store(
        "aod_granules",
        [(path, NOON) for path in ("a/x.h5", "b/x.h5", "a/Y.h5", "a/z.H5")],
    )
    input_dir = store(
        "ingest_log",
        [(path, NOON) for path in ("a/x.h5", "a/x.h5", "a/y.h5", "gone.h5")],
    )
    assert collect_rows(ingest.find_new_granules(spark, input_dir)) == [
        ("a/Y.h5", NOON),
        ("b/x.h5", NOON),
    ]


def test_archive_profiles_count_duplicates_and_round_only_distinct_grid_points(
    spark, store
):
    first_time = datetime(2024, 1, 1, 6)
    second_time = datetime(2024, 1, 3, 6)
    store(
        "aod_obs",
        [
            (first_time, 10.0, 71.0),
            (first_time, 10.0, 71.0),
            (first_time, 10.00002, 71.0),
            (second_time, 9.0625, 72.0),
        ],
    )
    input_dir = store("met_hourly", [(first_time, 10.125, 70.375)])
    assert collect_rows(profiling.grid_extent(spark, input_dir)) == [
        ("aod_obs", 4, day(0), day(2), 2, 1, 9.0625, 10.00002, 71.0, 72.0, 3, 2, 3),
        (
            "met_hourly",
            1,
            day(0),
            day(0),
            1,
            1,
            10.125,
            10.125,
            70.375,
            70.375,
            1,
            1,
            1,
        ),
    ]
    assert collect_rows(profiling.rows_per_timestamp(spark, input_dir))[0] == (
        "aod_obs",
        first_time,
        day(0),
        "06:00:00",
        3,
        2,
        1,
    )
    assert collect_rows(profiling.distinct_grid_points(spark, input_dir)) == [
        ("aod_obs", 1, 9.062, 72.0),
        ("aod_obs", 2, 10.0, 71.0),
        ("met_hourly", 1, 10.12, 70.38),
    ]


def test_aod_retention_includes_bounds_and_excludes_nighttime_scans(spark, store):
    values = [
        (14, aod) for aod in (None, math.nan, -999.0, 0.09, 0.1, 3.0, 3.01, math.inf)
    ] + [(15, 1.0)]
    input_dir = store(
        "aod_obs",
        [(datetime(2024, 1, 1, hour, 59), 10.0, 70.0, aod) for hour, aod in values],
    )
    assert collect_rows(profiling.aod_retention_by_hour(spark, input_dir)) == [
        (14, 8, 4, 1, 1, 2, 50.0, 25.0),
        (15, 1, 0, 0, 0, 0, 0.0, 0.0),
    ]


def test_station_on_boundary_is_in_bounds(spark, store):
    in_bounds = [("A", day(0), 6.0, 98.0), ("B", day(0), 38.0, 68.0)]
    invalid = [(None, day(0), 0.0, 0.0), ("C", day(0), math.nan, 0.0)]
    out_of_bounds = [
        ("A", day(5), 77.0, 28.0),
        ("A", day(5), 77.0, 28.0),
        ("A", day(1), 77.0, 28.0),
        ("B", None, 0.0, 0.0),
    ]
    result_df = profiling.stations_out_of_bounds(
        spark, store("ground_readings", in_bounds + invalid + out_of_bounds)
    )
    assert collect_rows(result_df) == [
        ("A", 77.0, 28.0, 3, day(1), day(5)),
        ("B", 0.0, 0.0, 1, None, None),
    ]


def test_cloud_sentinel_counts_as_missing_by_month_but_not_in_null_profile(
    spark, store
):
    rows = make_station_series(
        "A", aod_mean=[None, math.nan, -1.0, math.inf], aod_max=[None, 0.5, -1.0, 0.5]
    )
    input_dir = store("station_days", [*rows, rows[0]])
    profile_by_column = {
        row.column_name: row
        for row in profiling.null_profile(spark, input_dir).collect()
    }
    mean_profile = profile_by_column["aod_mean"]
    max_profile = profile_by_column["aod_max"]
    assert (mean_profile[1:], max_profile[1:]) == (
        (3, 60.0, 25, False),
        (2, 40.0, 26, True),
    )
    monthly_df = exploration.aod_missing_by_month(spark, input_dir)
    assert collect_rows(
        monthly_df, "month", "n_rows", "n_missing", "n_all_missing", "missing_pct"
    ) == [(1, 4, 4, 2, 100.0)]


def test_winsorize_interpolates_bounds_and_preserves_nulls(spark, store):
    input_dir = store(
        "station_days", make_station_series("A", speed_mean=[0.0, 100.0, 300.0, None])
    )
    result = collect_columns(exploration.winsorize_weather(spark, input_dir))
    assert result["speed_mean"] == pytest.approx([2.0, 100.0, 296.0, None])
    assert result["prectot_sum"] == [None] * 4


def test_history_features_use_row_windows_per_station_and_skip_cloudy_days(
    spark, store
):
    before_gap = make_station_series("A", prectot_sum=[0.5, None], aod_mean=[0.2, -1.0])
    after_gap = make_station_series(
        "A", 40, prectot_sum=[2.0, 1.0], aod_mean=[0.4, 0.9]
    )
    input_dir = store(
        "station_days",
        before_gap + after_gap + make_station_series("B", 50, aod_mean=[None]),
    )
    result = collect_columns(features.rain_and_aod_history(spark, input_dir))
    assert result["rain_3day"] == [0.5, 0.5, 2.5, 3.0, 0.0]
    assert (result["is_rainy"], result["post_rain1"], result["post_rain2"]) == (
        [0, 0, 1, 1, 0],
        [0, 0, 0, 1, 0],
        [0] * 5,
    )
    assert result["aod_lag2"] == [-1.0, -1.0, 0.2, -1.0, -1.0]
    assert result["aod_roll3"] == pytest.approx([0.2, 0.2, 0.3, 0.65, -1.0])
    assert result["aod_roll7"] == pytest.approx([-1.0, -1.0, -1.0, 0.5, -1.0])


def test_baselines_aggregate_across_years_and_anomaly_includes_cloudy_days(
    spark, store
):
    readings = [(0, 10.0, 0.5), (31, 20.0, 0.5), (366, 60.0, None)]
    rows = [
        make_station_series(
            "A", n, pm25=[pm25], aod_mean=[aod], pblh_morning_min=[0.0]
        )[0]
        for n, pm25, aod in readings
    ]
    result = collect_columns(
        features.station_baselines(
            spark, store("station_days", rows + make_station_series("B", pm25=[7.0]))
        )
    )
    assert (result["station_pm_mean"], result["station_month_pm"]) == (
        [30.0, 30.0, 30.0, 7.0],
        [35.0, 20.0, 35.0, 7.0],
    )
    assert result["station_pm_std"] == pytest.approx([math.sqrt(700)] * 3 + [None])
    assert result["proxy_anomaly"] == [0.75, 0.0, -0.75, 0.0]


def test_cyclical_encoding_wraps_on_last_day_of_leap_year(spark, store):
    input_dir = store(
        "station_days", [("A", date(2024, 9, 1)), ("A", date(2024, 12, 31))]
    )
    result = collect_columns(features.calendar_features(spark, input_dir))
    assert (result["day_of_year"], result["day_of_week"]) == ([245, 366], [6, 1])
    assert (result["is_weekend"], result["season"]) == ([1, 0], [3, 0])
    assert result["month_sin"] + result["month_cos"] == pytest.approx([-1, 0, 0, 1])
    assert result["doy_sin"][1] == pytest.approx(math.sin(math.tau / 365))


def test_cloud_flag_thresholds_are_inclusive_and_september_is_monsoon(spark, store):
    rows = make_station_series(
        "A", aod_mean=[0.29, 0.3, 1.0, -1.0]
    ) + make_station_series("A", 250, aod_mean=[None])
    result = collect_columns(
        features.cloud_gap_features(spark, store("station_days", rows))
    )
    assert (result["aod_reliable"], result["aod_high"]) == (
        [0, 1, 1, 0, 0],
        [0, 0, 1, 0, 0],
    )
    assert (result["aod_miss_winter"], result["aod_miss_monsoon"]) == (
        [0, 0, 0, 1, 0],
        [0, 0, 0, 0, 1],
    )
    assert (result["station_aod_missing_rate"], result["station_aod_quality"]) == (
        [0.4] * 5,
        [2] * 5,
    )
    assert result["station_month_aod_clim"] == pytest.approx([0.53] * 4 + [0.3])


@pytest.fixture
def five_days(store):
    """Write five days for one station, with the PM2.5 extremes first and last and a cloudy third day."""
    aod_columns = {
        "aod_mean": [0.1, 0.4, None, 0.2, 0.1],
        "aod_max": [0.1, 0.9, None, 0.3, 0.1],
        "aod_count": [1, 6, None, 3, 1],
        "n_pixels": [1, 4, None, 0, 1],
    }
    constant_columns = dict.fromkeys(
        ["latitude", "longitude", *WEATHER_MEASURES], [9.0] * 5
    )
    return store(
        "station_days",
        make_station_series(
            "A", pm25=[1.0, 10.0, 40.0, 20.0, 129.0], **aod_columns, **constant_columns
        ),
    )


def test_autocorrelation_of_alternating_readings_is_negative_at_lag1_and_positive_at_lag2(
    spark, store
):
    input_dir = store(
        "station_days",
        make_station_series("A", pm25=[1.0, 3.0, None, 1.0, 3.0])
        + make_station_series("B", pm25=[50.0]),
    )
    result = {
        row.feature: (row.n_pairs, row.r)
        for row in exploration.autocorrelation_profile(spark, input_dir).collect()
    }
    assert len(result) == 11
    assert (*result["pm25_lag1"], *result["pm25_lag2"]) == pytest.approx(
        (3, -1.0, 2, 1.0)
    )
    assert (result["pm25_lag3"], result["pm25_lag7"]) == ((1, None), (0, None))


def test_blend_weights_are_zero_for_negative_r2_and_equal_without_validation_data(
    spark, store
):
    rows_with_validation = make_prediction_log_rows(
        "no_lags", "val", [0.0, 20.0], (0, 6, 8, 30)
    ) + make_prediction_log_rows("no_lags", "test", [50.0], (2, 0, 0, 99))
    input_dir = store(
        "prediction_log",
        rows_with_validation
        + make_prediction_log_rows("with_lags", "test", [50.0], (4, 0, 0, 0)),
    )
    weighted_blend, equal_blend = collect_rows(evaluation.blend_by_r2(spark, input_dir))
    assert weighted_blend[4:] == pytest.approx((0.5, 0.32, 0.18, 0.0, 51.0))
    assert equal_blend[4:] == (0.25, 0.25, 0.25, 0.25, 51.0)


def test_feature_sets_are_scored_on_their_own_prediction_pairs(spark, store):
    no_lag_rows = make_prediction_log_rows("no_lags", "test", [0.0, 20.0], (5, 0, 0, 0))
    input_dir = store(
        "prediction_log",
        no_lag_rows
        + make_prediction_log_rows(
            "with_lags", "test", [0.0, 40.0], (-2, 0, 0, math.nan)
        ),
    )
    result = collect_columns(evaluation.compare_feature_sets(spark, input_dir), "model")
    assert (result["model"], result["mae_change"]) == (
        ["lgb", "rf", "xgb"],
        [0.0, -3.0, 0.0],
    )
    assert result["r2_change"] == pytest.approx([0.0, 0.99 - 0.75, 0.0])


def test_daily_means_include_only_stations_with_valid_predictions(spark, store):
    rows = make_prediction_log_rows(
        "no_lags", "test", [10.0], (1, 1, 1, 1)
    ) + make_prediction_log_rows("no_lags", "test", [30.0], (5, 5, 5, math.inf), "B")
    result = collect_columns(
        evaluation.daily_actual_vs_predicted(spark, store("prediction_log", rows)),
        "model",
    )
    assert (result["n_rows"], result["actual_mean"]) == (
        [1, 2, 2, 2],
        [10.0, 20.0, 20.0, 20.0],
    )
    assert result["difference"] == [1.0, 3.0, 3.0, 3.0]


def test_max_residual_is_in_last_bin_and_constant_residuals_have_no_distribution(
    spark, store
):
    rows = make_station_series(
        "A", pm25=[0.0, 30.0, 60.0], pred_rf=[0.0] * 3, pred_gb=[1.0, 31.0, 61.0]
    )
    input_dir = store(
        "prediction_log",
        [row | {"feature_set": "no_lags", "split_name": "test"} for row in rows],
    )
    bins = collect_columns(evaluation.residual_histogram(spark, input_dir), "bin_no")
    assert bins["n_rows"] == [int(n in (0, 30, 59)) for n in range(60)]
    assert (bins["density"][59], bins["residual_std"][0]) == pytest.approx(
        (1 / 3, math.sqrt(600))
    )

    kde = collect_columns(evaluation.residual_density(spark, input_dir), "point_no")
    kernel = NormalDist(0, 30 * 3**-0.2)
    assert (len(kde["x"]), kde["x"][0], kde["x"][-1]) == pytest.approx((300, 0.0, 60.0))
    assert kde["density"] == pytest.approx(
        [sum(kernel.pdf(x - r) for r in (0, 30, 60)) / 3 for x in kde["x"]]
    )
