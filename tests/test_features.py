"""Tests for history features, imputation, baselines and column handling on small panels."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, raise_error, signum, when
from hazegrid.errors import LeakageError
from hazegrid.operators import (
    cloud,
    columns,
    correlation,
    datasets,
    features,
    filters,
    history,
    profile,
)
from hazegrid.operators.baselines import Baselines
from hazegrid.operators.impute import impute_hierarchical
from hazegrid.plans.splits import audit_leakage
from hazegrid.sources.inputs import read_observations, read_panel
from tests.build import collect_column, day, get_physical_plan
from tests.compare import assert_same_rows

KEY = ("station_name", "obs_date")


def make_panel(spark, column="pm25", **stations):
    """Build a panel DataFrame with each station's values spaced three days apart."""
    rows = [
        (name, day(3 * n), value)
        for name, values in stations.items()
        for n, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, f"station_name string, obs_date date, {column} double"
    )


def test_feature_window_partitions_scale_with_panel_size(spark, tiny_dir, monkeypatch):
    panel = read_panel(spark, tiny_dir)
    expected = datasets.build_base_features(panel).toArrow()
    monkeypatch.setattr(history, "ROWS_PER_WINDOW_TASK", expected.num_rows // 20)
    repartitioned_df = datasets.build_base_features(panel)
    assert repartitioned_df.rdd.getNumPartitions() >= 20
    assert_same_rows(repartitioned_df, expected)


def test_autocorrelation_window_partitions_scale_with_panel_size(spark, monkeypatch):
    panel = make_panel(
        spark,
        a=[float(n * n % 17) for n in range(100)],
        b=[float(n % 5) for n in range(100)],
    )
    expected = correlation.history_correlations(panel).toArrow()
    monkeypatch.setattr(history, "ROWS_PER_WINDOW_TASK", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    repartitioned_df = correlation.history_correlations(panel)
    assert ", 20), REPARTITION_BY_NUM" in get_physical_plan(repartitioned_df)
    assert_same_rows(repartitioned_df, expected)


def test_history_excludes_current_day_and_is_partitioned_by_station(spark):
    lagged_df = history.short_pm25_history(
        make_panel(spark, a=[10.0, 20.0, 30.0, 40.0], b=[100.0, 200.0])
    )
    assert collect_column(lagged_df, "pm25_lag1", *KEY) == [None, 10, 20, 30, None, 100]
    assert collect_column(lagged_df, "pm25_roll3", *KEY) == [
        None,
        10,
        15,
        20,
        None,
        100,
    ]
    assert collect_column(lagged_df, "pm25_roll7", *KEY) == [
        None,
        None,
        None,
        20,
        None,
        None,
    ]


def test_rolling_aerosol_means_skip_cloudy_days(spark):
    rolling_df = history.aod_history(
        make_panel(spark, "aod_mean", a=[-1.0, 0.2, -1.0, 0.4, None])
    )
    assert collect_column(rolling_df, "aod_roll3", *KEY) == pytest.approx(
        [-1, 0.2, 0.2, 0.3, 0.4]
    )
    assert collect_column(rolling_df, "aod_roll7", *KEY) == [-1] * 5


def test_ewm_matches_pandas_on_long_series_with_nulls(spark):
    rng = np.random.default_rng(9)
    readings = pd.Series(rng.lognormal(4, 1, 3000)).mask(rng.random(3000) < 0.1)
    values = [None if np.isnan(value) else value for value in readings.tolist()]
    spans = (2, 7, 14, 365)
    ewm_df = history.ewm_past_mean(
        make_panel(spark, a=values, b=[5.0]), "pm25", spans
    ).where("station_name = 'a'")
    actual = ewm_df.orderBy(*KEY).toPandas()
    for span in spans:
        np.testing.assert_allclose(
            actual[f"pm25_ewm{span}"],
            readings.shift().ewm(span=span).mean(),
            rtol=1e-11,
        )


def test_lag_imputation_can_be_fitted_on_past_rows_only(spark):
    panel = make_panel(spark, a=[10.0, 20.0, 900.0, 900.0])
    imputed_df = datasets.build_lag_features(panel, fit_on=col("obs_date") < day(7))
    assert collect_column(imputed_df, "pm25_lag1", *KEY) == [15, 10, 20, 900]


def test_hierarchical_medians_include_previously_imputed_values(spark):
    january = make_panel(spark, "x", a=[1.0, None, None], b=[10.0, 20.0], c=[None])
    july = spark.createDataFrame([("d", date(2024, 7, 1), None)], january.schema)
    assert collect_column(
        impute_hierarchical(january.union(july), ["x"]), "x", *KEY
    ) == [1, 1, 1, 10, 20, 1, 1]


def test_baselines_depend_only_on_training_data(spark):
    january, july = date(2024, 1, 1), date(2024, 7, 1)
    schema = "station_name string, obs_date date, pm25 double"
    train_rows = [("a", january, 100.0), ("b", january, 60.0), ("b", july, 20.0)]
    baselines = Baselines.fit(spark.createDataFrame(train_rows, schema))
    test_rows = [
        ("a", january, 999.0),
        ("a", july, 999.0),
        ("a", date(2024, 9, 1), None),
        ("new", july, 999.0),
    ]
    enriched_df = baselines.attach(spark.createDataFrame(test_rows, schema))
    assert collect_column(enriched_df, "station_pm_mean", *KEY) == [100, 100, 100, 60]
    assert collect_column(enriched_df, "station_month_pm", *KEY) == [100, 60, 100, 20]


def test_quality_tier_lower_bounds_are_inclusive(spark):
    shares = spark.createDataFrame([(0.39,), (0.4,), (0.6,), (0.95,)], "share double")
    assert collect_column(
        shares.withColumn("tier", cloud.quality_tier(col("share"))), "tier", "share"
    ) == [3, 2, 1, 0]


@pytest.mark.parametrize("mode", ["level", "residual", "log"])
def test_target_transform_round_trips(spark, mode):
    df = spark.createDataFrame([(35.0, 40.0)], "pm25 double, station_month_pm double")
    assert df.select(
        features.inverse_transform_target(features.transform_target(mode), mode)
    ).first()[0] == pytest.approx(35)


@pytest.mark.parametrize("leaked", ["pm25", "pm25_resid", "PM25_log"])
def test_leakage_audit_rejects_raw_and_transformed_target(spark, tiny_dir, leaked):
    with pytest.raises(LeakageError, match=leaked):
        audit_leakage(spark, tiny_dir, ["pm25_lag1", leaked])


def test_column_normalization_uses_first_matching_alias(spark):
    raw_df = spark.createDataFrame(
        [], "Site string, STATION string, Lng double, Timestamp date, other int"
    )
    assert columns.normalize_column_names(raw_df).columns == [
        "Site",
        "station_name",
        "longitude",
        "obs_date",
        "other",
    ]


def test_features_are_selected_by_type_and_aligned_by_name(spark):
    df = spark.createDataFrame(
        [("s", 1.0, None, 2, True)],
        "name string, pm25 double, a double, lag1 int, b boolean",
    )
    assert columns.select_features(df, exclude_like=["lag"]) == ["a", "b"]
    aligned = columns.align_features(
        df, ["b", "absent", "a"], {"a": 7.0, "absent": 5.0}
    )
    assert df.select(aligned).first()[0] == [1, 0, 7]


def test_sparse_columns_and_excluded_stations_are_dropped(spark):
    rows = [
        ("a", 1.0, 1.0),
        ("b", 1.0, 1.0),
        (None, 1.0, None),
        ("c", None, float("nan")),
        ("c", None, None),
    ]
    df = spark.createDataFrame(rows, "station_name string, dense double, sparse double")
    assert profile.drop_sparse_columns(df).columns == ["station_name", "dense"]
    assert collect_column(filters.exclude_stations(df, ["b", "c"]), "station_name") == [
        None,
        "a",
    ]


def test_history_features_share_one_shuffle_after_deduplication(spark, tiny_dir):
    panel = read_panel(spark, tiny_dir)
    features_df = history.long_pm25_history(
        history.aod_history(history.rain_washout(panel))
    )
    assert get_physical_plan(features_df).count("Exchange hashpartitioning") == 2


def test_cleaning_filters_are_pushed_down_to_parquet_scan(spark, tiny_dir):
    plan = get_physical_plan(
        filters.filter_valid_retrievals(read_observations(spark, tiny_dir))
    )
    assert "GreaterThanOrEqual(aod,0.1)" in plan and "scan_date" not in plan


def test_median_is_computed_only_for_station_months_with_nulls(spark, monkeypatch):
    original_median = median

    def median_rejecting_negatives(value):
        return original_median(
            when(signum(value) < 0, raise_error("searched without a gap")).otherwise(
                F.abs(value)
            )
        )

    monkeypatch.setattr(F, "median", median_rejecting_negatives)
    panel = make_panel(spark, "x", a=[1.0, None, 4.0], b=[-10.0, -20.0])
    assert collect_column(impute_hierarchical(panel, ["x"]), "x", *KEY) == [
        1,
        2.5,
        4,
        -10,
        -20,
    ]
