"""Build training tables from the daily panel.

The order of steps matters. Rain history, aerosol history and station baselines are computed before
outliers are trimmed, so trimmed days still contribute to them. PM2.5 history is computed afterwards,
so a trimmed reading never reappears as a lag feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, collect_set, dayofyear, when

from hazegrid.domain import (
    AOD_MEASURES,
    DATE,
    MISLOCATED_STATIONS,
    PANEL_KEY,
    POSITION,
    STATION,
    TARGET,
    WEATHER_MEASURES,
)
from hazegrid.functions.numeric import literal_array
from hazegrid.operators import features, history
from hazegrid.operators.baselines import add_station_baselines
from hazegrid.operators.cloud import add_cloud_features
from hazegrid.operators.columns import require_no_target, select_features
from hazegrid.operators.filters import exclude_stations, is_station_in
from hazegrid.operators.impute import impute_hierarchical
from hazegrid.operators.ordering import label_encode
from hazegrid.operators.outliers import trim_quantiles
from hazegrid.operators.profile import require_complete

# Features available from a single station-day, without history or station statistics.
PLAIN_FEATURES = (*POSITION, "day_of_year", *AOD_MEASURES, *WEATHER_MEASURES)
# Satellite model inputs: aerosol, station and calendar features, but no PM2.5 lags or raw weather measures.
SATELLITE_FEATURES = (
    "aod_mean",
    "aod_max",
    "aod_p75",
    "aod_count",
    "aod_lag1",
    "aod_lag2",
    "aod_roll3",
    "aod_roll7",
    "aod_mean_missing",
    "aod_lag1_missing",
    "aod_lag2_missing",
    "aod_range",
    "aod_spread",
    "aod_valid_pct",
    "aod_x_anomaly",
    "aod_x_month_pm",
    "aod_lag1_diff",
    "station_pm_mean",
    "station_pm_std",
    "station_month_pm",
    "pm_clim_resid",
    "proxy_anomaly",
    "station_enc",
    "latitude",
    "longitude",
    "n_pixels",
    "month",
    "day_of_year",
    "day_of_week",
    "quarter",
    "is_winter",
    "is_monsoon",
    "month_sin",
    "month_cos",
    "doy_sin",
    "doy_cos",
)


def exclusion_reason(excluded_stations: Sequence[str] = ()) -> Column:
    """Return the reason a station-day is excluded from training, or null if it is usable."""
    return (
        when(is_station_in(excluded_stations), "excluded_station")
        .when(col(TARGET).isNull(), "no_pm25")
        .when(col("latitude").isNull() | col("longitude").isNull(), "no_position")
    )


def impute_measures(panel: DataFrame) -> DataFrame:
    """Fill missing AOD with sentinels and impute weather values; raise an error listing any measures left null."""
    imputed_df = impute_hierarchical(features.fill_sentinels(panel))
    require_complete(imputed_df.select(*AOD_MEASURES, *WEATHER_MEASURES))
    return imputed_df


def build_complete_panel(
    panel: DataFrame, excluded_stations: Sequence[str] = MISLOCATED_STATIONS
) -> DataFrame:
    """Return the station-days usable for training, with all nulls imputed."""
    return impute_measures(
        exclude_stations(panel, excluded_stations).filter(exclusion_reason().isNull())
    )


def _add_shared_features(imputed_df: DataFrame) -> DataFrame:
    return (
        imputed_df.transform(history.spread_stations)
        .transform(history.rain_washout)
        .transform(history.aod_history)
        .transform(features.aod_interactions)
        .transform(add_station_baselines)
        .transform(features.stagnation_features)
        .transform(features.calendar_parts)
        .withColumns({"lat": col("latitude"), "lon": col("longitude")})
    )


def build_base_features(
    panel: DataFrame, excluded_stations: Sequence[str] = MISLOCATED_STATIONS
) -> DataFrame:
    """Build the 73-column table for estimating PM2.5 when no recent reading is available."""
    imputed_df = build_complete_panel(panel, excluded_stations)
    return trim_quantiles(
        add_cloud_features(_add_shared_features(imputed_df)), fit_on=imputed_df
    )


def build_lag_features(base_df: DataFrame, fit_on: Column | None = None) -> DataFrame:
    """Add six PM2.5 history columns to the base table, filling leading nulls with the station mean."""
    return history.fill_with_station_mean(
        history.short_pm25_history(base_df), history.SHORT_HISTORY, fit_on
    )


def build_all_station_features(panel: DataFrame) -> DataFrame:
    """Build the 63-column table for all stations, without cloud statistics. History includes unlabelled days."""
    imputed_df = impute_measures(panel)
    is_usable = exclusion_reason().isNull()
    return trim_quantiles(
        _add_shared_features(imputed_df).filter(is_usable),
        fit_on=imputed_df.filter(is_usable),
    )


def build_extended_features(
    all_stations: DataFrame, station_codes: DataFrame | None = None
) -> DataFrame:
    """Build the 89-column table for the residual models from a materialized all-station table."""
    seasons = sorted(all_stations.agg(collect_set("season")).first()[0])
    with_lags = history.long_pm25_history(history.spread_stations(all_stations))
    with_history = history.trend_differences(with_lags, history.LONG_TRENDS)
    return (
        label_encode(with_history, STATION, "station_enc", station_codes)
        .withColumn(
            "season_enc",
            (array_position(literal_array(seasons, "int"), col("season")) - 1).cast(
                "int"
            ),
        )
        .transform(features.sentinel_to_null)
        .withColumn(f"{TARGET}_resid", features.transform_target("residual"))
    )


def build_satellite_features(
    all_stations: DataFrame, station_codes: DataFrame | None = None
) -> DataFrame:
    """Build a table of keys, target and ``SATELLITE_FEATURES`` from a materialized all-station table."""
    features_df = features.aod_shape_features(
        features.season_features(features.sentinel_to_null(all_stations))
    )
    return label_encode(features_df, STATION, "station_enc", station_codes).select(
        *PANEL_KEY, TARGET, *SATELLITE_FEATURES
    )


def build_plain_features(panel: DataFrame) -> DataFrame:
    """Add ``day_of_year`` so that the panel contains all ``PLAIN_FEATURES``."""
    return panel.withColumn("day_of_year", dayofyear(DATE))


def _select_validated_features(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    feature_cols = select_features(df, exclude)
    require_no_target(feature_cols)
    return feature_cols


def ensemble_features(df: DataFrame) -> list[str]:
    """List the features of a base or lag table, using ``lat``/``lon`` for coordinates and encodings for month."""
    return _select_validated_features(df, (*POSITION, "month"))


def residual_features(df: DataFrame) -> list[str]:
    """List the features of an extended table, excluding the redundant ``season``, ``lat`` and ``lon`` columns."""
    return _select_validated_features(df, ("season", "lat", "lon"))
