"""Jobs that compute each feature group separately for every station-day in the raw panel."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hazegrid.domain import PANEL_KEY
from hazegrid.operators import features, history
from hazegrid.operators.baselines import add_station_baselines
from hazegrid.operators.cloud import add_cloud_features
from hazegrid.sources.inputs import read_panel


def _select_added_columns(
    panel: DataFrame, *transforms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transforms`` to ``panel`` and select only the key columns and the newly added columns."""
    transformed = reduce(lambda df, transform: transform(df), transforms, panel)
    return transformed.select(
        *PANEL_KEY, *(name for name in transformed.columns if name not in panel.columns)
    )


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute date parts, season and cyclical encodings for each station-day."""
    return _select_added_columns(read_panel(spark, input_dir), features.calendar_parts)


def cloud_gap_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute missing-AOD features: seasonal cloud flags, station quality and AOD climatology."""
    return _select_added_columns(
        features.with_month(read_panel(spark, input_dir)), add_cloud_features
    )


def physics_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive surface pollution proxies, a trapping score and a stagnation flag from AOD and weather."""
    return _select_added_columns(
        read_panel(spark, input_dir),
        features.aod_interactions,
        features.stagnation_features,
    )


def rain_and_aod_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute lag and rolling-window features of rainfall and AOD for each station-day."""
    return _select_added_columns(
        read_panel(spark, input_dir), history.rain_washout, history.aod_history
    )


def station_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's long-term and monthly PM2.5 baselines and the daily PM proxy anomaly."""
    with_proxy = features.with_month(
        features.aod_interactions(read_panel(spark, input_dir))
    )
    return _select_added_columns(with_proxy, add_station_baselines)
