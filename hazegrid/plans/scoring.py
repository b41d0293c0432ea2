"""Batch scoring of new station-days and all clear-sky pixels in the country with saved models."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import (
    AOD_MEASURES,
    AOD_VALUES,
    DATE,
    GRID_POSITION,
    PANEL_KEY,
    POSITION,
    SPLIT_DATE,
    TARGET,
    WEATHER_MEASURES,
)
from hazegrid.ml.bundle import Bundle
from hazegrid.ml.ensemble import Ensemble
from hazegrid.ml.preparation import Preparation
from hazegrid.ml.presets import FULL, UNTRIMMED_ENSEMBLE, ModelSize
from hazegrid.operators import features
from hazegrid.operators.filters import drop_missing, non_finite_to_null
from hazegrid.operators.interpolation import interpolate_to_points
from hazegrid.plans.matching import harmonize
from hazegrid.sources.inputs import compute_files_version, read_available_columns
from hazegrid.storage.by_day import compute_content_version, stage_by_day
from hazegrid.storage.scratch import materialize
from hazegrid.storage.tables import cluster_by
from hazegrid.storage.workspace import Workspace, fingerprint

SCORING_FEATURES = (*POSITION, *AOD_MEASURES, *WEATHER_MEASURES)
# Limited to features that are also available at locations without a monitoring station.
MAP_FEATURES = (
    *POSITION,
    "doy_sin",
    "doy_cos",
    "day_of_week",
    *AOD_VALUES,
    "aod_count",
    *WEATHER_MEASURES,
    *features.PHYSICS_FEATURES,
)


def score_with_saved_bundle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Predict PM2.5 from a saved bundle for every station-day on or after ``split_date``, labeled or not.

    Without ``bundle_dir``, the first run fits a model on the residuals of the earlier readings and saves it
    in the output directory for reuse. If that bundle is corrupted, later runs fail without overwriting it.
    Only the station name and date columns are required. Missing feature columns default to 0.
    """
    workspace = Workspace(spark, output_dir)
    input_df = non_finite_to_null(
        read_available_columns(spark, input_dir, "station_days", PANEL_KEY)
    )
    target_col = col(TARGET) if TARGET in input_df.columns else lit(None).cast("double")
    panel = input_df.withColumn(TARGET, target_col).dropDuplicates(list(PANEL_KEY))
    is_train = col(DATE) < split_date

    def fit_model() -> Ensemble:
        size.noted_in(workspace)
        train_df = materialize(drop_missing(panel.filter(is_train), [TARGET]))
        preparation = Preparation.fit(
            train_df,
            [name for name in SCORING_FEATURES if name in train_df.columns],
            "residual",
        )
        return Ensemble.fit(
            train_df, preparation, size.limit(UNTRIMMED_ENSEMBLE), floor="blend"
        )

    if bundle_dir:
        ensemble = Bundle(spark, bundle_dir).load()
    else:
        ensemble = Bundle(spark, workspace.claim("models/scoring")).load_or_fit(
            fit_model, fingerprint(split_date, size)
        )
    return workspace.write(
        "scored_station_days",
        ensemble.predict(panel.filter(~is_train), [*PANEL_KEY, TARGET]),
    )


def with_map_features(df: DataFrame) -> DataFrame:
    """Add the ``MAP_FEATURES`` derived from the date, AOD and weather columns."""
    return features.stagnation_features(
        features.aod_interactions(features.calendar_parts(df))
    )


def fit_map_model(
    train_df: DataFrame,
    size: ModelSize,
    medians: Mapping[str, float | None] | None = None,
) -> Ensemble:
    """Fit the map's random forest on the output of ``with_map_features``, optionally with precomputed ``medians``."""
    rf_presets = size.limit(UNTRIMMED_ENSEMBLE, "rf")
    return Ensemble.fit(
        train_df,
        Preparation.fit(train_df, MAP_FEATURES, medians=medians),
        rf_presets,
        floor="blend",
    )


def estimate_pm25_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    size: ModelSize = FULL,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Build the daily PM2.5 map by training on station readings and scoring every clear-sky pixel in the country.

    Reruns are incremental: only days whose grids have changed are rescored, unless new readings trigger
    retraining. Pass ``bundle_dir`` to pin the model while adding days.
    """
    workspace = Workspace(spark, output_dir)
    sources = harmonize(spark, input_dir, workspace)
    grids = sources.grids
    readings_df = drop_missing(sources.merged, [TARGET, "aod_mean"]).drop("received_at")

    def fit_model() -> Ensemble:
        size.noted_in(workspace)
        # Collapse duplicate readings into one weighted row to avoid task skew.
        weighted_df = materialize(
            readings_df.groupBy(*readings_df.columns).agg(count("*").alias("weight"))
        )
        return fit_map_model(with_map_features(weighted_df), size)

    if bundle_dir:
        model_version, load_model = (
            compute_files_version(spark, [str(bundle_dir)]),
            Bundle(spark, bundle_dir).load,
        )
    else:
        model_version = fingerprint(compute_content_version(readings_df), size)
        load_model = partial(
            Bundle(spark, workspace.claim("models/map")).load_or_fit,
            fit_model,
            model_version,
        )

    def score_days(days: Sequence[date]) -> DataFrame:
        pixels_df = grids.aod_daily.read(days).withColumnsRenamed(
            dict(zip(GRID_POSITION, POSITION))
        )
        interpolate = partial(
            interpolate_to_points,
            grids.met_daily.read(days),
            pixels_df,
            lattice=grids.lattice,
        )
        ensemble, enriched_df = run_concurrently(
            spark, {"model": load_model, "weather": interpolate}
        ).values()
        predictions_df = ensemble.predict(
            with_map_features(enriched_df), [*POSITION, DATE, "aod_mean"]
        ).drop("pred_rf")
        return cluster_by(
            predictions_df.toDF(*GRID_POSITION, DATE, "aod_mean", "pm25_estimate"), DATE
        )

    shared_version = fingerprint(model_version, grids.lattice.lines)
    met_versions = grids.met_daily.versions
    versions = {
        day: fingerprint(v, met_versions.get(day), shared_version)
        for day, v in grids.aod_daily.versions.items()
    }
    return stage_by_day(workspace, "pm25_map", versions, score_days).read()
