"""Data profiling and quality checks for the gridded archives and ground station tables."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import (
    VALID_AOD_RANGE,
    DATE,
    DAYLIGHT_HOURS,
    GRID_KEY,
    GRID_POSITION,
    NODE_DIGITS,
    PANEL_KEY,
    PIXEL_DIGITS,
)
from hazegrid.functions.missing import fill_value_to_null
from hazegrid.functions.timestamps import (
    to_utc_date,
    in_hour_range,
    month_start,
    time_of_day,
)
from hazegrid.operators import profile
from hazegrid.operators.daily import grid_day_key, pixel_day_values
from hazegrid.operators.filters import (
    drop_missing,
    non_finite_to_null,
    filter_valid_retrievals,
)
from hazegrid.operators.joins import union_by_name
from hazegrid.operators.stations import out_of_bounds
from hazegrid.sources.inputs import read_finite, read_input

_ARCHIVE_DIGITS = {"aod_obs": PIXEL_DIGITS, "met_hourly": NODE_DIGITS}


def _profile_archives(
    spark: SparkSession, input_dir: str, profiler: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply ``profiler(df, name)`` to both gridded archives and union the results, tagged with ``source_name``."""

    def profile_archive(name: str) -> DataFrame:
        return profiler(read_input(spark, input_dir, name), name).select(
            lit(name).alias("source_name"), "*"
        )

    return union_by_name(
        *run_concurrently(
            spark, {name: partial(profile_archive, name) for name in _ARCHIVE_DIGITS}
        ).values()
    )


def _read_retrievals(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_input(spark, input_dir, "aod_obs").withColumn(
        "aod", fill_value_to_null("aod")
    )


def grid_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the size, time span and spatial extent of both gridded archives."""
    return _profile_archives(spark, input_dir, lambda df, _: profile.table_extent(df))


def rows_per_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and grid points per timestamp in both archives to detect incomplete or duplicate loads."""
    counts_df = _profile_archives(
        spark, input_dir, lambda df, _: profile.grid_size_per_timestamp(df)
    )
    date_col = to_utc_date("obs_time").alias(DATE)
    time_col = time_of_day("obs_time").alias("time_of_day")
    return counts_df.select(
        "source_name", "obs_time", date_col, time_col, "n_rows", "n_points", "n_extra"
    )


def distinct_grid_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the distinct satellite pixels and weather nodes from south-west to north-east."""

    def get_distinct_points(df: DataFrame, name: str) -> DataFrame:
        rounded_df = non_finite_to_null(
            grid_day_key(df, _ARCHIVE_DIGITS[name]).select(*GRID_POSITION)
        )
        return profile.distinct_values(rounded_df, GRID_POSITION, "point_no")

    return _profile_archives(spark, input_dir, get_distinct_points)


def describe_aod_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact summary statistics of all AOD values per scan date."""
    return profile.describe_by(_read_retrievals(spark, input_dir), "aod", ["scan_date"])


def aod_retention_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many AOD values are missing, out of range or retained after cleaning, by hour of day."""
    aod, (min_aod, max_aod) = col("aod"), VALID_AOD_RANGE
    rules = {
        "missing": aod.isNull(),
        "low": aod < min_aod,
        "high": aod > max_aod,
        "kept": aod.between(min_aod, max_aod)
        & in_hour_range("obs_time", DAYLIGHT_HOURS),
    }
    hourly_df = profile.filter_retention(
        _read_retrievals(spark, input_dir), rules, [hour("obs_time").alias("hour")]
    )
    return hourly_df.drop("low_pct", "high_pct")


def approx_aod_quantiles(
    spark: SparkSession, input_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate monthly AOD quantiles in one pass, with relative rank error at most ``rank_error``."""
    percentiles = (1, 25, 50, 75, 99)
    # Size the sketch for half the error tolerance to allow for rounding when sketches are merged.
    quantiles = percentile_approx(
        "aod", [pct / 100 for pct in percentiles], math.ceil(2 / rank_error)
    )
    non_null_df = _read_retrievals(spark, input_dir).dropna(subset=["aod"])
    return non_null_df.groupBy(month_start("obs_time").alias("month_start")).agg(
        count("*").alias("n_present"),
        *(
            quantiles[index].alias(f"aod_p{pct:02d}")
            for index, pct in enumerate(percentiles)
        ),
    )


def approx_clear_coverage(
    spark: SparkSession, input_dir: str, sketch_bits: int = 14
) -> DataFrame:
    """Estimate monthly distinct counts of pixels and pixel-days with a valid retrieval.

    Each theta sketch retains the ``2 ** sketch_bits`` smallest hashes. Counts are exact up to that
    cardinality; above it, the error is about 1% at the default size.
    """

    def approx_distinct_count(columns: Sequence[str]) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), sketch_bits))

    valid_df = pixel_day_values(
        filter_valid_retrievals(read_input(spark, input_dir, "aod_obs"))
    )
    return valid_df.groupBy(month_start(DATE).alias("month_start")).agg(
        count("*").alias("n_rows"),
        approx_distinct_count(GRID_POSITION).alias("approx_pixels"),
        approx_distinct_count(GRID_KEY).alias("approx_pixel_days"),
    )


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count missing values per column of the raw panel and flag columns that are too sparse to use."""
    return profile.missing_by_column(read_input(spark, input_dir, "station_days"))


def ground_panel_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the ground readings for duplicate keys and missing station-days."""
    return profile.panel_completeness(read_input(spark, input_dir, "ground_readings"))


def repeated_station_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the duplicate station-day keys counted by the audit, with the number of extra rows for each."""
    return profile.duplicate_keys(
        drop_missing(read_input(spark, input_dir, "ground_readings"), PANEL_KEY)
    )


def stations_out_of_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stations reported at coordinates outside the study area."""
    return out_of_bounds(read_finite(spark, input_dir, "ground_readings"))
