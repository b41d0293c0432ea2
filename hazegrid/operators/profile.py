"""Table-level profiling and data quality checks."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    isnan,
    isnull,
    stddev_samp,
    when,
)

from hazegrid.domain import DATE, PANEL_KEY, POSITION, STATION
from hazegrid.errors import DataQualityError
from hazegrid.functions.missing import finite_or_null, is_cloudy, fill_null
from hazegrid.functions.numeric import percentage
from hazegrid.functions.timestamps import to_utc_date
from hazegrid.operators.ordering import number_rows, top_n
from hazegrid.operators.quantiles import QUARTILES, exact_quantiles

SPARSE_PERCENT = 60.0


def _cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aggregates
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def table_extent(observations: DataFrame) -> DataFrame:
    """Summarize the size, time range and spatial extent of a gridded table in one row, with exact counts.

    Timestamps and coordinates are pre-aggregated separately to keep the distinct counts cheap.
    """
    day = to_utc_date("obs_time")
    temporal_stats = (
        observations.groupBy("obs_time")
        .count()
        .agg(
            fill_null(F.sum("count"), 0).alias("n_rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count_distinct(day).alias("n_dates"),
            count_distinct(col("obs_time") - day.cast("timestamp_ntz")).alias(
                "n_times"
            ),
        )
    )
    spatial_stats = (
        observations.select(*(finite_or_null(name).alias(name) for name in POSITION))
        .distinct()
        .agg(
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
            count_distinct("latitude").alias("n_latitudes"),
            count_distinct("longitude").alias("n_longitudes"),
            count_distinct(*POSITION).alias("n_points"),
        )
    )
    return _cross_join_aggregates(temporal_stats, spatial_stats)


def distinct_values(
    df: DataFrame, columns: Sequence[str], index_column: str = "value_no"
) -> DataFrame:
    """Return the distinct combinations of ``columns`` with no missing values, numbered from 1 in ascending order."""
    values = number_rows(
        df.select(*columns).dropna().distinct(), columns, index_column
    ).rows
    return values.select((col(index_column) + 1).alias(index_column), *columns)


def grid_size_per_timestamp(observations: DataFrame) -> DataFrame:
    """Count rows, distinct grid points and duplicate rows per timestamp."""
    n_rows, n_points = F.sum("count"), F.count("*")
    point_counts = observations.groupBy("obs_time", *POSITION).count()
    return point_counts.groupBy("obs_time").agg(
        n_rows.alias("n_rows"),
        n_points.alias("n_points"),
        (n_rows - n_points).alias("n_extra"),
    )


def _missing_counts(df: DataFrame) -> DataFrame:
    def count_missing(name: str, dtype: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if dtype in ("double", "float") else isnull(name)
        )
        return count_if(is_missing).alias(name)

    counts = df.agg(
        F.count("*").alias("_n_rows"),
        *(count_missing(name, dtype) for name, dtype in df.dtypes),
    )
    return counts.unpivot("_n_rows", df.columns, "column_name", "n_missing").select(
        "column_name",
        "n_missing",
        percentage(col("n_missing"), col("_n_rows")).alias("missing_pct"),
    )


def missing_by_column(
    df: DataFrame, threshold_pct: float = SPARSE_PERCENT
) -> DataFrame:
    """Report each column's null and NaN count, percentage and rank, and whether it is below ``threshold_pct``."""
    ranked = top_n(
        _missing_counts(df),
        [desc("n_missing"), "column_name"],
        len(df.columns),
        "missing_rank",
    )
    is_kept = (col("missing_pct") < threshold_pct).alias("is_kept")
    return ranked.select(
        "column_name", "n_missing", "missing_pct", "missing_rank", is_kept
    )


def missing_percentages(df: DataFrame) -> dict[str, float]:
    """Return the percentage of nulls and NaNs in each column; 0 if the DataFrame is empty."""
    return {
        row.column_name: row.missing_pct or 0.0 for row in _missing_counts(df).collect()
    }


def drop_sparse_columns(
    df: DataFrame, threshold_pct: float = SPARSE_PERCENT
) -> DataFrame:
    """Drop columns whose percentage of missing values is at least ``threshold_pct``."""
    return df.drop(
        *(
            name
            for name, missing_pct in missing_percentages(df).items()
            if missing_pct >= threshold_pct
        )
    )


def require_complete(df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the affected columns if any value is missing."""
    incomplete = [
        name for name, missing_pct in missing_percentages(df).items() if missing_pct > 0
    ]
    if incomplete:
        raise DataQualityError(f"missing values remain in: {', '.join(incomplete)}")


def missing_rate_by(
    df: DataFrame, columns: Sequence[str], keys: Sequence[Column | str]
) -> DataFrame:
    """Count rows per group with a missing retrieval in the first of ``columns``, and in all of them."""
    n_rows = F.count("*")
    n_missing = count_if(is_cloudy(columns[0]))
    return df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        n_missing.alias("n_missing"),
        count_if(reduce(operator.and_, map(is_cloudy, columns))).alias("n_all_missing"),
        percentage(n_missing, n_rows).alias("missing_pct"),
    )


def filter_retention(
    df: DataFrame, rules: Mapping[str, Column], keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Report total rows per group, and the count (``n_<rule>``) and percentage (``<rule>_pct``) passing each rule."""
    n_rows = F.count("*")
    counts = {name: count_if(rule) for name, rule in rules.items()}
    return df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        *(count.alias(f"n_{name}") for name, count in counts.items()),
        *(
            percentage(count, n_rows).alias(f"{name}_pct")
            for name, count in counts.items()
        ),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Return duplicated keys with their duplicate counts, excluding the first occurrence."""
    return (
        df.groupBy(*keys)
        .agg((F.count("*") - 1).alias("n_duplicates"))
        .filter(col("n_duplicates") > 0)
    )


def panel_completeness(readings: DataFrame) -> DataFrame:
    """Summarize present, missing and duplicate station-days in one row, expecting every station on every date."""
    has_key = col(STATION).isNotNull() & col(DATE).isNotNull()
    station = when(has_key, col(STATION))
    day = when(has_key, col(DATE))
    row_count = col("count")
    totals = (
        readings.groupBy(*PANEL_KEY)
        .count()
        .agg(
            fill_null(F.sum(row_count), 0).alias("n_rows"),
            fill_null(F.sum(when(~has_key, row_count)), 0).alias("n_unkeyed"),
            count_distinct(station).alias("n_stations"),
            count_distinct(day).alias("n_dates"),
            count_if(has_key).alias("n_keys"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            fill_null(F.sum(when(has_key, row_count - 1)), 0).alias("n_duplicates"),
        )
    )
    n_expected = col("n_stations") * col("n_dates")
    n_absent = n_expected - col("n_keys")
    is_complete = (n_absent == 0) & (col("n_duplicates") == 0)
    return totals.withColumns(
        {"n_expected": n_expected, "n_absent": n_absent, "is_complete": is_complete}
    )


def describe_by(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute row and non-null counts, mean, sample stddev, min, max and exact quartiles of ``column`` per group."""
    agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    aggregates = [
        F.count("*").alias("n_rows"),
        F.count(column).alias("n_present"),
        *(
            agg_func(column).alias(f"{column}_{name}")
            for name, agg_func in agg_funcs.items()
        ),
    ]
    quartiles = {f"{column}_{name}": q for name, q in QUARTILES.items()}
    stat_columns = (
        f"{column}_{name}" for name in ("mean", "std", "min", *QUARTILES, "max")
    )
    summary = exact_quantiles(df, column, quartiles, keys, also=aggregates)
    return summary.select(*keys, "n_rows", "n_present", *stat_columns)
