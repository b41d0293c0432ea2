"""Missing value imputation with exact medians."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    isnull,
    lit,
    when,
)

from hazegrid.domain import DATE, STATION, WEATHER_MEASURES
from hazegrid.functions.missing import fill_null
from hazegrid.functions.numeric import literal_array
from hazegrid.operators.quantiles import column_medians, quantiles_by_column
from hazegrid.storage.scratch import materialize


def fill_with(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in each column with its entry in ``values``, skipping columns mapped to None."""
    return df.withColumns(
        {
            name: fill_null(name, value)
            for name, value in values.items()
            if value is not None
        }
    )


def _fill_with_station_month_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the median for the station and calendar month.

    Each group has at most 31 rows per year, few enough for Spark's built-in exact median.
    That median is expensive per value, so it is computed only for station-months that contain nulls.
    """
    window = Window.partitionBy(STATION, "_month")
    has_nulls = bool_or(reduce(or_, map(isnull, columns), lit(False))).over(window)
    medians = {
        name: F.median(when(col("_has_gap"), col(name))).over(window)
        for name in columns
    }
    filled = {name: coalesce(name, median) for name, median in medians.items()}
    return df.withColumn("_has_gap", has_nulls).withColumns(filled).drop("_has_gap")


def _fill_with_month_median(
    df: DataFrame, to_fill: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Fill nulls with monthly medians, computed only for the months that ``to_fill`` lists for each column."""
    masked = {
        name: when(col("_month").isin(list(months)), col(name))
        for name, months in to_fill.items()
    }
    median_rows = quantiles_by_column(
        df.withColumns(masked), list(to_fill), {"median": 0.5}, ["_month"]
    ).collect()
    medians = {(name, month): median for name, month, median in median_rows}
    by_month = {
        name: literal_array([medians.get((name, m)) for m in range(1, 13)], "double")
        for name in to_fill
    }
    return df.withColumns(
        {
            name: coalesce(name, element_at(by_month[name], col("_month")))
            for name in to_fill
        }
    )


def impute_hierarchical(
    panel: DataFrame, columns: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Fill nulls with the station-month median, falling back to the calendar month median, then the global median.

    Each level's medians include values imputed at earlier levels. Fallback levels are computed only
    where nulls remain. The result is backed by a materialized table and is cheap to read repeatedly.
    """
    filled = materialize(
        _fill_with_station_month_median(
            panel.withColumn("_month", F.month(DATE)), columns
        )
    )
    counts = (
        filled.groupBy("_month")
        .agg(count("*").alias("_n"), *(count(c).alias(c) for c in columns))
        .collect()
    )

    partial_months = {
        name: [row["_month"] for row in counts if 0 < row[name] < row["_n"]]
        for name in columns
    }
    if any(partial_months.values()):
        filled = _fill_with_month_median(
            filled, {name: months for name, months in partial_months.items() if months}
        )
    empty_month_columns = [
        name for name in columns if any(row[name] == 0 for row in counts)
    ]
    if empty_month_columns:
        filled = fill_with(filled, column_medians(filled, empty_month_columns))
    return filled.drop("_month")
