"""Per-station time series features: lags, rolling means and exponentially weighted means.

Inputs have one row per station and day, so the date range bounds the size of every window. Offsets are in rows,
not days: after a gap, lag 1 is the last recorded day. Chained calls share one shuffle by station.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    try_divide,
    when,
)

from hazegrid.domain import DATE, NO_RETRIEVAL, STATION, TARGET
from hazegrid.functions.missing import flag, fill_null, retrieval_or_null
from hazegrid.functions.numeric import integer_divide

RAINY_DAY_MM = 0.5
RAIN_FEATURES = (
    "rain_lag1",
    "rain_lag2",
    "is_rainy",
    "post_rain1",
    "post_rain2",
    "rain_3day",
)

# Map each trend feature to the two history features it is the difference of.
SHORT_TRENDS = {"delta1": ("lag1", "lag2")}
LONG_TRENDS = {
    "lag1_diff": ("lag1", "lag2"),
    "lag7_diff": ("lag1", "lag7"),
    "roll3_diff": ("roll3", "roll7"),
    "lag1_vs_roll7": ("lag1", "roll7"),
    "roll3_vs_roll14": ("roll3", "roll14"),
}
SHORT_HISTORY = tuple(
    f"{TARGET}_{name}" for name in ("lag1", "lag2", "lag3", "roll3", "roll7", "delta1")
)
SHORT_HISTORY_ROWS = 7
ROWS_PER_WINDOW_TASK = 100_000

# A weight of 1e-30 cannot change a double-precision sum; 1e250 can be multiplied by the values without overflow.
_NEGLIGIBLE_WEIGHT = 1e-30
_MAX_WEIGHT = 1e250


def station_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date."""
    return Window.partitionBy(STATION).orderBy(DATE)


def spread_stations(df: DataFrame) -> DataFrame:
    """Repartition by station, sized by row count, so that downstream windows need no further shuffle.

    Spark would size the partitions from the compressed input, but rows grow several times wider and are
    buffered once per sort. This triggers a count, so ``df`` should be materialized.
    """
    n_partitions = math.ceil(df.count() / ROWS_PER_WINDOW_TASK)
    if n_partitions <= 1:
        return df
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), STATION
    )


def add_lags(
    df: DataFrame,
    column: str,
    offsets: Sequence[int],
    fill: float | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix>_lag<k>``, the value k rows earlier, or ``fill`` where that is absent or null."""
    lags = {
        f"{prefix or column}_lag{k}": F.lag(column, k).over(station_window())
        for k in offsets
    }
    return df.withColumns(
        lags
        if fill is None
        else {name: fill_null(lag, fill) for name, lag in lags.items()}
    )


def _rolling_mean(value: Column, start: int, end: int, min_periods: int) -> Column:
    window = station_window().rowsBetween(start, end)
    mean = avg(value).over(window)
    return (
        mean
        if min_periods <= 1
        else when(count(value).over(window) >= min_periods, mean)
    )


def rolling_past_mean(
    df: DataFrame, column: str, windows: Mapping[int, int]
) -> DataFrame:
    """Add ``<column>_roll<n>``, the mean of the previous n rows; ``windows`` maps n to its minimum non-null count."""
    return df.withColumns(
        {
            f"{column}_roll{n}": _rolling_mean(col(column), -n, -1, min_periods)
            for n, min_periods in windows.items()
        }
    )


def rolling_valid_mean(
    df: DataFrame, column: str, windows: Mapping[int, int], prefix: str
) -> DataFrame:
    """Add ``<prefix>_roll<n>``, the mean valid retrieval over n rows ending at the current row; -1 if too few."""
    means = {
        n: _rolling_mean(retrieval_or_null(column), 1 - n, 0, min_periods)
        for n, min_periods in windows.items()
    }
    return df.withColumns(
        {
            f"{prefix}_roll{n}": fill_null(mean, NO_RETRIEVAL)
            for n, mean in means.items()
        }
    )


def ewm_past_mean(df: DataFrame, column: str, spans: Sequence[int]) -> DataFrame:
    """Add ``<column>_ewm<span>``, the exponentially weighted mean of previous rows with decay ``1 - 2/(span + 1)``.

    Scaling up later rows instead of decaying earlier ones turns the mean into a ratio of running
    sums, computed in linear time. Weights reset with each block of rows to avoid overflow. Blocks are
    long enough that anything older than the previous block is negligible at double precision.
    Null rows have no weight but still count towards the decay.
    """
    if min(spans) <= 1:
        raise ValueError("a span must exceed 1")
    decays = {span: 1 - 2 / (span + 1) for span in spans}
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, max(decays.values())))
    if -block_size * math.log(min(decays.values())) > math.log(_MAX_WEIGHT):
        max_span = max(spans)
        return ewm_past_mean(
            ewm_past_mean(df, column, [span for span in spans if span < max_span]),
            column,
            [max_span],
        )

    previous_block = Window.partitionBy(STATION).orderBy("_block").rangeBetween(-1, -1)
    preceding_in_block = (
        Window.partitionBy(STATION, "_block")
        .orderBy(DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def weighted_mean(decay: float) -> Column:
        def sum_preceding(term: Column) -> Column:
            previous_block_sum = (
                fill_null(F.sum(term).over(previous_block), 0.0) * decay**block_size
            )
            return (
                fill_null(F.sum(term).over(preceding_in_block), 0.0)
                + previous_block_sum
            )

        weight = when(
            col(column).isNotNull(), F.pow(lit(decay), -(col("_age") % block_size))
        )
        return try_divide(sum_preceding(weight * col(column)), sum_preceding(weight))

    return (
        df.withColumn("_age", row_number().over(station_window()) - 1)
        .withColumn("_block", integer_divide(col("_age"), block_size))
        .withColumns(
            {
                f"{column}_ewm{span}": weighted_mean(decay)
                for span, decay in decays.items()
            }
        )
        .drop("_age", "_block")
    )


def trend_differences(
    df: DataFrame, trends: Mapping[str, tuple[str, str]], column: str = TARGET
) -> DataFrame:
    """Add differences between pairs of history features of ``column``; null if either feature is null."""
    return df.withColumns(
        {
            f"{column}_{name}": col(f"{column}_{a}") - col(f"{column}_{b}")
            for name, (a, b) in trends.items()
        }
    )


def fill_with_station_mean(
    df: DataFrame, columns: Sequence[str], fit_on: Column | None = None
) -> DataFrame:
    """Fill nulls with the column's per-station mean, computed only from rows matching ``fit_on`` if given."""
    window = Window.partitionBy(STATION)
    fit_values = {
        name: col(name) if fit_on is None else when(fit_on, col(name))
        for name in columns
    }
    return df.withColumns(
        {
            name: coalesce(name, avg(value).over(window))
            for name, value in fit_values.items()
        }
    )


def rain_washout(df: DataFrame, threshold: float = RAINY_DAY_MM) -> DataFrame:
    """Add rainfall lags, rainy-day flags and a three-row total, since washout lowers pollution for several days."""
    today = fill_null("prectot_sum", 0.0)
    lag1 = col("rain_lag1")
    lag2 = col("rain_lag2")
    return add_lags(df, "prectot_sum", (1, 2), fill=0.0, prefix="rain").withColumns(
        {
            "is_rainy": flag(today > threshold),
            "post_rain1": flag(lag1 > threshold),
            "post_rain2": flag(lag2 > threshold),
            "rain_3day": today + lag1 + lag2,
        }
    )


def aod_history(df: DataFrame) -> DataFrame:
    """Add two lags and two rolling means of AOD to cover gaps on cloudy days; -1 where missing."""
    lagged = add_lags(df, "aod_mean", (1, 2), fill=NO_RETRIEVAL, prefix="aod")
    return rolling_valid_mean(lagged, "aod_mean", {3: 1, 7: 3}, prefix="aod")


def short_pm25_history(df: DataFrame) -> DataFrame:
    """Add ``SHORT_HISTORY``: three lags, two rolling means and the latest change. All exclude the current row."""
    with_rolling_means = rolling_past_mean(
        add_lags(df, TARGET, (1, 2, 3)), TARGET, {3: 1, SHORT_HISTORY_ROWS: 3}
    )
    return trend_differences(with_rolling_means, SHORT_TRENDS)


def long_pm25_history(df: DataFrame) -> DataFrame:
    """Add lags of up to 14 rows, rolling means of up to 30 rows and two exponentially weighted means."""
    lagged = add_lags(df, TARGET, (1, 2, 3, 7, 14))
    return ewm_past_mean(
        rolling_past_mean(lagged, TARGET, dict.fromkeys((3, 7, 14, 30), 1)),
        TARGET,
        (7, 14),
    )


def repeated_reading_stats(df: DataFrame) -> DataFrame:
    """Count readings equal to the previous one per station. Repeats can indicate data leakage or a stuck sensor."""
    lagged = add_lags(df.filter(col(TARGET).isNotNull()), TARGET, [1])
    n_rows = count("*")
    n_equal = count_if(col(TARGET) == col(f"{TARGET}_lag1"))
    return lagged.groupBy(STATION).agg(
        n_rows.alias("n_rows"),
        n_equal.alias("n_equal"),
        try_divide(n_equal, n_rows - 1).alias("equal_share"),
    )
