"""Pearson correlation and least-squares regression over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    get,
    inline,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from hazegrid.domain import TARGET
from hazegrid.functions.numeric import clamp, literal_array
from hazegrid.functions.significance import correlation_p_value
from hazegrid.operators.columns import attach_column_names, to_long
from hazegrid.operators.history import long_pm25_history, spread_stations
from hazegrid.operators.ordering import rounded_desc, top_n

_PAIR_SUMS_SCHEMA = (
    "a int, b int, n bigint, sum_ab double, sum_a double, sum_b double, squares_a double, squares_b double, "
    "low_a double, low_b double, high_a double, high_b double"
)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def _pearson(ss_ab: Column, ss_a: Column, ss_b: Column) -> Column:
    return clamp(try_divide(ss_ab, sqrt(ss_a * ss_b)), -1.0, 1.0)


def fit_linear_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Regress ``y`` on ``x`` per group. Return ``n_pairs``, ``slope``, ``intercept`` and ``r``, null if undefined."""
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    x_varies, y_varies = (
        is_non_constant(when(is_complete, col(name))) for name in (x, y)
    )
    ss_x = regr_sxx(y, x)
    ss_y = regr_syy(y, x)
    ss_xy = regr_sxy(y, x)
    slope = when(x_varies, when(y_varies, try_divide(ss_xy, ss_x)).otherwise(0.0))
    return df.groupBy(*by).agg(
        count_if(is_complete).alias("n_pairs"),
        slope.alias("slope"),
        (regr_avgy(y, x) - slope * regr_avgx(y, x)).alias("intercept"),
        when(x_varies & y_varies, _pearson(ss_xy, ss_x, ss_y)).alias("r"),
    )


def _fit_feature_regressions(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    regressions = fit_linear_regression(
        to_long(df, [target], features), "value", target, ["column_no"]
    )
    return attach_column_names(regressions, features, "feature")


def linear_fit(
    df: DataFrame, features: Sequence[str], target: str = TARGET, min_pairs: int = 11
) -> DataFrame:
    """Regress the target on each feature with at least ``min_pairs`` complete pairs and add the slope's p-value."""
    regressions = _fit_feature_regressions(df, features, target).filter(
        col("n_pairs") >= min_pairs
    )
    return regressions.withColumn(
        "p_value", correlation_p_value(col("r"), col("n_pairs"))
    )


def top_correlated(
    df: DataFrame, features: Sequence[str], target: str = TARGET, k: int = 25
) -> DataFrame:
    """Return the top ``k`` features by absolute correlation with the target."""
    correlations = (
        _fit_feature_regressions(df, features, target).select("feature", "r").dropna()
    )
    return top_n(correlations, [rounded_desc(F.abs("r")), "feature"], k, "feature_rank")


def history_correlations(panel: DataFrame) -> DataFrame:
    """Correlate PM2.5 with its lags, rolling means and exponential moving averages, pooled across stations."""
    readings = spread_stations(panel.filter(col(TARGET).isNotNull()))
    with_history = long_pm25_history(readings)
    features = [name for name in with_history.columns if name not in readings.columns]
    return _fit_feature_regressions(with_history, features, TARGET).select(
        "feature", "n_pairs", "r"
    )


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch into sums, minima and maxima per column pair, using matrix products for the sums."""
    for batch in filter(len, batches):
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        indicators = is_present.astype(np.float64)
        zero_filled = np.where(is_present, values, 0.0)
        # In these matrices, entry [a, b] aggregates column a over the rows where column b is also present.
        marginal_stats = {
            "sum": zero_filled @ indicators.T,
            "squares": (zero_filled * zero_filled) @ indicators.T,
            "low": np.stack(
                [
                    np.fmin.reduce(values[:, mask], 1, initial=np.inf)
                    for mask in is_present
                ],
                axis=1,
            ),
            "high": np.stack(
                [
                    np.fmax.reduce(values[:, mask], 1, initial=-np.inf)
                    for mask in is_present
                ],
                axis=1,
            ),
        }
        a, b = np.indices((len(values), len(values)), dtype=np.int32)
        pair_stats = {
            "a": a,
            "b": b,
            "n": (indicators @ indicators.T).astype(np.int64),
            "sum_ab": zero_filled @ zero_filled.T,
        }
        for name, matrix in marginal_stats.items():
            pair_stats |= {f"{name}_a": matrix, f"{name}_b": matrix.T}
        yield pa.record_batch(
            {name: matrix[a <= b] for name, matrix in pair_stats.items()}
        )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``r`` for every ordered pair of ``columns``; ``r`` is null if either is constant.

    A first pass computes the column means. Centering on them preserves precision and keeps partial sums additive.
    """
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, n_pairs bigint, r double"
        )
    means = df.agg(*map(avg, columns)).first()
    centered_df = df.select(
        *((col(name) - (mean or 0.0)).alias(name) for name, mean in zip(columns, means))
    )

    def sum_centered_products(product_col: str, left: str, right: str) -> Column:
        return F.sum(product_col) - try_divide(
            F.sum(f"sum_{left}") * F.sum(f"sum_{right}"), F.sum("n")
        )

    sums_of_squares = (
        sum_centered_products(f"squares_{side}", side, side) for side in "ab"
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    r = when(
        both_vary, _pearson(sum_centered_products("sum_ab", "a", "b"), *sums_of_squares)
    )
    partial_sums = centered_df.mapInArrow(_compute_pair_sums, _PAIR_SUMS_SCHEMA)
    upper_triangle = partial_sums.groupBy("a", "b").agg(
        F.sum("n").alias("n_pairs"), r.alias("r")
    )

    a, b = (get(literal_array(columns, "string"), side) for side in "ab")
    symmetric_pairs = array(
        *(struct(x.alias("column_a"), y.alias("column_b")) for x, y in ((a, b), (b, a)))
    )
    return upper_triangle.select(
        inline(array_distinct(symmetric_pairs)), "n_pairs", "r"
    )
