"""Model evaluation metrics. All operators take pairs: rows with an actual ``pm25`` and a ``prediction``."""

from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    month,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from hazegrid.domain import DATE, STATION, TARGET
from hazegrid.functions.missing import flag, is_cloudy
from hazegrid.functions.numeric import bin_by_edges, integer_divide
from hazegrid.functions.seasons import season_label
from hazegrid.operators.correlation import is_non_constant
from hazegrid.operators.joins import join_lookup
from hazegrid.operators.ordering import centred_moving_mean
from hazegrid.operators.quantiles import exact_quantiles
from hazegrid.operators.splits import SPLIT

# Thresholds on the train-test R-squared gap for the WARNING and OVERFIT statuses.
WARNING_GAP = 0.1
OVERFIT_GAP = 0.2
# Stricter thresholds for deployment: the R-squared gap, and the MAE or RMSE gap in micrograms per cubic metre.
DEPLOYED_R2_GAP = 0.08
DEPLOYED_ERROR_GAP = 5.0
MIN_SLICE_ROWS = 31


def prediction_pairs(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot ``pred_<model>`` columns into ``model`` and ``prediction``, dropping null targets and predictions."""
    pred_columns = {f"pred_{model}": model for model in models}
    id_columns = [name for name in predictions.columns if name not in pred_columns]
    labelled = predictions.filter(col(TARGET).isNotNull()).withColumnsRenamed(
        pred_columns
    )
    return labelled.unpivot(id_columns, list(models), "model", "prediction").filter(
        col("prediction").isNotNull()
    )


def with_residual(pairs: DataFrame) -> DataFrame:
    """Add ``residual``, the actual value minus the prediction."""
    return pairs.withColumn("residual", col(TARGET) - col("prediction"))


def residual_summary(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of the residuals per group."""
    residuals = with_residual(pairs).groupBy(*by)
    return residuals.agg(
        avg("residual").alias("residual_mean"),
        stddev_pop("residual").alias("residual_std"),
    )


def _error() -> Column:
    return col("prediction") - col(TARGET)


def r_squared(prediction: str = "prediction") -> Column:
    """Return the aggregate expression ``1 - SSE/SST``, which may be negative; null if the target is constant."""
    error = col(prediction) - col(TARGET)
    return when(
        is_non_constant(TARGET), 1 - try_divide(avg(error * error), var_pop(TARGET))
    )


def accuracy(pairs: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute row count, R-squared, MAE, RMSE, MAPE (%, excluding zero targets), bias and ``extra_aggs`` per group."""
    error = _error()
    return pairs.groupBy(*by).agg(
        count("*").alias("n_rows"),
        r_squared().alias("r2"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (100 * avg(F.abs(try_divide(error, TARGET)))).alias("mape"),
        avg(error).alias("bias"),
        *extra_aggs,
    )


def _pivot_metrics(
    pairs: DataFrame,
    by: Sequence[str],
    pivot_column: str,
    pivot_values: tuple[str, str],
) -> DataFrame:
    """Pivot R-squared, MAE and RMSE into ``<metric>_<value>`` columns for groups that have both ``pivot_values``."""
    metrics = accuracy(
        pairs.filter(col(pivot_column).isin(*pivot_values)), [*by, pivot_column]
    )
    metric_columns = (
        F.max(when(col(pivot_column) == value, col(metric))).alias(f"{metric}_{value}")
        for metric in ("r2", "mae", "rmse")
        for value in pivot_values
    )
    return (
        metrics.groupBy(*by)
        .agg(count("*").alias("n_sides"), *metric_columns)
        .filter(col("n_sides") == 2)
    )


def overfit_status(
    r2_gap: Column, warning_gap: float = WARNING_GAP, overfit_gap: float = OVERFIT_GAP
) -> Column:
    """Classify a train-test R-squared gap as 'OK', 'WARNING' or 'OVERFIT'; null if the gap is null."""
    return (
        when(r2_gap >= overfit_gap, "OVERFIT")
        .when(r2_gap >= warning_gap, "WARNING")
        .when(r2_gap.isNotNull(), "OK")
    )


def overfit_gaps(
    pairs: DataFrame,
    by: Sequence[str],
    warning_gap: float = WARNING_GAP,
    overfit_gap: float = OVERFIT_GAP,
) -> DataFrame:
    """Compute the train-test gaps in R-squared, MAE and RMSE, and the overfitting status, per group."""
    r2_gap = col("r2_train") - col("r2_test")
    return _pivot_metrics(pairs, by, SPLIT, ("train", "test")).select(
        *by,
        "r2_train",
        "r2_test",
        r2_gap.alias("r2_gap"),
        *(
            (col(f"{metric}_test") - col(f"{metric}_train")).alias(f"{metric}_gap")
            for metric in ("mae", "rmse")
        ),
        overfit_status(r2_gap, warning_gap, overfit_gap).alias("status"),
    )


def overfit_flags(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag groups whose train-test gap in R-squared, or in MAE or RMSE, exceeds its deployment threshold."""
    error_gap = greatest(F.abs("mae_gap"), F.abs("rmse_gap"))
    flags = {
        "r2_flag": col("r2_gap") > DEPLOYED_R2_GAP,
        "error_flag": error_gap > DEPLOYED_ERROR_GAP,
    }
    return overfit_gaps(pairs, by).withColumns(flags).select(*by, *flags)


def compare_experiments(
    pairs: DataFrame, by: Sequence[str], label: str, before: str, after: str
) -> DataFrame:
    """Compare R-squared, MAE and RMSE per group between the ``before`` and ``after`` values of the ``label`` column."""
    metric_columns = []
    for metric in ("r2", "mae", "rmse"):
        old = col(f"{metric}_{before}")
        new = col(f"{metric}_{after}")
        metric_columns += [old, new, (new - old).alias(f"{metric}_change")]
    return _pivot_metrics(pairs, by, label, (before, after)).select(
        *by, *metric_columns
    )


def slice_columns() -> dict[str, Column]:
    """Return the expressions used to slice metrics: ``season`` and ``sky`` ('cloud' or 'clear')."""
    return {
        "season": season_label(month(DATE)),
        "sky": when(is_cloudy(), "cloud").otherwise("clear"),
    }


def r2_by_slice(
    pairs: DataFrame, by: Sequence[str], min_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Compute R-squared by season and by sky condition, for slices with at least ``min_rows`` rows."""
    with_slices = pairs.withColumns(slice_columns())
    slices = with_slices.unpivot(
        [*by, TARGET, "prediction"], ["season", "sky"], "slice_kind", "slice_name"
    )
    keys = [*by, "slice_kind", "slice_name"]
    return (
        accuracy(slices, keys)
        .filter(col("n_rows") >= min_rows)
        .select(*keys, "n_rows", "r2")
    )


def with_quantile_bin(
    pairs: DataFrame, by: Sequence[str], n_bins: int = 5, name: str = "quintile"
) -> DataFrame:
    """Add the 1-based quantile bin of the target within its group. Tied values share a bin."""
    edges = {f"_edge{index}": index / n_bins for index in range(1, n_bins)}
    bin_number = 1 + sum(flag(col(edge) < col(TARGET)) for edge in edges)
    with_edges = join_lookup(
        pairs, exact_quantiles(pairs, TARGET, edges, by), by, "inner"
    )
    return with_edges.withColumn(name, bin_number).drop(*edges)


def bias_by_quantile(
    pairs: DataFrame, by: Sequence[str], n_bins: int = 5, name: str = "quintile"
) -> DataFrame:
    """Compute the bias within each bin assigned by ``with_quantile_bin``."""
    return (
        with_quantile_bin(pairs, by, n_bins, name)
        .groupBy(*by, name)
        .agg(
            count("*").alias("n_rows"),
            F.min(TARGET).alias(f"{TARGET}_min"),
            F.max(TARGET).alias(f"{TARGET}_max"),
            avg(_error()).alias("bias"),
        )
    )


def error_by_bin(
    pairs: DataFrame,
    by: Sequence[str],
    edges: Sequence[float],
    closed: Literal["left", "right"] = "left",
) -> DataFrame:
    """Compute row count and MAE in fixed bins of the target. Empty bins are included with a null MAE."""
    bin_index = col("_band")
    abs_error = F.abs(_error())
    bin_stats = (
        struct(
            lit(low).alias("band_low"),
            lit(high).alias("band_high"),
            count_if(bin_index == index).alias("n_rows"),
            avg(when(bin_index == index, abs_error)).alias("mae"),
        )
        for index, (low, high) in enumerate(pairwise(edges))
    )
    binned = pairs.withColumn("_band", bin_by_edges(TARGET, edges, closed=closed))
    return (
        binned.groupBy(*by)
        .agg(array(*bin_stats).alias("bands"))
        .select(*by, inline("bands"))
    )


def scorecard(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Min-max scale four metrics across each group's models from 0 (worst) to 1, and flag the best model by MAE."""
    group_window = Window.partitionBy(*by)

    def min_max_scale(metric: str) -> Column:
        min_value = F.min(metric).over(group_window)
        max_value = F.max(metric).over(group_window)
        return (col(metric) - min_value) / (max_value - min_value + 1e-9)

    return accuracy(pairs, [*by, "model"]).select(
        *by,
        "model",
        min_max_scale("r2").alias("r2_score"),
        *(
            (1 - min_max_scale(metric)).alias(f"{metric}_score")
            for metric in ("mae", "rmse", "mape")
        ),
        (row_number().over(group_window.orderBy("mae", "model")) == 1).alias("is_best"),
    )


def daily_means(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean actual and predicted values across all stations per group and day."""
    actual = avg(TARGET)
    predicted = avg("prediction")
    return pairs.groupBy(*by, DATE).agg(
        count("*").alias("n_rows"),
        actual.alias("actual_mean"),
        predicted.alias("predicted_mean"),
        (predicted - actual).alias("difference"),
    )


def residual_trend(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Smooth residuals, ordered by prediction, with a centred moving mean over 1/30 of the group (at least 10 rows)."""
    residuals = with_residual(pairs).select(
        *by, STATION, DATE, "prediction", "residual"
    )
    return centred_moving_mean(
        residuals,
        "residual",
        order=["prediction", DATE, STATION],
        by=by,
        width=lambda n: greatest(integer_divide(n, 30), lit(10)),
        name="smoothed",
    )
