"""Aggregations for histograms, kernel density estimates, box plots and hexbin plots.

Each operator computes a group's range or quartiles in one pass and counts in another, so its input
should be cheap to rescan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hazegrid.functions.missing import fill_null
from hazegrid.functions.numeric import bin_by_edges, literal_array
from hazegrid.operators.columns import attach_column_names, to_long
from hazegrid.operators.joins import join_lookup, null_safe_join
from hazegrid.operators.quantiles import exact_quantiles
from hazegrid.storage.scratch import Measured, materialize_with_size

# Beyond this many bandwidths, the Gaussian kernel is under 1e-21 of its peak, far below double precision.
_KERNEL_CUTOFF = 10.0
_FENCE_TOLERANCE = 1e-9


def _compute_group_stats(df: DataFrame, column: str, by: Sequence[str]) -> Measured:
    """Materialize a ``_group`` ID, count, min, max, mean and population stddev for each non-constant group."""
    group_stats = df.groupBy(*by).agg(
        count(column).alias("_n"),
        F.min(column).alias("_low"),
        F.max(column).alias("_high"),
        avg(column).alias("_mean"),
        stddev_pop(column).alias("_std"),
    )
    return materialize_with_size(
        group_stats.filter(col("_low") < col("_high")).withColumn(
            "_group", monotonically_increasing_id()
        )
    )


def _fill_missing_steps(
    group_stats: Measured, sparse_df: DataFrame, step_col: str, n_steps: int
) -> DataFrame:
    grid_df = group_stats.rows.withColumn(
        step_col, explode(sequence(lit(0), lit(n_steps - 1)))
    )
    return grid_df.join(sparse_df, ["_group", step_col], "left")


def histogram(
    df: DataFrame, column: str, by: Sequence[str], bins: int = 60
) -> DataFrame:
    """Compute per-group counts and densities in equal-width bins, including empty ones. The last bin is closed."""
    non_null_df = df.filter(col(column).isNotNull())
    group_stats = _compute_group_stats(non_null_df, column, by)
    low = col("_low")
    value_range = col("_high") - col("_low")
    bin_no = least(floor(bins * (col(column) - low) / value_range), lit(bins - 1)).cast(
        "int"
    )
    counts = (
        null_safe_join(non_null_df, group_stats.join_side, by)
        .groupBy("_group", bin_no.alias("bin_no"))
        .count()
    )
    n_rows = fill_null("count", 0)
    bin_width = value_range / bins
    return _fill_missing_steps(group_stats, counts, "bin_no", bins).select(
        *by,
        "bin_no",
        (low + col("bin_no") * bin_width).alias("bin_low"),
        n_rows.alias("n_rows"),
        (n_rows / (col("_n") * bin_width)).alias("density"),
        col("_mean").alias(f"{column}_mean"),
        col("_std").alias(f"{column}_std"),
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], points: int = 300
) -> DataFrame:
    """Evaluate a Gaussian KDE at evenly spaced ``points`` over each group's range, using Scott's bandwidth rule.

    Each value is exploded only to the grid points within the kernel cutoff, which become fewer as the data grows.
    """
    value = col(column)
    n = col("_n")
    low = col("_low")
    non_null_df = df.filter(value.isNotNull()).select(*by, column)
    group_stats = _compute_group_stats(non_null_df, column, by)
    kde_params = {
        "_step": (col("_high") - low) / (points - 1),
        "_bandwidth": col("_std") * sqrt(n / (n - 1)) * F.pow(n, -0.2),
    }
    group_stats = group_stats._replace(rows=group_stats.rows.withColumns(kde_params))
    step = col("_step")
    bandwidth = col("_bandwidth")

    first_point = greatest(
        floor((value - _KERNEL_CUTOFF * bandwidth - low) / step), lit(0)
    ).cast("int")
    last_point = least(
        ceil((value + _KERNEL_CUTOFF * bandwidth - low) / step), lit(points - 1)
    ).cast("int")
    x = low + col("point_no") * step
    z = (x - value) / bandwidth
    kernel_sums = (
        null_safe_join(non_null_df, group_stats.join_side, by)
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("_group", "point_no")
        .agg(F.sum(exp(-z * z / 2)).alias("_mass"))
    )
    density = fill_null("_mass", 0.0) / (n * bandwidth * math.sqrt(2 * math.pi))
    grid_df = _fill_missing_steps(group_stats, kernel_sums, "point_no", points)
    return grid_df.select(*by, "point_no", x.alias("x"), density.alias("density"))


def box_stats(
    df: DataFrame, column: str, by: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers (the most extreme values within ``whisker`` IQRs) and outlier counts."""
    value = col(column)
    q1 = col("q1")
    q3 = col("q3")
    non_null_df = df.filter(value.isNotNull())
    quartiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    is_low_outlier = value < q1 - whisker * (q3 - q1) - _FENCE_TOLERANCE
    is_high_outlier = value > q3 + whisker * (q3 - q1) + _FENCE_TOLERANCE
    inlier = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_lookup(
            non_null_df,
            exact_quantiles(non_null_df, column, quartiles, by),
            by,
            "inner",
        )
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in quartiles),
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            count_if(is_low_outlier).alias("n_low_outliers"),
            count_if(is_high_outlier).alias("n_high_outliers"),
        )
    )


def hexbin_counts(
    df: DataFrame, features: Sequence[str], y: str, gridsize: int = 35
) -> DataFrame:
    """Count rows per non-empty hexagonal bin of ``y`` against each feature, on a grid ``gridsize`` hexagons wide.

    Bin centers lie on two lattices offset by half a step; ``hex_x`` and ``hex_y`` are measured in half steps.
    """
    nx, ny = gridsize, int(gridsize / math.sqrt(3))
    pairs = to_long(df, [y], features).dropna()
    ranges = pairs.groupBy("column_no").agg(
        *(
            struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
                f"_{name}"
            )
            for name in ("value", y)
        )
    )

    def scale_to_grid(name: str, n_steps: int) -> Column:
        low = col(f"_{name}.low")
        high = col(f"_{name}.high")
        return try_divide(n_steps * (col(name) - low), high - low)

    def squared_distance(center_x: Column, center_y: Column) -> Column:
        dx = col("_x") - center_x
        dy = col("_y") - center_y
        return dx * dx + 3 * (dy * dy)

    # The ranges have only one row per feature, so they are safe to broadcast.
    points = pairs.join(broadcast(ranges), "column_no")
    points = points.select(
        "column_no",
        scale_to_grid("value", nx).alias("_x"),
        scale_to_grid(y, ny).alias("_y"),
    ).dropna()
    base_center = (rint("_x"), rint("_y"))
    offset_center = (
        least(floor("_x"), lit(nx - 1)) + 0.5,
        least(floor("_y"), lit(ny - 1)) + 0.5,
    )
    is_base_nearer = squared_distance(*base_center) < squared_distance(*offset_center)
    hex_x, hex_y = (
        (2 * when(is_base_nearer, a).otherwise(b)).cast("int")
        for a, b in zip(base_center, offset_center)
    )
    counts = points.groupBy(
        "column_no", hex_x.alias("hex_x"), hex_y.alias("hex_y")
    ).agg(count("*").alias("n_rows"))
    return attach_column_names(counts, features, "feature")


def binned_median(df: DataFrame, x: str, y: str, edges: Sequence[float]) -> DataFrame:
    """Compute the exact median of ``y`` in each non-empty bin of ``x``. Bins are 1-indexed and right-closed."""
    bin_no = bin_by_edges(x, edges, range(1, len(edges)), closed="right")
    binned_df = df.select(bin_no.alias("bin_no"), y).dropna()
    medians = exact_quantiles(
        binned_df,
        y,
        {f"{y}_median": 0.5},
        ["bin_no"],
        also=[count("*").alias("n_rows")],
    )
    bin_edges = literal_array(edges, "double")
    bin_index = col("bin_no")
    low = get(bin_edges, bin_index - 1)
    high = get(bin_edges, bin_index)
    return medians.select(
        bin_index,
        low.alias(f"{x}_low"),
        high.alias(f"{x}_high"),
        "n_rows",
        f"{y}_median",
    )
