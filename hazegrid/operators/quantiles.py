"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. Here no task sorts more than
``skew.ROWS_PER_TASK`` rows of a group. Larger groups are bucketed, cumulative counts locate the bucket
containing the target rank, and only that bucket is refined until it is small enough to sort.

Values must be finite or null. Inputs are scanned more than once, so materialize expensive ones first.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    grouping,
    lit,
    log2,
    signum,
    sort_array,
    when,
)

from hazegrid.functions.missing import fill_null
from hazegrid.operators import skew
from hazegrid.operators.column_ranks import histogram_quantiles
from hazegrid.operators.columns import attach_column_names, to_long
from hazegrid.operators.joins import null_safe_join
from hazegrid.storage.scratch import materialize, materialize_with_size

Quantiles = Mapping[str, float]

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}

_BUCKETS_PER_POWER_OF_TWO = 64
_BUCKETS_PER_REFINEMENT = 4096
# Sorting is faster for up to this many columns of ``skew.ROWS_PER_TASK`` values, or more columns with fewer rows.
_COLUMNS_PER_SORT = 8


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (upper - lower) * (position - floor(position))


def _quantiles_by_sorting(
    df: DataFrame,
    column: str,
    quantiles: Quantiles,
    by: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    """Compute quantiles in a single shuffle, for groups that are known to be small."""

    def quantile(q: float) -> Column:
        position = (array_size("_sorted") - 1) * q
        lower, upper = (
            get("_sorted", index.cast("int"))
            for index in (floor(position), ceil(position))
        )
        return _interpolate(lower, upper, position)

    groups = df.groupBy(*by).agg(
        *also, sort_array(collect_list(column)).alias("_sorted")
    )
    return groups.withColumns(
        {name: quantile(q) for name, q in quantiles.items()}
    ).drop("_sorted")


def _coarse_bucket(value: Column) -> Column:
    """Assign a log-scale bucket about 1% wide, so the value range need not be known in advance."""
    shifted_log2 = (
        log2(F.abs(value)) + 1100
    )  # The offset keeps this positive even for the smallest double.
    return fill_null(
        floor(shifted_log2 * _BUCKETS_PER_POWER_OF_TWO) * signum(value).cast("bigint"),
        0,
    )


def _bucket_aggregates() -> list[Column]:
    return [
        count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _with_offsets(buckets: DataFrame, owner: Sequence[str]) -> DataFrame:
    """Add ``_before``, the number of values in preceding buckets with the same ``owner`` keys."""
    window = (
        Window.partitionBy(*owner)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return buckets.withColumn("_before", F.sum("_size").over(window) - col("_size"))


def _find_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Select the bucket containing each target ``_rank`` and make the rank relative to that bucket."""
    relative_ranks = buckets.withColumn("_rank", col("_rank") - col("_before")).drop(
        "_before"
    )
    return relative_ranks.filter(col("_rank").between(0, col("_size") - 1))


class _RankSearch:
    """Finds the values at the two ranks that bracket each quantile, in groups of any size.

    Each target rank tracks the ``_low`` and ``_high`` bounds of the bucket containing it. A bucket of identical
    values resolves its target immediately, regardless of size. The initial bucket-counting scan also computes the
    aggregates in ``also``, exposed as ``figures``.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        quantiles: Iterable[float],
        by: Sequence[str],
        also: Sequence[Column],
    ):
        value = col(column).cast("double")
        bucketed = df.withColumns(
            {"_value": value, "_coarse": when(value.isNotNull(), _coarse_bucket(value))}
        )
        self._values = bucketed.filter(value.isNotNull()).select(
            *by, "_value", "_coarse"
        )
        self._bucket = [*by, "_coarse"]
        if also:
            grouped = bucketed.groupingSets([self._bucket, list(by)], *self._bucket)
            stats = materialize(
                grouped.agg(
                    grouping("_coarse").alias("_is_total"), *_bucket_aggregates(), *also
                )
            )
            self.figures = stats.filter(col("_is_total") == 1).drop(
                "_coarse", "_is_total", "_size", "_low", "_high"
            )
            buckets = stats.filter(col("_coarse").isNotNull()).select(
                *self._bucket, "_size", "_low", "_high"
            )
        else:
            self.figures, buckets = None, self._values.groupBy(*self._bucket).agg(
                *_bucket_aggregates()
            )
        self._target = [*self._bucket, "_total", "_quantile", "_is_above", "_rank"]
        self._is_mixed = col("_low") < col("_high")
        position = (col("_total") - 1) * col("_quantile")
        self._targets = materialize_with_size(
            _with_offsets(buckets, by)
            .withColumn("_total", F.sum("_size").over(Window.partitionBy(*by)))
            .withColumn(
                "_quantile", explode(lit(sorted({float(q) for q in quantiles})))
            )
            .withColumn("_is_above", explode(lit([False, True])))
            .withColumn(
                "_rank",
                when(col("_is_above"), ceil(position)).otherwise(floor(position)),
            )
            .transform(_find_rank_buckets)
        )

    def run(self) -> DataFrame:
        """Return every target rank with its ``_value``."""
        if self._is_crowded():
            # Later passes scan only the few percent of values that fall in a target's bucket.
            self._values = materialize(
                null_safe_join(
                    self._values, self._targets.join_side, self._bucket, "left_semi"
                )
            )
            while self._is_crowded():
                self._refine()
        value_at_rank = get(
            sort_array(collect_list("_value")), col("_rank").cast("int")
        )
        resolved = self._targets.rows.filter(~self._is_mixed).select(
            *self._target, col("_low").alias("_value")
        )
        return (
            self._candidates()
            .groupBy(*self._target)
            .agg(value_at_rank.alias("_value"))
            .unionByName(resolved)
        )

    def _is_crowded(self) -> bool:
        return not self._targets.rows.filter(
            self._is_mixed & (col("_size") > skew.ROWS_PER_TASK)
        ).isEmpty()

    def _candidates(self) -> DataFrame:
        same_bucket = null_safe_join(
            self._values, self._targets.join_side.filter(self._is_mixed), self._bucket
        )
        return same_bucket.filter(col("_value").between(col("_low"), col("_high")))

    def _refine(self) -> None:
        fraction = (col("_value") - col("_low")) / (col("_high") - col("_low"))
        buckets = self._candidates().groupBy(
            *self._target, floor(fraction * _BUCKETS_PER_REFINEMENT).alias("_fine")
        )
        sub_buckets = _with_offsets(buckets.agg(*_bucket_aggregates()), self._target)
        resolved = self._targets.rows.filter(~self._is_mixed)
        self._targets = materialize_with_size(
            _find_rank_buckets(sub_buckets.drop("_fine")).unionByName(resolved)
        )


def _quantiles_by_bucket_search(
    df: DataFrame,
    column: str,
    quantiles: Quantiles,
    by: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    """Compute quantiles for groups of any size in two scans of the input."""

    def quantile(q: float) -> Column:
        neighbours = when(col("_quantile") == q, col("_value"))
        return _interpolate(
            F.min(neighbours), F.max(neighbours), (F.max("_total") - 1) * q
        )

    search = _RankSearch(df, column, quantiles.values(), by, also)
    quantiles_df = (
        search.run()
        .groupBy(*by)
        .agg(*(quantile(q).alias(name) for name, q in quantiles.items()))
    )
    return (
        null_safe_join(search.figures, quantiles_df, by, "left")
        if also
        else quantiles_df
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Quantiles,
    by: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its keys, the aggregates in ``also`` and a column per entry of ``quantiles``.

    Without ``also``, groups that have no non-null values are omitted.
    """
    if not also and skew.fits_one_task(df):
        return _quantiles_by_sorting(
            df.filter(col(column).isNotNull()), column, quantiles, by, also
        )
    return _quantiles_by_bucket_search(df, column, quantiles, by, also)


def small_group_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Quantiles,
    by: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    """Compute exact quantiles for many mostly tiny groups, such as pixel-days; only hot keys use bucket search."""
    split = skew.split_hot_keys(df, by)
    if split is None:
        return _quantiles_by_sorting(df, column, quantiles, by, also)
    non_skewed = _quantiles_by_sorting(split.ordinary, column, quantiles, by, also)
    return non_skewed.unionByName(
        _quantiles_by_bucket_search(materialize(split.hot), column, quantiles, by, also)
    )


def quantiles_by_column(
    df: DataFrame, columns: Sequence[str], quantiles: Quantiles, by: Sequence[str] = ()
) -> DataFrame:
    """Compute quantiles of several columns at once, returning one row per ``column`` and group with non-null values."""
    method = (
        _quantiles_by_sorting if skew.fits_one_task(df) else _quantiles_by_bucket_search
    )
    long_df = to_long(df, by, columns).filter(col("value").isNotNull())
    return attach_column_names(
        method(long_df, "value", quantiles, ["column_no", *by], ()), columns, "column"
    )


def _should_use_histogram(df: DataFrame, columns: Sequence[str]) -> bool:
    return len(columns) > 1 and not skew.fits_one_task(
        df, math.ceil(len(columns) / _COLUMNS_PER_SORT)
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> dict[str, tuple]:
    """Return each column's quantiles over all rows; they are None if the column has no non-null values."""
    defaults = dict.fromkeys(columns, (None,) * len(quantiles))
    if _should_use_histogram(df, columns):
        return defaults | histogram_quantiles(df, columns, quantiles, [lit(True)])[0]
    rows = quantiles_by_column(
        df, columns, {f"q{index}": q for index, q in enumerate(quantiles)}
    ).collect()
    return defaults | {row[0]: tuple(row[1:]) for row in rows}


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's median over all rows, or None if the column has no non-null values."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def subset_medians(
    df: DataFrame, columns: Sequence[str], filters: Sequence[Column]
) -> list[dict[str, float | None]]:
    """Return ``column_medians`` for the rows matching each filter. On large tables, the subsets share scans."""
    if not filters or not _should_use_histogram(df, columns):
        return [column_medians(df.filter(condition), columns) for condition in filters]
    results = histogram_quantiles(df, columns, [0.5], filters)
    return [
        dict.fromkeys(columns) | {name: median for name, (median,) in medians.items()}
        for medians in results
    ]
