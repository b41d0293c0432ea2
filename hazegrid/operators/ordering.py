"""Global row numbers, ranks and moving means that avoid a single-partition window."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    xxhash64,
)

from hazegrid.domain import SEED
from hazegrid.functions.missing import fill_null
from hazegrid.functions.numeric import literal_array, integer_divide
from hazegrid.operators.joins import join_lookup
from hazegrid.storage.scratch import materialize

ROWS_PER_BLOCK = 65_536


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    n_rows: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_no"
) -> NumberedRows:
    """Add a 0-based global row number sorted by ``order``, which must have no ties.

    Each range partition is sorted and numbered locally, then offset by the sizes of the preceding partitions.
    Partitioning uses all sort columns, so a skewed leading key is split as well. The numbering is
    materialized before the sizes are read, so a recomputed task cannot change it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min(name), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_rows = 0
    for partition_id, first_id, size in partition_stats:
        offsets[partition_id] = n_rows - first_id
        n_rows += size
    row_no = col(name) + get(literal_array(offsets, "bigint"), "_range")
    return NumberedRows(with_ids.withColumn(name, row_no).drop("_range"), n_rows)


def rounded_desc(value: Column | str) -> Column:
    """Sort descending, rounded to nine decimals so that floating-point summation order cannot break ties."""
    return F.round(value, 9).desc()


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows by ``order`` with a 1-based rank. Only those rows move to a single partition."""
    top_rows = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias(rank_column), "*"
    )


def sample_n(df: DataFrame, keys: Sequence[str], n: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``n`` rows uniformly by hashing ``keys``, so the result is independent of partitioning."""
    return df.orderBy(xxhash64(lit(seed), *keys), *keys).limit(n)


def fit_codes(df: DataFrame, column: str, code_column: str) -> DataFrame:
    """Build a lookup table mapping the sorted distinct values of ``column`` to 0-based codes in ``code_column``."""
    codes = number_rows(
        df.select(column).dropna().distinct(), [column], code_column
    ).rows
    return codes.withColumn(code_column, col(code_column).cast("int"))


def label_encode(
    df: DataFrame, column: str, code_column: str, codes: DataFrame | None = None
) -> DataFrame:
    """Label-encode ``column`` using ``codes`` (fitted on ``df`` by default). Unseen values are encoded as null."""
    return join_lookup(
        df.drop(code_column),
        fit_codes(df, column, code_column) if codes is None else codes,
        [column],
    )


def centred_moving_mean(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    by: Sequence[str],
    width: Callable[[Column], Column],
    name: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the mean of a non-null ``column`` over ``width(group size)`` rows centred on each row.

    A frame may span billions of rows, so its sum is the difference of two running totals. Those are
    computed in fixed-size blocks, each offset by the total of the preceding blocks.
    """
    row_no = col("_place")
    rows = number_rows(df, [*by, *order], "_place").rows.withColumn(
        "_block", integer_divide(row_no, rows_per_block)
    )

    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = rows.groupBy(*by, "_block").agg(
        fill_null(F.sum(F.sum(column)).over(preceding_blocks), 0.0).alias("_carried"),
        F.sum(F.sum(column)).over(group_window).alias("_total"),
        F.min(F.min(row_no)).over(group_window).alias("_first"),
        F.max(F.max(row_no)).over(group_window).alias("_last"),
    )
    rows = join_lookup(rows, block_stats, [*by, "_block"], "inner")

    window = (
        Window.partitionBy(*by, "_block")
        .orderBy(row_no)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = rows.select(row_no, col("_carried") + F.sum(column).over(window))

    first = col("_first")
    last = col("_last")
    start = col("_start")
    end = col("_end")
    size = width(last - first + 1)
    # A frame covers (start, end]. The bounds are left unclamped to avoid skewed join keys.
    with_totals = (
        rows.withColumns(
            {
                "_start": row_no - integer_divide(size, 2) - 1,
                "_end": row_no + integer_divide(size - 1, 2),
            }
        )
        .join(running_totals.toDF("_start", "_at_start"), "_start", "left")
        .join(running_totals.toDF("_end", "_at_end"), "_end", "left")
    )
    start_total = when(start < first, 0.0).otherwise(col("_at_start"))
    end_total = when(end > last, col("_total")).otherwise(col("_at_end"))
    n_frame_rows = least(end, last) - greatest(start, first - 1)
    return with_totals.select(
        *df.columns, ((end_total - start_total) / n_frame_rows).alias(name)
    )
