"""Exact order statistics for many columns at once, without exploding to one row per value.

Each task builds a histogram, and Spark merges the counts and selects the bucket containing each rank.
The next scan subdivides only that bucket, until it contains one distinct value. Buckets are ranges of sort keys:
order-preserving integer encodings of the doubles' bit patterns, which keep every step exact.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, floor

from hazegrid.functions.missing import quoted
from hazegrid.functions.numeric import literal_array
from hazegrid.operators import skew

# The first scan buckets by sign, exponent and 7 mantissa bits; later scans split a bucket into up to 4,097 parts.
_INITIAL_SHIFT = 45
_BITS_PER_REFINEMENT = 12
_BATCHES_PER_CHUNK = 5
_BUCKET_STAT_COLUMNS = ("span", "bucket", "size", "low", "high")


class _KeyRange(NamedTuple):
    """The sort keys from ``low`` to ``high`` for one column and row subset, in buckets of width ``2 ** shift``."""

    column: str
    subset: str
    low: int = -(2**63)
    high: int = 2**63 - 1
    shift: int = _INITIAL_SHIFT


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to sort keys, or vice versa."""
    return bits ^ ((bits >> 63) & (2**63 - 1))


def _count_buckets(
    spans: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        bucket_stats = []
        masks = {
            subset: chunk[subset].to_numpy() for subset in {span[1] for span in spans}
        }
        for column, column_spans in groupby(
            enumerate(spans), lambda indexed_span: indexed_span[1][0]
        ):
            # Adding zero normalizes -0.0 to 0.0.
            all_keys = _flip_negative_bits(
                (chunk[column].to_numpy() + 0.0).view(np.int64)
            )
            is_valid = (
                chunk[column].is_valid().to_numpy()
                if chunk[column].null_count
                else True
            )
            for span_index, (_, subset, low, high, shift) in column_spans:
                keys = np.sort(
                    all_keys[
                        masks[subset]
                        & is_valid
                        & (all_keys >= low)
                        & (all_keys <= high)
                    ]
                )
                buckets = keys >> shift
                starts = np.flatnonzero(np.diff(buckets, prepend=~buckets[:1]))
                sizes = np.diff(starts, append=len(keys))
                ends = starts + sizes - 1
                bucket_stats.append(
                    [
                        np.full(len(sizes), span_index),
                        buckets[starts],
                        sizes,
                        keys[starts],
                        keys[ends],
                    ]
                )
        yield pa.record_batch(
            dict(zip(_BUCKET_STAT_COLUMNS, np.concatenate(bucket_stats, axis=1)))
        )


def _find_rank_buckets(
    df: DataFrame, spans: Sequence[_KeyRange], ranks: Column
) -> list[Row]:
    """Collect the bucket containing each rank in ``ranks``, an array that may reference ``span`` and ``total``."""
    projected_df = df.selectExpr(
        *map(quoted, dict.fromkeys(name for span in spans for name in span[:2]))
    )
    schema = ", ".join(f"{name} bigint" for name in _BUCKET_STAT_COLUMNS)
    span_window = Window.partitionBy("span")
    cumulative_window = span_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        projected_df.mapInArrow(
            partial(_count_buckets, list(map(tuple, spans))), schema
        )
        .groupBy("span", "bucket")
        .agg(
            F.sum("size").alias("size"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumns(
            {
                "before": F.sum("size").over(cumulative_window) - col("size"),
                "total": F.sum("size").over(span_window),
            }
        )
        .withColumn("rank", explode(ranks))
        .filter((col("rank") - col("before")).between(0, col("size") - 1))
        .collect()
    )


def _narrow_range(span: _KeyRange, bucket: Row) -> tuple[_KeyRange, int]:
    """Return the bucket's key range and the target rank relative to that bucket."""
    bit_width = (bucket.high - bucket.low).bit_length()
    shift = (
        max(bit_width - _BITS_PER_REFINEMENT, 0)
        if bucket.size > skew.ROWS_PER_TASK
        else 0
    )
    return (
        span._replace(low=bucket.low, high=bucket.high, shift=shift),
        bucket.rank - bucket.before,
    )


def histogram_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float],
    subsets: Sequence[Column],
) -> list[dict[str, tuple]]:
    """Compute exact, linearly interpolated quantiles per row subset, omitting columns with no values in it.

    Each subset is a filter condition. Subsets may overlap, and all share the same scans.
    """
    columns = list(dict.fromkeys(columns))
    masks = {
        f"_subset{index}": condition.eqNullSafe(True)
        for index, condition in enumerate(subsets)
    }
    values_df = df.withColumns(masks).selectExpr(
        *(f"double({c}) AS {c}" for c in map(quoted, columns)), *masks
    )

    spans = [_KeyRange(name, subset) for name in columns for subset in masks]
    bounding_ranks = array(
        *(
            round_fn((col("total") - 1) * float(q))
            for q in quantiles
            for round_fn in (floor, ceil)
        )
    )
    buckets = _find_rank_buckets(values_df, spans, bounding_ranks)
    totals = {spans[bucket.span]: bucket.total for bucket in buckets}
    searches = {
        (spans[bucket.span], bucket.rank): _narrow_range(spans[bucket.span], bucket)
        for bucket in buckets
    }
    while pending := sorted(
        {(span, rank) for span, rank in searches.values() if span.low < span.high}
    ):
        ranks = {
            span: [rank for _, rank in group]
            for span, group in groupby(pending, lambda search: search[0])
        }
        spans = list(ranks)
        buckets = _find_rank_buckets(
            values_df,
            spans,
            literal_array(list(ranks.values()), "array<bigint>")[col("span")],
        )
        narrowed = {
            (spans[bucket.span], bucket.rank): _narrow_range(spans[bucket.span], bucket)
            for bucket in buckets
        }
        searches = {
            target: narrowed.get(search, search) for target, search in searches.items()
        }

    def interpolate_quantile(span: _KeyRange, q: float) -> float:
        position = (totals[span] - 1) * q
        keys = np.array(
            [
                searches[span, rank][0].low
                for rank in (math.floor(position), math.ceil(position))
            ],
            np.int64,
        )
        lower, upper = _flip_negative_bits(keys).view(np.float64).tolist()
        return lower + (upper - lower) * (position - math.floor(position))

    return [
        {
            span.column: tuple(interpolate_quantile(span, q) for q in quantiles)
            for span in totals
            if span.subset == subset
        }
        for subset in masks
    ]
