"""Lookup joins, unions and deduplication by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hazegrid.storage.scratch import materialize_with_size


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    right_keys = {key: f"_group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key. A small lookup is broadcast to avoid shuffling ``df``."""
    return null_safe_join(df, materialize_with_size(lookup).join_side, keys, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, however many duplicates there are.
    """
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(row_struct).alias("winner"))
        .select("winner.*")
        .select(*df.columns)
    )
