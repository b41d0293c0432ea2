"""Skew detection: find hot keys with too many rows for one task, so operators can handle them separately."""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazegrid.domain import SEED
from hazegrid.operators.joins import null_safe_join
from hazegrid.storage import files
from hazegrid.storage.scratch import materialize_with_size

ROWS_PER_TASK = 200_000
# Expected sample size for a key with ROWS_PER_TASK rows. Sampling misses such a key a few times in a million.
_PROBES_PER_HOT_KEY = 64
_COUNTED_FILES = 256
_COUNTED_BYTES = 64 * 1024 * 1024


class HotKeySplit(NamedTuple):
    """The hot keys, ready to join, and the input split into hot-key rows and remaining rows."""

    keys: DataFrame
    hot: DataFrame
    ordinary: DataFrame


def fits_one_task(df: DataFrame, multiplier: int = 1) -> bool:
    """Check whether the row count times ``multiplier`` is at most ``ROWS_PER_TASK``.

    Returns False without counting rows if the input files exceed the file count or size limit.
    """
    paths = df.inputFiles()
    sizes = (files.size_in_bytes(df.sparkSession, unquote(path)) for path in paths)
    return (
        len(paths) <= _COUNTED_FILES
        and sum(sizes) <= _COUNTED_BYTES
        and multiplier * df.count() <= ROWS_PER_TASK
    )


def split_hot_keys(df: DataFrame, by: Sequence[str]) -> HotKeySplit | None:
    """Separate hot-key rows from the rest without a shuffle; return None if there are no hot keys.

    Hot keys are detected from a small random sample. Sampling only affects how rows are routed: none are dropped.
    """
    fraction = min(_PROBES_PER_HOT_KEY / ROWS_PER_TASK, 1.0)
    sample_counts = df.sample(fraction, SEED).groupBy(*by).count()
    hot_keys = materialize_with_size(
        sample_counts.filter(col("count") > fraction * ROWS_PER_TASK / 2).select(*by)
    )
    if not hot_keys.n_rows:
        return None
    keys = hot_keys.join_side
    return HotKeySplit(
        keys,
        null_safe_join(df, keys, by, "left_semi"),
        null_safe_join(df, keys, by, "left_anti"),
    )
