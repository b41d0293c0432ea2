"""Intermediate tables in the cluster's shared directory.

A materialized table survives executor loss, truncates the lineage, supports column pruning and has
a known size, which determines whether it can be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from hazegrid.concurrency import run_concurrently
from hazegrid.storage import files

BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar("scratch_scope")


class Measured(NamedTuple):
    """A materialized table and its size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, path: str) -> "Measured":
        """Measure the Parquet table at ``path`` from file metadata. ``rows`` must read that table."""
        return cls(rows, rows.count(), files.size_in_bytes(rows.sparkSession, path))

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limits."""
        return self.n_rows <= BROADCAST_MAX_ROWS and self.n_bytes <= BROADCAST_MAX_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast hint if small, otherwise a sort-merge join hint.

        The merge hint stops Spark from auto-broadcasting a large table that compresses well.
        """
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazegrid-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit, so they do not accumulate during long runs."""
    temp_folders: list[files.TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = files.TemporaryFolder(
        spark, files.join(get_shared_folder(spark), "hazegrid-scratch")
    )
    _scope.get([]).append(folder)
    return folder.path


def _write_to_scratch(df: DataFrame) -> tuple[DataFrame, str]:
    path = create_scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. Valid until the ``scratch_scope`` or application exits."""
    return _write_to_scratch(df)[0]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    actions = {index: partial(materialize, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize ``df`` and return it with its row count and size in bytes."""
    return Measured.of(*_write_to_scratch(df))


@contextmanager
def cached(df: DataFrame, on_disk: bool = False) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of the context. Lost partitions are recomputed."""
    df.persist(
        StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield df
    finally:
        df.unpersist()
