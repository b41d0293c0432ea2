"""List and read files as DataFrames. Spark's file sources skip empty files and names starting with ``_`` or ``.``.

Executors list one directory level at a time and open files through Arrow, on any file system it supports.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegrid.operators.joins import union_by_name
from hazegrid.storage import files
from hazegrid.storage.scratch import materialize

_LISTING_SCHEMA = "path string, modified long, n_bytes long, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024 * 1024
_BYTES_PER_TASK = 128 * 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with their relative ``path``, ``arrived_at`` and ``n_bytes``.

    The listing is materialized, so it stays stable as new files arrive. A missing directory yields no rows.
    """
    uri = files.uri(spark, root)
    schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        entries = (
            (
                f"{folder}{entry.base_name}",
                (entry.mtime_ns or 0) // 1000,
                entry.size,
                not entry.is_file,
            )
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    levels = []
    folders = spark.range(0, 1, 1, 1).select(lit("").alias("folder"))
    while n_folders := folders.count():
        repartitioned_df = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        levels.append(
            materialize(repartitioned_df.mapInArrow(list_folders, _LISTING_SCHEMA))
        )
        folders = (
            levels[-1]
            .where("is_folder")
            .select(concat("path", lit("/")).alias("folder"))
        )
    arrived_at = lit("1970-01-01").cast("timestamp_ntz") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * col("modified")
    return (
        union_by_name(*levels)
        .where(~col("is_folder"))
        .select("path", arrived_at.alias("arrived_at"), "n_bytes")
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column to ``listing``, a subset of the ``list_files`` result for ``root``."""
    spark = listing.sparkSession
    uri = files.uri(spark, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    n_bytes = listing.agg(F.sum("n_bytes")).first()[0] or 0
    repartitioned_df = listing.repartition(
        max(n_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism), "path"
    )
    return repartitioned_df.mapInArrow(
        read_batches, StructType([*listing.schema]).add("content", "binary")
    )
