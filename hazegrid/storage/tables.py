"""Parquet and CSV sinks. Each writer function overwrites its table and returns a DataFrame that reads it back."""

from collections.abc import Collection, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, struct
from pyspark.sql.types import StructType

from hazegrid.functions.timestamps import date_in_dates
from hazegrid.storage import files
from hazegrid.storage.scratch import materialize, materialize_with_size

# A partition is compacted once it has this many more files than expected for its size.
MAX_SMALL_FILES = 16
_SMALL_FILE_BYTES = 8 * 1024 * 1024

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows (e.g. one per model) and the DDL string ``columns``."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, map(list, zip(*rows))))), schema
    ).coalesce(1)


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` so each output partition gets few files. Skewed keys are split across tasks."""
    return df.hint("rebalance", *columns)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``partition_by``."""
    writer = (
        cluster_by(df, partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a directory of CSV files with headers. Sort order is preserved across files in file name order."""
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    # A non-empty nullValue distinguishes quoted empty strings from missing values.
    reader = df.sparkSession.read.schema(df.schema).options(
        **CSV_DIALECT, multiLine=True, nullValue="\0"
    )
    return reader.csv(path)


class DatePartitionedTable:
    """A date-partitioned Parquet table with partition-level updates.

    Each revision is first staged next to the table. Files for append-only partitions are then moved in, so they
    are written only once. A partition with replaced rows or too many small files is staged in full and overwritten
    from there. An interrupted publish is completed on the next access. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._created_marker = files.join(path, "_CREATED")
        self._revision_path = f"{path}.revision"
        self._revision_marker = files.join(self._revision_path, "_STATE")

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return files.exists(self.spark, self._created_marker)

    def create(self, rows: DataFrame) -> None:
        """Run a full load. Like the other write methods, this does not repartition ``rows``; see ``cluster_by``."""
        if files.exists(self.spark, self._revision_marker):
            files.write_json(self.spark, self._revision_marker, "obsolete")
        self._overwrite(rows, self.path, "static")
        files.write_json(self.spark, self._created_marker, self.schema.names)

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only ``partitions`` without listing the rest. Returns no rows before the initial load."""
        if not self.exists():
            return self._read(self.path, [])
        self.publish_revision()
        return self._read(self.path, partitions)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[Column | str],
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same ``key`` in the affected partitions.

        If the table does not exist yet, it is seeded with the ``initial`` rows in the same write.
        """
        if not self.exists():
            if initial is not None:
                rows = materialize(rows)
                rows = cluster_by(
                    _split_by_changed_keys(initial, rows, key)[1].unionByName(rows),
                    self.partition_by,
                )
            self.create(rows)
            return
        self.publish_revision()
        self._overwrite(rows, self._revision_path, "static")
        replaced_dates = set()
        if overlapping_dates := self._dates_in(self._revision_path) & self._dates_in(
            self.path
        ):
            outdated_df, unchanged_df = _split_by_changed_keys(
                self._read(self.path, overlapping_dates),
                self._read(self._revision_path, overlapping_dates),
                key,
            )
            replaced_dates = {
                *distinct_dates(outdated_df, self.partition_by),
                *filter(self._is_splintered, overlapping_dates),
            }
        if replaced_dates:
            unchanged_df = cluster_by(
                unchanged_df.filter(date_in_dates(self.partition_by, replaced_dates)),
                self.partition_by,
            )
            unchanged_df.write.mode("append").partitionBy(self.partition_by).parquet(
                self._revision_path
            )
        files.write_json(
            self.spark, self._revision_marker, {"replaces": sorted(replaced_dates)}
        )
        self.publish_revision()

    def rewrite(self, rows: DataFrame, partitions: Collection[date]) -> None:
        """Overwrite ``partitions`` with ``rows`` in a single write.

        Use only for tables that can be recomputed: if interrupted, the same partitions must be rewritten.
        """
        old_files = set(self.read(partitions).inputFiles())
        self._overwrite(rows, self.path, "dynamic")
        if not old_files:
            return
        for partition_dir in {
            file.split("/")[-2]
            for file in old_files.intersection(self.read(partitions).inputFiles())
        }:
            write_table(
                self.read([]).drop(self.partition_by),
                files.join(self.path, partition_dir),
            )

    def _overwrite(self, rows: DataFrame, path: str, mode: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            self.partition_by
        ).parquet(path)

    def _folder(self, path: str, day: date) -> str:
        return files.join(path, f"{self.partition_by}={day}")

    def _dates_in(self, path: str) -> set[date]:
        partition_specs = (
            name.partition("=") for name in files.names_in(self.spark, path)
        )
        return {
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == self.partition_by
        }

    def _read(self, path: str, partitions: Collection[date] | None) -> DataFrame:
        paths = [path]
        if partitions is not None:
            existing_dates = self._dates_in(path)
            if existing_dates.isdisjoint(partitions):
                return self.spark.createDataFrame([], self.schema).limit(0)
            if not existing_dates.issubset(partitions):
                paths = [
                    self._folder(path, day)
                    for day in sorted(existing_dates.intersection(partitions))
                ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _is_splintered(self, day: date) -> bool:
        n_files, n_bytes = files.file_count_and_bytes(
            self.spark, self._folder(self.path, day)
        )
        return n_files >= MAX_SMALL_FILES + n_bytes // _SMALL_FILE_BYTES

    def publish_revision(self) -> None:
        """Commit a fully staged revision to the table. No-op if none is pending."""
        state = files.read_json(self.spark, self._revision_marker)
        if not isinstance(state, dict):
            return
        if replaced_dates := set(map(date.fromisoformat, state["replaces"])):
            staged_df = cluster_by(
                self._read(self._revision_path, replaced_dates), self.partition_by
            )
            self._overwrite(staged_df, self.path, "dynamic")
        existing_dates = self._dates_in(self.path)
        for day in self._dates_in(self._revision_path) - replaced_dates:
            source = self._folder(self._revision_path, day)
            target = self._folder(self.path, day)
            if day not in existing_dates:
                files.move(self.spark, source, target)
                continue
            for name in files.names_in(self.spark, source):
                files.move(
                    self.spark, files.join(source, name), files.join(target, name)
                )
        files.write_json(self.spark, self._revision_marker, "published")


def _split_by_changed_keys(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing_df`` into rows whose key appears in ``updates_df`` and rows whose key does not.

    A small key set is broadcast to avoid shuffling the existing rows. For a large one, Spark splits skewed join keys.
    """
    join_key = struct(*key).alias("_key")
    keyed_df = existing_df.select("*", join_key)
    changed_keys = materialize_with_size(
        updates_df.select(join_key).distinct()
    ).join_side
    outdated_df, unchanged_df = (
        keyed_df.join(changed_keys, "_key", how).drop("_key")
        for how in ("left_semi", "left_anti")
    )
    return outdated_df, unchanged_df


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the distinct dates in ``column``, ascending. Dates have low cardinality, so collecting is safe."""
    return sorted(df.agg(collect_set(column)).first()[0])
