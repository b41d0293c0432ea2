"""Incremental builds of date-partitioned derived tables, so a new day does not reprocess the full history."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    window,
    xxhash64,
)
from pyspark.sql.types import StructType

from hazegrid.domain import DATE
from hazegrid.functions.timestamps import to_utc_date, timestamp_in_dates, date_in_dates
from hazegrid.storage import files
from hazegrid.storage.scratch import materialize, scratch_scope
from hazegrid.storage.tables import DatePartitionedTable
from hazegrid.storage.workspace import Workspace, fingerprint

log = logging.getLogger(__name__)

# Days built per batch. An interrupted run loses at most this many days of progress in a stage.
DAYS_PER_STEP_SETTING = "spark.hazegrid.daysPerStep"
# Strictly time-ordered files yield one (split, date) pair per day plus one per file. Late rows add a few more.
_MAX_DAY_ORDERED_SPLITS = 4


class DailyDataset(NamedTuple):
    """A dataset that can be ``read`` in full or by date, with a per-day version that changes with that day's rows.

    ``in_day_order`` means the rows are clustered by date: each task reads few days, or few tasks read each day.
    """

    read: Callable[..., DataFrame]
    versions: Mapping[date, str]
    in_day_order: bool = True

    def versions_with(self, shared_version: str) -> dict[date, str]:
        """Combine each day's version with the version of a dependency shared by all days."""
        return {
            day: fingerprint(version, shared_version)
            for day, version in self.versions.items()
        }


def _checksum_agg(*columns: Column | str) -> Column:
    """Build an order-independent checksum aggregate that is sensitive to duplicate rows."""
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")).cast(
        "string"
    )


def _file_id() -> Column:
    metadata_columns = (
        f"_metadata.{name}"
        for name in ("file_path", "file_size", "file_modification_time")
    )
    return xxhash64(*metadata_columns).alias("file")


def _get_file_split_dates(df: DataFrame, time_column: str) -> DataFrame:
    """Return one (file, date) row for each distinct date in each file split."""
    # A window start is plain arithmetic, whereas casting to date needs a calendar conversion for every row.
    day_start = window(time_column, "1 day")["start"].alias("midnight")
    splits_df = df.select(_file_id(), "_metadata.file_block_start", time_column).select(
        "file", "file_block_start", day_start
    )
    return splits_df.distinct().select("file", to_utc_date("midnight").alias(DATE))


def _fill_date_gaps(
    days: Collection[date], days_with_data: Collection[date]
) -> set[date]:
    """Fill the gaps in ``days`` that contain none of ``days_with_data``, to reduce the number of date ranges."""
    expanded_days = set(days)
    for prev_day, next_day in pairwise(sorted(expanded_days)):
        gap = {prev_day + timedelta(n) for n in range(1, (next_day - prev_day).days)}
        if not any(day in days_with_data for day in gap):
            expanded_days |= gap
    return expanded_days


def _list_files(workspace: Workspace, path: str) -> DataFrame:
    return (
        workspace.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )


def compute_content_version(df: DataFrame) -> str:
    """Compute a content hash of ``df``."""
    return fingerprint(df.agg(_checksum_agg(*df.columns)).first()[0])


def compute_daily_versions(df: DataFrame) -> dict[date, str]:
    """Compute a content hash for each date in ``df``."""
    return dict(df.groupBy(DATE).agg(_checksum_agg(*df.columns)).collect())


def daily_dataset_from_table(
    workspace: Workspace, table: DatePartitionedTable, columns: Sequence[str]
) -> DailyDataset:
    """Create a dataset from ``columns`` of ``table``, versioned by each partition's files without scanning rows."""
    table.publish_revision()
    day = regexp_extract("path", r"=([^/=]+)/[^/]+\z", 1).cast("date")
    checksums = (
        _list_files(workspace, table.path)
        .groupBy(day)
        .agg(_checksum_agg("path", "length"))
        .collect()
    )
    return DailyDataset(
        lambda days=None: table.read(days).select(*columns),
        {day: fingerprint(checksum) for day, checksum in checksums},
    )


def daily_dataset_from_files(
    workspace: Workspace, name: str, path: str, df: DataFrame, time_column: str
) -> DailyDataset:
    """Create a dataset from ``df``, versioning each day by the files that contain it.

    ``df`` reads the Parquet files at ``path``, which may have any layout. The workspace keeps an index of the
    ``time_column`` dates in each file. Files older than the oldest unindexed file are not rescanned, and reading
    specific days skips files older than the oldest file containing any of them.
    """
    mtime = col("_metadata.file_modification_time")
    listing = _list_files(workspace, path).select(
        _file_id(), unix_micros(mtime).alias("modified")
    )

    def read_modified_since(min_mtime: int | None) -> DataFrame:
        return df.filter(mtime >= timestamp_micros(lit(min_mtime).cast("long")))

    def update_file_index() -> DataFrame:
        indexed_files = workspace.finished_stage(f"{name}_files")
        if indexed_files is None:
            return listing.join(_get_file_split_dates(df, time_column), "file", "left")
        indexed_files = materialize(indexed_files.join(listing, "file", "left_semi"))
        new_files = listing.join(indexed_files, "file", "left_anti")
        file_dates = _get_file_split_dates(
            read_modified_since(new_files.agg(F.min("modified")).first()[0]),
            time_column,
        )
        return new_files.join(file_dates, "file", "left").unionByName(indexed_files)

    file_index = workspace.stage(
        f"{name}_files", compute_content_version(listing), update_file_index
    )
    daily_stats = (
        file_index.dropna()
        .distinct()
        .groupBy(DATE)
        .agg(_checksum_agg("file"), F.min("modified"))
        .collect()
    )
    min_mtimes = {day: micros for day, _, micros in daily_stats}
    n_split_dates, n_files = file_index.agg(count(DATE), count_distinct("file")).first()

    def read(days: Collection[date] | None = None) -> DataFrame:
        if days is None or min_mtimes.keys() <= set(days):
            return df
        recent_df = read_modified_since(
            min((min_mtimes[day] for day in days if day in min_mtimes), default=None)
        )
        return recent_df.filter(
            timestamp_in_dates(time_column, _fill_date_gaps(days, min_mtimes))
        )

    versions = {day: fingerprint(checksum) for day, checksum, _ in daily_stats}
    return DailyDataset(
        read,
        versions,
        n_split_dates <= _MAX_DAY_ORDERED_SPLITS * (len(versions) + n_files),
    )


def stage_by_day(
    workspace: Workspace,
    name: str,
    versions: Mapping[date, str],
    build: Callable[[Sequence[date]], DataFrame],
) -> DailyDataset:
    """Rebuild the missing or stale partitions of table ``name`` with ``build`` and return it as a dataset.

    Partitions that no longer have a version are emptied. Each day is marked unfinished before its partition is
    rewritten and gets its version afterwards, so partial writes are never reused. A table with missing files is
    rebuilt in full.
    """
    spark = workspace.spark
    marker_path = workspace.path(name, "_DAYS")
    state = files.read_json(spark, marker_path) if workspace.resume else None
    table = state and workspace.dated_table(
        name, StructType.fromJson(state["schema"]), DATE
    )
    stored_df = table and table.read()
    if table and state["n_files"] not in (None, len(stored_df.inputFiles())):
        table = None
    built_versions = dict(state["days"]) if table else {}

    def save_state(n_files: int | None = None) -> None:
        files.write_json(
            spark,
            marker_path,
            {
                "days": built_versions,
                "n_files": n_files,
                "schema": table.schema.jsonValue(),
            },
        )

    def rebuild_partitions(days: Sequence[date]) -> DatePartitionedTable:
        df = build(days)
        if table is None:
            new_table = workspace.dated_table(name, df.schema, DATE)
            new_table.create(df)
            return new_table
        built_versions.update(dict.fromkeys(map(str, days), "unfinished"))
        save_state()
        table.rewrite(df, days)
        return table

    known_days = {*versions, *map(date.fromisoformat, built_versions)}
    stale_days = sorted(
        day for day in known_days if built_versions.get(str(day)) != versions.get(day)
    )
    log.info("%s: %d of %d days to build", name, len(stale_days), len(versions))
    if stale_days or table is None:
        for days in list(
            batched(stale_days, int(spark.conf.get(DAYS_PER_STEP_SETTING, "366")))
        ) or [()]:
            with scratch_scope():
                table = rebuild_partitions(days)
            built_versions.update({str(day): versions.get(day) for day in days})
            save_state()
        stored_df = table.read()
        save_state(len(stored_df.inputFiles()))

    def read(days: Collection[date] | None = None) -> DataFrame:
        return (
            stored_df
            if days is None or versions.keys() <= set(days)
            else stored_df.filter(date_in_dates(DATE, days))
        )

    return DailyDataset(read, versions)
