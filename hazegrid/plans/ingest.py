"""File ingestion jobs. Invalid files and lines are written to a table under ``quarantine`` and never fail a job.

Loads are incremental: files are tracked under ``file_log``, and a rerun reads only new or redelivered files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
)

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import DATE, SCAN_DATE, STATION, TARGET
from hazegrid.operators.joins import union_by_name
from hazegrid.sources import decoding, landing
from hazegrid.sources.feeds import (
    GROUND,
    QUARANTINED,
    SATELLITE,
    WEATHER,
    Feed,
    load_new_files,
)
from hazegrid.sources.inputs import read_input
from hazegrid.sources.rasters import RASTER_EXTENSION
from hazegrid.storage.file_log import FileLog
from hazegrid.storage.scratch import materialize_with_size
from hazegrid.storage.workspace import Workspace

_SKIPPED = "skipped"


def _ingest(workspace: Workspace, input_dir: str, feed: Feed) -> DataFrame:
    table = load_new_files(
        workspace, feed, read_input(workspace.spark, input_dir, feed.delivery)
    )
    return table.read().drop(feed.partition_by)


def ingest_aod_granules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten satellite rasters into one row per scan and pixel in the study area, partitioned by day."""
    return _ingest(Workspace(spark, output_dir), input_dir, SATELLITE)


def ingest_met_granules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten weather cubes into one row per hour and grid node, partitioned by day."""
    return _ingest(Workspace(spark, output_dir), input_dir, WEATHER)


def ingest_ground_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ground monitor CSV files with varying headers into one typed table, partitioned by month."""
    workspace = Workspace(spark, output_dir)
    readings = _ingest(workspace, input_dir, GROUND).drop("received_at")
    summary = readings.agg(
        count("*").alias("n_rows"),
        count_distinct(STATION).alias("n_stations"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        avg(isnull(TARGET).cast("int")).alias("pm25_missing_share"),
    )
    workspace.report("ground_readings", **summary.first().asDict())
    return readings


def load_new_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load satellite, weather and ground files, and return an audit row for each delivered file.

    The status is 'ignored' (unsupported extension), 'skipped' (loaded elsewhere according to ``ingest_log``),
    'quarantined' or 'loaded'. Each path is loaded at most once. Counts and dates are computed from the stored rows.
    """
    workspace = Workspace(spark, output_dir)
    _backfill_load_log(
        FileLog(workspace, SATELLITE.table), read_input(spark, input_dir, "ingest_log")
    )
    tasks = {
        feed.name: partial(_load_and_audit, workspace, input_dir, feed)
        for feed in (SATELLITE, WEATHER, GROUND)
    }
    return union_by_name(*run_concurrently(spark, tasks).values())


def _backfill_load_log(file_log: FileLog, ingest_log: DataFrame) -> None:
    previous_loads = ingest_log.groupBy("path").agg(
        F.min("loaded_at").alias("arrived_at")
    )
    untracked = materialize_with_size(
        previous_loads.join(file_log.statuses(), "path", "left_anti")
    )
    if untracked.n_rows:
        file_log.record(untracked.rows.withColumn("status", lit(_SKIPPED)))


def _load_and_audit(workspace: Workspace, input_dir: str, feed: Feed) -> DataFrame:
    file_log = FileLog(workspace, feed.table)
    delivered = read_input(workspace.spark, input_dir, feed.delivery)
    processed = materialize_with_size(
        file_log.statuses().filter(col("status") != QUARANTINED).select("path")
    )
    records = load_new_files(
        workspace, feed, delivered.join(processed.join_side, "path", "left_anti")
    ).read()

    date_col = DATE if DATE in records.columns else SCAN_DATE
    file_stats = records.groupBy("path").agg(
        count("*").alias("n_rows"),
        count_if(isnull(feed.main_value)).alias("n_missing"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    status = when(col("path").endswith(feed.extension), col("status")).otherwise(
        "ignored"
    )
    file_statuses = (
        delivered.select("path")
        .join(file_log.statuses(), "path", "left")
        .withColumn("status", status)
    )
    audit = file_statuses.join(file_stats, "path", "left").fillna(
        0, ["n_rows", "n_missing"]
    )
    return audit.select(lit(feed.name).alias("source_name"), "*")


def _decode_table(
    workspace: Workspace, table_name: str, source_name: str, decoded: DataFrame
) -> DataFrame:
    granules = workspace.write(table_name, decoded.drop("arrived_at"))
    workspace.write(
        f"quarantine/{source_name}",
        landing.rejected(decoding.add_rejection_reason(granules)),
    )
    return granules


def decode_raster_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    decoder: decoding.Decoder = decoding.decode_grid,
    extension: str = decoding.GRID_EXTENSION,
) -> DataFrame:
    """Decode raw raster files into axes and values; corrupt files get an error status."""
    raw_files = landing.with_extension(
        read_input(spark, input_dir, "raster_files"), extension
    )
    decoded = decoding.decode_granules(raw_files, decoder)
    return _decode_table(
        Workspace(spark, output_dir), "decoded_rasters", "raster_files", decoded
    )


def decode_cube_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    decoder: decoding.Decoder = decoding.decode_cube,
    extension: str = decoding.RAW_CUBE_EXTENSION,
) -> DataFrame:
    """Decode raw weather files into time units, axes and seven variables; corrupt files get an error status."""
    raw_files = landing.with_extension(
        read_input(spark, input_dir, "cube_files"), extension
    )
    decoded = decoding.decode_cubes(raw_files, decoder)
    return _decode_table(
        Workspace(spark, output_dir), "decoded_cubes", "cube_files", decoded
    )


def inventory_raw_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and total bytes of downloaded files by folder and extension."""
    raw_files = read_input(spark, input_dir, "raster_files")
    return landing.inventory(raw_files.withColumn("n_bytes", octet_length("content")))


def find_new_granules(spark: SparkSession, input_dir: str) -> DataFrame:
    """List satellite files that are not in the ingest log, so a restarted load can skip those already ingested."""
    delivered = landing.with_extension(
        read_input(spark, input_dir, "aod_granules"), RASTER_EXTENSION
    )
    return landing.new_granules(
        delivered.select("path", "arrived_at"),
        read_input(spark, input_dir, "ingest_log"),
    )
