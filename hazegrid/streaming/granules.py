"""Streaming ingestion of satellite granules."""

from pyspark.sql import DataFrame, SparkSession

from hazegrid.domain import SCAN_DATE
from hazegrid.sources import landing
from hazegrid.sources.inputs import read_input_stream, read_input
from hazegrid.sources.rasters import RASTER_EXTENSION, check_rasters, raster_to_rows
from hazegrid.storage.workspace import Workspace
from hazegrid.streaming.runner import AVAILABLE_NOW, Pace, run_streams


def stream_ingest_granules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Flatten incoming granules that are not in the ingest log into a date-partitioned table.

    Spark's file sink commits each batch exactly once, for both the output and quarantine tables. The output
    is append-only, so its parent directory ``live`` can be used as the input to ``stream_daily_aod``.
    """
    workspace = Workspace(spark, output_dir)
    stream_df = read_input_stream(
        spark, input_dir, "aod_granules", pace.files_per_batch
    )
    rasters_df = landing.with_extension(stream_df, RASTER_EXTENSION)
    checked_df = check_rasters(
        landing.new_granules(rasters_df, read_input(spark, input_dir, "ingest_log"))
    )
    observations_df = raster_to_rows(landing.accepted(checked_df))
    table_path = workspace.path("live", "aod_obs")
    rejected_df = landing.rejected(checked_df)
    quarantine_path = workspace.path("quarantine", "aod_granules_live")
    run_streams(
        workspace,
        pace,
        aod_obs_live=observations_df.writeStream.format("parquet")
        .partitionBy(SCAN_DATE)
        .option("path", table_path),
        aod_quarantine=rejected_df.writeStream.format("parquet").option(
            "path", quarantine_path
        ),
    )
    return spark.read.schema(observations_df.schema).parquet(table_path).drop(SCAN_DATE)
