"""The first ingestion step: load raw files from download directories into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import MET_VARIABLES, POSITION
from hazegrid.functions.timestamps import base_name
from hazegrid.operators.joins import union_by_name
from hazegrid.sources import decoding, landing
from hazegrid.sources.cubes import CUBE_EXTENSION
from hazegrid.sources.feeds import (
    LOADED,
    QUARANTINED,
    SATELLITE,
    WEATHER,
    Feed,
    load_new_files,
)
from hazegrid.sources.listing import list_files, read_files
from hazegrid.sources.rasters import RASTER_EXTENSION
from hazegrid.sources.schemas import INPUT_SCHEMAS
from hazegrid.storage import files
from hazegrid.storage.file_log import FileLog
from hazegrid.storage.scratch import materialize
from hazegrid.storage.workspace import Workspace


def open_downloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    raster_decoder: decoding.Decoder = decoding.decode_hdf5,
    cube_decoder: decoding.Decoder = decoding.decode_netcdf,
) -> DataFrame:
    """Load downloaded rasters, cubes, CSV uploads and boundaries into input tables, and return the file counts."""
    workspace = Workspace(spark, output_dir)
    listing = list_files(spark, input_dir)
    rasters, cubes = (
        read_files(landing.with_extension(listing, ext), input_dir)
        for ext in (RASTER_EXTENSION, CUBE_EXTENSION)
    )
    decoded = {
        "aod_granules": materialize(
            decoding.add_rejection_reason(
                decoding.decode_granules(rasters, raster_decoder)
            )
        ),
        "met_granules": materialize(
            decoding.add_rejection_reason(decoding.decode_cubes(cubes, cube_decoder))
        ),
    }
    workspace.write(
        "corrupt_files", union_by_name(*map(landing.rejected, decoded.values()))
    )

    boundaries = landing.read_texts(
        listing.filter(col("path").rlike(r"\.geo\.?json\z")), input_dir
    )
    tables = {
        **{name: landing.accepted(granules) for name, granules in decoded.items()},
        "ground_files": landing.read_texts(
            landing.with_extension(listing, ".csv"), input_dir
        ),
        "boundaries": boundaries.select(
            base_name("path").alias("boundary_name"), col("content").alias("geojson")
        ),
    }
    for name, df in tables.items():
        workspace.write(
            name,
            df.select(
                *(col(field.name).cast(field.dataType) for field in INPUT_SCHEMAS[name])
            ),
        )
    return workspace.write("inventory", landing.inventory(listing))


def ingest_download_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    raster_decoder: decoding.Decoder = decoding.decode_grid,
    cube_decoder: decoding.Decoder = decoding.decode_cube,
    raster_extension: str = decoding.GRID_EXTENSION,
    cube_extension: str = decoding.RAW_CUBE_EXTENSION,
) -> DataFrame:
    """Load the raw files under ``aod`` and ``met`` into tables partitioned by day, reporting every file's status.

    Returns the stored rows as 'loaded', plus one row per file that produced none. Its ``status`` is 'ignored' for an
    unexpected extension, the decoder's error, 'bad_granule' if it cannot be flattened, or otherwise 'no_rows'.
    """
    workspace = Workspace(spark, output_dir)
    decoders = {
        SATELLITE._replace(extension=raster_extension): partial(
            decoding.decode_granules, decoder=raster_decoder
        ),
        WEATHER._replace(extension=cube_extension): partial(
            decoding.decode_cubes, decoder=cube_decoder
        ),
    }
    tasks = {
        feed.name: partial(_load_folder, workspace, input_dir, feed, decode)
        for feed, decode in decoders.items()
    }
    satellite, weather = run_concurrently(spark, tasks).values()
    combined = satellite.unionByName(weather, allowMissingColumns=True)
    return combined.select(
        "source_name", "path", "status", "obs_time", *POSITION, "aod", *MET_VARIABLES
    )


def _load_folder(
    workspace: Workspace, input_dir: str, feed: Feed, decode: Callable[..., DataFrame]
) -> DataFrame:
    root = files.join(input_dir, feed.name)
    listing = list_files(workspace.spark, root)
    n_files, n_empty = listing.agg(count("*"), count_if(col("n_bytes") == 0)).first()
    workspace.report(f"{feed.name}_downloads", n_files=n_files, n_empty=n_empty)

    loaded = load_new_files(
        workspace, feed, listing, lambda new_files: decode(read_files(new_files, root))
    ).read()
    files_without_rows = listing.select("path").join(
        loaded.select("path").distinct(), "path", "left_anti"
    )
    statuses = files_without_rows.join(
        FileLog(workspace, feed.table).statuses(), "path", "left"
    ).fillna("ignored")
    statuses = statuses.replace(
        {LOADED: "no_rows", QUARANTINED: "bad_granule"}, subset=["status"]
    )
    combined = loaded.withColumn("status", lit(LOADED)).unionByName(
        statuses, allowMissingColumns=True
    )
    return combined.withColumn("source_name", lit(feed.name))
