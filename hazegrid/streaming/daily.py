"""Incrementally update the daily grids from streaming observations, including arbitrarily late data.

A watermark would drop late scans, and without one Spark's state store would retain every grid-day
indefinitely. State is therefore stored in a journal table: each micro-batch adds its partial aggregates, and
only the affected grid-days are recomputed. Nothing is held in memory between batches. The journal is
partitioned by day and compacted as batches add files. A replayed batch overwrites its own entries.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import AOD_VALUES, DATE, GRID_KEY, WEATHER_MEASURES
from hazegrid.operators.daily import (
    daily_met_partials,
    merge_met_partials,
    pixel_day_values,
    summarize_pixel_days,
)
from hazegrid.operators.filters import non_finite_to_null, filter_valid_retrievals
from hazegrid.operators.joins import null_safe_join
from hazegrid.sources.inputs import read_input_stream
from hazegrid.sources.schemas import COUNT, DAY, NUMBER, build_schema
from hazegrid.storage.scratch import materialize, scratch_scope
from hazegrid.storage.tables import DatePartitionedTable, cluster_by, distinct_dates
from hazegrid.storage.workspace import Workspace
from hazegrid.streaming.runner import AVAILABLE_NOW, Pace, run_streams

_KEY_TYPES = {"lat_round": NUMBER, "lon_round": NUMBER, DATE: DAY}


class _StreamingGrid(NamedTuple):
    """A daily grid's table name and schema, with its partial (per-batch) and final aggregation functions."""

    name: str
    schema: StructType
    contribute: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]


_DAILY_AOD_GRID = _StreamingGrid(
    name="aod_daily_live",
    schema=build_schema(
        **_KEY_TYPES,
        **dict.fromkeys(AOD_VALUES, NUMBER),
        aod_count=COUNT,
        aod_coverage=NUMBER,
    ),
    contribute=pixel_day_values,
    summarize=summarize_pixel_days,
)
_DAILY_MET_GRID = _StreamingGrid(
    name="met_daily_live",
    schema=build_schema(**_KEY_TYPES, **dict.fromkeys(WEATHER_MEASURES, NUMBER)),
    contribute=daily_met_partials,
    summarize=merge_met_partials,
)


def _read_prior_contributions(
    journal: DatePartitionedTable, partials_df: DataFrame, batch_id: int
) -> DataFrame:
    """Read prior batches' partial aggregates for this batch's grid-days, listing only the matching date partitions."""
    if batch_id == 0:
        return partials_df.limit(0)
    prior_df = (
        journal.read(distinct_dates(partials_df, DATE))
        .filter(col("batch") < batch_id)
        .drop("batch")
    )
    return materialize(
        null_safe_join(
            prior_df, partials_df.select(*GRID_KEY).distinct(), GRID_KEY, "left_semi"
        )
    )


def _run_grid_stream(
    grid: _StreamingGrid, stream_df: DataFrame, workspace: Workspace, pace: Pace
) -> DataFrame:
    table = workspace.dated_table(grid.name, grid.schema, DATE)
    journal_schema = StructType(
        [*grid.contribute(stream_df).schema, *build_schema(batch=COUNT)]
    )
    journal = workspace.dated_table(f"{grid.name}_journal", journal_schema, DATE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            partials_df = materialize(grid.contribute(batch_df))
            prior_df = _read_prior_contributions(journal, partials_df, batch_id)
            updates_df = grid.summarize(partials_df.unionByName(prior_df))
            journal_df = partials_df.withColumn("batch", lit(batch_id).cast("bigint"))
            writes = {
                "journal": lambda: journal.upsert(
                    cluster_by(journal_df, DATE), ["batch"]
                ),
                "table": lambda: table.upsert(
                    cluster_by(updates_df.select(*grid.schema.names), DATE), GRID_KEY
                ),
            }
            run_concurrently(batch_df.sparkSession, writes)

    run_streams(
        workspace,
        pace,
        **{grid.name: stream_df.writeStream.foreachBatch(process_batch)},
    )
    return table.read()


def stream_daily_aod(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily AOD grid. The journal stores every valid value to compute an exact quartile."""
    retrievals_df = filter_valid_retrievals(
        read_input_stream(spark, input_dir, "aod_obs", pace.files_per_batch)
    )
    return _run_grid_stream(
        _DAILY_AOD_GRID, retrievals_df, Workspace(spark, output_dir), pace
    )


def stream_daily_met(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the daily weather grid. The journal stores only sums, counts and min/max per node-day."""
    hourly_df = non_finite_to_null(
        read_input_stream(spark, input_dir, "met_hourly", pace.files_per_batch)
    )
    return _run_grid_stream(
        _DAILY_MET_GRID, hourly_df, Workspace(spark, output_dir), pace
    )
