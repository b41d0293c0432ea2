"""Incrementally update PM2.5 lag features from out-of-order readings and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, trunc, when

from hazegrid.domain import DATE, MONTH_START, PANEL_KEY, STATION, TARGET
from hazegrid.functions.timestamps import month_start
from hazegrid.operators.filters import drop_missing, non_finite_to_null
from hazegrid.operators.history import (
    SHORT_HISTORY,
    SHORT_HISTORY_ROWS,
    short_pm25_history,
    station_window,
)
from hazegrid.operators.joins import latest_per_key
from hazegrid.sources.inputs import read_input_stream
from hazegrid.sources.schemas import COUNT, DAY, NUMBER, TEXT, TIME, build_schema
from hazegrid.storage.scratch import materialize, materialize_with_size, scratch_scope
from hazegrid.storage.tables import DatePartitionedTable, cluster_by, distinct_dates
from hazegrid.storage.workspace import Workspace
from hazegrid.streaming.runner import AVAILABLE_NOW, Pace, run_streams

_READING_COLUMNS = (*PANEL_KEY, TARGET, "received_at")
_LAGS_SCHEMA = build_schema(
    station_name=TEXT,
    obs_date=DAY,
    pm25=NUMBER,
    received_at=TIME,
    **dict.fromkeys(SHORT_HISTORY, NUMBER),
    obs_month=DAY,
)
_STATION_MONTH_KEY = [STATION, MONTH_START]
_MONTHLY_COUNTS_SCHEMA = build_schema(
    station_name=TEXT, obs_month=DAY, n_readings=COUNT, obs_year=DAY
)


def _find_neighboring_months(counts_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the station-months with incoming data, plus enough months on each side to cover seven readings."""
    incoming_months_df = incoming_df.select(
        STATION, month_start(DATE).alias(MONTH_START), lit(True).alias("has_arrival")
    )
    station_counts_df = counts_df.join(incoming_months_df, STATION, "left_semi").select(
        *_STATION_MONTH_KEY, "n_readings"
    )
    months_df = station_counts_df.join(
        incoming_months_df.distinct(), _STATION_MONTH_KEY, "full"
    ).fillna({"n_readings": 0})

    month_window = Window.partitionBy(STATION).orderBy(MONTH_START)
    end_offset = col("end")
    start_offset = col("end") - col("n_readings")
    prev_incoming_end = F.max(when(col("has_arrival"), end_offset)).over(month_window)
    next_incoming_start = F.min(when(col("has_arrival"), start_offset)).over(
        month_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    cumulative_df = months_df.withColumn("end", F.sum("n_readings").over(month_window))
    gaps_df = cumulative_df.withColumn(
        "n_between",
        least(start_offset - prev_incoming_end, next_incoming_start - end_offset),
    )
    return gaps_df.filter(col("n_between") < SHORT_HISTORY_ROWS).select(
        *_STATION_MONTH_KEY
    )


def _read_neighboring_rows(
    table: DatePartitionedTable, counts_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Read the stored station-months covering seven rows on each side of every incoming reading, pruning the rest."""
    months = materialize_with_size(_find_neighboring_months(counts_df, incoming_df))
    stored_df = table.read(distinct_dates(months.rows, MONTH_START))
    return materialize(
        stored_df.join(months.join_side, _STATION_MONTH_KEY, "left_semi").select(
            *_READING_COLUMNS
        )
    )


def _recompute_affected_lags(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Recompute features for each inserted or updated reading and the next seven rows, whose lookback includes it."""
    candidates_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        incoming_df.withColumn("is_new", lit(True))
    )
    latest_df = latest_per_key(candidates_df, PANEL_KEY, ["received_at", TARGET])
    is_affected = F.max("is_new").over(
        station_window().rowsBetween(-SHORT_HISTORY_ROWS, 0)
    )
    return (
        short_pm25_history(latest_df)
        .withColumn("is_new", is_affected)
        .filter("is_new")
        .drop("is_new")
    )


def stream_ground_lags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest reading per station-day, with its lags and rolling means, into a table partitioned by month.

    The output table also serves as the stream's state, and a small auxiliary table counts readings per
    station-month. The most recently received reading takes precedence, so replaying a batch is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    table = workspace.dated_table("ground_lags", _LAGS_SCHEMA, MONTH_START)
    counts_table = workspace.dated_table(
        "ground_lags_months", _MONTHLY_COUNTS_SCHEMA, "obs_year"
    )
    stream_df = non_finite_to_null(
        read_input_stream(spark, input_dir, "ground_readings", pace.files_per_batch)
    )

    def upsert_monthly_counts(df: DataFrame) -> None:
        by_station_month = df.groupBy(STATION, month_start(DATE).alias(MONTH_START))
        counts_df = by_station_month.agg(
            count_distinct(DATE).alias("n_readings"),
            trunc(F.min(DATE), "year").alias("obs_year"),
        )
        counts_table.upsert(cluster_by(counts_df, "obs_year"), _STATION_MONTH_KEY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            incoming_df = materialize(batch_df)
            existing_df = (
                _read_neighboring_rows(table, counts_table.read(), incoming_df)
                if table.exists()
                else incoming_df.limit(0)
            )
            updates_df = _recompute_affected_lags(existing_df, incoming_df).withColumn(
                MONTH_START, month_start(DATE)
            )
            table.upsert(cluster_by(updates_df, MONTH_START), PANEL_KEY)
            upsert_monthly_counts(existing_df.unionByName(incoming_df))

    if table.exists() and not counts_table.exists():
        upsert_monthly_counts(table.read())
    readings_df = drop_missing(stream_df, _READING_COLUMNS).select(*_READING_COLUMNS)
    run_streams(
        workspace, pace, ground_lags=readings_df.writeStream.foreachBatch(process_batch)
    )
    return table.read().drop("received_at", MONTH_START)
