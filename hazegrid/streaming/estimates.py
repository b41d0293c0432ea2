"""Streaming PM2.5 inference for incoming station-days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazegrid.domain import DATE, MONTH_START, PANEL_KEY, SPLIT_DATE, TARGET
from hazegrid.functions.timestamps import month_start
from hazegrid.ml.bundle import Bundle
from hazegrid.ml.ensemble import Ensemble
from hazegrid.ml.preparation import Preparation
from hazegrid.ml.presets import FULL, UNTRIMMED_ENSEMBLE, ModelSize
from hazegrid.operators.datasets import PLAIN_FEATURES, build_plain_features
from hazegrid.operators.filters import non_finite_to_null
from hazegrid.sources.inputs import read_input_stream, read_labeled_panel
from hazegrid.sources.schemas import DAY, NUMBER, TEXT, build_schema
from hazegrid.storage.scratch import materialize, scratch_scope
from hazegrid.storage.tables import cluster_by
from hazegrid.storage.workspace import Workspace
from hazegrid.streaming.runner import AVAILABLE_NOW, Pace, run_streams

_ESTIMATES_SCHEMA = build_schema(
    station_name=TEXT, obs_date=DAY, pm25=NUMBER, pm25_estimate=NUMBER, obs_month=DAY
)


def stream_score_station_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert one estimate per station-day on or after ``split_date``, handling late and duplicate records.

    The first run fits a random forest on readings before the split and saves it; restarts reuse that model.
    """
    workspace = Workspace(spark, output_dir)
    is_before_split = col(DATE) < split_date

    def fit_model() -> Ensemble:
        train_df = materialize(
            build_plain_features(
                read_labeled_panel(spark, input_dir).filter(is_before_split)
            )
        )
        size.noted_in(workspace)
        forest_config = size.limit(UNTRIMMED_ENSEMBLE, "rf")
        return Ensemble.fit(
            train_df,
            Preparation.fit(train_df, PLAIN_FEATURES),
            forest_config,
            floor="blend",
        )

    model = Bundle(spark, workspace.claim("models/live")).load_or_fit(fit_model)
    table = workspace.dated_table("live_estimates", _ESTIMATES_SCHEMA, MONTH_START)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = model.predict(
            build_plain_features(batch_df.dropDuplicates(list(PANEL_KEY))),
            [*PANEL_KEY, TARGET],
        )
        estimates_df = scored_df.withColumns(
            {"pm25_estimate": col("pred_ensemble"), MONTH_START: month_start(DATE)}
        )
        with scratch_scope():
            table.upsert(
                cluster_by(estimates_df.select(*_ESTIMATES_SCHEMA.names), MONTH_START),
                PANEL_KEY,
            )

    stream_df = non_finite_to_null(
        read_input_stream(
            spark, input_dir, "station_days", pace.files_per_batch
        ).filter(~is_before_split)
    )
    run_streams(
        workspace,
        pace,
        live_estimates=stream_df.writeStream.foreachBatch(process_batch),
    )
    return table.read().drop(MONTH_START)
