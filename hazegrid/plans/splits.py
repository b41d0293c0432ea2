"""Jobs for splitting the panel chronologically and preventing data leakage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazegrid.domain import AOD_VALUES, PANEL_KEY, SPLIT_DATE, WEATHER_MEASURES
from hazegrid.operators import splits
from hazegrid.operators.columns import require_no_target
from hazegrid.operators.features import mask_cloudy
from hazegrid.operators.history import repeated_reading_stats
from hazegrid.operators.impute import fill_with
from hazegrid.operators.quantiles import column_medians
from hazegrid.sources.inputs import read_labeled_panel, read_panel
from hazegrid.storage.workspace import Workspace


def split_by_date(
    spark: SparkSession, input_dir: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Split the panel into training and test sets at ``split_date`` and summarize each."""
    return splits.split_summary(
        splits.label_by_date(read_labeled_panel(spark, input_dir), split_date)
    )


def split_by_fraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign station-days to training, validation and test sets using a chronological 60/20/20 split."""
    return splits.label_by_fraction(
        splits.number_chronologically(
            read_labeled_panel(spark, input_dir).select(*PANEL_KEY)
        )
    )


def time_series_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build five expanding-window cross-validation folds in which training rows always precede test rows."""
    ordered_df = splits.number_chronologically(
        read_labeled_panel(spark, input_dir).select(*PANEL_KEY)
    )
    return splits.label_folds(ordered_df).select("fold", *PANEL_KEY, splits.SPLIT)


def impute_train_median(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measures in all splits with the training set (earliest 60%) medians, and save the medians."""
    measures = [*AOD_VALUES, *WEATHER_MEASURES]
    ordered_df = splits.number_chronologically(
        mask_cloudy(read_labeled_panel(spark, input_dir)).select(*PANEL_KEY, *measures)
    )
    split_df = splits.label_by_fraction(ordered_df).select(
        *PANEL_KEY, splits.in_split("train").alias("is_train"), *measures
    )
    medians = column_medians(split_df.filter("is_train"), measures)
    Workspace(spark, output_dir).report("train_medians", **medians)
    return fill_with(split_df, medians)


def audit_leakage(
    spark: SparkSession, input_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Count readings equal to the previous one per station; raise if ``features`` includes the target."""
    require_no_target(features)
    return repeated_reading_stats(read_panel(spark, input_dir))
