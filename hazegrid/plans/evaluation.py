"""Evaluate and blend the models in the prediction log. Metrics use the test split unless stated otherwise."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import PANEL_KEY, TARGET
from hazegrid.operators import metrics
from hazegrid.operators.blend import score_weighted_blend, search_blend
from hazegrid.operators.filters import drop_missing
from hazegrid.operators.splits import in_split
from hazegrid.reports.ensemble import compute_slice_metrics
from hazegrid.reports.evaluation import EvaluationReport
from hazegrid.reports.publish import publish_report
from hazegrid.sources.inputs import read_finite, read_prediction_log
from hazegrid.sources.schemas import LOGGED_MODELS
from hazegrid.storage.workspace import Workspace


def _build_report(spark: SparkSession, input_dir: str) -> EvaluationReport:
    return EvaluationReport(
        read_finite(spark, input_dir, "prediction_log"), LOGGED_MODELS
    )


def regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute R-squared, MAE, RMSE, MAPE and bias for every model, feature set and split."""
    return _build_report(spark, input_dir).regression_metrics()


def overfit_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag models whose accuracy drops from the train to the test split; negative predictions are clipped to 0."""
    return _build_report(spark, input_dir).overfit_report()


def sliced_r2(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute R-squared by season and for cloudy versus clear days."""
    return _build_report(spark, input_dir).sliced_r2()


def bias_by_quintile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute bias by observed PM2.5 quintile, to show overprediction of low and underprediction of high values."""
    return _build_report(spark, input_dir).bias_by_quintile()


def error_by_band(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean absolute error in fixed concentration bands."""
    return _build_report(spark, input_dir).error_by_band()


def compare_feature_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's accuracy with and without PM2.5 lag features."""
    return _build_report(spark, input_dir).compare_feature_sets()


def model_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale four metrics across models and flag the best model."""
    return _build_report(spark, input_dir).model_scorecard()


def daily_actual_vs_predicted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the daily mean of observed and predicted PM2.5 across all stations."""
    return _build_report(spark, input_dir).daily_actual_vs_predicted()


def residual_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of each model's residuals, with their mean and standard deviation."""
    return _build_report(spark, input_dir).residual_histogram()


def residual_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each model's residuals at 300 points."""
    return _build_report(spark, input_dir).residual_density()


def smoothed_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a centred moving average of the residuals, ordered by predicted value."""
    return _build_report(spark, input_dir).smoothed_residuals()


def calibration_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress each model's predictions on the observed values; a slope below 1 means it underestimates peaks."""
    return _build_report(spark, input_dir).calibration_lines()


def write_evaluation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eleven evaluation report tables and return their row counts."""
    return publish_report(_build_report(spark, input_dir), Workspace(spark, output_dir))


def blend_by_r2(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the models' test predictions, weighted by validation R-squared, and export them as CSV."""
    log = read_finite(spark, input_dir, "prediction_log")
    test = log.filter(in_split("test"))
    validation = log.filter(in_split("val"))
    blended = score_weighted_blend(test, validation, LOGGED_MODELS, ["feature_set"])
    weight_columns = (f"weight_{model}" for model in LOGGED_MODELS)
    export_df = blended.select(
        "feature_set", *PANEL_KEY, TARGET, *weight_columns, "pred_ensemble"
    )
    return Workspace(spark, output_dir).write_csv("blended_predictions", export_df)


def evaluate_ensemble(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the ensemble by split, day, season, sky, quintile and band, with overfit flags and residual tables.

    If the log already has ``pred_ensemble``, that column is evaluated and the weights table shows the weights
    ``blend_by_r2`` would have used. Otherwise, the predictions are blended with those weights.
    """
    workspace = Workspace(spark, output_dir)
    log = read_prediction_log(spark, input_dir)
    reblended = score_weighted_blend(
        log, log.filter(in_split("val")), LOGGED_MODELS, ["feature_set"]
    )
    models = [*LOGGED_MODELS, "ensemble"]
    complete = drop_missing(
        log if "pred_ensemble" in log.columns else reblended,
        [f"pred_{name}" for name in models],
    )
    report = EvaluationReport(complete, ["ensemble"])
    model_key = ["feature_set", "model"]
    builders = {
        "accuracy": lambda: compute_slice_metrics(report.pairs),
        "weights": lambda: reblended.select(
            "feature_set", *(f"weight_{name}" for name in LOGGED_MODELS)
        ).distinct(),
        "overfit_flags": lambda: metrics.overfit_flags(
            metrics.prediction_pairs(complete, models), model_key
        ),
        "residual_summary": lambda: metrics.residual_summary(
            report.test_pairs, model_key
        ),
        "residual_histogram": report.residual_histogram,
        "residual_density": report.residual_density,
    }

    def write_table(name: str) -> DataFrame:
        return workspace.write(f"ensemble_{name}", builders[name]())

    return run_concurrently(
        spark, {name: partial(write_table, name) for name in builders}
    )["accuracy"]


def search_blend_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Grid-search relative integer weights from 0 to 10 per model for the best validation R-squared."""
    validation = read_finite(spark, input_dir, "prediction_log").filter(in_split("val"))
    return search_blend(validation, LOGGED_MODELS, ["feature_set"])
