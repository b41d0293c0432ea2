"""Model evaluation report: regression metrics, error analysis and bias for each model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from hazegrid.domain import TARGET
from hazegrid.operators import distributions, metrics
from hazegrid.operators.correlation import fit_linear_regression
from hazegrid.operators.splits import SPLIT, in_split

# Edges of the PM2.5 bands (µg/m³) in which errors are reported.
CONCENTRATION_BANDS = (0, 30, 60, 100, 150, 200, 300, 600)

_MODEL_KEY = ("feature_set", "model")


class EvaluationReport:
    """Evaluation tables for a prediction log, which must have finite values. ``TABLES`` lists the methods to publish."""

    TABLES = (
        "regression_metrics",
        "overfit_report",
        "sliced_r2",
        "bias_by_quintile",
        "error_by_band",
        "compare_feature_sets",
        "model_scorecard",
        "daily_actual_vs_predicted",
        "residual_histogram",
        "residual_density",
        "smoothed_residuals",
    )

    def __init__(self, log: DataFrame, models: Sequence[str]):
        self.pairs = metrics.prediction_pairs(log, models)
        self.test_pairs = metrics.prediction_pairs(log.filter(in_split("test")), models)

    def regression_metrics(self) -> DataFrame:
        """Compute five regression metrics for each split."""
        return metrics.accuracy(self.pairs, [*_MODEL_KEY, SPLIT])

    def overfit_report(self) -> DataFrame:
        """Compare training and test metrics, with negative predictions clipped to 0."""
        clipped_df = self.pairs.withColumn(
            "prediction", greatest("prediction", lit(0.0))
        )
        return metrics.overfit_gaps(clipped_df, _MODEL_KEY)

    def sliced_r2(self) -> DataFrame:
        """Compute test R-squared by season and by sky condition."""
        return metrics.r2_by_slice(self.test_pairs, _MODEL_KEY)

    def bias_by_quintile(self) -> DataFrame:
        """Compute test bias by quintile of observed PM2.5."""
        return metrics.bias_by_quantile(self.test_pairs, _MODEL_KEY)

    def error_by_band(self) -> DataFrame:
        """Compute test error for each of the ``CONCENTRATION_BANDS``."""
        return metrics.error_by_bin(self.test_pairs, _MODEL_KEY, CONCENTRATION_BANDS)

    def compare_feature_sets(self) -> DataFrame:
        """Compare test metrics with and without PM2.5 lag features."""
        return metrics.compare_experiments(
            self.test_pairs, ["model"], "feature_set", "no_lags", "with_lags"
        )

    def model_scorecard(self) -> DataFrame:
        """Return test metrics normalized to a common scale."""
        return metrics.scorecard(self.test_pairs, ["feature_set"])

    def daily_actual_vs_predicted(self) -> DataFrame:
        """Compute mean actual and predicted PM2.5 for each test day."""
        return metrics.daily_means(self.test_pairs, _MODEL_KEY)

    def residual_histogram(self) -> DataFrame:
        """Compute a 60-bin histogram of the test residuals."""
        return distributions.histogram(
            metrics.with_residual(self.test_pairs), "residual", _MODEL_KEY
        )

    def residual_density(self) -> DataFrame:
        """Compute a kernel density estimate of the test residuals at 300 points."""
        return distributions.kernel_density(
            metrics.with_residual(self.test_pairs), "residual", _MODEL_KEY
        )

    def smoothed_residuals(self) -> DataFrame:
        """Compute the moving average of the test residuals, ordered by predicted value."""
        return metrics.residual_trend(self.test_pairs, _MODEL_KEY)

    def calibration_lines(self) -> DataFrame:
        """Fit a linear regression of test predictions on observed PM2.5."""
        return fit_linear_regression(self.test_pairs, TARGET, "prediction", _MODEL_KEY)
