"""Training jobs for the main models: four tree models per feature set, with and without PM2.5 lag features."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hazegrid.concurrency import run_concurrently
from hazegrid.domain import DATE, PANEL_KEY, POSITION, SPLIT_DATE, TARGET
from hazegrid.ml.bundle import Bundle
from hazegrid.ml.ensemble import Ensemble, importance_table
from hazegrid.ml.preparation import Preparation
from hazegrid.ml.presets import FULL, MAIN_ENSEMBLE, ModelSize, Preset
from hazegrid.operators import datasets, metrics, splits
from hazegrid.operators.baselines import Baselines
from hazegrid.operators.filters import drop_missing
from hazegrid.operators.history import spread_stations
from hazegrid.operators.joins import union_by_name
from hazegrid.operators.stations import current_readings
from hazegrid.plans.datasets import TrainingTables
from hazegrid.plans.matching import harmonize
from hazegrid.sources.inputs import compute_files_version, read_table
from hazegrid.storage import files
from hazegrid.storage.workspace import Workspace, fingerprint

FIT_FRACTION = 0.8
_MODELS = (*MAIN_ENSEMBLE, "ensemble")
_EXPLAINED_MEMBERS = ("rf", "xgb")


class DateSplit:
    """Train/test split of the base and lag tables by date, with the latest 20% of training rows used for validation.

    The stored tables derive station baselines and lag imputation values from all rows, so both are recomputed
    here from the training rows. The lag table includes the base table's rows and columns, so one staged copy
    serves both feature sets. Statistics needed only for fitting are computed lazily for ``selected_features``
    (all features by default).
    """

    def __init__(
        self,
        base_df: DataFrame,
        lag_df: DataFrame,
        split_date: date,
        tables_version: str,
        workspace: Workspace,
        selected_features: Sequence[str] | None = None,
    ):
        self.workspace = workspace
        self.version = fingerprint(tables_version, split_date)
        self.features = {
            "no_lags": datasets.ensemble_features(base_df),
            "with_lags": datasets.ensemble_features(lag_df),
        }
        self._used = selected_features or self.features["with_lags"]

        def rebuild_lags() -> DataFrame:
            return datasets.build_lag_features(
                spread_stations(lag_df), fit_on=col(DATE) < split_date
            )

        self.rows = splits.label_by_date(
            workspace.stage("split_dataset", self.version, rebuild_lags), split_date
        )
        self.train, self.test = (
            self.rows.filter(splits.in_split(name)) for name in ("train", "test")
        )
        self._preparing = Lock()

    @classmethod
    def of(
        cls,
        tables: TrainingTables,
        split_date: date,
        selected_features: Sequence[str] | None = None,
    ) -> "DateSplit":
        """Create a split from ``tables``, staging the feature tables first if needed."""
        return cls(
            tables.base,
            tables.lagged,
            split_date,
            tables.version,
            tables.workspace,
            selected_features,
        )

    @cached_property
    def is_fitted(self) -> Column:
        """Predicate that is true for training rows used for fitting and false for validation rows."""
        return splits.is_in_earliest_fraction(self.train, FIT_FRACTION)

    def preparation(self, features: Sequence[str]) -> Preparation:
        """Return training medians and station baselines, fitted once and shared across threads and feature lists."""
        with self._preparing:
            return self._preparation.only(features)

    @cached_property
    def _preparation(self) -> Preparation:
        tasks = {
            "all": lambda: Preparation.fit(self.train, self._used),
            "fitted": lambda: Baselines.fit(self.train.filter(self.is_fitted)),
        }
        preparation, tuning_baselines = run_concurrently(
            self.workspace.spark, tasks
        ).values()
        return replace(preparation, tuning_baselines=tuning_baselines)

    def fit(self, feature_set: str, presets: Mapping[str, Preset]) -> Ensemble:
        """Fit on the earlier training rows, using the validation rows for early stopping and ensemble weights.

        Station baselines include the validation rows only after tuning, since leaking them would favor overfitting.
        """
        preparation = self.preparation(self.features[feature_set])
        fit_df = self.train.filter(self.is_fitted)
        val_df = self.train.filter(~self.is_fitted)
        ensemble = Ensemble.fit(
            fit_df, preparation.for_tuning(), presets, val_df
        ).weighted_by_r2(val_df)
        return replace(ensemble, preparation=preparation)


class _MainModels:
    """The ensembles for both feature sets, loaded from the workspace or fitted and saved if no version matches."""

    def __init__(self, split: DateSplit, size: ModelSize):
        self.split = split
        self.workspace = workspace = size.noted_in(split.workspace)
        self.version = fingerprint(split.version, size)

        def load_or_fit(feature_set: str) -> Ensemble:
            bundle = Bundle(workspace.spark, workspace.claim(f"models/{feature_set}"))
            return bundle.load_or_fit(
                lambda: split.fit(feature_set, size.limit(MAIN_ENSEMBLE)), self.version
            )

        self.ensembles = run_concurrently(
            workspace.spark,
            {name: partial(load_or_fit, name) for name in split.features},
        )

    @classmethod
    def of(
        cls, tables: TrainingTables, split_date: date, size: ModelSize
    ) -> "_MainModels":
        """Load or fit the models for ``tables``."""
        return cls(DateSplit.of(tables, split_date), size)

    def predict_test_rows(self) -> DataFrame:
        """Stage and return predictions for rows on or after the split date."""
        return self.workspace.stage(
            "predictions",
            self.version,
            lambda: _predict(self.ensembles, self.split.test),
        )

    def predict_all_rows(self) -> DataFrame:
        """Stage and return predictions for all splits, without leaking validation targets into their own predictions."""

        def predict() -> DataFrame:
            split = self.split
            tuned = {
                name: ensemble.as_tuned() for name, ensemble in self.ensembles.items()
            }
            train_df = split.train.withColumn(
                splits.SPLIT, when(split.is_fitted, "train").otherwise("val")
            )
            return union_by_name(
                _predict(tuned, train_df, splits.SPLIT),
                _predict(self.ensembles, split.test, splits.SPLIT),
            )

        return self.workspace.stage("prediction_log", self.version, predict)


def _predict(
    ensembles: Mapping[str, Ensemble], df: DataFrame, *extra_cols: str
) -> DataFrame:
    keep_cols = ["feature_set", *PANEL_KEY, TARGET, *extra_cols, "aod_mean"]
    scored_dfs = (
        model.predict(df.withColumn("feature_set", lit(name)), keep_cols)
        for name, model in ensembles.items()
    )
    return union_by_name(*scored_dfs)


def _compare_feature_sets(predictions_df: DataFrame) -> DataFrame:
    pairs_df = metrics.prediction_pairs(predictions_df, _MODELS)
    return metrics.compare_experiments(
        pairs_df, ["model"], "feature_set", "no_lags", "with_lags"
    )


def _summarize_lag_gain(models: _MainModels) -> DataFrame:
    split = models.split
    return _compare_feature_sets(models.predict_test_rows()).select(
        "model",
        lit(split.train.count()).cast("bigint").alias("n_train"),
        lit(split.test.count()).cast("bigint").alias("n_test"),
        *(
            lit(len(features)).alias(f"n_features_{name}")
            for name, features in split.features.items()
        ),
        "r2_no_lags",
        "r2_with_lags",
        col("r2_change").alias("gain"),
    )


def _train_and_evaluate(
    tables: TrainingTables, split_date: date, size: ModelSize
) -> DataFrame:
    workspace = tables.workspace
    spark = tables.workspace.spark
    models = _MainModels.of(tables, split_date, size)
    predictions_df = models.predict_test_rows()
    workspace.report(
        "weights",
        **{name: ensemble.weights for name, ensemble in models.ensembles.items()},
    )

    ensemble_pairs_df = metrics.prediction_pairs(predictions_df, ["ensemble"])
    exports = {
        "predictions": lambda: predictions_df.drop("aod_mean"),
        "splits": lambda: splits.split_summary(models.split.rows),
        "feature_set_comparison": lambda: _compare_feature_sets(predictions_df),
        "r2_by_slice": lambda: metrics.r2_by_slice(ensemble_pairs_df, ["feature_set"]),
        "bias_by_quintile": lambda: metrics.bias_by_quantile(
            ensemble_pairs_df, ["feature_set"]
        ),
    }
    for name, ensemble in models.ensembles.items():
        exports[f"feature_importance_{name}"] = partial(
            importance_table, spark, ensemble, _EXPLAINED_MEMBERS
        )

    def export_csv(name: str) -> None:
        workspace.write_csv(f"csv/{name}", exports[name]())

    run_concurrently(spark, {name: partial(export_csv, name) for name in exports})
    return predictions_df.drop("aod_mean")


def train_ensembles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Train and blend four tree models with and without PM2.5 lag features, and score the test set.

    Saves both feature tables and both model bundles, and exports predictions, metrics and importances as CSV.
    """
    return _train_and_evaluate(
        TrainingTables.of(input_dir, Workspace(spark, output_dir)), split_date, size
    )


def run_raw_to_predictions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Run the full pipeline from raw satellite, weather and ground tables to predictions; resumes if interrupted."""
    workspace = Workspace(spark, output_dir)
    sources = harmonize(spark, input_dir, workspace)
    labeled_df = drop_missing(sources.merged, [*PANEL_KEY, TARGET, *POSITION])
    panel = workspace.stage(
        "station_days",
        sources.version,
        lambda: current_readings(labeled_df).drop("received_at"),
    )
    return _train_and_evaluate(
        TrainingTables(panel, sources.version, workspace), split_date, size
    )


def train_from_stored_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Train and save the eight models from ``base_dataset`` and ``lag_dataset`` in ``input_dir``; compare R-squared."""
    paths = [files.join(input_dir, name) for name in ("base_dataset", "lag_dataset")]
    base_df, lag_df = (read_table(spark, path) for path in paths)
    split = DateSplit(
        base_df,
        lag_df,
        split_date,
        compute_files_version(spark, paths),
        Workspace(spark, output_dir),
    )
    return _summarize_lag_gain(_MainModels(split, size))


def train_and_save_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Stage both feature tables if needed, then train, save and compare the eight models."""
    tables = TrainingTables.of(input_dir, Workspace(spark, output_dir))
    return _summarize_lag_gain(_MainModels.of(tables, split_date, size))


def build_prediction_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Score training, validation and test rows with the saved main models, as input for the evaluation jobs."""
    models = _MainModels.of(
        TrainingTables.of(input_dir, Workspace(spark, output_dir)), split_date, size
    )
    return models.predict_all_rows()


def feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
    size: ModelSize = FULL,
) -> DataFrame:
    """Rank the 73 features by mean importance across a random forest and a boosted model, and export as CSV."""
    tables = TrainingTables.of(input_dir, size.noted_in(Workspace(spark, output_dir)))
    ensemble = DateSplit.of(tables, split_date).fit(
        "with_lags", size.limit(MAIN_ENSEMBLE, *_EXPLAINED_MEMBERS)
    )
    return tables.workspace.write_csv(
        "feature_importance", importance_table(spark, ensemble, _EXPLAINED_MEMBERS)
    )
