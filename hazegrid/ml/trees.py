"""Fitting random forests and gradient-boosted trees on ``features``, ``label`` and ``weight`` columns."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import accumulate, pairwise
from statistics import median
from typing import NamedTuple

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from hazegrid.concurrency import ConcurrencyLimiter, run_concurrently
from hazegrid.domain import PANEL_KEY, SEED
from hazegrid.errors import DataQualityError
from hazegrid.functions.numeric import literal_array
from hazegrid.ml.presets import Boosting, Forest, Preset
from hazegrid.storage.scratch import (
    cached,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

TreeModel = RandomForestRegressionModel | GBTRegressionModel

# Fitting makes thousands of short passes, so each task needs enough rows to amortize its startup overhead.
_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 500_000
_TASKS_AT_MIN_SIZE = 16
_SHALLOW_DEPTH = 8
# Boosting is far from converging while this fraction of recent rounds still improves the best validation error.
_MIN_IMPROVING_SHARE = 0.8
_MIN_IMPROVING_ROUNDS = 50

# A fit reads its training set a few times, but its own binned copy once per level of every tree. Large training
# sets are therefore cached on disk, and concurrent fits are limited so that their binned copies stay in memory.
_MAX_ROWS_IN_MEMORY = 500_000
_USABLE_CACHE_SHARE = 0.8
_BYTES_PER_BINNED_ROW = 240
_BYTES_PER_BINNED_VALUE = 4

TRAINING_SET_LIMITER = ConcurrencyLimiter("spark.hazegrid.cachedTrainingSets", 4)
FIT_LIMITER = ConcurrencyLimiter("spark.hazegrid.concurrentFits", 8)


@contextmanager
def training_set(examples: DataFrame, single_fit: bool = False) -> Iterator[DataFrame]:
    """Cache examples in balanced partitions, deterministically partitioned and sorted by key.

    A seeded fit then samples the same rows regardless of input partitioning, cluster or executor loss.
    With ``single_fit``, no concurrent fit hides task startup latency, so the cap on small partitions is halved.
    """
    spark = examples.sparkSession
    n_rows = examples.count()
    if not n_rows:
        raise DataQualityError("there are no rows to train on")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    preferred_partitions = min(
        math.ceil(n_rows / _MIN_ROWS_PER_TASK),
        _TASKS_AT_MIN_SIZE // (2 if single_fit else 1),
    )
    n_partitions = max(preferred_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    repartitioned = examples.repartition(
        n_partitions, *PANEL_KEY, "label"
    ).sortWithinPartitions(*PANEL_KEY, "label")
    with TRAINING_SET_LIMITER.slot(spark), cached(
        repartitioned.drop(*PANEL_KEY), n_rows > _MAX_ROWS_IN_MEMORY
    ) as cached_df:
        yield cached_df


@contextmanager
def validation_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache held-out examples. A fit reads them once, so large sets go to disk to leave memory for its binned rows."""
    with cached(examples, examples.count() > _MAX_ROWS_IN_MEMORY) as cached_df:
        yield cached_df


def _cache_capacity_bytes(spark: SparkSession) -> float:
    """Estimate total executor storage memory. On a cluster, one listed process is the driver, which runs no tasks."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    sizes = [
        memory_statuses.apply(index)._1() for index in range(memory_statuses.size())
    ]
    return median(sizes) * max(len(sizes) - 1, 1)


def _estimate_fit_bytes(n_rows: int, n_features: int, preset: Preset) -> int:
    """Estimate the bytes cached by a fit. In a forest, each row also stores a sample count and node id per tree."""
    n_values = n_features + (2 * preset.trees if isinstance(preset, Forest) else 0)
    return n_rows * (_BYTES_PER_BINNED_ROW + _BYTES_PER_BINNED_VALUE * n_values)


def _tree_params(preset: Preset) -> dict:
    return {
        "maxDepth": preset.depth,
        "maxBins": preset.max_bins,
        "minInstancesPerNode": preset.min_leaf,
        "featureSubsetStrategy": str(float(preset.feature_share)),
        "weightCol": "weight",
        "seed": SEED,
    }


def fit_random_forest(
    train: DataFrame, preset: Forest, memory_fraction: float = 0.0
) -> RandomForestRegressionModel:
    """Fit a random forest. Deep forests cache each row's node ids to avoid sending the trees with every task."""
    params = {"numTrees": preset.trees, "cacheNodeIds": preset.depth > _SHALLOW_DEPTH}
    with FIT_LIMITER.slot(train.sparkSession, memory_fraction):
        return RandomForestRegressor(**params, **_tree_params(preset)).fit(train)


def fit_boosted_trees(
    train: DataFrame, preset: Boosting, memory_fraction: float = 0.0
) -> GBTRegressionModel:
    """Fit boosted trees for all of the preset's rounds. Spark gives the first tree full weight and shrinks the rest."""
    params = {
        "maxIter": preset.rounds,
        "stepSize": preset.rate,
        "subsamplingRate": preset.row_share,
    }
    with FIT_LIMITER.slot(train.sparkSession, memory_fraction):
        return GBTRegressor(**params, **_tree_params(preset)).fit(train)


def error_reductions(model: TreeModel, spark: SparkSession) -> dict[int, float]:
    """Return the reduction in squared training error from splits on each feature, summed over all trees.

    Spark's feature importances ignore the shrinkage of boosted trees after the first. Those are fitted to twice the
    residual and scaled by the learning rate, so they contribute ``rate * (1 - rate)`` of their gains.
    """
    first_weight, *other_weights = model.treeWeights
    gain_factors = [
        first_weight,
        *(
            rate * (1 - rate) if isinstance(model, GBTRegressionModel) else rate
            for rate in other_weights
        ),
    ]
    node = col("nodeData")
    reduction = (
        node["gain"]
        * node["impurityStats"][0]
        * get(literal_array(gain_factors, "double"), "treeID")
    )
    with scratch_scope():
        model_path = f"{create_scratch_folder(spark)}/model"
        model.save(model_path)
        splits = spark.read.parquet(f"{model_path}/data").filter(node["leftChild"] >= 0)
        return dict(
            splits.groupBy(node["split"]["featureIndex"])
            .agg(F.sum(reduction))
            .collect()
        )


def learning_curve(model: GBTRegressionModel, examples: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting round in a single pass over the data."""
    return [
        math.sqrt(error) for error in model.evaluateEachIteration(examples, "squared")
    ]


def find_stopping_round(curve: Sequence[float], patience: int) -> int | None:
    """Return the first round (1-based) at which the best error has not improved for ``patience`` rounds, if any."""
    best_index = 0
    for index, error in enumerate(curve):
        if error < curve[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return index + 1
    return None


def _is_steadily_improving(curve: Sequence[float], n_rounds: int) -> bool:
    running_min = list(accumulate(curve, min))[-n_rounds - 1 :]
    return (
        sum(current < previous for previous, current in pairwise(running_min))
        >= _MIN_IMPROVING_SHARE * n_rounds
    )


def truncate_model(
    model: GBTRegressionModel, n_trees: int, spark: SparkSession
) -> GBTRegressionModel:
    """Return a model with only the first ``n_trees`` trees. Only the JVM class has a constructor for this."""
    if n_trees == model.getNumTrees:
        return model
    trees = model._java_obj.trees()[:n_trees]
    weights = model._java_obj.treeWeights()[:n_trees]
    return GBTRegressionModel(
        spark._jvm.org.apache.spark.ml.regression.GBTRegressionModel(
            model.uid, trees, weights
        )
    )


class EarlyStoppingResult(NamedTuple):
    """The best model, the full model it was truncated from, and the validation errors up to the stopping round."""

    best: GBTRegressionModel
    grown: GBTRegressionModel
    validation_curve: list[float]


def fit_with_early_stopping(
    train: DataFrame,
    validation: DataFrame,
    preset: Boosting,
    memory_fraction: float = 0.0,
) -> EarlyStoppingResult:
    """Fit boosted trees until the validation error has not improved for ``preset.patience`` rounds.

    Spark has no warm start, and its early stopping has no patience setting. So a small model is fitted first,
    then refitted with three times as many rounds until early stopping triggers. The discarded fits add at most
    50% to the cost of the final one. If the error improves in nearly every round of a trial's second half, the
    intermediate round budgets are skipped. A longer fit begins with the same trees, so the result is unchanged.
    """
    round_budgets = [preset.rounds]
    while round_budgets[0] // 3 > preset.patience:
        round_budgets.insert(0, round_budgets[0] // 3)
    while round_budgets:
        full_model = fit_boosted_trees(
            train, replace(preset, rounds=round_budgets.pop(0)), memory_fraction
        )
        curve = learning_curve(full_model, validation)
        if stopping_round := find_stopping_round(curve, preset.patience):
            curve = curve[:stopping_round]
            break
        if _is_steadily_improving(curve, max(len(curve) // 2, _MIN_IMPROVING_ROUNDS)):
            round_budgets = round_budgets[-1:]
    return EarlyStoppingResult(
        truncate_model(full_model, curve.index(min(curve)) + 1, train.sparkSession),
        full_model,
        curve,
    )


def fit_ensemble_members(
    examples: DataFrame,
    presets: Mapping[str, Preset],
    validation: DataFrame | None = None,
) -> dict[str, TreeModel]:
    """Fit all presets concurrently on one cached training set. ``validation`` enables early stopping."""

    def fit(train: DataFrame, preset: Preset, memory_fraction: float) -> TreeModel:
        if isinstance(preset, Forest):
            return fit_random_forest(train, preset, memory_fraction)
        if preset.patience and validation is not None:
            return fit_with_early_stopping(
                train, validation, preset, memory_fraction
            ).best
        return fit_boosted_trees(train, preset, memory_fraction)

    with training_set(examples) as train:
        spark = train.sparkSession
        shape = (train.count(), len(train.first().features))
        cache_budget = _USABLE_CACHE_SHARE * _cache_capacity_bytes(spark)
        fits = {
            name: partial(
                fit, train, preset, _estimate_fit_bytes(*shape, preset) / cache_budget
            )
            for name, preset in presets.items()
        }
        return run_concurrently(spark, fits)
