"""Ensemble weights for blending model predictions stored in ``pred_<model>`` columns."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    min_by,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from hazegrid.domain import TARGET
from hazegrid.functions.missing import fill_null
from hazegrid.functions.numeric import integer_divide
from hazegrid.operators.correlation import is_non_constant
from hazegrid.operators.filters import drop_missing
from hazegrid.operators.joins import join_lookup, null_safe_join
from hazegrid.operators.metrics import r_squared

# Scores within this tolerance are tied; ties are broken by the lowest candidate ID.
_TIE_TOLERANCE = 1e-12
_BLEND_CHUNK_SIZE = 1_000_000


def weighted_sum(weights: Mapping[str, Column | float]) -> Column:
    """Return the weighted sum of the model predictions, or null if any prediction is null."""
    return sum(col(f"pred_{model}") * weight for model, weight in weights.items())


def weights_from_scores(scores: Mapping[str, float | None]) -> dict[str, float]:
    """Return weights proportional to R-squared (0 if negative or missing), or equal weights if all scores are 0."""
    clipped = {model: max(score or 0.0, 0.0) for model, score in scores.items()}
    total = sum(clipped.values())
    return {
        model: score / total if total else 1 / len(clipped)
        for model, score in clipped.items()
    }


def _select_complete_rows(
    predictions: DataFrame, models: Sequence[str], by: Sequence[str]
) -> DataFrame:
    required_cols = [TARGET, *(f"pred_{model}" for model in models)]
    return drop_missing(predictions, required_cols).select(*by, *required_cols)


def score_weighted_blend(
    predictions: DataFrame,
    validation: DataFrame,
    models: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add ``weight_<model>`` and ``pred_ensemble`` from per-group validation scores, as in ``weights_from_scores``."""
    scores = _select_complete_rows(validation, models, by).groupBy(*by)
    scores = scores.agg(
        *(
            greatest(r_squared(f"pred_{m}"), lit(0.0)).alias(f"weight_{m}")
            for m in models
        )
    )
    weights = {model: col(f"weight_{model}") for model in models}
    total = sum(weights.values())
    return (
        join_lookup(predictions, scores, by)
        .withColumns(
            {
                f"weight_{m}": fill_null(try_divide(weights[m], total), 1 / len(models))
                for m in models
            }
        )
        .withColumn("pred_ensemble", weighted_sum(weights))
    )


class _BlendErrors:
    """Accumulates the sum of squared errors (SSE) of every candidate blend.

    Weights sum to 1, so a blend's error is the weighted sum of the model errors, and one small Gram matrix
    of errors scores all candidates at once. With flooring enabled, only rows with a negative prediction,
    where the blend may be clipped to 0, are evaluated against each candidate.
    """

    def __init__(self, weights: np.ndarray, floored: bool):
        self.weights = weights
        self.floored = floored
        self.products = np.zeros((len(weights), len(weights)))
        self.direct = np.zeros(weights.shape[1])

    def add(self, actual: np.ndarray, predicted: np.ndarray) -> None:
        may_clip = (predicted.min(axis=1) < 0) & self.floored
        errors = (predicted - actual[:, None])[~may_clip]
        self.products += errors.T @ errors

        actual = actual[may_clip]
        predicted = predicted[may_clip]
        step = max(_BLEND_CHUNK_SIZE // len(self.direct), 1)
        for start in range(0, len(actual), step):
            errors = (
                np.maximum(predicted[start : start + step] @ self.weights, 0)
                - actual[start : start + step, None]
            )
            self.direct += np.einsum("rc,rc->c", errors, errors)

    def total(self) -> np.ndarray:
        return self.direct + np.einsum(
            "mc,mc->c", self.products @ self.weights, self.weights
        )


def search_blend(
    validation: DataFrame,
    models: Sequence[str],
    by: Sequence[str],
    steps: int = 10,
    total_parts: int | None = None,
    floored: bool = True,
) -> DataFrame:
    """Grid search the weights that maximize R-squared per group, giving each model 0 to ``steps`` integer parts.

    If ``total_parts`` is set, the parts must sum to it. If ``floored``, negative blends are clipped to 0.
    Groups with a constant target are omitted because their R-squared is undefined.
    """
    complete_df = _select_complete_rows(validation, models, by)
    base = steps + 1
    prediction_cols = [f"pred_{model}" for model in models]
    # Each digit of a candidate ID in this base encodes one model's unnormalized weight.
    place_values = [base**power for power in reversed(range(len(models)))]

    def compute_partition_sse(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        candidates = np.arange(1, base ** len(prediction_cols))
        parts = candidates // np.array(place_values)[:, None] % base
        if total_parts:
            matches_total = parts.sum(axis=0) == total_parts
            candidates = candidates[matches_total]
            parts = parts[:, matches_total]
        weights = parts / parts.sum(axis=0)
        errors_by_group = {}
        for batch in batches:
            for key, group in batch.groupby(list(by), dropna=False):
                key = tuple(None if pd.isna(value) else value for value in key)
                errors = errors_by_group.setdefault(key, _BlendErrors(weights, floored))
                errors.add(group[TARGET].to_numpy(), group[prediction_cols].to_numpy())
        for key, errors in errors_by_group.items():
            yield pd.DataFrame(
                {**dict(zip(by, key)), "candidate": candidates, "sse": errors.total()}
            )

    schema = (
        StructType([complete_df.schema[key] for key in by])
        .add("candidate", "long")
        .add("sse", "double")
    )
    sse_df = (
        complete_df.mapInPandas(compute_partition_sse, schema)
        .groupBy(*by, "candidate")
        .agg(F.sum("sse").alias("sse"))
    )
    totals = complete_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        when(is_non_constant(TARGET), var_pop(TARGET) * count("*")).alias("sst"),
    )
    score = col("val_r2")
    best_candidates = (
        null_safe_join(sse_df, totals.where(col("sst") > 0), by)
        .withColumn("val_r2", 1 - col("sse") / col("sst"))
        .withColumn("best", F.max(score).over(Window.partitionBy(*by)))
        .where(score >= col("best") - _TIE_TOLERANCE)
        .groupBy(*by, "n_rows")
        .agg(
            F.min("candidate").alias("candidate"),
            min_by(score, "candidate").alias("val_r2"),
        )
    )
    parts = [
        integer_divide(col("candidate"), place_value) % base
        for place_value in place_values
    ]
    weights = (
        (part / sum(parts)).alias(f"weight_{model}")
        for model, part in zip(models, parts)
    )
    return best_candidates.select(*by, "n_rows", *weights, "val_r2")
