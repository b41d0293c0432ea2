"""Shared classifier utilities: bounded training samples and sigmoid probability calibration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hazegrid.llm.arrays import mix64
from hazegrid.llm.texts import Texts, annotate, text_or_empty
from hazegrid.operators.joins import latest_per_key
from hazegrid.operators.ordering import sample_n
from hazegrid.storage.scratch import materialize, materialize_with_size

_MINHASH_COLUMNS = [f"min_hash{i}" for i in range(5)]
_PRIOR_STRENGTH = 0.01
_MAX_NEWTON_STEPS = 100
_STEP_TOLERANCE = 1e-9


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a materialized sample of up to ``max_rows`` documents with ``doc_id``, 0/1 ``label`` and ``text``.

    Sampling depends only on the ids. Null ids, null labels and ids with conflicting labels are excluded, and an id
    with multiple texts is deduplicated to one row.
    """
    label = (col(label_col).cast("int") != 0).cast("int")
    label_ranges = labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    valid_labels = label_ranges.filter(
        col("doc_id").isNotNull() & (col("label") == col("highest"))
    ).drop("highest")
    sampled_labels = materialize_with_size(sample_n(valid_labels, ["doc_id"], max_rows))
    sampled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels.join_side, "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates from a ``labelled_sample`` so that copies do not count as independent examples.

    For each of several word-trigram MinHashes in turn, keep one text per hash value and label. This may also drop a
    few unrelated texts, which is acceptable for a sample.
    """

    def compute_minhashes(texts: Texts) -> list[np.ndarray]:
        words = texts.lower().prose_words()
        starts, trigram_hashes = words.window_hashes(words.hashes(), 3)
        rows = words.rows()[starts]
        signatures = np.full(
            (len(_MINHASH_COLUMNS), len(texts)), np.iinfo(np.int64).max
        )
        for minhashes in signatures:
            trigram_hashes = mix64(trigram_hashes)
            np.minimum.at(minhashes, rows, trigram_hashes.view(np.int64))
        return [
            np.ma.masked_where(words.counts() < 3, minhashes)
            for minhashes in signatures
        ]

    dedup_keys = annotate(
        sample,
        compute_minhashes,
        ", ".join(f"{name} long" for name in _MINHASH_COLUMNS),
        ["doc_id", "label"],
    )
    for name in _MINHASH_COLUMNS:
        dedup_keys = latest_per_key(
            dedup_keys, ["label", coalesce(name, "doc_id")], ["doc_id"]
        )
    return sample.join(
        materialize_with_size(dedup_keys.select("doc_id")).join_side,
        "doc_id",
        "left_semi",
    )


def sigmoid(coefficients: Sequence[float], *features: np.ndarray) -> np.ndarray:
    """Evaluate a logistic model whose ``coefficients`` are an intercept followed by one weight per feature array."""
    intercept, *weights = coefficients
    return 0.5 + 0.5 * np.tanh(
        (intercept + sum(weight * values for weight, values in zip(weights, features)))
        / 2
    )


def fit_sigmoid(
    labels: np.ndarray, *features: np.ndarray, prior: Sequence[float]
) -> tuple[float, ...]:
    """Fit the ``sigmoid`` coefficients by Platt scaling, or return ``prior`` if either class is missing.

    Targets are smoothed away from 0 and 1, which keeps the coefficients finite when the classes are separable.
    """
    n_positive = int(labels.sum())
    if not 0 < n_positive < len(labels):
        return tuple(prior)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack([np.ones(len(labels)), *features])
    prior_weights = np.array(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + _PRIOR_STRENGTH * np.square(weights - prior_weights).sum() / 2
        )

    weights = prior_weights
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(weights, *features)
        gradient = inputs.T @ (predicted - targets) + _PRIOR_STRENGTH * (
            weights - prior_weights
        )
        hessian = (
            inputs.T * (predicted * (1 - predicted))
        ) @ inputs + _PRIOR_STRENGTH * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _STEP_TOLERANCE and loss(weights - step) > loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= _STEP_TOLERANCE:
            break
        weights = weights - step
    return tuple(weights.tolist())
