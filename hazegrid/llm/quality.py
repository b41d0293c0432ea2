"""Text quality filtering: two heuristic rules, then a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hazegrid.llm.arrays import (
    to_list_array,
    factorize,
    segment_ids,
    segment_sums,
    run_offsets,
    window_hashes,
)
from hazegrid.llm.learning import fit_sigmoid, labelled_sample, sigmoid
from hazegrid.llm.texts import (
    CHUNK_BYTES,
    NOT_SPACE,
    Texts,
    Words,
    annotate,
    byte_class,
)
from hazegrid.storage.scratch import scratch_scope

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

FEATURE_BITS = 16
_CHAR_NGRAM_SIZE = 3
_CALIBRATION_FOLDS = 4
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_NOT_NEWLINE = byte_class(rb"[^\n]")
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-grams, with sigmoid calibration to convert margins to probabilities."""

    weights: np.ndarray
    calibration: tuple[float, ...]

    def margins(self, texts: Texts, words: Words) -> np.ndarray:
        """Return the weighted sum of features for each text."""
        bounds, feature_indices, values = hashed_features(texts, words)
        return segment_sums(self.weights[feature_indices] * values, bounds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    reg_param: float = 1e-4,
    max_iterations: int = 20,
) -> QualityModel:
    """Train on a sample of at most ``max_rows`` documents whose ``labels.quality`` is 1 (good) or 0.

    Spark ML fits the weights on three quarters of the sample, and the rest is held out for calibration. If the
    training set lacks either class, every text gets probability 0.5, so only the heuristic rules apply.
    """
    with scratch_scope():
        sample = labelled_sample(docs, labels, "quality", max_rows)
        is_held_out = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
        train_docs = sample.where(~is_held_out)
        if train_docs.select("label").distinct().count() < 2:
            return QualityModel(np.zeros(2**FEATURE_BITS), (0.0, 1.0))

        vectors = annotate(
            train_docs,
            _feature_vectors,
            StructType().add("features", VectorUDT()),
            ["label"],
        )
        # The features are already on the same scale, and standardizing them would inflate the rare ones.
        lr_model = LogisticRegression(
            regParam=reg_param, maxIter=max_iterations, standardization=False
        ).fit(vectors)
        raw_model = QualityModel(
            lr_model.coefficients.toArray(), (lr_model.intercept, 1.0)
        )

        def compute_margins(texts: Texts) -> list[np.ndarray]:
            return [raw_model.margins(texts, texts.words(NOT_SPACE))]

        held_out = annotate(
            sample.where(is_held_out), compute_margins, "margin double", ["label"]
        ).toArrow()
    label, margin = (column.to_numpy() for column in held_out.sort_by("margin"))
    return QualityModel(
        raw_model.weights, fit_sigmoid(label, margin, prior=raw_model.calibration)
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_probability: float = MIN_PROBABILITY,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``passthrough_cols``, quality metrics and filter decision.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in repeated word trigrams. ``base_failed`` flags texts that are too short (including null and empty ones) or too
    repetitive. Any other text is ``kept`` if its ``probability`` of being good is at least ``min_probability``.
    Each row is scored independently on its full text, so duplicate rows and null ids are scored normally. Extra
    columns are ignored, and empty input gives an empty result.
    """

    def score_batch(texts: Texts) -> list[np.ndarray]:
        words = texts.words(NOT_SPACE)
        n_words = words.counts()
        n_repeat_words = _count_repeated_words(words)
        word_chars = segment_sums(
            words.ends - words.starts, words.bounds
        ) - texts.count((texts.data & 0xC0) == 0x80)
        counts = [
            n_words,
            word_chars,
            texts.count(_SYMBOL.take(texts.data)),
            _count_repeated_lines(texts, words),
        ]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
        )
        probability = sigmoid(model.calibration, model.margins(texts, words))
        return [
            *counts,
            n_repeat_words,
            base_failed,
            ~base_failed & (probability >= min_probability),
            probability,
        ]

    return annotate(docs, score_batch, _QUALITY_SCHEMA, passthrough_cols)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the full rows that ``score_quality`` marks as ``kept``, without a shuffle."""
    return (
        score_quality(docs, model, min_probability, [struct("*").alias("row")])
        .where("kept")
        .select("row.*")
    )


def hashed_features(
    texts: Texts, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR matrix (row offsets, feature indices, values) of word unigrams, word bigrams and byte trigrams.

    Each value is the square root of the feature's relative frequency in its text, so texts of any length have unit
    L2 norm.
    """
    key_dtype = np.min_scalar_type(len(texts) << FEATURE_BITS)
    keys = np.concatenate(
        [
            rows.astype(key_dtype) << FEATURE_BITS
            | (hashes >> (64 - FEATURE_BITS)).astype(key_dtype)
            for rows, hashes in _iter_hashed_ngrams(texts, words)
        ]
    )
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]].astype(np.int64)
    counts = np.diff(offsets)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (
        bounds,
        keys & (2**FEATURE_BITS - 1),
        np.sqrt(counts / np.repeat(np.diff(offsets[bounds]), np.diff(bounds))),
    )


def _iter_hashed_ngrams(
    texts: Texts, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all n-grams. Byte n-grams of long texts are yielded in chunks."""
    word_rows = words.rows()
    word_hashes = words.hashes()
    for ngram_size in (1, 2):
        starts, hashes = words.window_hashes(word_hashes, ngram_size)
        yield word_rows[starts], hashes
    is_ngram_start = texts.has_room(_CHAR_NGRAM_SIZE)
    for offset in range(0, len(texts.data), CHUNK_BYTES):
        chunk = texts.data[offset : offset + CHUNK_BYTES + _CHAR_NGRAM_SIZE]
        starts = np.flatnonzero(is_ngram_start[offset : offset + CHUNK_BYTES])
        rows = segment_ids(np.clip(texts.bounds - offset, 0, len(chunk)))
        yield rows[starts], window_hashes(chunk, _CHAR_NGRAM_SIZE)[starts]


def _feature_vectors(texts: Texts) -> list[pa.Array]:
    """Encode the features in Spark ML's sparse vector layout: type 0, size, indices and values."""
    bounds, feature_indices, values = hashed_features(texts, texts.words(NOT_SPACE))
    columns = [
        np.zeros(len(texts), np.int8),
        np.full(len(texts), 2**FEATURE_BITS, np.int32),
        to_list_array(feature_indices.astype(np.int32), bounds),
        to_list_array(values, bounds),
    ]
    fields = list(to_arrow_type(VectorUDT()))
    arrays = [pa.array(column, field.type) for column, field in zip(columns, fields)]
    return [pa.StructArray.from_arrays(arrays, fields=fields)]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams. Trigram ids are built one word at a time for exact comparison."""
    rows = words.rows()
    word_ids = factorize(words.strings())
    starts = np.flatnonzero(rows[2:] == rows[:-2])
    bigram_ids = factorize(
        (rows[starts] * len(words) + word_ids[starts]) * len(words)
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(bigram_ids * len(words) + word_ids[starts + 2])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return segment_sums(is_repeated, words.bounds)


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_NOT_NEWLINE)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            lines.rows() * len(lines) + factorize(lines.strings()), return_index=True
        )[1]
    ] = False
    return segment_sums(is_duplicate, lines.bounds)
