"""Clause-level toxicity scoring with a weighted finite-state grammar and an insult lexicon learned from labels."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, make_valid_utf8, try_divide, when

from hazegrid.llm.arrays import is_run_start
from hazegrid.llm.learning import (
    fit_sigmoid,
    labelled_sample,
    sigmoid,
    deduplicate_sample,
)
from hazegrid.llm.texts import CHUNK_BYTES, PROSE_WORD, Texts, annotate, byte_class
from hazegrid.llm.transducers import ATTACKS, Symbol, Transducer, clause_grammar
from hazegrid.storage.scratch import materialize, scratch_scope

Lexicon = Mapping[str, tuple[Symbol, float]]

# English seed words, available to the grammar without any training labels.
_ENGLISH_CUES = {
    Symbol.INSULT: "bastard cretin dimwit dumbass halfwit idiot idiots imbecile moron morons scumbag stupid",
    Symbol.THREAT: "beat choke hang hurt kill murder punch shoot stab strangle torture",
    Symbol.TARGET: "you your yourself yourselves she him her they them",
    Symbol.NEGATION: "not never nobody neither nor hardly ain't aren't can't didn't don't isn't wasn't won't wouldn't",
    Symbol.REPORT: "said says wrote writes called calls claimed claims quoted reported shouted told",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : — but",
}
ENGLISH_LEXICON: Lexicon = {
    word: (symbol, 1.0)
    for symbol, words in _ENGLISH_CUES.items()
    for word in words.split()
}

# Intercept and coefficients for ``_calibration_features``. With these defaults, one direct insult or threat makes
# a short text toxic.
_DEFAULT_CALIBRATION = (-4.0, 3.0, 0.5)
_MIN_TOXIC_DOCUMENTS = 3
_MIN_TOXIC_SHARE = 0.6
_MAX_FALSE_DISCOVERIES = 10
_SCORE_SCHEMA = (
    "score double, n_words long, n_clauses long, weight double, worst_clause string"
)
_PLAIN_WORD = (Symbol.OTHER, 1.0)
_IN_CLAUSE = byte_class(rb"[^.!?;\n]")
_TOKEN = re.compile(rf"{PROSE_WORD}(?:'t\b)?|[\"“”„«»,:—]")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping words to symbols and weights, a grammar over those symbols, and a sigmoid calibration."""

    lexicon: Lexicon = field(default_factory=ENGLISH_LEXICON.copy)
    grammar: Transducer = field(default_factory=clause_grammar)
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION

    def weigh(self, clause: str) -> float:
        """Return the total weight of the insults and threats in a lower-case clause."""
        tokens = _TOKEN.findall(clause.replace("’", "'"))
        return self.grammar.weigh(
            self.lexicon.get(token, _PLAIN_WORD) for token in tokens
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
) -> ToxicityModel:
    """Learn insults in any language and calibrate the score, using at most ``max_rows`` rows of ``labels.toxic``.

    The sample is deduplicated, and the learned words are merged with ``seed_lexicon``. Returns the default model
    unless both classes are present.
    """
    with scratch_scope():
        sample = deduplicate_sample(labelled_sample(docs, labels, "toxic", max_rows))
        model = ToxicityModel({**_learn_insults(sample), **seed_lexicon})
        scored = (
            score_toxicity(sample, model, keep="label")
            .select("label", "weight", "n_words")
            .toArrow()
        )
    sorted_table = scored.sort_by([(name, "ascending") for name in scored.column_names])
    label, weight, n_words = (column.to_numpy() for column in sorted_table)
    return replace(
        model,
        calibration=fit_sigmoid(
            label, *_calibration_features(weight, n_words), prior=model.calibration
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: str = "doc_id"
) -> DataFrame:
    """Return each row's ``score`` (0 to 1), ``n_words``, toxic clause count, total weight and worst clause.

    Clauses end at ``.!?;`` and line breaks. Those without an insult or a violent verb have zero weight, so the
    grammar skips them. The score increases with the total weight and with the weight per word. It depends only on
    the text, which is not truncated; null or empty text scores as non-toxic. Rows with a null or duplicate id are
    scored normally, extra columns are ignored, and an empty input gives an empty result.
    """
    attack_words = [
        word for word, (symbol, _) in model.lexicon.items() if symbol in ATTACKS
    ]

    def score_batch(texts: Texts) -> list:
        texts = texts.lower()
        words = texts.prose_words()
        clauses = texts.words(_IN_CLAUSE)
        attack_indices = pc.indices_nonzero(
            pc.is_in(words.strings(), pa.array(attack_words, pa.large_string()))
        ).to_numpy()
        candidates = np.unique(
            np.searchsorted(clauses.starts, words.starts[attack_indices], "right") - 1
        )

        toxic_clauses: list[list[tuple[float, str]]] = [[] for _ in range(len(texts))]
        for row, start, end in zip(
            clauses.rows()[candidates],
            clauses.starts[candidates],
            clauses.ends[candidates],
        ):
            clause = texts.data[start:end].tobytes().decode()
            if weight := model.weigh(clause):
                toxic_clauses[row].append((weight, clause))
        total_weights = np.array(
            [sum(weight for weight, _ in doc_clauses) for doc_clauses in toxic_clauses],
            float,
        )
        worst_clauses = [
            max(doc_clauses)[1] if doc_clauses else None
            for doc_clauses in toxic_clauses
        ]
        scores = sigmoid(
            model.calibration, *_calibration_features(total_weights, words.counts())
        )
        return [
            scores,
            words.counts(),
            list(map(len, toxic_clauses)),
            total_weights,
            worst_clauses,
        ]

    return annotate(docs, score_batch, _SCORE_SCHEMA, [keep])


def _calibration_features(
    weight: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.log1p(weight), np.log1p(100 * weight / np.maximum(n_words, 1))


def _learn_insults(sample: DataFrame) -> Lexicon:
    """Select words that occur mostly in toxic documents, with a significance test to limit false discoveries.

    For a word in n documents, the probability of a toxic fraction as high as q by chance is below exp(-n KL(q, p)),
    where p is the base rate over all words. Its weight is q, smoothed. The sample size limit bounds the lexicon size.
    """
    partial_counts = sample.select(
        "label", make_valid_utf8("text").alias("text")
    ).mapInArrow(_count_document_frequencies, "word string, n long, n_toxic long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
        )
    )
    n, n_toxic = col("n"), col("n_toxic")
    base_rate, n_tested = word_counts.agg(
        try_divide(F.sum(n_toxic), F.sum(n)), count_if(n >= _MIN_TOXIC_DOCUMENTS)
    ).first()
    if not (base_rate and base_rate < 1 and n_tested):
        return {}

    def kl_term(count: Column, expected_rate: float) -> Column:
        return when(count > 0, count * log(count / (n * expected_rate))).otherwise(0.0)

    is_mostly_toxic = (n_toxic >= _MIN_TOXIC_DOCUMENTS) & (
        n_toxic / n >= max(_MIN_TOXIC_SHARE, base_rate)
    )
    is_significant = kl_term(n_toxic, base_rate) + kl_term(
        n - n_toxic, 1 - base_rate
    ) >= math.log(n_tested / _MAX_FALSE_DISCOVERIES)
    insults = word_counts.filter(is_mostly_toxic & is_significant).select(
        "word", n_toxic / (n + 1)
    )
    return {word: (Symbol.INSULT, weight) for word, weight in insults.collect()}


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's total and toxic document counts for every chunk of texts."""
    for batch in batches:
        for rows, texts in Texts.of(batch["text"]).chunks(8 * CHUNK_BYTES):
            words = texts.lower().prose_words()
            encoded = words.strings().dictionary_encode()
            word_doc_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(texts) + words.rows()
            )
            word_ids, doc_indices = np.divmod(
                word_doc_keys[is_run_start(word_doc_keys)], len(texts)
            )
            n_toxic = np.bincount(
                word_ids, batch["label"].to_numpy()[rows][doc_indices]
            ).astype(np.int64)
            vocabulary = encoded.dictionary.cast(pa.string())
            yield pa.record_batch(
                {"word": vocabulary, "n": np.bincount(word_ids), "n_toxic": n_toxic}
            )
