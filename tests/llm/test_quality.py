"""Tests for the quality rules (against brute force) and the classifier (on held-out texts)."""

import re
from collections import Counter

import numpy as np
import pytest

from hazegrid.llm.learning import fit_sigmoid, labelled_sample, sigmoid
from hazegrid.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def make_examples(ids):
    """Yield synthetic prose, corrupting every fourth text with menu separators or all-caps exclamations."""
    for n in ids:
        text = random_text(n, 60 + n % 90)
        yield n, (
            text
            if n % 4
            else text.replace(" ", " | ") if n % 8 else text.upper().replace(" ", "!! ")
        )


def test_rules_match_brute_force_without_labels(spark):
    words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        words,
        words[1:],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                "a a a",
                "a a a a",
                "x y",
                "z x y z",
                "a\n \n \na\na \r\na\n\n",
                "<é> #|",
                "a\n",
                "a\n",
            ]
        ),
        *enumerate(map(" ".join, boundary_cases)),
    ]
    docs = documents(spark, rows)
    scored_df = score_quality(
        docs, fit_quality_model(docs, documents(spark, [], LABELS_SCHEMA))
    ).drop("probability")
    assert sort_rows(scored_df) == sort_rows(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )


def test_classifier_drops_only_low_quality_held_out_documents(spark):
    labels = documents(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)] + [(9001, 0), (9002, None)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        documents(spark, [*make_examples(range(200)), *EDGE_CASE_ROWS]), labels
    )
    docs = documents(spark, list(make_examples(range(1000, 1100))))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1000, 1100) if n % 4
    ]
    assert drop_low_quality(documents(spark, []), model).count() == 0


def test_labelled_sample_is_bounded_and_excludes_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    )
    labels = documents(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sort_rows(labelled_sample(docs, labels, "quality", 9)) == [
        (1, 1, "a"),
        (3, 0, ""),
    ]
    assert labelled_sample(docs, labels, "quality", 1).count() == 1


def test_calibration_recovers_true_probabilities_and_handles_separable_classes():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < sigmoid((1.0, 2.5), margins)
    assert fit_sigmoid(labels, margins, prior=(9.0, -9.0)) == pytest.approx(
        (1.0, 2.5), abs=0.1
    )
    assert np.isfinite(fit_sigmoid(margins > 0, margins, prior=(0.0, 1.0))).all()
