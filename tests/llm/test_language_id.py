"""Test language identification on held-out documents in synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from hazegrid.llm import language_id
from hazegrid.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from hazegrid.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text

SCHEMA = "doc_id long, text string, lang string"
# Adjacent languages share half of their syllables. Using eleven languages forces a second bit plane.
_SYLLABLES = [consonant + vowel for consonant in "ptkmnsлжθ語" for vowel in "aeiou"]
LANGUAGES = {f"l{n}": _SYLLABLES[4 * n : 4 * n + 8] for n in range(11)}


def make_documents(doc_ids, n_words):
    return [
        (n, random_text(n, n_words, LANGUAGES[f"l{n % 11}"]), f"l{n % 11}")
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def filters(spark):
    noisy_rows = [
        (500, random_text(1, 100, LANGUAGES["l9"]), "l0"),
        (501, None, "l1"),
        (502, "pa pe", None),
        (503, "4", "x"),
    ]
    return fit_language_filters(
        documents(spark, make_documents(range(220), 100) + noisy_rows, SCHEMA)
    )


def test_predicts_language_of_held_out_documents_from_text_only(spark, filters):
    rows = make_documents(range(1000, 1110), 15)
    mislabeled_df = documents(
        spark, [(n, text.upper(), "l3") for n, text, _ in rows], SCHEMA
    )
    predictions = identify_languages(mislabeled_df, filters).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        n: lang for n, _, lang in rows
    }
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*EDGE_CASE_ROWS, (1, "12 + ½ 🙂 …"), (2, "q"), (3, "字")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), row in zip(rows, predictions):
        assert row.lang_pred in (
            LANGUAGES if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1


def test_score_corrects_for_false_positives_in_saturated_bloom_filter():
    rng = np.random.default_rng(0)
    saturated = LanguageFilters(
        ["any"], (rng.random((1, 2**20)) < 0.8).astype(np.uint8), np.array([0.8**3])
    )
    ngrams = rng.integers(2**63, size=20_000, dtype=np.uint64)
    assert (
        saturated.shares(
            saturated.hits(np.zeros(len(ngrams), np.int64), ngrams, 1),
            np.array([len(ngrams)]),
        )[0, 0]
        < 0.03
    )


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    def collect_ngrams():
        chunks = language_id.iter_char_ngrams(
            Texts.of(pa.array(["Ab, c", "", random_text(1, 40)]))
        )
        return sorted(pair for rows, hashes in chunks for pair in zip(rows, hashes))

    unchunked_ngrams = collect_ngrams()
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 7)
    assert (
        collect_ngrams() == unchunked_ngrams
        and sum(row == 0 for row, _ in unchunked_ngrams) == 4 + 3
    )


def test_handles_empty_inputs(spark, filters):
    assert identify_languages(documents(spark, []), filters).count() == 0
    empty_filters = fit_language_filters(documents(spark, [], SCHEMA))
    assert tuple(
        identify_languages(documents(spark, [(1, "pa")]), empty_filters).first()
    ) == (1, "und", 0.0)
