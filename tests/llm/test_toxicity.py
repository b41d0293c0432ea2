"""Tests for the clause grammar and the learned insult lexicon. All insults and threats here are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hazegrid.llm import transducers
from hazegrid.llm.texts import PROSE_WORD, Texts
from hazegrid.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel()
STEPS = [
    transducers.build_insult_transducer(),
    transducers.build_threat_transducer(),
    transducers.build_target_transducer(),
    transducers.build_negation_transducer(),
    transducers.build_reported_speech_transducer(),
]


@pytest.mark.parametrize(
    "clause, weight",
    [
        ("what an idiot", 1.0),
        ("you are an idiot", 3.0),
        ("you stupid idiot", 7.5),
        ("you are not an idiot", 0.15),
        ("you aren’t an idiot", 0.15),
        ("the review said you are an idiot", 0.3),
        ("“idiot” is a rude word, moron", 1.1),
        ("i will kill you", 4.0),
        ("i would never hurt you", 0.2),
        ("kill the stale process if you can", 0.0),
        ("kill it, you know how", 0.0),
        ("i am not kidding, you idiot", 3.0),
        ("not lazy but stupid", 1.0),
        ("you, sir, are an idiot", 3.0),
        ("a stupid, stupid plan", 2.5),
    ],
)
def test_clause_weight_follows_grammar_rules(clause, weight):
    assert MODEL.weigh(clause) == pytest.approx(weight)


@given(st.lists(st.sampled_from(transducers.Symbol), max_size=25))
def test_composed_transducer_matches_sequential_application(symbols):
    weighted = [(symbol, 1.0) for symbol in symbols]
    composed_weight = MODEL.grammar.weigh(weighted)
    for transducer in STEPS:
        state = 0
        for index, (symbol, weight) in enumerate(weighted):
            state, output, factor = transducer.arcs[state][symbol]
            weighted[index] = output, weight * factor
    assert composed_weight == pytest.approx(
        sum(weight for symbol, weight in weighted if symbol in transducers.ATTACKS)
    )


@given(st.text())
def test_grammar_and_lexicon_training_use_same_tokenization(text):
    assert (
        re.findall(PROSE_WORD, text)
        == Texts.of(pa.array([text])).prose_words().strings().to_pylist()
    )


@pytest.mark.parametrize("insult", ["ज़ुंबोकी", "ปุ๊บลิ้ง", "gro\u0308nk"])
def test_detects_insult_with_combining_marks(spark, insult):
    model = ToxicityModel({insult: (transducers.Symbol.INSULT, 1.0)})
    assert (
        score_toxicity(documents(spark, [(1, f"{random_text(1, 5)} {insult}!")]), model)
        .first()
        .weight
        == 1.0
    )


def test_cues_are_clause_scoped_and_full_text_is_scored(spark):
    texts = [
        "Not so. YOU IDIOT🙂",
        "You are not an idiot.",
        f"{random_text(1, 50_000)}. I will kill you",
    ]
    scored = score_toxicity(documents(spark, list(enumerate(texts))), MODEL).collect()
    assert [row.weight for row in scored] == pytest.approx([3.0, 0.15, 4.0])
    assert scored[0].score > 0.7 > 0.1 > scored[1].score
    assert scored[2].worst_clause == " i will kill you"


def test_learns_insults_in_unknown_language_without_overfitting_to_near_duplicates(
    spark,
):
    def make_examples(ids):
        for n in ids:
            insults = random.Random(n).choices(
                ["grönk", "blarf", "snurd", "wumple"], k=3 * (n % 6 == 0)
            )
            yield n, " ".join([random_text(n, 30), *insults, random_text(-n, 50)])

    near_duplicates = [
        (n, f"{random_text(77, 150)} bystander grönk blarf {random_text(n, 2)}")
        for n in range(300, 600, 6)
    ]
    labels = documents(
        spark,
        [(n, int(n % 6 == 0)) for n in range(600)] + [(9001, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        documents(
            spark, [*make_examples(range(300)), *near_duplicates, *EDGE_CASE_ROWS]
        ),
        labels,
    )
    assert "grönk" in model.lexicon and "bystander" not in model.lexicon
    scored = score_toxicity(
        documents(spark, [*make_examples(range(600, 720)), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(scored) == 120 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.doc_id for row in scored if row.score >= 0.7] == list(
        range(600, 720, 6)
    )


def test_empty_input_returns_default_model_and_no_rows(spark):
    model = fit_toxicity_model(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    )
    assert (model.lexicon, model.calibration) == (MODEL.lexicon, MODEL.calibration)
    assert score_toxicity(documents(spark, []), model).count() == 0
