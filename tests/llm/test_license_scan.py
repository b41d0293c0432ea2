"""Test the suffix automaton and license scan against brute-force references."""

import re

from hypothesis import given
from hypothesis import strategies as st

from hazegrid.llm.license_scan import scan_licenses
from hazegrid.llm.license_texts import NOTICES
from hazegrid.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


@given(st.lists(SEQUENCES, max_size=4), SEQUENCES)
def test_matching_statistics_and_end_positions_match_brute_force(sequences, tokens):
    def find_end_positions(pattern):
        positions = (
            (n, end)
            for n, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
        )
        return [
            (n, end)
            for n, end in positions
            if sequences[n][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            (
                end - start
                for start in range(end)
                if find_end_positions(tokens[start:end])
            ),
            default=0,
        )
        assert automaton.ends[state] == (
            find_end_positions(tokens[end - length : end]) if length else []
        )


def reference_base_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    positions = range(len(words))
    matches = [
        (pos, label)
        for label, phrase in phrases.items()
        for pos in positions
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_brute_force(spark):
    texts = [
        "mit",
        "license, MIT_License mit mit\nlicense; éMIT license MİT license mit licensed",
        "GNU Lesser General-Public-License apache license public license general public",
        f"{random_text(1, 40_000)} Apache License",
        *NOTICES,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = scan_licenses(documents(spark, rows)).drop("labels", "score", "spans")
    assert sort_rows(result_df) == sort_rows(
        (doc_id, *reference_base_scan(text or "")) for doc_id, text in rows
    )


def test_matches_reworded_notice_as_one_span_and_ignores_fragments(spark):
    bsd = (
        next(text for text, label in NOTICES.items() if label == "bsd")
        .replace("/", " ")
        .split()
    )
    reworded = [
        random_text(1, 30),
        *bsd[:20],
        random_text(2, 6),
        *bsd[23:40],
        "changed",
        *bsd[41:],
        random_text(3, 30),
    ]
    fragmented = [*bsd[:30], random_text(4, 200), *bsd[30:]]
    reordered = [*bsd[32:], *bsd[:32]]
    texts = [reworded, bsd[:25], fragmented, reordered, bsd * 2, ["CC BY-NC 4.0"]]
    results = scan_licenses(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert [row.labels for row in results] == ["bsd", "", "", "", "bsd", "cc-by-nc"]
    assert [tuple(span) for span in results[0].spans] == [
        (30, 33 + len(bsd), "bsd", (len(bsd) - 4) / len(bsd), False)
    ]
    assert [span.start for span in results[4].spans] == [0, len(bsd)]
    assert [row.score for row in results[1:]] == [0.0, 0.0, 0.0, 1.0, 1.0]


def test_each_notice_gets_only_its_own_label(spark):
    results = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert [row.labels for row in results] == [*NOTICES.values()]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
