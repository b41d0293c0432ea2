"""Tests for source targets, min-cost flow and seeded document sampling."""

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazegrid.llm import mixing
from hazegrid.llm.flow import allocate_capped_shares, solve_min_cost_flow
from hazegrid.llm.jobs import plan_training_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

SCHEMA = "doc_id long, text string, source string"


def test_excess_from_capped_sources_is_redistributed():
    assert allocate_capped_shares(120, [3, 1, 2, 0], [30, 100, 50, 100]) == [
        30,
        40,
        50,
        0,
    ]
    assert allocate_capped_shares(500, [1, 1], [10, 0]) == [10, 0]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]),
            st.lists(st.integers(0, 2), max_size=2, unique=True),
        ),
        max_size=3,
    ),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(patterns, quotas):
    arcs = [
        (p, source) for p, (_, sources) in enumerate(patterns) for source in sources
    ]

    def score_flows(flows):
        sent, received = Counter(), Counter()
        for (p, source), flow in zip(arcs, flows):
            sent[p] += flow
            received[source] += flow
        if any(sent[p] > 2 * patterns[p][0] for p in sent) or any(
            received[s] > quotas[s] for s in received
        ):
            return -1, 0
        return sum(flows), -sum(
            words**2 / patterns[p][0] + words / patterns[p][0]
            for p, words in sent.items()
        )

    inflows = solve_min_cost_flow(
        [size for size, _ in patterns], [sources for _, sources in patterns], quotas, 2
    )
    best_score = max(map(score_flows, itertools.product(range(5), repeat=len(arcs))))
    assert score_flows([inflows[source].get(p, 0) for p, source in arcs]) == best_score


def test_subset_sum_combines_late_long_document_with_short_ones():
    assert sorted(mixing.approximate_subset_sum([100] * 30 + [4000], 5000)) == [
        *range(10),
        30,
    ]


def test_subset_sum_swaps_out_document_matching_the_surplus():
    assert sorted(mixing.approximate_subset_sum([50, 1000, 900, 800], 2700)) == [
        1,
        2,
        3,
    ]


@given(st.lists(st.integers(0, 30) | st.integers(0, 3000)), st.floats(0, 1))
def test_subset_sum_error_is_at_most_half_the_largest_document(sizes, fraction):
    target = int(fraction * sum(sizes))
    selected = mixing.approximate_subset_sum(sizes, target)
    assert len(set(selected)) == len(selected)
    assert 2 * abs(target - sum(sizes[index] for index in selected)) <= max(
        sizes, default=0
    )


def test_shared_documents_are_assigned_to_avoid_repetition(spark):
    rows = [
        (n, random_text(n, 10), [["a"], ["b", "a", "b"], ["b"]][n % 3])
        for n in range(30)
    ]
    docs = documents(spark, rows, "doc_id long, text string, tags array<string>")
    mix = mixing.plan_mix(
        docs, {"a": 2, "b": 1}, budget=1.0, max_epochs=3, sources=col("tags")
    )
    assert sort_rows(mix.sources) == [("a", 200, 200.0, 200), ("b", 200, 100.0, 100)]
    assert {row.n_copies for row in mix.allocation().collect()} == {1}


@pytest.fixture
def rows():
    sources = ["hot", "hot", "Z", "é", None, "hot", "a"]
    return [(n, random_text(n, n % 40), sources[n % 7]) for n in range(900)] + [
        (*row, "odd") for row in EDGE_CASE_ROWS[:-2]
    ]


def test_each_source_allocation_is_close_to_target(
    spark, rows, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "_DOCUMENTS_PER_LOT", 50)
    docs = documents(spark, rows, SCHEMA)
    mix = plan_training_mix(docs)
    sizes = Counter()
    allocated_words = Counter()
    allocation = mix.allocation().collect()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in allocation:
        allocated_words[row.sources[0]] += row.taken

    names = ["Z", "a", "hot", "odd", "é", None]
    targets = allocate_capped_shares(
        1.5 * sizes.total(), [3, 1, 2, 3, 1, 2], [2 * sizes[name] for name in names]
    )
    assert [row[:3] for row in mix.sources.collect()] == [
        (name, sizes[name], target) for name, target in zip(names, targets)
    ]
    assert [allocated_words[name] for name in names] == pytest.approx(targets, abs=5)
    assert len(allocation) == len(rows) and {row.n_copies for row in allocation} == {
        1,
        2,
    }

    mixed_df = mix.documents()
    assert mixed_df.columns == [*docs.columns, "epoch"]
    expected = (
        (row.doc_id, epoch + 1) for row in allocation for epoch in range(row.n_copies)
    )
    assert sort_rows(mixed_df.select("doc_id", "epoch")) == sort_rows(expected)


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def sample_doc_ids(docs, seed):
        return sort_rows(
            mixing.plan_mix(docs, {"hot": 1, None: 1}, 0.05, seed=seed)
            .documents()
            .select("doc_id")
        )

    docs = documents(spark, [*rows, (*EDGE_CASE_ROWS[-2], "hot")], SCHEMA)
    assert (
        sample_doc_ids(docs.repartition(7), 1)
        == sample_doc_ids(docs, 1)
        != sample_doc_ids(docs, 2)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    mix = plan_training_mix(documents(spark, rows, SCHEMA))
    assert [row.taken for row in mix.allocation().collect()] == [0] * len(rows)
    assert mix.documents().count() == 0
