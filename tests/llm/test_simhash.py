"""Tests comparing SimHash fingerprints, pigeonhole Hamming search and connected components with brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from hazegrid.llm import hamming
from hazegrid.llm.components import connected_components
from hazegrid.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_roots(values, max_distance):
    roots = {}
    for start in sorted(values):
        frontier = [] if start in roots else [start]
        while frontier:
            value = frontier.pop()
            neighbours = [
                x
                for x in values
                if x not in roots and ((x ^ value) % 2**64).bit_count() <= max_distance
            ]
            roots.update(dict.fromkeys(neighbours, start))
            frontier += neighbours
    return roots


def make_clustered_fingerprints():
    """Generate a dense cluster, chains with steps near the Hamming distance threshold, and isolated fingerprints."""
    rng = random.Random(3)

    def flip_bits(value, n_bits, n_high_bits=64):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64 - n_high_bits, 64), n_bits)
        )

    centre = rng.getrandbits(64)
    values = {
        flip_bits(centre, rng.randrange(8), n_high_bits=30) for _ in range(300)
    } | {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 20)):
            values.add(value := flip_bits(value, rng.choice([3, 4, 4, 4, 5])))
    return [to_signed_int64(value) for value in values]


@pytest.mark.parametrize("n_parts, probe_cost", [(5, 200), (5, 0), (2, 200)])
def test_search_preserves_connectivity_across_part_counts_and_thresholds(
    spark, monkeypatch, as_if_large, n_parts, probe_cost
):
    monkeypatch.setattr(hamming, "choose_part_count", lambda *_: n_parts)
    monkeypatch.setattr(hamming, "_PROBE_COST", probe_cost)
    values = make_clustered_fingerprints()
    edges_df = hamming.find_near_duplicate_edges(
        spark.createDataFrame(zip(values), "fingerprint long").coalesce(2),
        4,
        tile_side=16,
    )
    roots = dict(connected_components(edges_df).collect())
    assert {value: roots.get(value, value) for value in values} == reference_roots(
        values, 4
    )


def test_components_span_tasks(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 60)
    edges = [
        *itertools.pairwise(nodes[:20]),
        *((nodes[20], leaf) for leaf in nodes[21:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = dict.fromkeys(nodes[:20], min(nodes[:20])) | dict.fromkeys(
        nodes[20:], min(nodes[20:])
    )
    assert dict(connected_components(edges_df, links_per_task=8).collect()) == expected


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(
        np.cumsum(np.random.default_rng(0).exponential(size=(3, 6, 50)), axis=1)
    )
    valid = [
        choice
        for choice in itertools.product(range(-1, 5), repeat=3)
        if sum(choice) == 4 - 3 + 1
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid,
            key=lambda choice: sum(cost[t + 1, row] for cost, t in zip(costs, choice)),
        )


def test_correlated_bits_are_grouped_and_part_count_decreases_with_corpus_size():
    group_ids = np.arange(64) % 4
    groups = hamming.group_bits(1.0 * (group_ids[:, None] == group_ids), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]
    assert [hamming.choose_part_count(10**power, 4) for power in (5, 9, 11)] == [
        5,
        3,
        2,
    ]


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (10 * base + n, f"{random_text(base, 400)} {random_text(n, 2 * n)}")
        for base in range(5)
        for n in range(6)
    ]
    special_cases = [
        (100, "One two"),
        (101, "ONE\ttwo\n"),
        (102, "É"),
        (103, "é"),
        (None, random_text(0, 400)),
    ]
    return near_duplicates + special_cases + EDGE_CASE_ROWS


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_roots({value for _, value in fingerprints}, 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if roots[other_value] == roots[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None), roots[value]


def test_groups_match_brute_force(spark, rows):
    expected = sort_rows(group[:3] for group in reference_groups(rows))
    assert sort_rows(near_duplicate_groups(documents(spark, rows))) == expected


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    groups = {group[2:] for group in reference_groups(rows)}
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        group[:1] for group in groups
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
