"""Tests comparing suffix arrays and substring deduplication with brute force."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hazegrid.llm.substring_dedup import remove_repeats
from hazegrid.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text


def reference_dedup(rows, width):
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - width + 1):
            first_rank.setdefault(data[start : start + width], rank)
    for rank, doc_id, data in ranked:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_rank[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_results(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 30]), max_size=30
    ),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments, limit):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp_array(data, order, limit).tolist() == expected_lcp


def make_overlapping_documents():
    """Generate documents from shared passages, periodic runs and unique text, with IDs in random order."""
    rng = random.Random(5)
    passages = [random_text(seed, 40) for seed in range(6)] + [
        "ab" * 400,
        "\0" * 300,
        "é" * 200,
    ]
    rows = []
    for doc_id in rng.sample(range(500), 90):
        fragments = [
            rng.choice(passages)[rng.randrange(60) : rng.randrange(60, 900)]
            for _ in range(rng.randrange(5))
        ]
        rows.append(
            (
                doc_id,
                random_text(1000 + doc_id, rng.randrange(8)).join(
                    fragments * rng.randint(1, 2)
                ),
            )
        )
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (None, passages[0]),
        (9010, random_text(9008, 30_000)),
        (9011, "x" * 700),
    ]


@pytest.mark.parametrize(
    "width, sizes",
    [
        (50, {}),
        (50, {"block_bytes": 50_000, "shard_bytes": 900, "hot_segments": 3}),
        (7, {"shard_bytes": 5_000, "hot_segments": 500}),
    ],
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, width, sizes
):
    rows = make_overlapping_documents()
    assert collect_results(
        remove_repeats(documents(spark, rows), width, **sizes)
    ) == sort_rows(reference_dedup(rows, width))


def test_tasks_process_multiple_blocks_when_blocks_exceed_max_tasks(spark):
    rows = make_overlapping_documents()
    deduplicated_df = remove_repeats(
        documents(spark, rows), block_bytes=40_000, max_tasks=3
    )
    assert collect_results(deduplicated_df) == sort_rows(reference_dedup(rows, 50))
    assert deduplicated_df.select(spark_partition_id()).distinct().count() == 3


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    rows = [(1, random_text(1, 20))] + [(2, random_text(1, 40))] * 600
    deduplicated_df = remove_repeats(documents(spark, rows), block_bytes=30_000)
    assert collect_results(deduplicated_df) == sort_rows(reference_dedup(rows, 50))
    assert (
        deduplicated_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


def test_match_requires_full_width_within_one_document(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef"), (4, "+abc+"), (5, "-abcdefgh-abcd")]
    results_by_id = {
        row[0]: row[2:]
        for row in collect_results(remove_repeats(documents(spark, rows), 4))
    }
    assert [results_by_id[doc_id][0] for doc_id in (1, 2, 3, 4)] == [[], [], [], []]
    assert results_by_id[5] == ([(1, 9), (10, 14)], b"--")


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, é and è share their first byte; é and © share their last byte.
    docs = documents(spark, [(1, "é shared é"), (2, "a© shared èz")])
    assert collect_results(remove_repeats(docs, 8))[1][3] == b"a\xc2\xa8z"
    assert (
        collect_results(remove_repeats(docs, 8, whole_characters=True))[1][3] == b"az"
    )


def test_handles_empty_input_and_null_text(spark):
    assert collect_results(remove_repeats(documents(spark, []))) == []
    assert collect_results(remove_repeats(documents(spark, [(1, None)]))) == [
        (1, 0, [], b"")
    ]


def test_documents_are_shuffled_once(spark):
    deduplicated_df = remove_repeats(
        documents(spark, [(1, random_text(1, 50)), (2, random_text(1, 60))])
    )
    deduplicated_df.collect()
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2
