"""Test greedy string tiling and benchmark contamination detection against brute-force references."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hazegrid.llm.decontamination import drop_contaminated, find_contamination
from hazegrid.llm.tiling import greedy_tiles
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(
    st.sampled_from([[1], [2], [3], [1, 2] * 9, [1] * 17]), max_size=12
).map(lambda runs: sum(runs, []))


def reference_tiles(pattern, text, min_length):
    pattern, text = [*pattern, "end"], [*text, "stop"]
    while True:
        starts = ((p, t) for p in range(len(pattern)) for t in range(len(text)))
        matches = (
            (
                p,
                t,
                next(n for n in range(len(pattern)) if pattern[p + n] != text[t + n]),
            )
            for p, t in starts
        )
        p, t, length = max(matches, key=lambda match: match[2])
        if length < min_length:
            return
        yield p, t, length
        pattern[p : p + length], text[t : t + length] = ["end"] * length, [
            "stop"
        ] * length


@settings(max_examples=300, deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 6))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == list(
        reference_tiles(pattern, text, min_length)
    )


def test_seed_join_finds_all_contaminated_pairs(spark, as_if_large):
    rng = random.Random(2)
    boilerplate = random_text(99, 12).split()
    items = {
        n: boilerplate * (n % 2) + random_text(n, rng.randrange(6, 40)).split()
        for n in range(12)
    }
    rows = []
    for doc_id in range(120):
        item = items[rng.randrange(12)]
        fragments = [
            item[start : start + rng.randrange(3, 20)]
            for start in rng.choices(range(len(item)), k=5)
        ]
        filler = f" {random_text(doc_id + 500, rng.randrange(3))} "
        rows.append((doc_id, filler.join(map(" ".join, [boilerplate, *fragments]))))

    def compute_coverage(item, text):
        tiles = greedy_tiles(list(map(hash, item)), list(map(hash, text.split())), 5)
        return sum(tile.length for tile in tiles) / len(item)

    def compute_expected(text):
        leaks = [
            (n, coverage)
            for n, item in items.items()
            if (coverage := compute_coverage(item, text)) >= 0.5
        ]
        return (
            bool(leaks),
            len(leaks),
            *max(leaks, key=lambda leak: leak[1], default=(None, None)),
        )

    benchmark_df = documents(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    result_df = find_contamination(documents(spark, rows), benchmark_df).drop("tiles")
    assert sort_rows(result_df) == sort_rows(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )


def test_detects_reordered_and_reformatted_passages_and_keeps_clean_rows(spark):
    item = random_text(1, 30).replace("ß", "s").split()
    first, second, third = (" ".join(item[start : start + 10]) for start in (0, 10, 20))
    contaminated_rows = [
        (
            1,
            f"{random_text(2, 20_000)} “{third}”, {first.upper()}.\n{random_text(3, 7)} {second}",
        ),
        (None, " ".join(item)),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, f"{first} {random_text(4, 9)} {first}"),
        (2, " ".join(reversed(item))),
        (3, "too short"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = documents(
        spark,
        [(7, " ".join(item))] * 2 + [(8, None), (9, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )

    results = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:5] for row in results] == [
        (None, True, 1, 7, 1.0),
        (1, True, 1, 7, 1.0),
    ]
    assert list(map(tuple, results[1].tiles)) == [
        (0, 20_010, 10),
        (10, 20_027, 10),
        (20, 20_000, 10),
    ]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df)) == sort_rows(
        documents(spark, clean_rows)
    )


def test_handles_document_containing_entire_benchmark(spark):
    items = [(n, random_text(n, 40)) for n in range(2_000)]
    docs_df = documents(spark, [(1, "\n".join(text for _, text in items))])
    assert find_contamination(docs_df, documents(spark, items, ITEMS_SCHEMA)).first()[
        :5
    ] == (1, True, 2_000, 0, 1.0)


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(1, 30))]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        not find_contamination(
            documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )
