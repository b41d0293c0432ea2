"""Benchmark decontamination using greedy string tiling, which also detects fragmented and reordered items.

Tokens are lowercased words without punctuation, compared by 64-bit hash. A *seed* is the Karp-Rabin hash of a token
window of the minimum tile length, so every tile starts with a seed that occurs in both the document and the item.

1. Scan the documents once, keeping only seeds that pass a Bloom filter of the benchmark seeds. Most documents have
   none. Identical texts are deduplicated, and no raw text is shuffled.
2. Join documents to items on seed to generate candidate pairs. An item's most frequent seeds are pruned as long as
   they cannot reach the coverage threshold on their own, so boilerplate produces no candidates and no match is lost.
3. Tile each pair using only the tokens covered by its shared seeds, which keeps the input small even if a document
   contains an entire benchmark. Coverage is the fraction of the item's tokens covered by tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hazegrid.llm.arrays import to_list_array, is_run_start
from hazegrid.llm.texts import Texts, Words, annotate, text_digest
from hazegrid.llm.tiling import greedy_tiles
from hazegrid.storage.scratch import materialize, materialize_with_size

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5

_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, n_words: long>>"
_BLOOM_BITS_PER_SEED = 256
# Cap the Bloom filter at 16 MB. Larger benchmarks pass more false positives on to the exact join.
_MAX_BLOOM_BITS = 2**27
_PROBE_SHIFTS = (0, 32)
# Placeholder for the unmatched document words between two passages shared with an item.
_GAP_TOKEN = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the number of matching items and the best match.

    A document is contaminated by a ``benchmark`` item (``item_id``, ``text``) if tiles cover at least ``min_coverage``
    of the item. The best match has the highest coverage, with ties broken by smallest id. Its ``item_id``,
    ``coverage`` and ``tiles`` (zero-based word offsets) are null for clean documents.

    Texts on either side that are null, empty or shorter than a tile never match. Duplicate items count once. Items
    with a null id and documents with a null or duplicate id are processed normally. Extra columns are ignored. An
    empty benchmark leaves every document clean, and empty ``docs`` produce an empty result.
    """
    digests, matches = _find_benchmark_matches(
        docs, benchmark, min_tile_words, min_coverage
    )
    best_match = min_by(
        struct("item_id", "coverage", "tiles"),
        struct(-col("coverage"), "item_id", "tiles"),
    )
    match_summary = materialize(
        matches.groupBy("digest").agg(
            count("*").alias("n_items"), best_match.alias("best")
        )
    )
    return digests.join(match_summary, "digest", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_words: int = MIN_TILE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated = materialize_with_size(
        _find_benchmark_matches(docs, benchmark, min_tile_words, min_coverage)[1]
        .select("digest")
        .distinct()
    )
    keyed_docs = docs.select(text_digest().alias("digest"), struct("*").alias("row"))
    return keyed_docs.join(contaminated.join_side, "digest", "left_anti").select(
        "row.*"
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return each document's id and text ``digest``, and the (digest, item) pairs that reach ``min_coverage``."""
    if window_size < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile_words must be positive and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, window_size)
    scanned_docs = materialize(
        _find_candidate_seeds(docs, _build_seed_bloom_filter(items), window_size)
    )
    candidate_docs = (
        scanned_docs.where(size("found") > 0)
        .select("digest", "found")
        .dropDuplicates(["digest"])
    )
    doc_seeds = materialize(candidate_docs.select("digest", inline("found")))

    signature_seeds = materialize(
        _select_signature_seeds(items, doc_seeds, window_size, min_coverage)
    )
    pairs = materialize(
        doc_seeds.join(signature_seeds, "seed").select("digest", "item").distinct()
    )
    item_seeds = pairs.join(items, "item").select(
        "digest", "item", explode(array_distinct("seeds")).alias("seed")
    )
    seeds_by_pair = item_seeds.join(doc_seeds, ["digest", "seed"]).groupBy(
        "digest", "item"
    )
    tiling_input = materialize(
        seeds_by_pair.agg(collect_list(struct("seed", "starts")).alias("shared"))
    ).join(items, "item")
    tiles_type = to_arrow_type(DataType.fromDDL(_TILES_SCHEMA))

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["tokens"], batch["seeds"], batch["shared"])
            tiles = [
                _tile_pair(*(value.as_py() for value in row), window_size)
                for row in rows
            ]
            yield batch.select(["digest", "item_id", "n_words"]).append_column(
                "tiles", pa.array(tiles, tiles_type)
            )

    tiled_pairs = tiling_input.withColumn("n_words", size("tokens")).mapInArrow(
        compute_tiles,
        f"digest binary, item_id long, n_words int, tiles {_TILES_SCHEMA}",
    )
    coverage = aggregate(
        "tiles.n_words", lit(0.0), lambda total, length: total + length
    ) / col("n_words")
    matches = tiled_pairs.withColumn("coverage", coverage).where(
        col("coverage") >= min_coverage
    )
    return scanned_docs.select("doc_id", "digest"), matches


def _extract_tokens_and_seeds(
    texts: Texts, window_size: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, their hashes, and each window's start index and hash. Windows never cross text boundaries."""
    words = texts.lower().prose_words()
    tokens = words.hashes()
    starts, seeds = words.window_hashes(tokens, window_size)
    return words, tokens.view(np.int64), starts, seeds.view(np.int64)


def _prepare_benchmark_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Deduplicate and materialize the items with their ``tokens``, ``seeds`` and a surrogate key, ``item``."""

    def tokenize(texts: Texts) -> list[pa.Array]:
        words, tokens, starts, seeds = _extract_tokens_and_seeds(texts, window_size)
        return [
            to_list_array(tokens, words.bounds),
            to_list_array(seeds, np.searchsorted(starts, words.bounds)),
        ]

    distinct_items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items = annotate(
        distinct_items, tokenize, "tokens array<long>, seeds array<long>", ["item_id"]
    )
    return materialize(items.withColumn("item", monotonically_increasing_id()))


def _build_seed_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the item seeds as 64-bit words. Bits are set in Spark; only the filter is collected."""
    n_seeds = items.agg(F.sum(size("seeds"))).first()[0] or 1
    n_bits = min(2 ** (n_seeds * _BLOOM_BITS_PER_SEED).bit_length(), _MAX_BLOOM_BITS)
    probes = array(
        *(shiftright("seed", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS)
    )
    bits = items.select(explode("seeds").alias("seed")).select(
        explode(probes).alias("bit")
    )
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


def _find_candidate_seeds(
    docs: DataFrame, seed_filter: np.ndarray, window_size: int
) -> DataFrame:
    """Return each document's distinct seeds that pass the Bloom filter, with their word offsets, in ``found``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(seed_filter)

    def filter_seeds(texts: Texts) -> list[pa.Array]:
        words, _, starts, seeds = _extract_tokens_and_seeds(texts, window_size)
        for shift in _PROBE_SHIFTS:
            bits = seeds >> shift & (64 * len(broadcast_filter.value) - 1)
            hit_indices = np.flatnonzero(
                broadcast_filter.value[bits >> 6] >> (bits & 63) & 1
            )
            starts = starts[hit_indices]
            seeds = seeds[hit_indices]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        order = np.lexsort((seeds, rows))
        seeds = seeds[order]
        starts = starts[order] - words.bounds[rows]
        run_starts = np.flatnonzero(is_run_start(seeds) | is_run_start(rows))
        starts_by_seed = to_list_array(starts, np.append(run_starts, len(starts)))
        candidates = pa.StructArray.from_arrays(
            [seeds[run_starts], starts_by_seed], ["seed", "starts"]
        )
        return [
            to_list_array(
                candidates, np.searchsorted(rows[run_starts], np.arange(len(texts) + 1))
            )
        ]

    output_schema = "found array<struct<seed: long, starts: array<long>>>"
    return annotate(
        docs, filter_seeds, output_schema, ["doc_id", text_digest().alias("digest")]
    )


def _select_signature_seeds(
    items: DataFrame, doc_seeds: DataFrame, window_size: int, min_coverage: float
) -> DataFrame:
    """Select seeds for each item so that any document reaching ``min_coverage`` contains at least one of them.

    Rank the item's tokens by the most frequent seed covering each. Seeds that exceed the frequency at the required
    rank cover too few tokens even when combined, so they can be pruned.
    """
    frequencies = doc_seeds.groupBy("seed").agg(count("*").alias("n_texts"))
    n_required = (
        greatest(floor(size("tokens") * min_coverage), lit(1))
        .cast("int")
        .alias("n_required")
    )
    seeds = items.select(
        "item", n_required, posexplode("seeds").alias("start", "seed")
    ).join(frequencies, "seed")

    covered_positions = seeds.withColumn(
        "place", explode(sequence("start", col("start") + window_size - 1))
    )
    tokens = covered_positions.groupBy("item", "n_required", "place").agg(
        F.max("n_texts").alias("n_texts")
    )
    cutoff_frequency = try_element_at(
        sort_array(collect_list("n_texts"), asc=False), col("n_required")
    )
    cutoffs = (
        tokens.groupBy("item", "n_required")
        .agg(cutoff_frequency.alias("most_texts"))
        .drop("n_required")
    )
    return (
        seeds.join(cutoffs, "item")
        .where(col("n_texts") <= col("most_texts"))
        .select("item", "seed")
        .distinct()
    )


def _tile_pair(
    item_tokens: list[int], seeds: list[int], shared_seeds: list[dict], window_size: int
) -> list[tuple[int, int, int]]:
    """Reconstruct the document's matching passages from the item's tokens and shared seeds, then tile the item."""
    tokens_by_seed = {
        seed: item_tokens[start : start + window_size]
        for start, seed in enumerate(seeds)
    }
    tokens_by_position: dict[int, int] = {}
    for seed_match in shared_seeds:
        for start in seed_match["starts"]:
            tokens_by_position.update(
                enumerate(tokens_by_seed[seed_match["seed"]], start)
            )
            tokens_by_position.setdefault(start + window_size, _GAP_TOKEN)
    positions, doc_tokens = zip(*sorted(tokens_by_position.items()))
    return [
        (start, positions[index], length)
        for start, index, length in sorted(
            greedy_tiles(item_tokens, doc_tokens, window_size)
        )
    ]
