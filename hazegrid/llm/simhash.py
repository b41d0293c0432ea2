"""Near-duplicate detection with SimHash: fingerprint word shingles and cluster documents by Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, xxhash64

from hazegrid.llm.components import connected_components
from hazegrid.llm.hamming import N_BITS, find_near_duplicate_edges
from hazegrid.llm.texts import Texts, annotate, text_or_empty
from hazegrid.storage.scratch import materialize, materialize_with_size

HASH_SEED = 42
_VOTE_CHUNK_SIZE = 2**15


def simhash(text: bytes, shingle_size: int) -> int:
    """Return a signed fingerprint of the bits that are set in more than half of the text's XXH64 shingle hashes.

    A to Z are lower-cased and words are delimited by ASCII whitespace. Every occurrence of a shingle is counted.
    A text with fewer than ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are clustered normally, as are rows with a null id. A component with only null ids has a null
    ``component_id``.
    """
    grouped = _with_component_min(docs, col("doc_id"), shingle_size, max_distance)
    return grouped.select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("smallest").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicate_groups`` component: the one with the smallest id, nulls last.

    Ties on id are broken by text hash. If both are equal, an arbitrary one of the tied rows is kept.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    grouped = _with_component_min(docs, row_key, shingle_size, max_distance)
    is_canonical = col("member") == col("smallest")
    counts = materialize(
        grouped.groupBy("member", is_canonical.alias("wins"))
        .count()
        .filter("NOT wins OR count > 1")
    )
    duplicate_keys, tied_keys = (
        materialize_with_size(df.select("member"))
        for df in (counts, counts.filter("wins"))
    )
    rows = docs.select(row_key.alias("member"), struct("*").alias("row"))
    deduped = rows.join(duplicate_keys.join_side, "member", "left_anti")
    if tied_keys.n_rows:
        deduped = deduped.unionByName(
            rows.join(tied_keys.join_side, "member", "left_semi").dropDuplicates(
                ["member"]
            )
        )
    return deduped.select("row.*")


def _with_component_min(
    docs: DataFrame, row_key: Column, shingle_size: int, max_distance: int
) -> DataFrame:
    """Pair each row key with its component's minimum. Only distinct fingerprints are searched; no text is shuffled."""
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: Texts) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_size)
                for text in texts.to_arrow(pa.large_binary()).to_pylist()
            ]
        ]

    members = materialize(
        annotate(
            docs, compute_fingerprints, "fingerprint long", [row_key.alias("member")]
        )
    )
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_keys = components.groupBy("root").agg(F.min("first").alias("smallest"))
    # Materialize both sides of these joins so that Spark can split the skewed partitions of a large component.
    groups = materialize(
        components.join(materialize(min_keys), "root").select("fingerprint", "smallest")
    )
    return members.join(groups, "fingerprint")
