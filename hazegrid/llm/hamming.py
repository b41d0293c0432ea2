"""Hamming-distance similarity join on 64-bit fingerprints, using the generalized pigeonhole principle.

Partition the bits into m parts with thresholds that sum to ``distance - m + 1``; a threshold of -1 skips the part.
Two fingerprints within the distance are then within the threshold on at least one part. This holds for any
partitioning and any such thresholds, so both can be tuned for speed without losing recall:

* Correlated bits are grouped into the same part, so a fingerprint is frequent on few parts and selective on the rest.
* Thresholds are allocated per fingerprint by dynamic programming over estimated candidate counts.

The method follows Qin et al., "GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from hazegrid.llm.components import EDGE_SCHEMA, contract_to_stars
from hazegrid.llm.sharing import share
from hazegrid.storage.scratch import materialize_with_size

N_BITS = 64
TILE_SIDE = 1024
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 200
_HISTOGRAM_BITS = 16
_PROBES_PER_BATCH = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with statistics for estimating how many fingerprints are near a value on those bits.

    ``shares[s][d, v]`` is the fraction of fingerprints at distance ``d`` from value ``v`` on bit slice ``s``.
    """

    bits: list[int]
    shares: list[np.ndarray]
    n_fingerprints: int

    @property
    def mask(self) -> np.int64:
        return _bit_mask(self.bits)

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of this part's bits."""
        return np.array(
            [
                _bit_mask(bits)
                for n in range(threshold + 1)
                for bits in combinations(self.bits, n)
            ],
            np.int64,
        )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, one row per threshold from -1. Assumes independent slices."""
        n_distances = len(self.shares[0])
        distance_pmf = np.eye(n_distances, 1)
        for bits, shares in zip(_slices(self.bits), self.shares):
            slice_pmf = shares[:, _extract_bits(fingerprints, bits)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * slice_pmf[d::-1]).sum(0)
                    for d in range(n_distances)
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.bits), d)] for d in range(n_distances)], float
        )
        costs = np.cumsum(
            self.n_fingerprints * distance_pmf + _PROBE_COST * probe_counts, axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), costs])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Each bucket's probes and members
    are salted into lists of about ``tile_side`` entries, so a skewed bucket is verified tile by tile across many
    tasks. Tasks emit spanning stars instead of all pairs.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be between 0 and {N_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    parts = fit_bit_partitions(fingerprints, max_distance)
    # The size of these lookup tables depends on the 64-bit width and the distance, not on the corpus size.
    shared_parts = share(fingerprints.sparkSession, parts)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(
                batch["fingerprint"].to_numpy(), shared_parts.value
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            tile for batch in batches for tile in zip(batch["probes"], batch["members"])
        )
        pairs = (
            _find_near_pairs(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            )
            for left, right in tiles
        )
        return contract_to_stars(edges for edges in pairs if edges.size)

    bucket_keys = array(
        *(col("fingerprint").bitwiseAND(int(part.mask)) for part in parts)
    )
    members = fingerprints.select(
        posexplode(bucket_keys).alias("part", "key"), "fingerprint"
    )
    probes = fingerprints.mapInArrow(
        emit_probes, "part int, key long, fingerprint long"
    )
    member_lists = _build_salted_buckets(members, "members", tile_side)
    tiles = _build_salted_buckets(probes, "probes", tile_side).join(
        member_lists, ["part", "key"]
    )
    # Matches are symmetric, so only the larger fingerprint of each pair needs to probe.
    candidate_tiles = tiles.filter(array_max("probes") > array_min("members"))
    repartitioned = candidate_tiles.repartition(
        "part", "key", "probes_list", "members_list"
    )
    return repartitioned.select("probes", "members").mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def fit_bit_partitions(
    fingerprints: DataFrame, max_distance: int
) -> list[BitPartition]:
    """Partition the bits and build their histograms over all fingerprints. Only fixed-size tables are collected."""
    agreement = _sum_over_batches(fingerprints, _bit_agreement).reshape(N_BITS, N_BITS)
    n_fingerprints = int(agreement[0, 0])
    groups = group_bits(
        np.abs(agreement), choose_part_count(n_fingerprints, max_distance)
    )
    slices = [bits for group in groups for bits in _slices(group)]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, bits), minlength=2 ** len(bits))
                for bits in slices
            ]
        )

    shares = _sum_over_batches(fingerprints, compute_histograms) / max(
        n_fingerprints, 1
    )
    slice_shares = iter(
        np.split(shares, np.cumsum([2 ** len(bits) for bits in slices]))
    )
    return [
        BitPartition(
            group,
            [
                _shares_by_distance(next(slice_shares), max_distance)
                for _ in _slices(group)
            ],
            n_fingerprints,
        )
        for group in groups
    ]


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost part count assuming uniform fingerprints. Larger corpora get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        n_probes = sum(
            math.comb(width, unit // n_parts) for unit in range(max_distance + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2 ** (N_BITS / n_parts))

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(affinity: np.ndarray, n_parts: int) -> list[list[int]]:
    """Group bits into parts of nearly equal width, greedily adding the most correlated unassigned bit to each."""
    unassigned, groups = list(range(N_BITS)), []
    for n_remaining in range(n_parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            group.append(
                unassigned.pop(
                    int(
                        affinity[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, shaped (parts, fingerprints), given each ``BitPartition.costs``.

    A threshold of t uses t + 1 units, and exactly ``max_distance + 1`` units must be allocated.
    """
    n_units = costs[0].shape[0] - 1
    n_fingerprints = costs[0].shape[1]
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(n_units + 1)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_fingerprints, n_units)
    units = []
    for backpointer in reversed(backpointers):
        units.append(backpointer[remaining, np.arange(n_fingerprints)])
        remaining = remaining - units[-1]
    return np.array([remaining, *reversed(units)]) - 1


def _generate_probes(
    fingerprints: np.ndarray, parts: list[BitPartition]
) -> Iterator[pa.RecordBatch]:
    thresholds = allocate_thresholds([part.costs(fingerprints) for part in parts])
    for part_id, (part, part_thresholds) in enumerate(zip(parts, thresholds)):
        for threshold in np.unique(part_thresholds[part_thresholds >= 0]):
            flip_masks = part.flips(threshold)
            queries = fingerprints[part_thresholds == threshold]
            for chunk in np.array_split(
                queries, math.ceil(len(queries) * len(flip_masks) / _PROBES_PER_BATCH)
            ):
                keys = ((chunk & part.mask)[:, None] ^ flip_masks).ravel()
                part_ids = np.full(len(keys), part_id, np.int32)
                yield pa.record_batch(
                    {
                        "part": part_ids,
                        "key": keys,
                        "fingerprint": np.repeat(chunk, len(flip_masks)),
                    }
                )


def _build_salted_buckets(entries: DataFrame, name: str, tile_side: int) -> DataFrame:
    """Group each bucket's fingerprints into lists, salting skewed buckets to about ``tile_side`` entries per list."""
    list_counts = entries.groupBy("part", "key").agg(
        ceil(count("*") / tile_side).alias("n_lists")
    )
    skewed_buckets = materialize_with_size(list_counts.filter(col("n_lists") > 1))
    salt = pmod(xxhash64("fingerprint"), coalesce("n_lists", lit(1))).alias(
        f"{name}_list"
    )
    salted = entries.join(skewed_buckets.join_side, ["part", "key"], "left")
    return salted.groupBy("part", "key", salt).agg(
        collect_list("fingerprint").alias(name)
    )


def _find_near_pairs(
    probes: np.ndarray, members: np.ndarray, max_distance: int
) -> np.ndarray:
    distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
    probe_indices, member_indices = np.nonzero(
        (distances <= max_distance) & (probes[:, None] > members)
    )
    return np.array([probes[probe_indices], members[member_indices]])


def _sum_over_batches(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-length integer vectors."""
    size = len(count_fn(np.empty(0, np.int64)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(partial_sum), "n": partial_sum[partial_sum != 0]}
        )

    cell_sums = (
        fingerprints.mapInArrow(sum_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return totals


def _bit_agreement(fingerprints: np.ndarray) -> np.ndarray:
    """Return the number of agreements minus disagreements for each pair of bit positions."""
    signs = 2.0 * (fingerprints[:, None] >> np.arange(N_BITS) & 1) - 1
    return (signs.T @ signs).astype(np.int64).ravel()


def _shares_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(histogram))
    shares = np.zeros((max_distance + 1, len(values)), np.float32)
    shares[0] = histogram
    for bit in range(len(values).bit_length() - 1):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _slices(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _bit_mask(bits) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)
