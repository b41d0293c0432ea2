"""Build suffix arrays and LCP arrays for text shards, and merge shards to find duplicate substrings."""

import numpy as np

from hazegrid.llm.arrays import sliding_uint64, run_offsets, is_run_start
from hazegrid.llm.texts import Texts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1
_LANE_BYTES = 32


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by a few leading bytes. Each pass then sorts only the groups that are still tied, by
    the rank of the suffix that follows their known common prefix, which doubles the sorted depth.
    """
    n = len(data)
    if n > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {n}")
    bits = n.bit_length()
    depth = (64 - bits) // 8
    order = np.empty(n, np.int64)
    ranks = np.empty(n, np.int64)
    slots = np.arange(n)
    keys = (sliding_uint64(data).byteswap() >> (64 - 8 * depth) << bits) | slots.view(
        np.uint64
    )
    while len(slots):
        keys.sort()
        suffixes = (keys & (2**bits - 1)).view(np.int64)
        is_group_start = is_run_start(keys >> bits)
        groups = np.maximum.accumulate(slots * is_group_start)
        order[slots] = suffixes
        ranks[suffixes] = groups

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        groups = groups[tied]
        next_pos = suffixes + depth
        # An exhausted suffix is a prefix of the others in its group, so the shortest sorts first.
        tiebreak = np.where(
            next_pos < n, n + ranks.take(next_pos, mode="clip"), n - 1 - suffixes
        )
        keys = ((groups << (bits + 1) | tiebreak) << bits | suffixes).view(np.uint64)
        depth *= 2
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per position, so each comparison resumes where
    the previous one ended. The text is split into short lanes that advance together in vectorized steps.
    """
    n = len(data)
    uint64_windows = sliding_uint64(data)
    predecessors = np.full(n, n)
    lengths = np.empty(n, np.int64)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(n // _LANE_BYTES + 1, np.int64)
    for step in range(min(_LANE_BYTES, n)):
        pos = np.arange(step, n, _LANE_BYTES)
        prev_pos = predecessors[step::_LANE_BYTES].copy()
        max_lcp = np.minimum(n - np.maximum(pos, prev_pos), limit)
        lcp = np.clip(lcp[: len(pos)] - 1, 0, max_lcp)
        lanes = np.flatnonzero(lcp < max_lcp)
        while len(lanes):
            n_matched = lcp[lanes]
            difference = (
                uint64_windows[pos[lanes] + n_matched]
                ^ uint64_windows[prev_pos[lanes] + n_matched]
            )
            equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
            lcp[lanes] = np.minimum(n_matched + equal_bytes, max_lcp[lanes])
            lanes = lanes[equal_bytes == 8]
            lanes = lanes[lcp[lanes] < max_lcp[lanes]]
        lengths[step::_LANE_BYTES] = lcp
    return lengths[order]


class MergedShards:
    """Sorted index of the distinct ``width``-byte substrings added so far, each with its minimum owner id.

    Shards must be added in ascending order of owner id.
    """

    def __init__(self, width: int):
        self.width = width
        self._strings = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)

    def add(self, shard: Texts, owners: np.ndarray) -> np.ndarray:
        """Merge a shard and return a mask of the positions whose substring also occurs with a smaller owner id."""
        order = suffix_array(shard.data)
        string_ids = np.cumsum(lcp_array(shard.data, order, self.width) < self.width)
        valid_idx = np.flatnonzero(shard.has_room(self.width)[order])
        starts = order[valid_idx]
        offsets = run_offsets(string_ids[valid_idx])
        window_owners = np.repeat(owners, np.diff(shard.bounds))[starts]

        strings = np.ndarray(
            len(shard.data) - self.width + 1,
            self._strings.dtype,
            shard.data,
            strides=(1,),
        )
        min_owners = self._merge(
            strings[starts[offsets[:-1]]],
            np.minimum.reduceat(window_owners, offsets[:-1]),
        )
        is_duplicate = np.zeros(len(shard.data), bool)
        is_duplicate[starts] = window_owners > np.repeat(min_owners, np.diff(offsets))
        return is_duplicate

    def _merge(self, strings: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Merge sorted strings by binary search and return their owners. Existing strings keep their stored owner."""
        positions = np.searchsorted(self._strings, strings)
        exists = positions < len(self._strings)
        exists[exists] = self._strings[positions[exists]] == strings[exists]
        owners[exists] = self._owners[positions[exists]]
        self._strings = np.insert(self._strings, positions[~exists], strings[~exists])
        self._owners = np.insert(self._owners, positions[~exists], owners[~exists])
        return owners
