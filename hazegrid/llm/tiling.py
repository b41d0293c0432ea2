"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A contiguous token match between a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly select the longest match of at least ``min_length`` unmarked tokens, preferring the leftmost on ties.

    Tiles never overlap in either sequence and may appear in any order. Long matches are searched first to avoid
    enumerating the many short matches they contain.
    """
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and not pattern_marks[p]
            and not text_marks[t]
        )

    def find_maximal_matches(search_length: int) -> Iterator[tuple[int, int, int]]:
        starts_by_hash = defaultdict(list)
        for p, window_hash in _rolling_hashes(pattern, pattern_marks, search_length):
            starts_by_hash[window_hash].append(p)
        for t, window_hash in (
            _rolling_hashes(text, text_marks, search_length) if starts_by_hash else ()
        ):
            for p in starts_by_hash.get(window_hash, ()):
                length = 0
                while not is_unmarked_match(p - 1, t - 1) and is_unmarked_match(
                    p + length, t + length
                ):
                    length += 1
                if length >= search_length:
                    yield -length, p, t

    tiles = []
    for search_length in _search_lengths(min_length):
        queue = sorted(find_maximal_matches(search_length))
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            unmarked = [
                is_unmarked_match(p + offset, t + offset)
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append(Tile(p, t, len(unmarked)))
                pattern_marks[p : p + len(unmarked)] = text_marks[
                    t : t + len(unmarked)
                ] = bytes(unmarked)
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(queue, (-length, p, t))
                p, t = p + length, t + length
    return tiles


def _search_lengths(min_length: int) -> Iterator[int]:
    length = _FIRST_SEARCH_LENGTH
    while length > min_length:
        yield length
        length //= 2
    yield min_length


def _rolling_hashes(
    tokens: Sequence[int], marks: bytearray, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    n_unmarked = 0
    for end, (token, is_marked) in enumerate(zip(tokens, marks)):
        if is_marked:
            window_hash = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_token = tokens[end - width] if n_unmarked > width else 0
        window_hash = (
            window_hash * _BASE + token - outgoing_token * outgoing_weight
        ) % _MODULUS
        if n_unmarked >= width:
            yield end - width + 1, window_hash
