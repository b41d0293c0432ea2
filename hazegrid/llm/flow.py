"""Plan a data mix from aggregates: compute each source's word quota and allocate document words to fill it."""

from collections import deque
from collections.abc import Sequence

_STEPS_PER_EPOCH = 16


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess (water-filling)."""
    shares = [0.0] * len(weights)
    saturation_order = sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    )
    remaining_weight = sum(weights)
    for i in saturation_order:
        shares[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def solve_min_cost_flow(
    sizes: Sequence[int],
    memberships: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_epochs: int,
) -> list[dict[int, int]]:
    """Return each source's word count per pattern, filling the quotas as far as possible at minimum cost.

    Pattern ``p`` supplies ``sizes[p]`` words, up to ``max_epochs`` times, to the sources in ``memberships[p]``. The
    cost per word increases with each sixteenth of an epoch. Only these supply arcs have costs, and each path uses
    exactly one, so successive shortest paths are found by opening the arcs in cost order and augmenting until no
    path remains. The result is optimal for any such convex cost.
    """
    inflows: list[dict[int, int]] = [{} for _ in quotas]
    deficits = list(quotas)
    outflows = [0] * len(sizes)
    dead_ends = set()
    for step in range(1, max_epochs * _STEPS_PER_EPOCH + 1):
        for pattern, size in enumerate(sizes):
            while (
                residual_capacity := size * step // _STEPS_PER_EPOCH - outflows[pattern]
            ) and (
                path := _find_augmenting_path(
                    pattern, memberships, inflows, deficits, dead_ends
                )
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                bottleneck = min(
                    residual_capacity,
                    deficits[last_source],
                    *(inflows[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    inflows[source][supplier] = (
                        inflows[source].get(supplier, 0) + bottleneck
                    )
                for supplier, source in reverse_arcs:
                    inflows[source][supplier] -= bottleneck
                    if not inflows[source][supplier]:
                        del inflows[source][supplier]
                outflows[pattern] += bottleneck
                deficits[last_source] -= bottleneck
    return inflows


def _find_augmenting_path(
    pattern: int,
    memberships: Sequence[Sequence[int]],
    inflows: list[dict[int, int]],
    deficits: list[int],
    dead_ends: set,
) -> list[tuple[int, int]]:
    """Find a path of (pattern, source) arcs to a source with unmet quota, using breadth-first search.

    Each pattern on the path takes over flow from the next one. Sources with no augmenting path can never gain one
    later, so they are added to ``dead_ends``.
    """
    queue = deque([[(pattern, source)] for source in memberships[pattern]])
    visited = set(memberships[pattern])
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if deficits[source]:
            return path
        for supplier in () if source in dead_ends else inflows[source]:
            unvisited = [
                neighbor
                for neighbor in memberships[supplier]
                if neighbor not in visited
            ]
            visited.update(unvisited)
            queue.extend([*path, (supplier, neighbor)] for neighbor in unvisited)
    dead_ends |= visited
    return []
