"""Compute per-source word targets and allocate words to them with a min-cost flow.

Both steps use totals per source and per membership pattern, never individual documents.
"""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# Number of times the per-word cost increases within each epoch.
COST_STEPS = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``total`` by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining * shares[source] / remaining_weight, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


class _FlowNetwork:
    """Tracks the flows from patterns to their sources and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.lacking = dict(quotas)
        self.flows: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
        self.exhausted: set[Source] = set()

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path from ``start`` to a source with remaining quota, using BFS.

        Arcs are returned in reverse order. Each arc's pattern diverts flow from the next arc's
        source. The list is empty if no path exists.
        """
        parent_pattern = {}
        parent_source = {}
        queue = deque([start])
        while queue:
            pattern = queue.popleft()
            for source in pattern:
                if source in parent_pattern or source in self.exhausted:
                    continue
                parent_pattern[source] = pattern
                if self.lacking[source]:
                    arcs = [(pattern, source)]
                    while arcs[-1][0] != start:
                        source = parent_source[arcs[-1][0]]
                        arcs.append((parent_pattern[source], source))
                    return arcs
                unvisited = [
                    other for other in self.flows[source] if other not in parent_source
                ]
                parent_source.update(dict.fromkeys(unvisited, source))
                queue.extend(unvisited)
        self.exhausted.update(parent_pattern)
        return []

    def push(self, start: Pattern, supply: int) -> None:
        """Push up to ``supply`` words from ``start``, rerouting existing flows where needed."""
        while supply and (arcs := self._path(start)):
            back_arcs = [
                (pattern, source) for (pattern, _), (_, source) in zip(arcs, arcs[1:])
            ]
            end = arcs[0][1]
            amount = min(
                supply, self.lacking[end], *(self.flows[s][p] for p, s in back_arcs)
            )
            for pattern, source in arcs:
                self.flows[source][pattern] = (
                    self.flows[source].get(pattern, 0) + amount
                )
            for pattern, source in back_arcs:
                self.flows[source][pattern] -= amount
                if not self.flows[source][pattern]:
                    del self.flows[source][pattern]
            self.lacking[end] -= amount
            supply -= amount


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute the min-cost max-flow from the patterns' word counts to their sources' quotas.

    Each pattern supplies its words ``max_epochs`` times in steps of increasing cost, so a document
    is repeated only when no less-used one is available. Only these supply arcs have a cost. Each
    shortest augmenting path therefore starts at the cheapest one that can still reach a quota, and
    processing them in order is the successive-shortest-path algorithm for any convex cost.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * COST_STEPS):
        for pattern, size in sizes.items():
            network.push(
                pattern, size * (step + 1) // COST_STEPS - size * step // COST_STEPS
            )
    return network.flows
