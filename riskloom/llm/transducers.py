"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths (Mohri, Pereira and Riley, 2002).
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable
from dataclasses import dataclass
from typing import Self

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """Stores each state's arcs, keyed by input symbol, and its final weight. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def build(
        cls,
        symbols: Collection[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Self:
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({symbol: [] for symbol in symbols})
            for symbol in symbols:
                for target, output, weight in transition(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs[-1][symbol].append((state_ids[target], output, weight))
        return cls(arcs, [final(state) for state in states])

    def then(self, other: Self) -> Self:
        """Return the composed transducer that applies ``other`` to this transducer's output."""

        def transition(state_pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for left_target, intermediate, left_weight in self.arcs[state_pair[0]][
                symbol
            ]:
                for right_target, output, right_weight in other.arcs[state_pair[1]][
                    intermediate
                ]:
                    yield (
                        left_target,
                        right_target,
                    ), output, left_weight * right_weight

        def final_weight(state_pair: tuple[int, int]) -> float:
            return self.finals[state_pair[0]] * other.finals[state_pair[1]]

        return self.build(self.arcs[0], (0, 0), transition, final_weight)

    def weigh(
        self, tokens: Iterable[tuple[str, Hashable]], marks: Collection[str]
    ) -> dict:
        """Sum path weights over (symbol, tag) pairs, grouped by the tag at which each path emitted a mark."""
        paths = {(0, None): 1.0}
        for symbol, tag in tokens:
            next_paths = defaultdict(float)
            for (state, marked_tag), path_weight in paths.items():
                for target, output, weight in self.arcs[state][symbol]:
                    next_paths[target, tag if output in marks else marked_tag] += (
                        path_weight * weight
                    )
            paths = next_paths
        totals = defaultdict(float)
        for (state, marked_tag), weight in paths.items():
            if self.finals[state]:
                totals[marked_tag] += weight * self.finals[state]
        return totals
