"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights multiply along a path, and the best path is the one with the highest weight.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    source: Hashable
    reads: Hashable
    writes: Hashable
    target: Hashable
    weight: float = 1.0


class Path(NamedTuple):
    """The weight and final state of an accepting path."""

    weight: float
    state: Hashable


class Transducer:
    """A start state, arcs and final-state weights. If `final` is omitted, every state accepts with weight 1."""

    def __init__(
        self,
        start: Hashable,
        arcs: Iterable[Arc],
        final: dict[Hashable, float] | None = None,
    ):
        self.start, self.arcs = start, list(arcs)
        self.final = (
            dict.fromkeys([start, *(arc.target for arc in self.arcs)], 1.0)
            if final is None
            else final
        )
        self._leaving: dict[Hashable, dict[Hashable, list[Arc]]] = defaultdict(dict)
        for arc in self.arcs:
            self._leaving[arc.source].setdefault(arc.reads, []).append(arc)

    @property
    def outputs(self) -> list[Hashable]:
        """The distinct output symbols."""
        return list(dict.fromkeys(arc.writes for arc in self.arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output to `other`, over the reachable state pairs."""
        states, arcs = [(self.start, other.start)], []
        seen = set(states)
        for source in states:
            for first in (
                arc
                for symbol_arcs in self._leaving[source[0]].values()
                for arc in symbol_arcs
            ):
                for second in other._leaving[source[1]].get(first.writes, ()):
                    target = (first.target, second.target)
                    arcs.append(
                        Arc(
                            source,
                            first.reads,
                            second.writes,
                            target,
                            first.weight * second.weight,
                        )
                    )
                    if target not in seen:
                        seen.add(target)
                        states.append(target)
        accepting = (
            (left, right)
            for left, right in states
            if left in self.final and right in other.final
        )
        return Transducer(
            states[0],
            arcs,
            {pair: self.final[pair[0]] * other.final[pair[1]] for pair in accepting},
        )

    def best_path(
        self, lattice: Iterable[Sequence[tuple[Hashable, float]]]
    ) -> Path | None:
        """Find the highest-weight accepting path (Viterbi), given weighted candidate symbols for each position."""
        state_weights = {self.start: 1.0}
        for candidates in lattice:
            previous_weights, state_weights = state_weights, {}
            for state, weight in previous_weights.items():
                outgoing_arcs = self._leaving[state]
                for symbol, symbol_weight in candidates:
                    for arc in outgoing_arcs.get(symbol, ()):
                        if (
                            path_weight := weight * symbol_weight * arc.weight
                        ) > state_weights.get(arc.target, 0):
                            state_weights[arc.target] = path_weight
        paths = (
            Path(w * self.final[state], state)
            for state, w in state_weights.items()
            if state in self.final
        )
        return max(paths, key=lambda path: path.weight, default=None)
