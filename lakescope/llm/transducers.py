"""Deterministic weighted finite-state transducers with one output symbol per input symbol and additive weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transition table where `arcs[state][symbol]` is (next state, output symbol, weight). The start state is 0."""

    arcs: Sequence[dict[str, tuple[int, str, float]]]

    @classmethod
    def unfold(
        cls, step: Step, start_state: Hashable, alphabet: Sequence[str]
    ) -> Transducer:
        """Build a transducer by enumerating all states reachable from `start_state` via `step`."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        while len(arcs) < len(states):
            state, outgoing_arcs = states[len(arcs)], {}
            for symbol in alphabet:
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                outgoing_arcs[symbol] = (state_ids[next_state], output, weight)
            arcs.append(outgoing_arcs)
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a single transducer that applies `other` to this transducer's output."""

        def step(
            state_pair: tuple[int, int], symbol: str
        ) -> tuple[tuple[int, int], str, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[state_pair[0]][
                symbol
            ]
            second_state, output, second_weight = other.arcs[state_pair[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight + second_weight

        return self.unfold(step, (0, 0), list(self.arcs[0]))

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        arcs, state = self.arcs, 0
        for symbol in symbols:
            state, output, weight = arcs[state][symbol]
            yield output, weight
