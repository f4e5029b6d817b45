"""Suffix automaton (Blumer et al.): a minimal automaton for all substrings of a set of texts."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """A flat-array automaton with at most two states and three transitions per input symbol.

    Attributes:
        first_move: Transition offsets. State ``s`` owns ``first_move[s]:first_move[s + 1]``.
        symbols: The symbol of each transition, sorted ascending within a state.
        targets: The target state of each transition.
        fallback: Each state's suffix link, which points to its longest suffix in another state.
        depth: The length of the longest sequence that each state represents.
    """

    first_move: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    fallback: np.ndarray
    depth: np.ndarray

    def longest_matches(
        self, stream: Iterable[int], at_most: float = math.inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol of ``stream``."""
        offsets, symbols, targets, suffix_links, depth = map(
            memoryview, vars(self).values()
        )

        def get_next_state(state: int, symbol: int) -> int | None:
            end = offsets[state + 1]
            index = bisect_left(symbols, symbol, offsets[state], end)
            return targets[index] if index < end and symbols[index] == symbol else None

        state, length = ROOT, 0
        for symbol in stream:
            while (target := get_next_state(state, symbol)) is None and state != ROOT:
                state = suffix_links[state]
                length = depth[state]
            if target is not None:
                length = min(length + 1, at_most)
                state = (
                    target
                    if depth[suffix_links[target]] < length
                    else suffix_links[target]
                )
            yield state, length


def build_automaton(sequences: Iterable[Iterable[int]]) -> SuffixAutomaton:
    """Build a generalized suffix automaton in linear time. Matches never span two sequences."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, depth = [-1], [0]

    def add_state(predecessor: int, edges: dict[int, int], suffix_link: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        depth.append(depth[predecessor] + 1)
        return len(transitions) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the transition's target, or a clone if it also represents longer sequences."""
        target = transitions[state][symbol]
        if depth[target] == depth[state] + 1:
            return target
        clone = suffix_links[target] = add_state(
            state, dict(transitions[target]), suffix_links[target]
        )
        while state >= ROOT and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        return clone

    def extend(state: int, symbol: int) -> int:
        if symbol in transitions[state]:
            return get_or_clone_target(state, symbol)
        new_state = add_state(state, {}, ROOT)
        while state >= ROOT and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = suffix_links[state]
        if state >= ROOT:
            suffix_links[new_state] = get_or_clone_target(state, symbol)
        return new_state

    for sequence in sequences:
        last_state = ROOT
        for symbol in sequence:
            last_state = extend(last_state, symbol)

    return SuffixAutomaton(
        first_move=np.cumsum([0, *map(len, transitions)], dtype=np.int32),
        symbols=np.fromiter(
            (symbol for edges in transitions for symbol in sorted(edges)), np.int32
        ),
        targets=np.fromiter(
            (edges[symbol] for edges in transitions for symbol in sorted(edges)),
            np.int32,
        ),
        fallback=np.array(suffix_links, np.int32),
        depth=np.array(depth, np.int32),
    )
