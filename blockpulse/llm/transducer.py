"""Minimal acyclic transducers: sorted words to their ordinals, walked by many words at once."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """A vocabulary as the smallest acyclic automaton that accepts it.

    Edge ``e`` leaves state ``source[e]`` on byte ``label[e]`` for ``target[e]``;
    ``skip[e]`` counts the words that sort before all words through that edge and
    share the path to it, so the skips along a word's path add up to the word's
    ordinal.  State 0 is the dead end, ``start`` the first state.
    """

    start: int
    final: np.ndarray
    source: np.ndarray
    label: np.ndarray
    target: np.ndarray
    skip: np.ndarray

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Transducer:
        """From distinct words in rising byte order.

        Only the last word's path is still open; what a new word no longer shares
        with it is closed, and closed states that accept the same endings are one.
        """
        known: dict[tuple, int] = {}
        accepted = [0]  # words that each state accepts

        def close(state: tuple[list, list]) -> int:
            ends, edges = state
            signature = (bool(ends), tuple(edges))
            if signature not in known:
                known[signature] = len(accepted)
                accepted.append(len(ends) + sum(accepted[target] for _, target in edges))
            return known[signature]

        path: list[tuple[list, list]] = [([], [])]  # per open state: a mark if a word ends there, and its closed edges
        last = b""

        def shorten(depth: int) -> None:
            while len(path) > depth + 1:
                state = close(path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            shorten(shared)
            path.extend(([], []) for _ in word[shared:])
            path[-1][0].append(True)
            last = word
        shorten(0)
        start = close(path[0])
        final = np.zeros(len(accepted), dtype=bool)
        edges = []
        for (ends, out), state in known.items():
            final[state] = ends
            before = int(ends)
            for label, target in out:
                edges.append((state, label, target, before))
                before += accepted[target]
        table = np.array(edges, dtype=np.int32).reshape(-1, 4).T
        return cls(start, final, *table)

    def walker(self) -> Walker:
        return Walker(self)


class Walker:
    """A transducer unfolded for walking: one table row per state, one column per byte in use."""

    def __init__(self, machine: Transducer):
        labels = np.unique(machine.label)
        self.column = np.zeros(256, dtype=np.int32)  # column 0: bytes of no word
        self.column[labels] = np.arange(1, len(labels) + 1)
        self.width = len(labels) + 1
        at = machine.source * np.int64(self.width) + self.column[machine.label]
        self.next = np.zeros(len(machine.final) * self.width, dtype=np.int32)
        self.skip = np.zeros(len(self.next), dtype=np.int32)
        self.next[at], self.skip[at] = machine.target, machine.skip
        self.final, self.start = machine.final, machine.start

    def walk(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray, ordinal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States and ordinals after reading ``data[begin:end]`` from the given ones; state 0 if there is no such path."""
        state, ordinal = state.copy(), ordinal.copy()
        moving = np.flatnonzero((begin < end) & (state > 0))
        place, here, total = begin[moving], state[moving], ordinal[moving]
        while len(moving):
            at = here * np.int64(self.width) + self.column[data[place]]
            here, place = self.next[at], place + 1
            total = total + self.skip[at]
            going = (here > 0) & (place < end[moving])
            done = ~going
            state[moving[done]], ordinal[moving[done]] = here[done], total[done]
            moving, place, here, total = moving[going], place[going], here[going], total[going]
        return state, ordinal
