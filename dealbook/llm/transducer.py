"""Minimal acyclic transducers: sorted word lists that number their own words.

Equal word endings share their states, and each transition knows how many words
lie before those it leads to. The numbers added up along a word's path are its
place in the list, so the transducer looks words up, numbers them in UTF-8 order
and spells them again, without holding the list.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def build(terms: Iterable[bytes]) -> bytes:
    """The transducer of distinct words in ascending order, packed. The states of
    the last word stay open; those its successor has no part in are closed, and a
    state equal to an earlier one is replaced by it."""
    known: dict[tuple, int] = {}
    words, final, edges = [], [], []  # of each closed state; edges are (state, byte, target, skipped)
    path: list[tuple[bool, list]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, following = path.pop()
            key = (accepts, *following)
            if key not in known:
                state = known[key] = len(words)
                total = int(accepts)
                for byte, target in following:
                    edges.append((state, byte, target, total))
                    total += words[target]
                words.append(total)
                final.append(accepts)
            if path:
                path[-1][1].append((last[len(path) - 1], known[key]))

    for term in terms:
        depth = 0
        for a, b in zip(last, term):
            if a != b:
                break
            depth += 1
        close(depth)
        path[-1] = (path[-1][0] or len(term) == depth, path[-1][1])
        path.extend((i == len(term), []) for i in range(depth + 1, len(term) + 1))
        last = term
    close(-1)  # the first state is closed last
    return np.concatenate([[len(words)], final, np.array(edges, np.int32).reshape(-1, 4).ravel()]).astype(np.int32).tobytes()


class Transducer:
    """A packed transducer, ready for looking up and spelling words."""

    def __init__(self, packed: bytes):
        numbers = np.frombuffer(packed, np.int32)
        states = int(numbers[0])
        self.edges = numbers[states + 1:].reshape(-1, 4)
        self.final = np.append(numbers[1:states + 1].astype(bool), False)
        # Bytes that no word has share the first column, which leads nowhere.
        self.columns = np.zeros(256, np.int64)
        used = np.unique(self.edges[:, 1])
        self.columns[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        self.nowhere = states
        self.target = np.full((states + 1) * self.width, states, np.int32)
        self.skipped = np.zeros((states + 1) * self.width, np.int32)
        cells = self.edges[:, 0] * self.width + self.columns[self.edges[:, 1]]
        self.target[cells], self.skipped[cells] = self.edges[:, 2], self.edges[:, 3]
        self.first_edge = np.searchsorted(self.edges[:, 0], np.arange(states + 1))

    def ordinals(self, words: pa.Array) -> np.ndarray:
        """Place of each word in the list, from 0; -1 for a word not in it. All
        words take their next byte at once, and drop out at a dead end."""
        words = words.cast(pa.large_binary())
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        result = np.full(len(words), -1, np.int64)
        word, at, end = np.arange(len(words)), offsets[:-1], offsets[1:]
        state = np.full(len(words), self.nowhere - 1, np.int64)
        place = np.zeros(len(words), np.int64)
        while len(word):
            over = at == end
            if over.any():
                accepted = over & self.final[state]
                result[word[accepted]] = place[accepted]
                word, at, end, state, place = (x[~over] for x in (word, at, end, state, place))
            cell = state * self.width + self.columns[data[at]]
            state, place, at = self.target[cell].astype(np.int64), place + self.skipped[cell], at + 1
            alive = state != self.nowhere
            if not alive.all():
                word, at, end, state, place = (x[alive] for x in (word, at, end, state, place))
        return result

    def spell(self, ordinal: int) -> str:
        """The word at a place of the list."""
        state, word = self.nowhere - 1, bytearray()
        while ordinal or not self.final[state]:
            edges = self.edges[self.first_edge[state]:self.first_edge[state + 1]]
            _, byte, target, skipped = edges[np.searchsorted(edges[:, 3], ordinal, "right") - 1].tolist()
            word.append(byte)
            state, ordinal = target, ordinal - skipped
        return word.decode("utf-8")
