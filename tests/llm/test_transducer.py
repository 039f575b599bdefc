"""Transducers against the sorted lists they stand for."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from dealbook.llm.transducer import Transducer, build


def test_words_are_numbered_found_and_spelled():
    rng = random.Random(4)
    words = {"".join(rng.choices("abcé語\U0001f600", k=rng.randint(1, 7))) for _ in range(3000)} | {"a", "ab", "x" * 5000}
    for listed in ([], ["a"], ["", "a"], sorted(words, key=str.encode)):
        automaton = Transducer(build(w.encode() for w in listed))
        assert automaton.ordinals(pa.array(listed, pa.string())).tolist() == list(range(len(listed)))
        assert [automaton.spell(i) for i in range(len(listed))] == listed
        others = ["zz", "a" * 9000, "ÿ", "abx"] + ([] if "" in listed else [""])
        assert automaton.ordinals(pa.array(others).slice(1)).tolist() == [-1] * (len(others) - 1)
    assert automaton.ordinals(pa.array([], pa.string())).tolist() == []


def test_equal_endings_share_states():
    stems = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    packed = np.frombuffer(build(sorted((s + e).encode() for s in stems for e in ("ing", "ed", "s"))), np.int32)
    assert packed[0] == 7  # two letters of the stem, the branch, and i-n-g, e-d, s
