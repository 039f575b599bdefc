"""The source audit against a plain count of the same terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from dealbook.llm.audit import _shares, divergence

import numpy as np

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs=3, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=str.encode)
        counts = {s: [c[t] for t in kept] for (g, s), c in groups.items() if g == lang}

        def shares(values):
            return [1 + 10 ** 9 * (c + 1) // (sum(values) + len(kept)) for c in values]
        p = {s: shares(v) for s, v in counts.items()}
        q = shares([sum(v) for v in zip(*counts.values())])
        for s in p:
            parts = {"pair": [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o) for o in p if o != s],
                     "term": [(-((a - b) ** 2 // b), t) for t, a, b, n in zip(kept, p[s], q, counts[s]) if n and a > b]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:None if part == "pair" else top]
                out |= {(lang, s, part, t, -v, i + 1) for i, (v, t) in enumerate(ranked)}
    return out


def test_audit_equals_a_plain_count(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdÉé語", k=rng.randint(1, 4))) for _ in range(300)] + ["The", "THE", "the", "x" * 3000]
    rows = []
    for _ in range(250):
        text = "".join(w + rng.choice([" ", "-", "7", "\n", ". "]) for w in rng.choices(words, k=rng.randint(0, 80)))
        rows.append((rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "Z", "", None]), text))
    rows += [("en", "mute", None), ("en", "mute", " 12 "), ("rare", "s", "once"), ("rare", "t", None), ("one", "s", "x x x")]
    rows += [rows[0]] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, terms int")
    for top, size in ((200, 1 << 14), (5, 17)):
        got = divergence(docs, top=top, volume_terms=size).collect()
        assert {tuple(r) for r in got} == plain(rows, top=top) and len(got) == len(plain(rows, top=top))


def test_shares_of_counts_beyond_64_bits():
    counts = np.array([10 ** 12, 3])
    assert _shares(counts, np.array(10 ** 12 + 3), 2).tolist() == [
        1 + 10 ** 9 * (c + 1) // (10 ** 12 + 5) for c in counts.tolist()]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
