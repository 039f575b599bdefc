"""SimHash fingerprints and groups against a plain computation."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from dealbook.llm.simhash import close_pairs, fingerprint, near_duplicates
from dealbook.llm.tiles import join_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(prints: dict) -> dict:
    group = {k: k for k in prints}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in prints}


def built_texts() -> dict:
    rng = random.Random(2)
    texts = {}
    for i in range(120):
        texts[i] = " ".join(rng.choice("ABCdefÉü") * rng.randrange(1, 9) for _ in range(rng.randrange(1, 60)))
    base = [str(rng.random()) for _ in range(400)]
    for i in range(200, 260):
        base[rng.randrange(400)] = str(i)
        texts[i] = rng.choice([" ", "\n"]).join(base)
    return texts | {900: None, 901: "", 902: "\t \n", 903: "one", 904: "ONE", 905: "two words", 906: "x " * 99_999}


def test_groups_match_plain_computation(spark):
    texts = built_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()],
                                 "doc_id bigint, text string, fingerprint int")
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    expected = {k: (prints[k], c) for k, c in plain_groups(prints).items()}
    assert len(set(plain_groups(prints).values())) < len(texts) - 40
    for task_rows in (50_000, 40):
        rows = near_duplicates(docs, task_rows=task_rows).collect()
        assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == expected


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
    twice = spark.createDataFrame([(4, "a b c d")] * 2, "doc_id bigint, text string")
    assert [r.component_id for r in near_duplicates(twice).collect()] == [4, 4]


def test_documents_without_id(spark):
    base = [str(i) for i in range(400)]
    near = " ".join(base[:-1] + ["x"])
    assert 0 < (fingerprint(" ".join(base).encode()) ^ fingerprint(near.encode())).bit_count() <= 3
    rows = [(None, "only this one"), (None, "a b c d"), (8, "a b c d"), (None, near), (5, " ".join(base))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (0, 8), (5, 5), (8, 8)]


def test_tiles_find_every_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    prints[300:] = prints[rng.integers(0, 300, 600)] ^ (np.uint64(1) << rng.integers(0, 64, 600, dtype=np.uint64))
    keys = np.where(np.arange(900) < 100, np.arange(900) % 7, 9)
    order = np.lexsort((np.bitwise_count(prints), keys))
    keys, prints = keys[order], prints[order]
    found = {(int(min(a, b)), int(max(a, b))) for i, j in close_pairs(keys, prints, 3) for a, b in zip(i, j)}
    expected = {(a, b) for a in range(900) for b in range(a, 900)
                if keys[a] == keys[b] and (int(prints[a]) ^ int(prints[b])).bit_count() <= 3}
    assert found == expected


def test_join_labels():
    label = np.arange(8)
    join_labels(label, np.array([5, 6, 1, 5]), np.array([6, 7, 2, 5]))
    assert label.tolist() == [0, 1, 1, 3, 4, 5, 5, 5]
    assert fingerprint(b"") == 0
