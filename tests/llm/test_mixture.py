"""The source mixture against the word lists and targets computed plainly."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealbook.llm.mixture import mix, mixed_blocks, permuted


def plain_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_takes_the_targets_and_no_word_too_often(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", "c", "Z", "é", None])
        words = [f"w{i}.{j}" for j in range(rng.choice([0, 1, 3, 20, 60, 400]))]
        rows.append((i, source, rng.choice([" ", "\n\t", "  "]).join(words) + " "))
    rows += [(1000, "tiny", "one two"), (1001, "none", None), (1002, "none", " \n"), (None, "a", "no id"),
             (1003, "a", "twice there"), (1003, "a", "twice there"), (1003, "a", "same id, other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, text string, size string")
    mixed = mix(docs, (3, 1, 2), 1.5, 2, block_words=16, shard_blocks=64)
    got = mixed.collect()
    assert len(got) == len(rows)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, _, t in rows[:400]}
    sizes = Counter()
    for _, s, t in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    targets, taken = plain_targets(sizes, (3, 1, 2), 1.5, 2), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken <= 2 * r.size and r.taken == sum(u.words for u in r.uses)
        taken[r.source] += r.taken
    assert {s: taken[s] for s in sizes} == {s: round(targets[s]) for s in sizes}

    blocks = mixed_blocks(docs, mixed).collect()
    assert len({b.slot for b in blocks}) == len(blocks) and {b.slot // 64 for b in blocks} == {b.shard for b in blocks}
    seen = Counter(w for b in blocks for w in b.text.split(" "))
    assert seen.total() == sum(taken.values()) and max(seen[w] for w in words[next(i for i in words if words[i])]) <= 2
    for r in got:
        if r.doc_id is not None and r.doc_id < 400:
            assert sum(seen[w] for w in words[r.doc_id]) == r.taken
    assert mix(docs, (3, 1, 2), 1.5, 2, block_words=16, shard_blocks=64).drop("uses").exceptAll(mixed.drop("uses")).count() == 0

    # Every shard draws anew, so its share of a source varies around the target.
    shares = defaultdict(Counter)
    for r in got:
        for u in r.uses:
            shares[u.shard][r.source] += u.words
    full = sorted(shares)[:-1]
    assert len(full) > 5 and len({shares[s]["a"] for s in full}) > 1


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        got = [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(3))).collect()]
        assert sorted(got) == list(range(n))
    assert got != sorted(got)


def test_tables_without_words(spark):
    schema = "doc_id bigint, source string, text string"
    assert mix(spark.createDataFrame([], schema)).collect() == []
    only = mix(spark.createDataFrame([(1, None, None), (2, "a", "")], schema)).collect()
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in only) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
