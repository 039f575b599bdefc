"""Repeated passages against a brute-force search on texts built for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dealbook.llm.repeats import remove_repeats
from dealbook.llm.words import gram_hashes, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts: dict, window: int) -> dict:
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for k, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        result[k] = (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))
    return result


def built_texts() -> dict:
    rng = random.Random(5)
    vocabulary = [rng.choice(["é", "ß", "", "x"]) + str(i) for i in range(400)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    shared = [words(n) for n in (9, 10, 12, 30, 60)]
    texts = {}
    for i in range(160):
        parts = words(rng.randrange(0, 40))
        for _ in range(rng.randrange(3)):
            parts += rng.choice(shared) + words(rng.randrange(0, 12))
        texts[i] = rng.choice([" ", "\n", " \t "]).join(parts)
    for i in range(200, 240):  # copies, some with one word changed
        copy = texts[3].split() or ["a"]
        if i % 3 == 0:
            copy[rng.randrange(len(copy))] = "changed"
        texts[i] = " ".join(copy)
    return texts | {500: None, 501: "", 502: " \n ", 503: "a " * 300, 504: "b c " * 11, 505: "one",
                    506: " ".join(words(30_000)), 507: "the " * 9 + "end"}


@pytest.mark.parametrize("window, group_rows", [(10, 30_000), (10, 20), (27, 10)])
def test_matches_brute_force(spark, window, group_rows):
    texts = built_texts()
    docs = spark.createDataFrame([(t, k, "x", k) for k, t in texts.items()],
                                 "text string, doc_id bigint, n_words string, cuts int").repartition(3)
    got = remove_repeats(docs, window=window, group_rows=group_rows)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got.collect()} == brute(texts, window)
    row = got.where("doc_id = 505").first()
    assert (row.others.n_words, row.others.cuts) == ("x", 505)


def test_repeated_row_is_a_copy(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "short text"), (2, "short text")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(1, 50), (1, 50), (2, 0), (2, 0)]


def test_documents_without_id_or_with_one_id_for_two_texts(spark):
    words = [str(i) for i in range(200)]
    texts = [(None, " ".join(words[:60])), (None, "z " + " ".join(words[10:50])), (1, " ".join(words[100:150])),
             (1, " ".join(words[90:140]) + " end"), (1, "short"), (None, None), (2, " ".join(words[150:190]))]
    got = remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    plain = brute({i: t for i, (_, t) in enumerate(texts)}, 35)
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in got) == sorted(
        (str(d), *plain[i]) for i, (d, _) in enumerate(texts))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_gram_hashes_name_equal_runs_equally():
    texts = "a bb ccc dd a bb ccc dd a bb ccc".encode()
    hashes = split_words(texts, np.array([0, len(texts)])).hashes
    for size in range(1, 9):
        grams = gram_hashes(hashes, size)
        assert len(grams) == len(hashes) - size + 1
        assert len(set(grams.tolist())) == min(4, len(grams))
