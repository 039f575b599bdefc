"""Sampled piece encoding: exact round trips, reproducible draws, right odds."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import product

import pytest

from dealbook.llm.pieces import Vocabulary, decode, encode, encode_documents, load_vocabulary

TEXTS = [None, "", " ", "  a", "a  b\n\n c ", "▁ ▁▁", "naïve 漢字 \x00\t\r\n", "🎉x", "\n", "word" * 20_000,
         "The quick brown fox  jumps over\nthe lazy dog."]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_round_trip_of_random_texts(vocabulary):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab thé \n▁漢.", k=rng.randrange(60))) for _ in range(500)]
    ids = encode(vocabulary, list(range(500)), texts)
    assert [decode(vocabulary, i.tolist()) for i in ids] == texts


def test_draws_depend_only_on_key_and_seed(vocabulary):
    text = "internationalization of tokenizers " * 5
    alone = encode(vocabulary, [7], [text])[0].tolist()
    assert encode(vocabulary, [1, 7, 9], ["other words", text, text])[1].tolist() == alone
    assert len({tuple(encode(vocabulary, [k], [text])[0].tolist()) for k in range(20)}) > 10


def test_segmentations_have_the_odds_of_their_pieces():
    pieces = {p: (math.log(w), i) for i, (p, w) in enumerate(
        {"a": 0.3, "b": 0.2, "ab": 0.1, "ba": 0.05, "aba": 0.02}.items())}
    vocabulary = Vocabulary(pieces, [p.encode() for p in pieces], [0] * 256)
    ways = {}
    for n in range(1, 5):
        for cut in product(pieces, repeat=n):
            if "".join(cut) == "abab":
                ways[cut] = math.exp(sum(pieces[p][0] for p in cut))
    n, names = 40_000, list(pieces)
    drawn = Counter(tuple(names[i] for i in ids) for ids in encode(vocabulary, list(range(n)), ["abab"] * n))
    assert set(drawn) == set(ways)
    for way, weight in ways.items():
        odds = weight / sum(ways.values())
        assert abs(drawn[way] / n - odds) < 5 * math.sqrt(odds / n)


def test_documents(spark, vocabulary):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, pieces string")
    got = encode_documents(docs, vocabulary).collect()
    assert len(got) == len(rows) + 1 and all(r.restored for r in got if r.doc_id)
    assert [(r.pieces, r.restored) for r in got if r.doc_id == 0] == [(None, None)]
    assert len({tuple(r.pieces) for r in got if r.doc_id == len(TEXTS) - 1}) == 1
    assert encode_documents(docs.limit(0), vocabulary).collect() == []
