"""Token counts per section against a token-by-token allocation."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from dealbook.llm.attribution import _encoding, allocate, count_tokens, encoded, lines_of, load_ranks

TEXTS = [None, "", "\n", "one line", "First.\n\nThird\n", "\n\n\n  spaced\t\nünï 漢字\n🎉", "a\r\nb", "word " * 40_000,
         "x\n" * 3_000]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("rule", ["start", "most"])
def test_allocation_rules(rule):
    rng = random.Random(7)
    for _ in range(300):
        ends = np.cumsum([rng.randrange(1, 6) for _ in range(rng.randrange(1, 12))])
        size = int(ends[-1])
        starts = np.array(sorted({0, *(rng.randrange(size) for _ in range(6))}))
        expected = [0] * len(starts)
        for a, b in zip([0, *ends], ends):
            owner = [int(np.searchsorted(starts, i, "right")) - 1 for i in range(a, b)]
            expected[owner[0] if rule == "start" else max(sorted(set(owner)), key=owner.count)] += 1
        assert allocate(ends, starts, size, rule).tolist() == expected


def test_long_runs_of_white_space(ranks):
    encoding, _ = _encoding(ranks)
    rng = random.Random(9)
    for _ in range(500):
        text = "".join(rng.choices([" ", "  ", "\n", "\t\r", "\u3000", "a", "don't", "5", "!", "é\x1c"], k=rng.randrange(40)))
        assert encoded(encoding, text, 3).tolist() == encoding.encode_ordinary(text)
    assert len(encoded(encoding, "a" + " " * 2_000_000 + "b")) == 2_000_001


def test_documents(spark, ranks):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    encoding, _ = _encoding(ranks)
    got = count_tokens(docs, ranks).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == sum(r.section_tokens) == len(encoding.encode_ordinary(text))
        assert len(r.section_tokens) == (len(lines_of(text.encode())) if text else 0)
    assert [r.section_tokens for r in got if r.doc_id == 8] == [[2] * 3_000]
    assert count_tokens(docs.limit(0), ranks).collect() == []
