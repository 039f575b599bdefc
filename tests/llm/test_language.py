"""Language identification: phrase counts, held-out accuracy and odd rows."""

from __future__ import annotations

import pickle
import random

from pyspark.sql import functions as F

from dealbook.llm.language import STRETCH, Parser, held_out, identify, normalised, suffix_automaton, train


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(1)
    text = [rng.randrange(3) for _ in range(60)]
    moves = suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(61) for j in range(i, 61)}
    for _ in range(3000):
        part = tuple(rng.randrange(3) for _ in range(rng.randrange(1, 8)))
        state = 0
        for c in part:
            state = moves[state].get(c) if state is not None else None
        assert (state is not None) == (part in inside)


def test_phrases_match_a_plain_parse():
    rng = random.Random(2)
    samples = {k: ["".join(rng.choice(k) for _ in range(150)) for _ in range(3)] for k in ("ab c", "bcdé ")}
    texts = ["".join(rng.choice("abcdéx ") for _ in range(n)) for n in (1, 5, 255, 256, 257, 900)]
    parser = Parser(samples)
    counts = parser.phrases([normalised(t) for t in texts])
    for t, row in zip(texts, counts.tolist()):
        codes = "".join(map(chr, normalised(t)))
        for language, count in zip(parser.languages, row):
            known = ["".join(map(chr, normalised(s))) for s in samples[language]]
            phrases = 0
            for begin in range(0, len(codes), STRETCH):
                rest = codes[begin:begin + STRETCH]
                while rest:
                    n = 1
                    while n < len(rest) and any(rest[:n + 1] in k for k in known):
                        n += 1
                    phrases, rest = phrases + 1, rest[n:]
            assert count == phrases


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    syllables = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ein", "ung", "lo"], "zz": ["что", "это", "не"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(20)), k, 1)
            for i in range(400) for k in [rng.choice(list(syllables))]]
    odd = [(1000, None, "xx", 1), (1001, "", None, 1), (1002, "12 !?", "xx", 1), (1003, "Q", "xx", 1),
           (1004, "ein " * 100_000, None, 1), rows[7]]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score int")
    found = identify(docs, train(docs)).withColumn("held_out", held_out(F.col("doc_id")))
    got = {r.doc_id: r for r in found.collect()}
    tested = [(got[i].lang_pred, k) for i, _, k, _ in rows if got[i].held_out]
    assert len(tested) > 50 and all(a == b for a, b in tested)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1004)] == ["und", "und", "und", "yy"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_languages_with_only_long_or_only_short_texts(spark):
    """Syllables stand for languages here; the texts are made up."""
    rng = random.Random(5)
    kinds = {"usual": (["ka", "lo", "mi", "tu"], 20), "long": (["sch", "ein", "ung", "lo"], 1_000),
             "short": (["что", "это", "не"], 2)}
    rows = [(i, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))[:19 if words == 2 else None], k)
            for i in range(300) for k in [list(kinds)[i % 3]] for syllables, words in [kinds[k]]]
    rows = [(i, "7 " * 6_000 + t if k == "long" else t, k) for i, t, k in rows]
    rows += [(1_000 + i, "k", "tiny") for i in range(5)] + [(2_000 + i, "12 !", "none") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    parser = train(docs)
    assert parser.languages == ["long", "short", "tiny", "usual"]
    got = {r.doc_id: r.lang_pred for r in identify(docs, parser).collect()}
    assert all(got[i] == k for i, _, k in rows if i < 1_000)


def test_nothing_learnt_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    parser = train(docs)
    assert identify(docs, parser).first().lang_pred == "und"
    assert identify(docs.limit(0), parser).collect() == []


def test_large_alphabets_stay_small():
    rng = random.Random(7)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 3000)] + [chr(0x30000 + i) for i in range(100)]
    texts = ["".join(rng.choices(letters, k=5000)) for _ in range(40)]
    parser = Parser({"han": texts, "abc": ["some plain words"]})
    assert len(pickle.dumps(parser)) + sum(x.nbytes for x in parser._hashed()[1:]) < 100 << 20
    assert parser.best([texts[7][100:200], "plain", "12"])[0] == ["han", "abc", "und"]
    assert parser.best([chr(0x30000)])[0] != ["und"]
