"""Phrase search and contamination against a plain scan of built texts."""

from __future__ import annotations

import random
import re

from dealbook.llm.phrases import build_index, contamination, find_phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    found = {}
    for d, text in docs.items():
        w, hit, names = words_of(text), set(), set()
        for item, phrase in items:
            p = words_of(phrase)
            size = min(window, len(p))
            wanted = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else ()
            for i in range(len(w) - size + 1 if p else 0):
                if tuple(w[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    names.add(item)
        found[d] = (len(w), len(hit), sorted(str(n) for n in names if n is not None))
    return found


def test_contamination_matches_plain_scan(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "a", "É", "ß1"] * 6 + [f"w{i}" for i in range(150)]

    def words(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(words(rng.randrange(1, 25)))) for i in range(3, 40)]
    items += [(50, None), (51, ""), (52, "!!"), (3, items[0][1]), (None, "lonely words here"), (60, "the the the")]
    docs = {}
    for i in range(150):
        parts = words(rng.randrange(30))
        for _ in range(rng.randrange(3)):
            p = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(len(p) + 1)
            parts += rng.choice([p, p[cut:], p[:cut]]) + words(rng.randrange(4))
        docs[i] = rng.choice([" ", ", ", "--"]).join(parts).title()
    docs |= {900: None, 901: "", 902: "The " * 50_000, 903: "lonely words here", 904: "..."}
    table = spark.createDataFrame([(t, k, 1) for k, t in docs.items()], "text string, doc_id bigint, items int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = contamination(table.repartition(3), benchmark, window=6).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == plain(docs, items, 6)


def test_blocks_and_proximity(spark):
    docs = spark.createDataFrame(
        [(1, "x alpha beta gamma delta y"), (2, "alpha beta other gamma delta"), (3, "alpha one two three beta"),
         (4, "delta gamma"), (5, "alpha beta"), (6, "gamma delta")], "doc_id bigint, text string").coalesce(1)
    index = build_index(docs)
    items = spark.createDataFrame([(7, "alpha beta gamma delta"), (8, "y")], "item bigint, text string")
    exact = find_phrases(index, items, window=4, block_bytes=8).collect()
    assert sorted((r.doc_id, r.item, r.start, r.stop, r.exact) for r in exact) == [
        (1, 7, 1, 5, True), (1, 8, 5, 6, True)]
    near = find_phrases(index, items, window=4, slop=1).where("item = 7").collect()
    assert sorted((r.doc_id, r.exact) for r in near) == [(1, True), (2, False)]


def test_documents_without_id_or_with_one_id_for_two_texts(spark):
    texts = [(None, "a b c d"), (None, "x y"), (1, "a b c d e a b c"), (1, "q r s"), (None, None), (1, "q r s")]
    items = [(5, "a b c"), (6, "r s")]
    got = contamination(spark.createDataFrame(texts, "doc_id bigint, text string"),
                        spark.createDataFrame(items, "item_id bigint, text string")).collect()
    found = plain({i: t for i, (_, t) in enumerate(texts)}, items, 10)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
        (str(d), *found[i]) for i, (d, _) in enumerate(texts))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id bigint, text string")
    assert contamination(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit) for r in contamination(docs, items.limit(0)).collect()] == [(2, 0)]
    assert [(r.n_words, r.n_hit) for r in contamination(docs, items).collect()] == [(2, 2)]
