"""Additive quality model: learnt tables, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from dealbook.llm.quality import FEATURES, features, fit, held_out, score, train


def test_features_of_known_texts():
    x = dict(zip(FEATURES, features(pa.array(["Ab cd! 12\nab cd! 12", None, ""]))[0]))
    assert x["word_bytes"] == 14 / 6 and x["upper"] == 1 / 19 and x["digits"] == 4 / 19
    assert x["distinct_words"] == 4 / 6 and x["distinct_triples"] == 1.0 and x["capitalised"] == 1 / 6
    assert not features(pa.array([None, ""], pa.string())).any()


def test_learns_single_and_pairwise_effects():
    rng = np.random.default_rng(1)
    x = rng.random((6000, len(FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single feature tells anything
    model = fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(40)]
        good = i % 3 != 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), i))
        labels.append((i, int(good)))
    rows += [(1000, None, 0), (1001, "", 0), (1002, "a" * 500_000, 0), (5, rows[5][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    truth = spark.createDataFrame(labels + [(1000, None)], "doc_id bigint, quality int")
    result = docs.select("doc_id", score(docs.text, train(docs, truth)).alias("score"))
    assert result.count() == len(rows)
    assert result.where("score is null or score < 0 or score > 1").count() == 0
    tested = result.where(held_out(result.doc_id)).join(truth.where("quality is not null"), "doc_id").collect()
    assert len(tested) > 100
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in tested]) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = train(docs, none)
    assert docs.select(score(docs.text, model)).first()[0] == 0.5
    assert docs.limit(0).select(score(docs.text, model)).collect() == []
