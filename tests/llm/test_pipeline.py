"""The corpus pipeline on a small folder built for the test."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline
from dealbook.sources.store import workspace_dir

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_every_stage_takes_effect(spark):
    rng = random.Random(11)

    def words(n):
        return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)]
    docs = {i: " ".join(words(90)) for i in range(200)}
    docs |= {i: "!! ".join(words(60)).upper() for i in range(200, 300)}
    passage, question = words(60), words(30)
    docs[300] = docs[301] = " ".join(words(200))
    docs[302] = " ".join(words(40) + passage + words(40))
    docs[303] = " ".join(words(50) + passage + words(20))
    docs[304] = " ".join(words(50) + question + words(20))
    docs |= {305: None, 306: "", 307: "line one\nline two  end"}
    rows = [(i, t, None, "x", len(t or "")) for i, t in docs.items()] + [(7, docs[7], None, "x", 1)]
    folder = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(question))], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")

    kept, frame = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        frame = corpus_pipeline.materialize(stage(spark, frame, folder))
        kept[name] = {r.doc_id: r for r in frame.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    quality, near, repeats, clean, pieces = kept.values()
    assert set(range(200)) <= set(quality) and not set(range(200, 300)) & set(quality)
    assert set(quality) - set(near) <= {301, 306} and 301 not in near and frame.where("doc_id = 7").count() == 1
    assert repeats[302].text.split() == docs[302].split()[:40] + docs[302].split()[100:]
    assert repeats[302].n_chars == len(repeats[302].text) and repeats[1].text == docs[1]
    assert repeats[307].text == docs[307] if 307 in repeats else True
    assert set(repeats) - set(clean) == {304}
    assert set(pieces) == set(clean) and pieces[1].restored


def test_no_document_is_lost_for_its_id(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80)) for _ in range(60)]
    rows = [(None if i % 3 else i // 9, t, None, None, 1) for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, None, 1), (None, texts[1], None, None, 1), (None, texts[1], None, None, 1)]
    folder = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats, corpus_pipeline.drop_contaminated):
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted((str(r[0]), r[1]) for r in rows[:60])


def test_empty_documents(spark):
    folder = f"{workspace_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
