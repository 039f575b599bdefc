"""The corpus pipeline: raw documents in, clean sampled token sequences out.

STAGES lists (name, function) in order. Each function takes the session, the
documents its predecessor kept and the source folder, and returns the documents
it keeps; the last returns them with their pieces. `run` writes every stage as
Parquet to shared storage and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm import phrases, pieces, quality, repeats, simhash
from dealbook.llm.rows import row_key, unpacked
from dealbook.sources.store import materialize


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose key is not among those found."""
    dropped = found.select(F.col("key").alias("_dropped")).distinct()
    return docs.join(dropped, row_key(F.col("doc_id"), F.col("text")) == F.col("_dropped"), "left_anti")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.3."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score(F.col("text"), model) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: that with the smallest id, or
    any if none has one, and once if its row is repeated."""
    groups = materialize(simhash.near_duplicates(docs).select("doc_id", "key", "component"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = groups.groupBy("component").agg(first.alias("kept"))
    rest = _without(docs, groups.join(kept, "component").where("key != kept"))
    return rest.withColumn("_key", row_key(F.col("doc_id"), F.col("text"))).dropDuplicates(["_key"]).drop("_key")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that repeat. A text that loses words is
    the kept ones joined by spaces; the others stay as they are."""
    cut = unpacked(repeats.remove_repeats(docs, rejoin=False), docs, "doc_id", "text")
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = phrases.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every remaining document."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, vocabulary)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the source folder's documents through every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
