"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles; documents link when
their fingerprints differ in at most `radius` bits, and linked documents form
groups. Distinct fingerprints are compared exactly, by exclusive-or and bit
counts over tiles of a numpy matrix. Two fingerprints within the radius agree
in at least one of radius + 1 equal parts, so only those that share a part
meet in a tile; within a part's value they are sorted by population count, and
pairs of tiles whose counts differ beyond the radius are skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.rows import row_key
from dealbook.llm.tiles import in_chunk_pairs, join_labels, spread
from dealbook.llm.words import WHITE_SPACE, fold_table, text_blocks
from dealbook.operators.graph import connected_components
from dealbook.sources.store import materialize

_LOWER = fold_table(WHITE_SPACE, lower=True)
TILE = 256


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles, repeats counted: a bit is
    set if it is set in over half of the shingles' XXH64 values (seed 42). A
    text of fewer words is one shingle; one without words gives zero."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32)
    starts = np.r_[0, ends[:-1] + 1]
    if len(ends) > shingle:
        starts, ends = starts[:len(ends) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, key and fingerprint (as a signed 64-bit integer) of each document."""
    def run(batches):
        for batch in batches:
            values = [fingerprint(data[bounds[i]:bounds[i + 1]], shingle)
                      for _, _, data, bounds in text_blocks(batch.column("text"))
                      for i in range(len(bounds) - 1)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("key"),
                                   pa.array(np.array(values, np.uint64).view(np.int64))],
                                  names=["doc_id", "key", "fingerprint"])
    return docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text").mapInArrow(
        run, "doc_id bigint, key bigint, fingerprint bigint")


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int):
    """Index pairs of rows with equal keys whose fingerprints differ in at most
    `radius` bits, tile by tile. Rows must be sorted by key and bit count."""
    ones = np.bitwise_count(prints)
    for a in range(0, len(prints), TILE):
        x = slice(a, a + TILE)
        for b in range(a, len(prints), TILE):
            if keys[b] != keys[min(a + TILE, len(keys)) - 1] and b != a:
                break
            y = slice(b, b + TILE)
            if keys[a] == keys[y][-1] and int(ones[b]) - int(ones[x][-1]) > radius:
                break  # later tiles of this key hold still larger counts
            near = np.bitwise_count(prints[x, None] ^ prints[None, y]) <= radius
            near &= keys[x, None] == keys[None, y]
            i, j = np.nonzero(near)
            yield i + a, j + b


def _links(radius: int):
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.lexsort((np.bitwise_count(prints), keys))
        label = np.arange(len(order))
        for i, j in close_pairs(keys[order], prints[order], radius):
            join_labels(label, i, j)
        ids = table.column("fingerprint").to_numpy()[order]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table([pa.array(ids[linked]), pa.array(ids[label[linked]])], schema=schema)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3, task_rows: int = 50_000) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: doc_id, key (see `row_key`), fingerprint
    (signed 64-bit), component, a fingerprint that names the group, and
    component_id, the smallest doc_id of the group, null if none of its
    documents has one. Null and empty texts share
    the fingerprint zero and link with each other. `task_rows` bounds the
    fingerprints compared in one task."""
    prints = materialize(fingerprints(
        docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts, bits = radius + 1, 64 // (radius + 1)
    # The highest part also takes the bits left over.
    part = F.posexplode(F.array(*[
        F.shiftrightunsigned("fingerprint", i * bits) if i == radius else
        F.shiftrightunsigned("fingerprint", i * bits).bitwiseAND(F.lit((1 << bits) - 1))
        for i in range(parts)])).alias("part", "value")
    rows = (distinct.select("fingerprint", part)
            .withColumn("share", F.xxhash64("part", "value")).drop("part", "value"))
    rows = in_chunk_pairs(rows, "share", "fingerprint", task_rows // 2)
    tasks = max(1, math.ceil(distinct.count() * parts / task_rows))
    links = (rows.withColumn("key", F.xxhash64("share", "pair"))
             .withColumn("task", spread("key", tasks))
             .select("task", "key", "fingerprint")
             .groupBy("task").applyInArrow(_links(radius), "src bigint, dst bigint"))
    groups = connected_components(links, distinct.select(F.col("fingerprint").alias("node")))
    groups = materialize(distinct.join(groups, F.col("fingerprint") == F.col("node")).drop("node"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component", "component_id")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
