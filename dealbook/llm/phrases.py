"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in shards: each holds, for every word of its documents,
the sorted list of places where it stands. To find a phrase, a shard takes the
list of the phrase's rarest word, shifts it by the word's place in the phrase,
and keeps what the shifted lists of the next rarest words also hold. With a
`slop`, words may stand that many places from where the phrase has them.

The index is stored on shared storage. Phrases are taken to it in blocks of a
bounded size, so benchmarks of any size can be searched for; documents never
move.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.llm.rows import row_key
from dealbook.llm.words import fold_table, split_words, text_blocks
from dealbook.sources.store import materialize

#: Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
TERMS = fold_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

_SHARD_BYTES = 1 << 20
_SHARD = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_keys", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int64())),
                    ("terms", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])
_HITS = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("item", pa.int64()), ("start", pa.int64()),
                   ("stop", pa.int64()), ("exact", pa.bool_())])
_NONE = np.iinfo(np.int64).max
_NO_ID = np.iinfo(np.int64).min


def build_index(docs: DataFrame, gap: int = 64) -> DataFrame:
    """Store the positional index of doc_id and text, one row per shard.

    Documents of a shard lie one after the other with `gap` free places before
    each, so no phrase shorter than that reaches into the next document."""
    def run(batches):
        for batch in batches:
            for a, b, data, bounds in text_blocks(batch.column("text"), _SHARD_BYTES):
                words = split_words(data, bounds, TERMS)
                count = np.diff(words.first)
                places = np.arange(len(words.hashes)) + gap * np.repeat(np.arange(1, b - a + 1), count)
                order = np.argsort(words.hashes, kind="stable")
                terms, counts = np.unique(words.hashes[order], return_counts=True)
                yield pa.record_batch([
                    *[pa.array([batch.column(c).slice(a, b - a).to_pylist()], pa.list_(pa.int64())) for c in ("doc_id", "key")],
                    pa.array([count], pa.list_(pa.int64())), pa.array([terms.tobytes()]),
                    pa.array([counts.astype(np.uint32).tobytes()]),
                    pa.array([places[order].astype(np.uint32).tobytes()])], schema=_SHARD)
    return materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), row_key(F.col("doc_id"), F.col("text")).alias("key"), "text").mapInArrow(
        run, "doc_ids array<bigint>, doc_keys array<bigint>, doc_words array<bigint>, terms binary, counts binary, places binary"))


class Phrases:
    """Every window of `window` words of the items; an item with fewer words is
    one window. Rows of `words` are padded with `_NONE` slots."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        rows, owner = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        texts = pa.array([t for _, t in items], pa.string())
        hashes = [np.zeros(0, np.uint64)]
        base = row = 0
        for _, _, data, bounds in text_blocks(texts):
            words = split_words(data, bounds, TERMS)
            hashes.append(words.hashes)
            for f, t in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                if t > f:
                    start = np.arange(f, max(f, t - window) + 1)[:, None] + np.arange(window)
                    rows.append(np.where(start < t, start + base, -1))
                    owner.append(np.full(len(start), items[row][0]))
                row += 1
            base += len(words.hashes)
        places = np.concatenate(rows)
        self.terms, name = np.unique(np.concatenate(hashes), return_inverse=True)
        self.words = np.where(places < 0, -1, np.r_[name, -1][places]).astype(np.int64)
        self.length = (self.words >= 0).sum(1)
        self.item = np.concatenate(owner)
        self.window = window


def _positions(phrases: Phrases, terms: np.ndarray, counts: np.ndarray, places: np.ndarray,
               slop: int, most: int = 1 << 20):
    """Occurrences (window, place, exact) of the phrases in one shard."""
    slot = np.searchsorted(terms, phrases.terms)
    slot[slot == len(terms)] = 0
    found = np.flatnonzero(terms[slot] == phrases.terms) if len(terms) else np.zeros(0, np.int64)
    size = np.zeros(len(phrases.terms) + 1, np.int64)
    size[found] = counts[slot[found]]
    size[-1] = _NONE  # padding matches anywhere and is never the rarest
    lists = size[phrases.words]
    alive = np.flatnonzero(lists.min(1, initial=_NONE) > 0)
    rank = np.argsort(lists[alive], axis=1, kind="stable")
    begin = np.cumsum(counts) - counts
    # All lists in one sorted array: the term's slot above, the place below.
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) | places
    rarest = lists[alive, rank[:, 0]]
    block = np.cumsum(rarest) // most  # bounds the candidates held at a time
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(block)) + 1):
        if not len(part):
            continue
        n = rarest[part]
        row = np.repeat(part, n)
        first = slot[phrases.words[alive[part], rank[part, 0]]]
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = places[np.repeat(begin[first], n) + nth] - rank[row, 0]
        exact = np.ones(len(row), bool)
        for k in range(1, phrases.window):
            offset = rank[row, k]
            word = phrases.words[alive[row], offset]
            wanted = (slot[word] << 32) + start + offset
            at = np.searchsorted(postings, wanted - slop)
            hit = np.r_[postings, _NONE][at] <= wanted + slop
            if slop:
                same = np.r_[postings, _NONE][np.searchsorted(postings, wanted)] == wanted
                exact &= same | (word < 0)
            keep = hit | (word < 0)
            row, start, exact = row[keep], start[keep], exact[keep]
        yield alive[row], start, exact


def _search(phrases, slop: int, gap: int):
    def run(batches):
        query = phrases.value
        for batch in batches:
            for r in range(batch.num_rows):
                terms, counts, places = (
                    np.frombuffer(batch.column(c)[r].as_py(), kind)
                    for c, kind in (("terms", np.uint64), ("counts", np.uint32), ("places", np.uint32)))
                ids, keys = batch.column("doc_ids")[r].values, batch.column("doc_keys")[r].values
                size = batch.column("doc_words")[r].values.to_numpy()
                origin = np.cumsum(size) - size + gap * np.arange(1, len(size) + 1)
                found = list(_positions(query, terms, counts.astype(np.int64), places.astype(np.int64), slop))
                if not found:
                    continue
                window, start, exact = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((start, exact, query.item[window]))
                window, start, exact = window[order], start[order], exact[order]
                doc = np.searchsorted(origin, start + slop, "right") - 1
                item, stop = query.item[window], start + query.length[window]
                # An item's windows are equally long; those that overlap become one row.
                new = np.r_[True, (np.diff(item) != 0) | (np.diff(doc) != 0) | (np.diff(exact) != 0)
                            | (start[1:] > stop[:-1])][:len(start)]
                new = np.flatnonzero(new)
                if len(new):
                    yield pa.record_batch([
                        ids.take(pa.array(doc[new])), keys.take(pa.array(doc[new])), pa.array(item[new]),
                        pa.array(np.maximum(start[new] - origin[doc[new]], 0)),
                        pa.array(np.minimum(np.maximum.reduceat(stop, new) - origin[doc[new]], size[doc[new]])),
                        pa.array(exact[new])], schema=_HITS)
    return run


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                 gap: int = 64, block_bytes: int = 1 << 20) -> DataFrame:
    """Find every window of `window` consecutive words of the items (item, an
    integer, and text) in the indexed documents.

    Returns doc_id, key (see `row_key`), item, start and stop (word places of a
    matched stretch in the document) and exact, false where words stood up to
    `slop` places off. About `block_bytes` of item text are searched for at a time;
    what is found is stored before the next block is read."""
    if window + 2 * slop >= gap:
        raise ValueError("window and slop must fit in the gap between documents")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    sc = items.sparkSession.sparkContext
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).select("item", "text").collect()
        phrases = sc.broadcast(Phrases([tuple(r) for r in block], window))
        found.append(materialize(index.mapInArrow(
            _search(phrases, slop, gap), "doc_id bigint, key bigint, item bigint, start bigint, stop bigint, exact boolean")))
        phrases.destroy()
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, how much of it stands in the benchmark: doc_id, key (see
    `row_key`), n_words, n_hit (words inside any occurrence of a benchmark window), items (sorted
    ids, as text, of the items found in it). A null or empty text has no words.
    Items without an id still mark words but are not listed."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    # Rows that repeat an item are searched for once.
    items = items.where(F.col("text").isNotNull()).distinct().withColumn("item", F.coalesce("item_id", F.lit(int(_NO_ID))))
    index = build_index(docs)
    hits = find_phrases(index, items, window)
    before = Window.partitionBy("key").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    words = (hits.groupBy("key", "start").agg(F.max("stop").alias("stop"))
             .select("key", F.greatest(F.col("stop") - reached, F.lit(0)).alias("new"))
             .groupBy("key").agg(F.sum("new").alias("n_hit")))
    named = (hits.where(F.col("item") != int(_NO_ID)).select("key", F.col("item").cast("string").alias("item")).distinct()
             .groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items")))
    sizes = (index.select(F.explode(F.arrays_zip("doc_ids", "doc_keys", "doc_words")).alias("d"))
             .select(F.col("d.doc_ids").alias("doc_id"), F.col("d.doc_keys").alias("key"), F.col("d.doc_words").alias("n_words")))
    return (sizes.join(words, "key", "left").join(named, "key", "left")
            .select("doc_id", "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document of the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
