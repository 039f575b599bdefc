"""Removal of passages that repeat across or within documents.

Every run of `window` consecutive words that also starts somewhere else is a
repeat, and each word it covers is removed. Repeats are the deep internal
nodes of the corpus's suffix tree, which is built in parts:

1. A run of `window` words is placed in the tree by the prefix at its anchor:
   of all runs of 8 words in it, the one with the smallest hash. Equal runs have
   equal anchors, and runs that follow each other mostly share theirs, so about
   one word in 14 is an anchor. Prefixes that occur once lead to leaves only and
   are dropped.
2. The remaining suffixes go to groups of a bounded number of passages by
   their prefix. The runs under a prefix too frequent for that are placed anew by
   one of twice the length, and so on. A prefix as long as the window is itself a
   node of that depth, so nothing is left to build below it.
3. Each group builds its part of the tree by naming suffixes at word depths 1,
   2, 4, ... up to the window; a node of that depth with two leaves or more is
   a repeat.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.rows import packed, row_key
from dealbook.llm.words import gram_hashes, split_words, text_blocks
from dealbook.sources.store import materialize

PREFIX_WORDS = 8
_PLACE = np.uint64((1 << 28) - 1)


def _anchors(hashes: np.ndarray, first: np.ndarray, window: int, size: int):
    """Start of every window that lies within one text, its anchor for prefixes
    of `size` words, and the hashes of all such prefixes."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = gram_hashes(hashes, size)
    # Hash above, place below: the smallest value is the leftmost smallest hash.
    low = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - size + 1, 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[span - width:span - width + n])
    text_end = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(n) + window <= text_end[:n])
    return starts, (low[starts] & _PLACE).astype(np.int64), grams


def _prefixes(window: int, size: int):
    """Prefixes of `size` words at the anchors of all windows."""
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("prefix", pa.int64())])

    def run(batches):
        for batch in batches:
            for a, b, data, bounds in text_blocks(batch.column("text")):
                words = split_words(data, bounds)
                _, anchors, grams = _anchors(words.hashes, words.first, window, size)
                anchors = np.unique(anchors)
                text = np.searchsorted(words.first, anchors, "right") - 1
                yield pa.record_batch([
                    batch.column("doc_id").slice(a, b - a).take(pa.array(text)),
                    pa.array((anchors - words.first[text]).astype(np.int32)),
                    pa.array(grams[anchors].view(np.int64))], schema=schema)
    return run


def _longer_prefixes(window: int, before: int, size: int):
    """One row per anchor for prefixes of `before` words: that prefix, and those
    of `size` words that the same windows have."""
    longer = pa.struct([("place", pa.int32()), ("prefix", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("shorter", pa.int64()), ("longer", pa.list_(longer))])

    def run(batches):
        for batch in batches:
            for a, b, data, bounds in text_blocks(batch.column("text")):
                words = split_words(data, bounds)
                _, short, short_grams = _anchors(words.hashes, words.first, window, before)
                _, anchors, grams = _anchors(words.hashes, words.first, window, size)
                if not len(anchors):
                    continue
                new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(short) != 0)])
                short, anchors = short[new], anchors[new]
                row = np.flatnonzero(np.r_[True, np.diff(short) != 0])
                text = np.searchsorted(words.first, anchors, "right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array((anchors - words.first[text]).astype(np.int32)), pa.array(grams[anchors].view(np.int64))],
                    fields=list(longer))
                yield pa.record_batch([
                    batch.column("doc_id").slice(a, b - a).take(pa.array(text[row])),
                    pa.array(short_grams[short[row]].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[row, len(short)].astype(np.int32)), found)], schema=schema)
    return run


def _marked_windows(batches, window: int, size: int):
    """For each block of texts with marked anchors: ids, words, the windows
    whose anchor is marked, those anchors, and the prefix hashes."""
    for batch in batches:
        batch = batch.filter(batch.column("places").is_valid())
        for a, b, data, bounds in text_blocks(batch.column("text")):
            words = split_words(data, bounds)
            starts, anchors, grams = _anchors(words.hashes, words.first, window, size)
            places = batch.column("places").slice(a, b - a)
            marked = np.zeros(len(words.hashes) + 1, bool)
            marked[np.repeat(words.first[:-1], places.value_lengths().to_numpy(zero_copy_only=False))
                   + places.flatten().to_numpy()] = True
            keep = marked[anchors]
            yield batch.column("doc_id").slice(a, b - a), words, starts[keep], anchors[keep], grams


def _passages(window: int, size: int, groups: int):
    """One row per run of neighbouring windows with one anchor: its words."""
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()),
                        ("windows", pa.int32()), ("passage", pa.binary())])

    def run(batches):
        for ids, words, starts, anchors, grams in _marked_windows(batches, window, size):
            if not len(starts):
                continue
            new = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)])
            count = np.diff(np.r_[new, len(starts)])
            begin = starts[new]
            text = np.searchsorted(words.first, begin, "right") - 1
            a, b = words.starts[begin], words.ends[begin + count + window - 2]
            yield pa.record_batch([
                pa.array((grams[anchors[new]] % np.uint64(groups)).astype(np.int32)),
                ids.take(pa.array(text)), pa.array((begin - words.first[text]).astype(np.int32)),
                pa.array(count.astype(np.int32)),
                pa.array([words.data[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())],
                schema=schema)
    return run


def deep_nodes(words: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Name the node at word depth `depth` under which each suffix of the texts
    words[first[i]:first[i + 1]] lies; -1 for a suffix that is alone there or
    ends before. Suffixes that part from all others leave the tree early."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))

    def shared(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
        node = np.full(len(words), -1, np.int64)
        node[at] = np.where(count[name] > 1, name, -1)
        return node

    node, reached = shared(words, np.arange(len(words))), 1
    while reached < depth:
        step = min(reached, depth - reached)
        at = np.flatnonzero((left >= reached + step) & (node >= 0))
        at = at[node[at + step] >= 0]
        node = shared(node[at] * len(words) + node[at + step], at)
        reached += step
    return node


def _subtree(window: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        passages = table.column("passage")
        tokens, first = [], [np.zeros(1, np.int64)]
        for _, _, data, bounds in text_blocks(passages):
            words = split_words(data, bounds)
            tokens.append(words.hashes)
            first.append(words.first[1:] + first[-1][-1])
        tokens, first = np.concatenate(tokens), np.concatenate(first)
        node = deep_nodes(tokens, first, window)
        row = np.repeat(np.arange(len(passages)), np.diff(first))
        offset = np.arange(len(tokens)) - first[row]
        hit = np.flatnonzero((node >= 0) & (offset < table.column("windows").to_numpy()[row]))
        row, start = row[hit], table.column("start").to_numpy()[row[hit]] + offset[hit]
        new = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(start) != 1)][:len(hit)])
        last = np.r_[new[1:], len(hit)][:len(new)] - 1
        return pa.table([table.column("doc_id").take(pa.array(row[new])),
                         pa.array(start[new].astype(np.int32)),
                         pa.array((start[last] + window).astype(np.int32))], schema=schema)
    return run


def _remove(batches, rejoin: bool):
    for batch in batches:
        cuts, out = batch.column("cuts"), []
        for a, b, data, bounds in text_blocks(batch.column("text")):
            words = split_words(data, bounds)
            n = len(words.hashes)
            spans = cuts.slice(a, b - a)
            base = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
            flat = spans.flatten()
            change = np.zeros(n + 1, np.int64)
            np.add.at(change, base + flat.field("start").to_numpy(), 1)
            np.add.at(change, base + flat.field("stop").to_numpy(), -1)
            gone = np.cumsum(change)[:n] > 0
            removed = np.r_[0, np.cumsum(gone)]
            for i in range(b - a):
                f, t = int(words.first[i]), int(words.first[i + 1])
                k = int(removed[t] - removed[f])
                if k or rejoin:
                    part = words.data[int(bounds[i]):int(bounds[i + 1])].split()
                    if k:
                        part = [part[j] for j in np.flatnonzero(~gone[f:t]).tolist()]
                    text = b" ".join(part).decode()
                else:
                    text = batch.column("text")[a + i].as_py()
                out.append((text, t - f, k))
        text, total, removed = zip(*out) if out else ((), (), ())
        yield pa.record_batch([batch.column("doc_id"), pa.array(text, pa.string()),
                               pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                               batch.column("others")],
                              names=["doc_id", "text", "n_words", "n_removed", "others"])


def _repeats(docs: DataFrame, window: int, group_rows: int) -> DataFrame:
    """Spans of words that repeat, by doc_id: start and stop."""
    texts, size, found = docs.select("doc_id", "text"), PREFIX_WORDS, []
    prefixes = texts.mapInArrow(_prefixes(window, size), "doc_id bigint, place int, prefix bigint")
    while True:
        prefixes = materialize(prefixes)
        # Written first, the counts don't fix how the join is dealt out, and Spark can split a very common prefix.
        seen = materialize(prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        if size == window:
            found.append(prefixes.join(seen, "prefix", "left_semi").select(
                "doc_id", F.col("place").alias("start"), (F.col("place") + window).alias("stop")))
            break
        few = materialize(prefixes.join(seen.where(f"n <= {group_rows}"), "prefix", "left_semi").select("doc_id", "place"))
        places = few.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
        # A left join, as for the cuts below: the texts are then shuffled once and read by all.
        found.append(docs.join(places, "doc_id", "left")
                     .mapInArrow(_passages(window, size, max(1, math.ceil(few.count() / group_rows))),
                                 "part int, doc_id bigint, start int, windows int, passage binary")
                     .groupBy("part").applyInArrow(_subtree(window), "doc_id bigint, start int, stop int"))
        frequent = materialize(seen.where(f"n > {group_rows}").select(F.col("prefix").alias("shorter")))
        if frequent.isEmpty():
            break
        before, size = size, 2 * size if 3 * size <= window else window
        prefixes = (texts.mapInArrow(_longer_prefixes(window, before, size),
                                     "doc_id bigint, shorter bigint, longer array<struct<place: int, prefix: bigint>>")
                    .join(frequent, "shorter", "left_semi").select("doc_id", F.inline("longer")))
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35, group_rows: int = 30_000, rejoin: bool = True) -> DataFrame:
    """Remove every word covered by `window` consecutive words that also start
    anywhere else, the same document included; all occurrences are removed, and
    repeats are judged on the texts as given.

    A group holds about `group_rows` passages; a prefix that alone has more is
    lengthened. Returns one row per input row: doc_id, text
    (the kept words joined by a space), n_words, n_removed and `others`, a
    struct of the remaining columns. A null or empty text gives an empty text
    and zeros; a repeated row is another copy of its document, as are a text
    without id and another text under the same id. Without `rejoin`, a text that
    loses no word stays as it was given."""
    if window < PREFIX_WORDS:
        raise ValueError(f"window must be at least {PREFIX_WORDS} words")
    # The steps below know a document by its key; its id waits among the other columns.
    docs = packed(docs, id_col, text_col).select(
        row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text",
        F.struct(F.col("doc_id").cast("bigint").alias("id"), "others").alias("others"))
    repeated = _repeats(docs, window, group_rows)
    cuts = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    joined = docs.join(cuts, "doc_id", "left")
    others = joined.schema["others"].dataType.simpleString()
    return joined.mapInArrow(lambda batches: _remove(batches, rejoin),
                             f"doc_id bigint, text string, n_words bigint, n_removed bigint, others {others}").select(
        F.col("others.id").alias("doc_id"), "text", "n_words", "n_removed", F.col("others.others").alias("others"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document of the corpus: how many words repeat elsewhere in runs of
    35 or more, and the digest of the text left without them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
