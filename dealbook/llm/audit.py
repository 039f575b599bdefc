"""How the sources of each language differ in their words.

Texts are read twice. The first pass finds each language's vocabulary, the terms
of enough documents. Sorted, it is cut into volumes, and each becomes a minimal
acyclic transducer. The second pass takes the words of the texts to the volume
whose range they fall in, where they stream through its transducer and are
counted by number. Sources are then compared volume by volume, so no task holds
a whole vocabulary; only one line per volume and per source reaches the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.llm.transducer import Transducer, build
from dealbook.llm.words import fold_table, text_blocks
from dealbook.sources.store import materialize

#: Terms are runs of letters and non-ASCII characters, A-Z lower-cased.
LETTERS = fold_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

_BLOCK_BYTES = 1 << 23
_WORDS_PER_ROW = 256
_UNIT = 1_000_000_000

_COUNTED = pa.schema([("lang", pa.string()), ("first", pa.string()), ("automaton", pa.binary()), ("terms", pa.int64()),
                      ("sources", pa.list_(pa.string())), ("totals", pa.list_(pa.int64())), ("counts", pa.binary())])
_FINDINGS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()),
                       ("value", pa.int64()), ("place", pa.int64())])


def _blocks(batch: pa.RecordBatch):
    """Blocks of a batch's texts: (row from, row to, row of each term, the terms'
    codes, the term of each code)."""
    for a, b, data, bounds in text_blocks(batch.column("text"), _BLOCK_BYTES):
        texts = pa.LargeStringArray.from_buffers(
            b - a, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data.translate(LETTERS)))
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(b - a), np.diff(split.offsets.to_numpy()))
        blank = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
        if blank >= 0:  # what splitting finds before the first and after the last term
            rows, codes = rows[codes != blank], codes[codes != blank]
        yield a, b, rows, codes, coded.dictionary


def _group_codes(*columns: pa.Array) -> tuple[np.ndarray, list[tuple]]:
    """A number for each distinct combination of values, and the combinations."""
    numbers: dict[tuple, int] = {}
    codes = [numbers.setdefault(key, len(numbers)) for key in zip(*(c.to_pylist() for c in columns))]
    return np.array(codes, np.int64), list(numbers)


def vocabulary(texts: DataFrame, min_docs: int) -> DataFrame:
    """Columns lang and term: the terms in at least `min_docs` texts of a language."""
    def run(batches):
        for batch in batches:
            for a, b, rows, codes, terms in _blocks(batch):
                langs, names = _group_codes(batch.column("lang").slice(a, b - a))
                once = np.unique(rows * len(terms) + codes)
                keys, docs = np.unique(langs[once // max(len(terms), 1)] * len(terms) + once % max(len(terms), 1),
                                       return_counts=True)
                yield pa.record_batch([
                    pa.array([n for n, in names], pa.string()).take(pa.array(keys // max(len(terms), 1))),
                    terms.take(pa.array(keys % max(len(terms), 1))).cast(pa.string()), pa.array(docs)],
                    names=["lang", "term", "docs"])
    found = texts.select("lang", "text").mapInArrow(run, "lang string, term string, docs bigint")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")


def _volumes(terms: DataFrame, volume_terms: int) -> DataFrame:
    """The vocabulary as transducers of up to `volume_terms` neighbouring terms,
    each with its language and first term."""
    def run(batches):
        lang, held = None, []

        def volume():
            return pa.record_batch([[lang], [held[0]], [build(t.encode() for t in held)], [len(held)]],
                                   names=["lang", "first", "automaton", "terms"])
        for batch in batches:
            for name, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist()):
                if held and (name != lang or len(held) == volume_terms):
                    yield volume()
                    held = []
                lang = name
                held.append(term)
        if held:
            yield volume()
    ordered = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    return materialize(ordered.mapInArrow(run, "lang string, first string, automaton binary, terms bigint"))


def _recount(texts: DataFrame, volumes: DataFrame, firsts: dict[str, list[str]]) -> DataFrame:
    """One row per volume with its counts, a matrix of sources by terms."""
    def route(batches):
        for batch in batches:
            for a, b, rows, codes, terms in _blocks(batch):
                groups, names = _group_codes(batch.column("lang").slice(a, b - a), batch.column("source").slice(a, b - a))
                size = max(len(terms), 1)
                keys, counts = np.unique(groups[rows] * size + codes, return_counts=True)
                group, code = keys // size, keys % size
                words = terms.take(pa.array(code)).cast(pa.string())
                starts = [firsts.get(lang, []) for lang, _ in names]
                volume = np.array([bisect_right(starts[g], w) for g, w in zip(group.tolist(), words.to_pylist())], np.int64)
                order = np.lexsort((volume, group))
                order = order[volume[order] > 0]  # words before the first term are no terms
                if not len(order):
                    continue
                group, volume = group[order], volume[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(volume) != 0)]))
                cuts = np.concatenate([np.arange(s, e, _WORDS_PER_ROW) for s, e in zip(new, [*new[1:], len(order)])])
                offsets = pa.array(np.append(cuts, len(order)).astype(np.int32))
                at = list(zip(group[cuts].tolist(), volume[cuts].tolist()))
                yield pa.record_batch([
                    pa.array([names[g][0] for g, _ in at]), pa.array([starts[g][v - 1] for g, v in at]),
                    pa.nulls(len(cuts), pa.binary()), pa.nulls(len(cuts), pa.int64()), pa.array([names[g][1] for g, _ in at]),
                    pa.ListArray.from_arrays(offsets, words.take(pa.array(order))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts[order]))],
                    names=["lang", "first", "automaton", "terms", "source", "words", "counts"])

    def count(batches):
        key = packed = automaton = None
        size, seen = 0, {}

        def counted():
            table = np.stack(list(seen.values())) if seen else np.zeros((0, size), np.int64)
            return pa.record_batch([[key[0]], [key[1]], [packed], [size], [list(seen)], [table.sum(axis=1).tolist()],
                                    [table.tobytes()]], schema=_COUNTED)
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("first").to_pylist()))
            row = 0
            while row < len(keys):
                if keys[row] != key:  # a volume's own row comes before its words
                    if key:
                        yield counted()
                    key, packed, size, seen = keys[row], batch["automaton"][row].as_py(), batch["terms"][row].as_py(), {}
                    automaton, row = Transducer(packed), row + 1
                    continue
                end = next((i for i in range(row, len(keys)) if keys[i] != key), len(keys))
                part = batch.slice(row, end - row)
                words, counts = part.column("words"), part.column("counts").flatten().to_numpy()
                places = automaton.ordinals(words.flatten())
                sources, names = _group_codes(part.column("source"))
                sources = np.repeat(sources, pc.list_value_length(words).to_numpy())
                sums = np.zeros((len(names), size), np.int64)
                np.add.at(sums, (sources[places >= 0], places[places >= 0]), counts[places >= 0])
                for (name,), line in zip(names, sums):
                    seen[name] = seen[name] + line if name in seen else line
                row = end
        if key:
            yield counted()
    words = texts.mapInArrow(route, "lang string, first string, automaton binary, terms bigint, source string, "
                                    "words array<string>, counts array<bigint>")
    return materialize(
        volumes.unionByName(words, allowMissingColumns=True).repartition("lang", "first")
        .sortWithinPartitions("lang", "first", F.col("automaton").isNull())
        .mapInArrow(count, "lang string, first string, automaton binary, terms bigint, sources array<string>, "
                           "totals array<bigint>, counts binary"))


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + terms)), exactly."""
    if counts.size and counts.max() > 9 * _UNIT:  # the product needs more than 64 bits
        counts = counts.astype(object)
    return (1 + _UNIT * (counts + 1) // (totals + terms)).astype(np.int64)


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang",
               source_col: str = "source", volume_terms: int = 1 << 14) -> DataFrame:
    """Compare the sources of each language over the terms that at least
    `min_docs` of its documents have; null text, language and source count as ''.

    A term's share p in a source, or q in the language, is its count and one more
    per billion of all counts and ones, plus one, rounded down. It weighs
    floor((p - q)**2 / q).

    Returns lang, source, part, item, value and rank. Part `pair` has for each
    other source of the language the weights of all terms, q being the other's
    shares. Part `term` has up to `top` terms that the source uses more than the
    language does. Ranks run from 1 by falling value within source and part; ties
    go by UTF-8 order, which for terms is that of their numbers. All is exact."""
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    volumes = _volumes(vocabulary(texts, min_docs), volume_terms)
    firsts, offsets, terms = defaultdict(list), {}, defaultdict(int)
    for r in sorted(volumes.select("lang", "first", "terms").collect()):  # one row per volume
        firsts[r.lang].append(r.first)
        offsets[r.lang, r.first] = terms[r.lang]
        terms[r.lang] += r.terms
    counted = _recount(texts, volumes, dict(firsts))

    groups = texts.select("lang", "source").distinct()
    totals = counted.select("lang", F.inline(F.arrays_zip("sources", "totals"))).groupBy("lang", "sources").agg(
        F.sum("totals").alias("total"))
    sizes = materialize(groups.join(totals.withColumnRenamed("sources", "source"), ["lang", "source"], "left")
                        .na.fill(0, ["total"]))
    all_sources = defaultdict(dict)
    for r in sizes.collect():  # the result has a row for each pair of these
        all_sources[r.lang][r.source] = r.total

    def compare(batches):
        sums, best = {}, defaultdict(list)
        for batch in batches:
            for volume in batch.to_pylist():
                lang, known = volume["lang"], all_sources[volume["lang"]]
                line = {s: i for i, s in enumerate(known)}
                counts = np.zeros((len(known), volume["terms"]), np.int64)
                counts[[line[s] for s in volume["sources"]]] = np.frombuffer(volume["counts"], np.int64).reshape(
                    -1, volume["terms"])
                total = np.array(list(known.values()), np.int64)
                p = _shares(counts, total[:, None], terms[lang])
                q = _shares(counts.sum(axis=0), total.sum(), terms[lang])
                sums[lang] = sums.get(lang, 0) + np.array([((own - p) ** 2 // p).sum(axis=1) for own in p])
                automaton, offset = Transducer(volume["automaton"]), offsets[lang, volume["first"]]
                for i, name in enumerate(known):
                    more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                    weight = (p[i, more] - q[more]) ** 2 // q[more]
                    new = np.argsort(-weight, kind="stable")[:top]
                    ahead = sorted(best[lang, name] + [(-w, offset + t, None) for w, t in zip(
                        weight[new].tolist(), more[new].tolist())], key=lambda x: x[:2])[:top]
                    best[lang, name] = [(w, t, automaton.spell(t - offset) if term is None else term)
                                        for w, t, term in ahead]
        found = [(lang, name, "pair", other, int(sums[lang][i, j]), None) for lang in sums
                 for i, name in enumerate(all_sources[lang]) for j, other in enumerate(all_sources[lang]) if i != j]
        found += [(*group, "term", term, -w, t) for group, ahead in best.items() for w, t, term in ahead]
        if found:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), _FINDINGS)], schema=_FINDINGS)
    found = materialize(counted.mapInArrow(compare, "lang string, source string, part string, item string, "
                                                    "value bigint, place bigint"))
    other = sizes.select("lang", F.col("source").alias("item"))
    none = sizes.select("lang", "source").join(other, "lang").where("source != item").withColumn("value", F.lit(0))
    pairs = (none.unionByName(found.where("part = 'pair'").select("lang", "source", "item", "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    by_group = Window.partitionBy("lang", "source")
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                          F.row_number().over(by_group.orderBy(F.desc("value"), "item")).alias("rank"))
    best = found.where("part = 'term'").withColumn(
        "rank", F.row_number().over(by_group.orderBy(F.desc("value"), "place"))).where(F.col("rank") <= top)
    return ranked.unionByName(best.drop("place"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language in the corpus differ."""
    return divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
