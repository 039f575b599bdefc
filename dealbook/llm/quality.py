"""Document quality scores from a generalised additive model with pairwise terms.

The model adds up one lookup table per text feature and one per chosen pair of
features. The tables are learnt by boosting: shallow trees on a single feature,
one feature after the other in a cycle, each correcting the logistic loss a
little; then the same on pairs, four cells at a time. Scoring a document is a
table lookup and an addition per term.

The model is fitted on a bounded sample of labelled documents, in memory on
the Spark driver; features are computed and scores given where the data lies.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.words import gram_hashes, split_words, text_blocks

FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "stops", "exclaims", "symbols", "lines",
            "non_ascii", "distinct_words", "distinct_triples", "short_words", "capitalised", "longest_word")

_CLASSES = np.zeros(256, np.uint8)
for _i, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?",
                               b"#$%&*+/<=>@\\^_`{|}~[]", b"\n", bytes(range(128, 256))), start=1):
    _CLASSES[list(_members)] = _i


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes in each of n texts."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, from the whole text. Shares are of bytes
    or words; a null or empty text has zeros throughout."""
    found = [np.zeros((0, len(FEATURES)))]
    for _, _, data, bounds in text_blocks(column):
        n = len(bounds) - 1
        size = np.maximum(np.diff(bounds), 1)
        text = np.repeat(np.arange(n), np.diff(bounds))
        kinds = np.bincount(text * 8 + _CLASSES[np.frombuffer(data, np.uint8)], minlength=8 * n).reshape(n, 8)
        words = split_words(data, bounds)
        count = np.diff(words.first)
        some = np.maximum(count, 1)
        text = np.repeat(np.arange(n), count)
        length = words.ends - words.starts
        triples = gram_hashes(words.hashes, 3)
        within = np.flatnonzero(text[2:] == text[:-2])
        n_triples = np.maximum(count - 2, 1)
        longest = np.zeros(n)
        np.maximum.at(longest, text, length)
        first_byte = np.frombuffer(data, np.uint8)[words.starts] if len(data) else np.zeros(0, np.uint8)
        found.append(np.column_stack([
            np.log1p(np.diff(bounds)), np.bincount(text, length, n) / some,
            *(kinds[:, k] / size for k in range(1, 8)),
            _distinct(words.hashes, text, n) / some,
            _distinct(triples[within], text[within], n) / n_triples,
            np.bincount(text, length <= 3, n) / some,
            np.bincount(text, (first_byte >= 65) & (first_byte <= 90), n) / some,
            np.log1p(longest)]))
    return np.concatenate(found)


@dataclass
class AdditiveModel:
    """edges: bin edges per feature. singles: one table per feature. pairs: a
    table per feature pair over coarser bins (`coarse` maps fine to coarse)."""

    edges: list
    base: float = 0.0
    singles: list = field(default_factory=list)
    coarse: list = field(default_factory=list)
    pairs: dict = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.singles):
            total += table[b[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse[i][b[:, i]], self.coarse[j][b[:, j]]]
        return 1 / (1 + np.exp(-total))


def _tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Leaf value per bin of the best shallow tree for gradient and curvature
    sums by bin."""
    step = np.full(len(g), g.sum() / (h.sum() + ridge))
    if depth == 0 or len(g) < 2:
        return step
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl ** 2 / (hl + ridge) + (g.sum() - gl) ** 2 / (h.sum() - hl + ridge)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
        return step
    return np.r_[_tree(g[:cut], h[:cut], depth - 1, ridge), _tree(g[cut:], h[cut:], depth - 1, ridge)]


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best cut of a pair's table into four."""
    gc, hc = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    gains, values = 0.0, []
    for c, weight in ((gc, False), (hc, True)):
        a = c[:-1, :-1]
        parts = [a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a]
        values.append([p + ridge for p in parts] if weight else parts)
    gains = sum(p ** 2 / w for p, w in zip(*values))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    cell = [p[i, j] / w[i, j] for p, w in zip(*values)]
    table = np.empty_like(g)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = cell
    return float(gains[i, j]), table


def fit(x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 250, pairs: int = 6,
        rate: float = 0.08, ridge: float = 5.0) -> AdditiveModel:
    """Learn the tables from feature rows x and labels y (0 or 1)."""
    if not len(y):
        return AdditiveModel([np.zeros(0)] * len(FEATURES))
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, i], cuts)) for i in range(x.shape[1])])
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.base = float(np.log(share / (1 - share)))
    b = model.bins(x)
    sizes = [len(e) + 1 for e in model.edges]
    model.singles = [np.zeros(s) for s in sizes]
    total = np.full(len(y), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, s in enumerate(sizes):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, i], g, s), np.bincount(b[:, i], h, s), 2, ridge)
            model.singles[i] += step
            total += step[b[:, i]]
    model.coarse = [np.arange(s) * 8 // s for s in sizes]
    c = np.column_stack([m[b[:, i]] for i, m in enumerate(model.coarse)])

    def pair_step(i: int, j: int):
        g, h = slopes()
        cell = c[:, i] * 8 + c[:, j]
        return _quadrants(np.bincount(cell, g, 64).reshape(8, 8), np.bincount(cell, h, 64).reshape(8, 8), ridge)

    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda p: -pair_step(*p)[0])[:pairs]
    model.pairs = {p: np.zeros((8, 8)) for p in ranked}
    for _ in range(rounds // 4):
        for (i, j), table in model.pairs.items():
            step = rate * pair_step(i, j)[1]
            table += step
            total += step[c[:, i], c[:, j]]
    return model


def held_out(doc_id: Column) -> Column:
    """Documents never used for learning: a fifth, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most `sample_rows` labelled documents outside the held-out
    fifth, those whose ids have the smallest hashes."""
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches):
        for batch in batches:
            x = features(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(list(x))],
                                  names=["doc_id", "quality", "x"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most sample_rows rows
            .select("doc_id", "quality", "text")
            .mapInArrow(run, "doc_id bigint, quality int, x array<double>")
            .orderBy("doc_id").toArrow())
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(x, rows.column("quality").to_numpy().astype(float))


def score(text: Column, model: AdditiveModel) -> Column:
    """Probability (0 to 1) that a document is good, from its text. Null and
    empty texts are scored like any other, from zero features."""
    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(features(texts)))
    return of(text)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document of the corpus; 0.3 or more is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = docs.select("doc_id", score(F.col("text"), train(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
