"""Language identification by cross-parsing against labelled text.

A suffix automaton per language recognises every substring of that language's
sample. A text is parsed from left to right into the longest phrases the
automaton knows; the fewer phrases it needs for its length, the closer the text
is to the language. The count, times the logarithm of the sample's length over
the text's, estimates the cross entropy in bits per letter, and the lowest wins.

The automata are built on the Spark driver from a bounded sample. Texts are
parsed whole, many stretches at a time: one numpy step moves every stretch and
language by one letter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STRETCH = 256
_BATCH_CHARS = 1 << 21


def held_out(doc_id: Column) -> Column:
    """Documents never used for learning: a fifth, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(len(table)):
        if chr(c).isalpha():
            lower = chr(c).lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


_table: list[np.ndarray] = []


def normalised(text: str) -> np.ndarray:
    """Code points of the text in lower case, each run of other characters
    than letters turned into one space."""
    if not _table:
        _table.append(_letters())
    codes = _table[0][np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    return codes[keep]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring;
    state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return moves


class Parser:
    """Automata of several languages in one table of the transitions that exist,
    each under the number state * width + letter. State 0 is the missing one;
    letters outside every sample share a number of their own."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [[normalised(t) for t in samples[name]] for name in self.languages]
        self.alphabet = np.unique(np.concatenate([np.array([32], np.uint32), *(t for ts in texts for t in ts)]))
        self.width = len(self.alphabet) + 2
        # Texts are joined by a letter no text to parse can hold.
        joined = [np.concatenate([np.r_[self.symbols(t), self.width - 1] for t in ts]) for ts in texts]
        keys, targets, starts = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [1]
        for t in joined:
            begin, moves = starts[-1], suffix_automaton(t.tolist())
            count = sum(map(len, moves))
            keys.append(np.fromiter(((begin + s) * self.width + c for s, out in enumerate(moves) for c in out), np.int64, count))
            targets.append(np.fromiter((begin + to for out in moves for to in out.values()), np.int32, count))
            starts.append(begin + len(moves))
        self.keys, self.targets, self.table = np.concatenate(keys), np.concatenate(targets), None
        self.start = np.array(starts[:-1], np.int64)
        # A phrase is a place in the sample or else a letter, which keeps tiny samples from looking close.
        self.bits = np.array([math.log2(len(t) + len(self.alphabet)) for t in joined])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}  # every worker builds its own

    def _slots(self, keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def _hashed(self) -> tuple[int, np.ndarray, np.ndarray]:
        """A hash table of the transitions, at most a quarter full: a key lies in
        its slot or, if others were there first, in the next free one."""
        if self.table is None:
            bits = max(4, int(4 * len(self.keys)).bit_length())
            stored, to = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)
            left, slot = np.arange(len(self.keys)), self._slots(self.keys, bits)
            while len(left):
                free = stored[slot] < 0
                stored[slot[free]] = self.keys[left[free]]  # of several keys the last one stays
                lost = stored[slot] != self.keys[left]
                to[slot[~lost]] = self.targets[left[~lost]]
                left, slot = left[lost], (slot[lost] + 1) & ((1 << bits) - 1)
            self.table = bits, stored, to
        return self.table

    def moved(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The state each state has after its letter, 0 if there is none."""
        bits, stored, to = self._hashed()
        keys = (states * self.width + letters).ravel()
        slot = self._slots(keys, bits)
        found = stored[slot]
        result = np.where(found == keys, to[slot], 0)
        left = np.flatnonzero((found != keys) & (found >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & ((1 << bits) - 1)
            found = stored[slot]
            hit = found == keys[left]
            result[left[hit]] = to[slot[hit]]
            on = ~hit & (found >= 0)
            left, slot = left[on], slot[on]
        return result.reshape(np.broadcast_shapes(states.shape, letters.shape))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, len(self.alphabet))

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases each language needs for each text. A phrase also ends where
        a stretch of STRETCH letters does."""
        size = np.array([len(t) for t in texts])
        pieces = -(-size // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(size[owner] - nth * STRETCH, STRETCH)
        begin = (np.cumsum(size) - size)[owner] + nth * STRETCH
        order = np.argsort(-length, kind="stable")  # stretches that end early are cut off the end
        owner, length, begin = owner[order], length[order], begin[order]
        symbols = self.symbols(np.concatenate(texts)) if len(owner) else np.zeros(0, np.int64)
        count = np.ones((len(self.start), len(owner)), np.int32)
        state = np.repeat(self.start[:, None], len(owner), 1)
        first = self.moved(self.start[:, None], np.arange(self.width))
        active = np.searchsorted(-length, -np.arange(1, STRETCH + 1), "right")
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            letter = symbols[begin[:n] + step]
            to = self.moved(state[:, :n], letter)
            lost = to == 0
            if step:
                count[:, :n] += lost
            # After an unknown letter the state is missing, so the next one starts a phrase.
            state[:, :n] = np.where(lost, first[:, letter], to)
        return np.stack([np.bincount(owner, c, len(texts)) for c in count], 1)

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: `und` and 0 if it has no letter;
        else the score is the share of the runner-up in the two lowest entropies,
        scaled to 0 (a tie) to 1."""
        codes = [normalised(t or "") for t in texts]
        some = np.array([bool((c != 32).any()) for c in codes], bool)
        if not self.languages or not len(texts):
            return ["und"] * len(texts), np.zeros(len(texts))
        entropy = self.phrases(codes) * self.bits / np.maximum([len(c) for c in codes], 1)[:, None]
        winner = np.argmin(entropy, 1)
        low = np.sort(np.c_[entropy, np.full(len(texts), np.inf)], 1)[:, :2]
        score = np.where(some, 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9), 0.0)
        return [self.languages[w] if s else "und" for w, s in zip(winner, some)], score


def train(docs: DataFrame, texts_per_language: int = 40, most_chars: int = 5_000) -> Parser:
    """Build a parser from up to `texts_per_language` labelled texts per
    language, outside the held-out fifth. Texts of 20 to `most_chars` characters
    are preferred. A language with too few of them is also learnt from its longer
    texts, up to `most_chars` characters of each from its first letter on, and
    then from its shorter ones."""
    size = F.length("text")
    usable = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumn("_choice", F.when(size > most_chars, 1).when(size < 20, 2).otherwise(0))
    by_hash = Window.partitionBy("lang").orderBy("_choice", F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang", "_choice").withColumn("nth", F.row_number().over(by_hash))
              .where(F.col("nth") <= texts_per_language).select("doc_id", "lang"))
    samples: dict[str, list[str]] = {}
    stretch = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{most_chars - 1}}}", 0)
    text = F.when(size > most_chars, stretch).otherwise(F.col("text")).alias("text")
    rows = usable.select("doc_id", text, "lang").join(
        F.broadcast(chosen), ["doc_id", "lang"], "left_semi")  # texts_per_language ids a language
    for r in rows.orderBy("doc_id", "text").toLocalIterator():
        samples.setdefault(r["lang"], []).append(r["text"])
    return Parser(samples)


def identify(docs: DataFrame, parser: Parser) -> DataFrame:
    """doc_id, lang_pred and score of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def run(batches):
        for batch in batches:
            languages, scores, texts, held = [], [np.zeros(0)], [], 0
            column = batch.column("text")
            for i in range(len(column)):
                texts.append(column[i].as_py())
                held += len(texts[-1] or "")
                if held >= _BATCH_CHARS or i == len(column) - 1:
                    names, values = shared.value.best(texts)
                    languages += names
                    scores.append(values)
                    texts, held = [], 0
            yield pa.record_batch([batch.column("doc_id"), pa.array(languages, pa.string()),
                                   pa.array(np.concatenate(scores))], names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document of the corpus, learnt from its labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return identify(docs, train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
