"""Sampled SentencePiece encoding, and decoding that restores the text exactly.

The ways to cut a text into vocabulary pieces form a lattice. Filtering forward
gives the total weight of all ways to reach each character; sampling backward
from the end draws one segmentation with the probability its pieces give it.
Draws depend only on the seed, the row's key and the word's place, so a document
is always cut the same way, on any cluster.

No piece reaches over the start of a run of spaces or over a line break, so the
lattice falls apart into words. The distinct words of a block of texts are
filtered together, one character further at a time, and then all words are
sampled together.

Spaces become the sign U+2581 inside pieces. That sign itself, and every
character without a piece, is written in byte pieces, so nothing is lost.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.llm.words import mix, powers

SPACE = "▁"
_BLOCK_CHARS = 1 << 20


_TOP_BITS = 18


def _prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes) + 1)[0][:len(codes)], out=sums[1:])
    return sums


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Vocabulary:
    """Pieces with their natural-log weights and ids, in plain spaces, and the
    ids of the 256 byte pieces. `texts` has the bytes of every id."""

    def __init__(self, weights: dict[str, tuple[float, int]], texts: list[bytes], byte_ids: list[int]):
        self.texts, self.byte_ids = texts, byte_ids
        rows = sorted((int(mix(_prefix_sums(_codes(p))[-1:])[0]), i, w, len(p)) for p, (w, i) in weights.items())
        #: Hashes of the pieces in order, and where each value of the top bits begins.
        self.hashes = np.array([r[0] for r in rows] + [0], np.uint64)
        self.ids = np.array([r[1] for r in rows], np.int64)
        self.weights = np.array([r[2] for r in rows], float)
        self.buckets = np.searchsorted(self.hashes[:-1], np.arange(1 << _TOP_BITS, dtype=np.uint64)
                                       << np.uint64(64 - _TOP_BITS)).astype(np.int32)
        self.fullest = int(np.bincount((self.hashes[:-1] >> np.uint64(64 - _TOP_BITS)).astype(np.int64)).max())
        self.lengths = sorted({1, *(r[3] for r in rows)})

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        slot = self.buckets[hashes >> np.uint64(64 - _TOP_BITS)]
        row = np.where(self.hashes[slot] == hashes, slot, -1)
        for k in range(1, self.fullest):
            rest = np.flatnonzero((row < 0) & (self.hashes[np.minimum(slot + k - 1, len(self.ids))] < hashes))
            at = np.minimum(slot[rest] + k, len(self.ids))
            hit = self.hashes[at] == hashes[rest]
            row[rest[hit]] = at[hit]
        return row


def load_vocabulary(model_file: str, temperature: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte pieces. A unigram model's scores are
    log probabilities. A BPE model has ranks instead; rank r gets the weight
    -log(r + 2), a Zipf law. A higher temperature samples more freely."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.vocab_size()
    normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                          or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in normal}
    ranks = all(float(s).is_integer() for s in scores.values())
    texts, byte_ids, weights = [b""] * n, [-1] * 256, {}
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            byte_ids[value], texts[i] = i, bytes([value])
    for i in normal:
        piece = model.id_to_piece(i).replace(SPACE, " ")
        texts[i] = piece.encode()
        weights[piece] = ((-math.log(2 - scores[i]) if ranks else scores[i]) / temperature, i)
    if min(byte_ids) < 0:
        raise ValueError("the model has no byte pieces, so it cannot write every text")
    return Vocabulary(weights, texts, byte_ids)


#: Weight of a character that has no piece.
_UNKNOWN = -20.0


def _lattice(vocabulary: Vocabulary, sums: np.ndarray, codes: np.ndarray, begin: np.ndarray, size: np.ndarray):
    """Filter the words codes[begin:begin + size] forward.

    Each character boundary of a word is a node. Returns each word's last node
    and, sorted by the node where a piece ends, `reach` (the node's number
    and the cumulative probability, so one search in the whole array draws a
    piece for any node), the piece's id, and the node where it begins, or -1 at the
    start of the word. A character without a piece has the id `number of pieces
    + code point`."""
    inverse = powers(len(codes) + 1)[1]
    first = np.cumsum(size + 1) - size - 1
    word = np.repeat(np.arange(len(size)), size)
    offset = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + 1
    stop, node = begin[word] + offset, first[word] + offset
    count, found = np.zeros(len(word), np.int64), []
    for length in vocabulary.lengths:
        at = np.flatnonzero(offset >= length)
        if not len(at):
            break
        a = stop[at] - length
        row = vocabulary.find(mix((sums[a + length] - sums[a]) * inverse[a]))
        if length == 1:
            piece = np.where(row < 0, len(vocabulary.texts) + codes[a].astype(np.int64), vocabulary.ids[row])
            weight = np.where(row < 0, _UNKNOWN, vocabulary.weights[row])
        else:
            hit = np.flatnonzero(row >= 0)
            at, row = at[hit], row[hit]
            piece, weight = vocabulary.ids[row], vocabulary.weights[row]
        found.append((at, count[at], np.full(len(at), length), piece, weight))
        count[at] += 1
    at, nth, length, piece, weight = (np.concatenate(x) for x in zip(*found))
    # Pieces that end at one node lie together: by node in the result, and by
    # place in the word here, so that each step needs only nodes already filtered.
    final = (np.cumsum(count) - count)[at] + nth
    by_place = np.argsort(np.minimum(offset, 65535).astype(np.uint16), kind="stable")
    if int(size.max()) > 65535:
        by_place = np.argsort(offset, kind="stable")
    base = np.empty(len(word), np.int64)
    base[by_place] = np.cumsum(count[by_place]) - count[by_place]
    order = np.empty(len(at), np.int64)
    order[base[at] + nth] = np.arange(len(at))
    end, length, weight = node[at[order]], length[order], weight[order]
    total = np.zeros(int(first[-1] + size[-1]) + 1)
    ways = np.bincount(offset, count, int(size.max()) + 1).astype(np.int64)
    steps, share = np.cumsum(ways), np.empty(len(end))
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
        way = total[end[a:b] - length[a:b]] + weight[a:b]
        new = np.flatnonzero(np.r_[True, end[a + 1:b] != end[a:b - 1]])
        each = np.diff(np.r_[new, b - a])
        top = np.maximum.reduceat(way, new)
        part = np.exp(way - np.repeat(top, each))
        whole = np.add.reduceat(part, new)
        total[end[a + new]] = top + np.log(whole)
        share[a:b] = part / np.repeat(whole, each)
    # Whole numbers of 2**-32, so that a word's odds don't depend on its neighbours.
    reach, back, ids = (np.empty(len(at), np.int64) for _ in range(3))
    final = final[order]
    reach[final] = (share * 2.0 ** 32).astype(np.int64)
    reach = np.cumsum(reach)
    last = np.cumsum(count) - 1
    reach -= np.repeat(np.r_[0, reach[last[:-1]]], count)
    reach[last] = 1 << 32
    reach += np.repeat(node, count) << 32
    ids[final] = piece[order]
    back[final] = np.where(end - length == first[word[at[order]]], -1, end - length)
    return first + size, reach, ids, back


def encode(vocabulary: Vocabulary, keys: list[int], texts: list[str], seed: int = 0) -> list[np.ndarray]:
    """Sampled piece ids of each text, by the key of its row."""
    codes = [_codes(t) for t in texts]
    bounds = np.cumsum([0, *map(len, codes)])
    codes = np.concatenate([*codes, np.zeros(0, np.uint32)])
    if not len(codes):
        return [np.zeros(0, np.int64)] * len(texts)
    line, space = codes == 10, codes == 32
    starts = line | space
    starts[1:] &= line[1:] | ~space[:-1]
    starts[1:] |= line[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    begin = np.flatnonzero(starts)
    size = np.diff(np.r_[begin, len(codes)])
    sums = _prefix_sums(codes)
    names = mix((sums[begin + size] - sums[begin]) * powers(len(codes) + 1)[1][begin] + size.astype(np.uint64))
    _, one, name = np.unique(names, return_index=True, return_inverse=True)
    ends, reach, piece, back = _lattice(vocabulary, sums, codes, begin[one], size[one])

    first = np.searchsorted(begin, bounds)
    count = np.diff(first)
    row = np.array([(k * 0x9E3779B97F4A7C15 + seed) % (1 << 64) for k in keys], np.uint64)
    place = np.arange(len(begin)) - np.repeat(first[:-1], count)
    random = mix(np.repeat(mix(row), count) + place.astype(np.uint64))
    at, drawn = np.argsort(name), []  # equal words together: they search the same part
    node, random = ends[name[at]], random[at]
    pieces = np.zeros(len(begin), np.int64)
    while len(at):
        random = mix(random + np.uint64(1))
        edge = np.searchsorted(reach, (node << 32) | (random >> np.uint64(32)).astype(np.int64), "right")
        drawn.append((at, piece[edge]))
        pieces[at] += 1
        node = back[edge]
        go_on = np.flatnonzero(node >= 0)
        node, at, random = node[go_on], at[go_on], random[go_on]
    stop = np.r_[0, np.cumsum(pieces)]
    ids = np.zeros(int(stop[-1]), np.int64)
    for step, (at, drawn_piece) in enumerate(drawn):
        ids[stop[at + 1] - 1 - step] = drawn_piece
    return [_spelt(vocabulary, ids[a:b]) for a, b in zip(stop[first[:-1]].tolist(), stop[first[1:]].tolist())]


def _spelt(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Write characters without a piece in byte pieces."""
    beyond = ids >= len(vocabulary.texts)
    if not beyond.any():
        return ids
    parts = [[vocabulary.byte_ids[b] for b in chr(c).encode()] for c in (ids[beyond] - len(vocabulary.texts)).tolist()]
    size = np.ones(len(ids), np.int64)
    size[beyond] = [len(p) for p in parts]
    spelt = np.repeat(ids, size)
    spelt[np.repeat(beyond, size)] = [b for p in parts for b in p]
    return spelt


def decode(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text that was encoded."""
    return b"".join(map(vocabulary.texts.__getitem__, ids)).decode()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, seed: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sample a segmentation of every text, seeded by its row's id.

    Returns doc_id, pieces (ids; null for a null text) and restored: whether
    decoding gives back the text to the last character. Equal rows are cut
    equally."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("restored", pa.bool_())])

    def run(batches):
        for batch in batches:
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            a = 0
            while a < len(keys):
                b, block, held = a, [], 0
                while b < len(keys) and held < _BLOCK_CHARS:
                    block.append(texts[b].as_py() or "")
                    held += len(block[-1])
                    b += 1
                ids = encode(shared.value, [k or 0 for k in keys[a:b]], block, seed)
                known = texts.slice(a, b - a).is_valid().to_pylist()
                yield pa.record_batch([
                    batch.column("doc_id").slice(a, b - a),
                    pa.array([i if k else None for i, k in zip(ids, known)], pa.list_(pa.int32())),
                    pa.array([decode(shared.value, i.tolist()) == t if k else None
                              for i, t, k in zip(ids, block, known)], pa.bool_())], schema=schema)
                a = b
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id bigint, pieces array<int>, restored boolean")


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled piece ids of every document of the corpus, with their number.
    The model is piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return encode_documents(docs, vocabulary).select(
        "doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces", "restored")
