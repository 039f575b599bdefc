"""Token counts of the sections of whole documents.

Each document is encoded once, as a whole, so its tokens are those a model would
see. A token's bytes say where it begins and ends; an interval join of tokens
and sections, two sorted lists, then gives each token to one section:

* `start`: the section that holds the token's first byte (the default),
* `most`: the section that holds most of its bytes, the earlier one at a tie.

Sections follow each other without gaps, so their counts add up to the
document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split before byte pairs are merged.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


#: White space as the pattern has it.
_SPACES = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def encoded(encoding, text: str, longest: int = 100_000) -> np.ndarray:
    """Tokens of a text, the same as when all of it is matched against the
    pattern, which can't take very long runs of white space. Those of `longest`
    characters or more are taken out and merged by themselves: what the pattern
    does with a run is to leave its last character to a word that follows."""
    parts, done = [], 0
    for run in re.finditer(f"{_SPACES}{{{longest},}}", text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        done = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], disallowed_special=())])


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of base-64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def lines_of(text: bytes) -> np.ndarray:
    """Sections that are lines: where each begins. A line keeps its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.r_[0, ends[ends < len(text)]]


def allocate(token_ends: np.ndarray, starts: np.ndarray, size: int, rule: str = "start") -> np.ndarray:
    """Number of tokens of each section, from the byte where each token ends
    and where each section begins."""
    begin = np.r_[0, token_ends[:-1]][:len(token_ends)]
    section = np.searchsorted(starts, begin, "right") - 1
    if rule == "most":
        last = np.searchsorted(starts, token_ends, "left") - 1
        stops = np.r_[starts[1:], size]
        best = np.minimum(stops[section], token_ends) - begin
        winner = section.copy()
        for step in range(1, int((last - section).max(initial=0)) + 1):
            other = np.minimum(section + step, last)
            held = np.minimum(stops[other], token_ends) - starts[other]
            better = (other == section + step) & (held > best)
            best, winner = np.where(better, held, best), np.where(better, other, winner)
        section = winner
    elif rule != "start":
        raise ValueError(f"unknown rule {rule!r}")
    return np.bincount(section, minlength=len(starts))


_built: dict[int, tuple] = {}


def _encoding(ranks: dict[bytes, int]) -> tuple:
    """Encoder of the ranks and the byte length of each token, built once per
    worker process."""
    import tiktoken

    if id(ranks) not in _built:
        sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _built.clear()
        _built[id(ranks)] = ranks, tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _built[id(ranks)][1:]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 sections: Callable[[bytes], np.ndarray] = lines_of, rule: str = "start") -> DataFrame:
    """Tokens per section of every document.

    `sections` gives the byte offsets at which a text's sections begin, the
    first being 0. Returns one row per input row: doc_id, n_tokens and
    section_tokens, the count of each section in order. A null or empty text
    has no tokens and no sections."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary, whatever the corpus
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("section_tokens", pa.list_(pa.int32()))])

    def run(batches):
        encoding, sizes = _encoding(shared.value)
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                data = text.encode()
                ends = np.cumsum(sizes[encoded(encoding, text)])
                counts.append(allocate(ends, sections(data), len(data), rule) if data else np.zeros(0, np.int64))
            yield pa.record_batch([batch.column("doc_id"), pa.array([int(c.sum()) for c in counts], pa.int64()),
                                   pa.array(counts, pa.list_(pa.int32()))], schema=schema)
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, section_tokens array<int>")


def section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every line of every document of the corpus. The ranks
    are byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
