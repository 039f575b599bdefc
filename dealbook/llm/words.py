"""Splitting Arrow text columns into words with numpy, whole texts at a time.

Words and runs of words are named by 64-bit hashes computed from prefix sums
over the UTF-8 bytes, so no Python object is made per word. The texts of a
batch are handled in blocks of a bounded number of bytes; only a single text
longer than the block makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def fold_table(separators: bytes, lower: bool = False) -> bytes:
    """Byte translation that turns every separator into a space and, if asked,
    A-Z into a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in separators:
        table[b] = 32
    return bytes(table)


#: Words are runs of anything but white space, unchanged.
PLAIN = fold_table(WHITE_SPACE)


@dataclass
class Words:
    """Words of a block of texts: `hashes`, the bytes `starts:ends` of each in
    `data`, and `first`, the index of each text's first word (one entry more
    than there are texts)."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cut a string column into blocks of rows: (row from, row to, the texts'
    bytes, where each text begins in them and the last one ends). A null text
    is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), n)
        a, b = int(offsets[row]), int(offsets[stop])
        yield row, stop, (data[a:b].to_pybytes() if b > a else b""), offsets[row:stop + 1] - a
        row = stop


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 or more of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(data: bytes, bounds: np.ndarray, fold: bytes = PLAIN) -> Words:
    """Words of the texts data[bounds[i]:bounds[i + 1]] after translation by `fold`."""
    data = data.translate(fold)
    raw = np.frombuffer(data, np.uint8)
    n = len(raw)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = raw != 32
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # a text's end also ends its last word
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(data, hashes, starts, ends, np.searchsorted(starts, bounds))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words, by doubling."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    result, done, power, base = None, 0, hashes, int(_BASE)
    width = 1
    while True:
        if size & width:
            if result is None:
                result = power
            else:
                m = len(hashes) - done - width + 1
                result = result[:m] * np.uint64(pow(int(_BASE), width, 1 << 64)) + power[done:done + m]
            done += width
        if done == size:
            return mix(result[:len(hashes) - size + 1])
        m = len(power) - width
        power = power[:m] * np.uint64(base) + power[width:]
        base, width = base * base % (1 << 64), width * 2
