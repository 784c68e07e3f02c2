"""Words, shingles and their 64-bit hashes, computed for whole Arrow batches with NumPy.

Hashes depend on the bytes alone, so every executor gives a text the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only; all other bytes stay

#: Bytes that part words: blanks and the control characters from tab to carriage return.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Bytes of text that are worked on at once. The arrays made from them take up to seventy times as much memory.
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    steps = np.full((2, n), [[_BASE], [_INVERSE]], np.uint64)
    steps[:, :1] = 1
    return tuple(np.cumprod(steps, axis=1))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text, to bound the arrays made from them."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every lower-cased word, and for each row the number of words before it."""
    low = LOWER[data]
    flags = np.zeros(len(low) + 2, bool)
    flags[1:-1] = in_word[low]
    inside = flags[1:-1]
    cut = np.zeros(len(low) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~flags[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside & (~flags[2:] | cut[1:])) + 1
    sums = np.zeros(len(starts), np.uint64)
    power, inverse = powers(min(len(low), BLOCK) + 1)
    for a in range(0, len(low), BLOCK):
        block = low[a : a + BLOCK]
        upto = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block.astype(np.uint64) + np.uint64(1)) * power[: len(block)], out=upto[1:])
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(starts, a + len(block))
        start, end = (np.clip(x[first:last] - a, 0, len(block)) for x in (starts, ends))
        part = (upto[end] - upto[start]) * inverse[start]
        if last > first and starts[first] < a:  # a word that began in an earlier block goes on
            part[:1] *= np.uint64(pow(int(_BASE), int(a - starts[first]), 2**64))
        sums[first:last] += part
    return starts, ends, mix(sums), np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has one shingle, the whole sequence; one without words has none.
    """
    joined = hashes.copy()
    for k in range(1, size):
        joined[: len(joined) - k] = mix(joined[: len(joined) - k] * np.uint64(3) + hashes[k:])
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(joined[a : b - size + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(5) + hashes[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
