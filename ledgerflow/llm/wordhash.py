"""Hashes of all words of a batch of texts at once, with numpy.

Words are runs of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text worked on at once; bounds the memory of a task.
BLOCK_BYTES = 1 << 20
#: Words of a run where a caller names no other number.
SHINGLE_WORDS = 4

_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE_SEED = 20240502


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one map)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, start offsets with the end) for runs of rows of about BLOCK_BYTES.

    A null text counts as empty. A text longer than that is a block of its own.
    """
    column = pa.array(column, pa.large_string()) if not isinstance(column, pa.Array) else column
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, start_bytes: int = 0) -> tuple[np.ndarray, ...]:
    """(hashes of all words, number of words of each text[, hashes of their first bytes])."""
    texts = len(offsets) - 1
    inside = ~SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    opens[starts] = inside[starts]
    first = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(first, offsets))
    if not len(first):
        empty = np.zeros(0, np.uint64)
        return (empty, np.zeros(texts, np.int64)) + ((empty,) if start_bytes else ())
    kept = np.flatnonzero(inside)
    at = np.searchsorted(kept, first)
    length = np.diff(np.append(at, len(kept)))
    place = np.arange(len(kept)) - np.repeat(at, length)
    powers = np.cumprod(np.full(int(length.max()) + 1, _STEP, np.uint64))
    value = _BYTE[data[kept]] * powers[place]
    out = mixed(np.add.reduceat(value, at)), counts
    if start_bytes:
        value[place >= start_bytes] = 0
        out += (mixed(np.add.reduceat(value, at) + np.uint64(start_bytes)),)
    return out


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For every text its distinct runs of ``size`` words as sorted 64-bit hashes.

    A text with fewer words has one run, all its words; one without words has none.
    """
    places = np.random.default_rng(_PLACE_SEED).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    for _, data, offsets in text_blocks(column):
        words, counts = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i, place in enumerate(places):
            runs += words[i:i + len(runs)] * place
        runs = mixed(runs)
        ends = np.cumsum(counts)
        for end, n in zip(ends.tolist(), counts.tolist()):
            if n >= size:
                yield np.unique(runs[end - n:end - size + 1])
            elif n:
                yield mixed((words[end - n:end] * places[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
            else:
                yield np.zeros(0, np.uint64)
