"""Words, lines and characters of many texts at once, as numpy arrays over an Arrow column.

Tasks receive texts in Arrow batches.  These helpers look at the UTF-8 bytes of
a whole slice of a batch together, so no Python code runs per word.  A slice
holds a quarter of a megabyte of text (or one longer text), which bounds the
memory of a task whatever the size of a batch.  Arrays over a slice take up to a
hundred times its size, and idle Python workers keep what they once needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of a word: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, dtype=bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_first : _last + 1] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    with np.errstate(over="ignore"):
        values = values ^ (values >> np.uint64(32))
        values = values * np.uint64(0xD6E8FEB86659FD93)
        values = values ^ (values >> np.uint64(32))
        values = values * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def _power_run(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, dtype=np.uint64)
    factors[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(factors, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_run(_BASE, length), _power_run(_BASE_INVERSE, length)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``length`` of each."""
    room = max(2 * SLICE_BYTES, 1 << int(length).bit_length())
    up, down = _powers(room)
    return up[:length], down[:length]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and where each text begins (one more entry closes the last).

    A null counts as an empty text.
    """
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = flat.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if not len(flat) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(flat) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``size`` bytes: first row, end row, bytes, offsets."""
    data, at = text_bytes(texts)
    first, n = 0, len(at) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; every byte keeps its place."""
    return data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one text into the next."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, from one running sum over all bytes."""
    up, down = powers(len(data) + 1)
    with np.errstate(over="ignore"):
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive values, in order."""
    n = max(0, len(values) - width + 1)
    total = np.zeros(n, dtype=np.uint64)
    up, _ = powers(width + 1)
    with np.errstate(over="ignore"):
        for k in range(width):
            total += values[k : k + n] * up[k + 1]
    return mix(total)


def word_shingles(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, text after text, and the text each belongs to.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    starts, ends = runs(WORD_BYTES[data], at)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    words = span_hashes(data, starts, ends)
    row = np.searchsorted(at, starts, side="right") - 1
    n_texts = len(at) - 1
    shingles = window_hashes(words, width)
    within = row[: len(shingles)] == row[width - 1 :]
    first = np.searchsorted(row, np.arange(n_texts))
    count = np.bincount(row, minlength=n_texts)
    short = np.flatnonzero((count > 0) & (count < width))
    whole = np.zeros(len(short), dtype=np.uint64)
    up, _ = powers(width + 1)
    with np.errstate(over="ignore"):
        for k in range(width - 1):
            there = count[short] > k
            whole[there] += words[first[short[there]] + k] * up[k + 1]
    rows = np.concatenate((row[: len(shingles)][within], short))
    order = np.argsort(rows, kind="stable")
    return np.concatenate((shingles[within], mix(whole)))[order], rows[order]
