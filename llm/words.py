"""Vectorised words and word runs of Arrow text columns.

Texts arrive as Arrow batches, whose string buffers already hold all bytes
of a column side by side. The functions here find and hash the words of
many texts at once with numpy, so no Python code runs per word.

A word's hash is a polynomial over random 64-bit byte values, so two
different words agree with a chance of about 2**-60. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at a time; longer texts are handled whole, one at a time.
CHUNK_BYTES = 500_000

_RANDOM = np.random.default_rng(20260301)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)

# Bytes that end a word: the six ASCII white-space characters.
SPACE_BYTES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)

# ASCII bytes that are neither letters nor digits.
ASCII_GAPS = np.array([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], dtype=np.uint8)

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << max(20, int(n - 1).bit_length())
        inverse = pow(_BASE, -1, 2**64)
        factors = np.full(size, _BASE, dtype=np.uint64)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
        factors[1:] = np.uint64(inverse)
        _inverse_powers = np.multiply.accumulate(factors)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of about ``size`` bytes.

    Yields the first row's index, the run's bytes, and the start of each of
    its texts within those bytes followed by the end of the last.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    payload = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(starts, starts[row] + size, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, payload[starts[row] : starts[last]], starts[row : last + 1] - starts[row]
        row = last


def lower_table(separators: np.ndarray) -> np.ndarray:
    """A byte table that lower-cases A-Z and turns every separator into 0.

    A zero byte in a text is no separator; it takes the place of "A", which
    lower-casing has left free.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 65
    table[separators] = 0
    return table


def word_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a run of texts.

    Returns the hashes in text order, and for each text the index of its
    first word, followed by the number of words.
    """
    letters = table[data]
    first, last = word_bounds(letters, starts)
    return piece_hashes(letters, first, last), np.searchsorted(first, starts)


def word_bounds(letters: np.ndarray, starts: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; ``cuts`` marks bytes that start a new one."""
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(letters))]
    begins[edges] = inside[edges]  # a word never crosses into the next text
    ends[edges - 1] = inside[edges - 1]
    if cuts is not None:
        begins |= cuts
        ends[:-1] |= cuts[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def piece_hashes(letters: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs from ``first`` to ``last``, both included."""
    powers, inverse = _power_tables(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[letters] * powers[: len(letters)], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * inverse[first])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words (none if there are fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= _RUN_BASE
        total += words[k : k + n]
    return mix(total)
