"""Vectorised word splitting and 64-bit hashing of whole Arrow text columns.

A column of texts is one byte buffer plus offsets. Words are maximal runs of
bytes other than space and 0x09-0x0D, which never occur inside a multi-byte
UTF-8 character. All hashes are polynomial (Rabin-Karp) sums modulo 2**64 over
randomised symbol values, finished by an avalanche step; they depend only on
content, so every task and every rerun computes the same values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BYTE_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Odd multipliers, congruent to 3 modulo 8, for two independent hashes.
MULTIPLIER = 0x9E3779B97F4A7C13
SECOND_MULTIPLIER = 0xC2B2AE3D27D4EB4B
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(multiplier: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd multiplier and of its inverse modulo 2**64."""
    up, down = _powers.get(multiplier, (np.empty(0, np.uint64),) * 2)
    if len(up) < n:
        size = -(-n // (1 << 16)) << 16
        both = []
        for base in (multiplier, pow(multiplier, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        up, down = _powers[multiplier] = tuple(both)
    return up[:n], down[:n]


def avalanche(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and ``n + 1`` offsets of a string column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def chunks(offsets: np.ndarray, most_bytes: int = 1 << 20):
    """Ranges of rows holding about ``most_bytes`` each, so work arrays stay in cache."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of true symbols, and ``n + 1`` run offsets of the texts.

    ``offsets`` are the ``n + 1`` symbol offsets of the texts; a run never
    crosses from one text into the next.
    """
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and ``n + 1`` word offsets of the texts."""
    return spans(~SEPARATORS[data], offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of symbols, given a random 64-bit value per symbol."""
    up, down = powers(MULTIPLIER, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return avalanche((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a byte buffer."""
    return span_hashes(BYTE_VALUES[data], starts, ends)


def window_hashes(values: np.ndarray, width: int, multiplier: int = MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive values (empty if there are fewer)."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    up, down = powers(multiplier, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return avalanche((sums[width:] - sums[:-width]) * down[: len(values) - width + 1])


def windows_within(bounds: np.ndarray, width: int) -> np.ndarray:
    """Which windows over the joined values lie inside one text (``bounds``: value offsets of texts)."""
    n = int(bounds[-1]) - width + 1
    if n <= 0:
        return np.empty(0, bool)
    lengths = np.diff(bounds)
    last = np.repeat(bounds[1:], lengths)
    return np.arange(n) + width <= last[:n]
