"""Hashes of byte ranges, words and windows over many texts at once.

The texts of an Arrow column lie one after another in one buffer. A prefix
sum of ``code(byte) * MULT**position`` (modulo 2**64) over that buffer gives
the hash of any byte range with two look-ups, so that millions of words or
overlapping windows are hashed by a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULT = 0x9E3779B97F4A7C15
INVERSE = pow(MULT, -1, 1 << 64)
BLOCK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: True for the bytes of words: all but space and the controls 9 to 13.
WORD_BYTE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``max_bytes``: first row, offsets of the texts, their UTF-8 bytes.

    Null counts as empty. A text longer than ``max_bytes`` is a run of its own.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, offsets[row : last + 1] - offsets[row], everything[offsets[row] : offsets[last]]
        row = last


class RangeHash:
    """Hashes of any ranges of one block of bytes; equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _power_table(MULT, len(data)), out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _power_table(INVERSE, len(self.prefix))
        return mix((self.prefix[end] - self.prefix[start]) * back[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has so many after it."""
        n = max(len(self.prefix) - size, 0)
        return mix((self.prefix[size : size + n] - self.prefix[:n]) * _power_table(INVERSE, n))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and for each text the number of words before it."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]  # two texts that meet without white space
    first[cut] = last[cut] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)
