"""Words of many texts at once, as arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return.  ``blocks`` cuts a column of texts into blocks of about a
megabyte (a longer text is a block of its own, whole) and finds the words of each
block with array operations; ``Words.hashes`` gives every word a 64-bit hash of its
bytes.  Hashes are the same in every process, so they can be shuffled and joined.
Two different words share a hash with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(factor: int, n: int) -> np.ndarray:
    """factor**0 .. factor**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(factor)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        have = _powers[factor] = np.multiply.accumulate(steps)
    return have


@dataclass
class Words:
    """The words of texts ``first`` .. ``first + rows - 1`` of a column."""

    first: int
    rows: int
    data: np.ndarray      # bytes of the texts, one after another
    starts: np.ndarray    # of each word in data
    ends: np.ndarray
    offsets: np.ndarray   # of each text's first word; rows + 1 entries
    bounds: np.ndarray | None = None  # of each text in data; rows + 1 entries

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """Position within the block of the text that each word belongs to."""
        return np.repeat(np.arange(self.rows), self.counts)

    def hashes(self) -> np.ndarray:
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * powers(_FACTOR, n)[:n], out=total[1:])
        inside = (total[self.ends] - total[self.starts]) * powers(_INVERSE, n + 1)[self.starts]
        return mix(inside)


def _split(first: int, rows: int, data: np.ndarray, bounds: np.ndarray) -> Words:
    word = ~_BLANK[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[bounds] = True  # a text's first byte never continues a word
    begins = word.copy()
    begins[1:] &= ~word[:-1] | fresh[1:-1]
    closes = word.copy()
    closes[:-1] &= ~word[1:] | fresh[1:-1]
    starts = np.flatnonzero(begins)
    return Words(first, rows, data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds), bounds)


def blocks(texts: pa.Array | pa.ChunkedArray, lower: bool = False, plain: bool = False,
           size: int = BLOCK_BYTES) -> Iterator[Words]:
    """Blocks of whole texts; a null text is empty.

    ``lower`` turns A-Z to a-z; ``plain`` does so too and turns ASCII signs to blanks.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, held = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        data = held[bounds[low]: bounds[high]]
        yield _split(low, high - low, _PLAIN[data] if plain else _LOWER[data] if lower else data, bounds[low: high + 1] - bounds[low])
        low = high


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive 64-bit values, order included."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_FACTOR) + values[k: k + n]
    return mix(total)


def window_fits(offsets: np.ndarray, width: int) -> np.ndarray:
    """Whether the run of ``width`` words from each word on stays in its text."""
    n = int(offsets[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + width <= last
