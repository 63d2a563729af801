"""Word hashing over whole Arrow text columns, without a Python step per word.

A batch of texts is one byte buffer. Every byte gets a random 64-bit code and
a positional power, so the hash of any stretch of bytes is the difference of
two running sums, scaled back to position zero. Hashes of word runs combine
word hashes in the same way. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_STEP, -1, 2**64)
_RUN = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 20


def _fold_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def spaced_words(lower: bool) -> np.ndarray:
    """Byte table for words `[^\\x20\\x09-\\x0D]+`; separators map to 32."""
    table = _fold_case() if lower else np.arange(256, dtype=np.uint8)
    table[9:14] = 32
    return table


def letter_digit_words() -> np.ndarray:
    """Byte table for lower-cased words of letters, digits and any non-ASCII characters."""
    table = _fold_case()
    keep = np.zeros(256, bool)
    keep[48:58] = keep[97:123] = keep[65:91] = keep[128:] = True
    table[~keep] = 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of consecutive texts: `hashes`, byte spans `start`..`end` in `data`, and per text
    the number of words `counts` and the index `first` of its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    counts: np.ndarray

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every `length` consecutive words of one text, and the index of their first word."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        starts = np.flatnonzero(inside(self.first, self.counts, length, n))
        return run_hashes(self.hashes, length)[starts], starts


def inside(first: np.ndarray, counts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first `n` word positions start a run of `length` words within their text."""
    ok = np.ones(n + length, bool)
    for back in range(1, length):
        at = (first + counts - back)[counts >= back]
        ok[at] = False
    return ok[:n]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from every position, across text borders."""
    n = len(hashes) - length + 1
    total = hashes[:n].copy()
    for j in range(1, length):
        total *= _RUN
        total += hashes[j:j + n]
    return mix(total)


def run_hashes_at(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """As `run_hashes`, but only for the given positions."""
    total = hashes[at]
    for j in range(1, length):
        total *= _RUN
        total += hashes[at + j]
    return mix(total)


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges start..start+length, one range after the other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - length), length)


class HashSet:
    """Membership of many 64-bit hashes in a set, through a small table of leading bits first."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        self.leading = np.zeros(1 << 20, bool)
        self.leading[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values that are members, and their places in `hashes`."""
        at = np.flatnonzero(self.leading[(values >> np.uint64(44)).astype(np.int64)])
        place = np.searchsorted(self.hashes, values[at])
        ok = place < len(self.hashes)
        at, place = at[ok], place[ok]
        ok = self.hashes[place] == values[at]
        return at[ok], place[ok]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def winnow(hashes: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest `gram`-word hash within the `window` words from every position.

    Equal windows have equal minima, so a span of `window` words that two texts
    share is found through a shared minimum, while neighbouring windows of one
    text mostly have the same one.
    """
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    return sliding_minimum(run_hashes(hashes, gram), window - gram + 1)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte buffer and int64 offsets of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches of whole texts of about `limit` bytes: (from, to, bytes, offsets)."""
    data, offsets = texts_of(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of the texts in `data`; `table` folds case and maps separators to 32."""
    data = table[data]
    n_texts, size = len(offsets) - 1, len(data)
    if size == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64))
    solid = data != 32
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < size)]
    begins[borders] = solid[borders]
    ends[borders - 1] = solid[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODES[data] * up, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    first = np.searchsorted(start, offsets[:-1])
    counts = np.diff(np.append(first, len(start)))
    return Words(data, start, end, hashes, first, counts)


class _Powers:
    """Powers of the step and of its inverse, computed once per process."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def __call__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = (self._row(f, max(size, CHUNK_BYTES * 5 // 4)) for f in (_STEP, _BACK))
        return self.up[:size], self.down[:size]

    @staticmethod
    def _row(factor: int, size: int) -> np.ndarray:
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        return np.cumprod(row, dtype=np.uint64)


_powers = _Powers()
