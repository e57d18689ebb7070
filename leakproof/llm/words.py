"""Hashes of words and of runs of words, for many texts at once.

Words are the maximal runs of bytes that are not ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  UTF-8 never uses those bytes inside a longer
character, so texts are handled as bytes and never decoded.

Everything works on a ``Texts`` slice: the bytes of some whole texts, one after the other, and the
positions where each begins.  A slice holds about ``SLICE_BYTES`` bytes, or one text if that is
longer, which bounds the memory a task needs whatever the size of its Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Odd, so that each power has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER_CACHE: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse, at least ``n`` of each; kept up to twice a slice."""
    if len(_POWER_CACHE[0]) >= n:
        return _POWER_CACHE[0], _POWER_CACHE[1]
    size = max(n, 2 * SLICE_BYTES)
    pair = [_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)]
    if size <= 2 * SLICE_BYTES:
        _POWER_CACHE[:] = pair
    return pair[0], pair[1]


@dataclass
class Texts:
    """Some whole texts: ``data`` holds their bytes, text ``i`` spans ``starts[i]:starts[i + 1]``."""

    first: int            # index of the first text within the column it came from
    data: np.ndarray      # uint8
    starts: np.ndarray    # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """The words of a slice.  Words of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray     # int64, one more than there are texts
    start: np.ndarray     # byte where each word begins
    end: np.ndarray       # byte after its last
    hash: np.ndarray      # uint64

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """A string column as slices of whole texts.  A null is an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    begun = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(chunk.buffers()[1], np.int64, len(chunk) + 1, chunk.offset * 8)
        whole = chunk.buffers()[2]
        data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.empty(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
            yield Texts(begun + i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            i = j
        begun += len(chunk)


def words(texts: Texts, lower: bool = False, letters: bool = False) -> Words:
    """Every word of the slice with a 64-bit hash of its bytes; ``lower`` first lower-cases A to Z.

    With ``letters``, words are runs of ASCII letters and of bytes beyond ASCII instead.
    """
    data = _LOWER[texts.data] if lower else texts.data
    n = len(data)
    if not n:
        return Words(np.zeros(len(texts) + 1, np.int64), *(np.empty(0, np.int64),) * 2, np.empty(0, np.uint64))
    solid = _IS_LETTER[data] if letters else ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = texts.starts[:-1][texts.starts[:-1] < n]
    begins[edges] = solid[edges]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = edges[edges > 0] - 1
    ends[last] = solid[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, texts.starts), start, end, span_hashes(data, start, [end])[0])


def span_hashes(data: np.ndarray, start: np.ndarray, ends: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the bytes from ``start`` up to each of ``ends``."""
    n = len(data)
    power, inverse = _base_powers(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_CODES[data] * power[:n], out=total[1:])
    return [mix((total[end] - total[start]) * inverse[start]) for end in ends]


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive hashes, by their order.  Runs may cross from text to text."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # The hash of 2w hashes comes from two neighbouring hashes of w; k is put together from such powers of two.
    part, width, base = hashes, 1, _WORD_BASE
    done, length = None, 0
    while width <= k:
        if k & width:
            m = len(part) - length
            done = part if done is None else done[:m] * np.uint64(base) + part[length:]
            length += width
        if width * 2 <= k:
            part = part[:-width] * np.uint64(base) + part[width:]
        base, width = base * base % 2**64, width * 2
    return mix(done)


def whole_runs(found: Words, k: int) -> np.ndarray:
    """For each of ``runs(found.hash, k)``, whether it lies within one text."""
    n = len(found.hash) - k + 1
    if n <= 0:
        return np.empty(0, bool)
    inside = np.ones(n, bool)
    for back in range(1, k):
        at = found.first[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return inside
