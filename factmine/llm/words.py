"""Vectorised work on whole text columns: words, their hashes and the hashes of runs of words.

A word is a maximal run of bytes other than space and the control characters 0x09 to 0x0D. Texts stay
UTF-8 bytes in one Arrow buffer, so no Python object is made for a word. Hashes are 64-bit polynomials
in a fixed odd base, taken from running sums (Rabin-Karp), so any run of words costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that separate terms of letters and digits, or of letters alone; all characters beyond ASCII count as letters.
NO_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: np.uint64, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below size, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) < size:
        room = max(size, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        known = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(room - 1, b, np.uint64))]) for b in (base, inverse))
        if room <= 2 * SLICE_BYTES:
            _powers[int(base)] = known
    return known[0][:size], known[1][:size]


def _run_hashes(codes: np.ndarray, base: np.uint64, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair of bounds, independent of where the run stands."""
    up, down = powers(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of some texts in order: byte bounds in `data`, and for text i the words bounds[i]:bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of each word; with lower, A-Z count as a-z."""
        codes = (_LOWER_CODES if lower else _BYTE_CODES)[self.data]
        return _run_hashes(codes, BYTE_BASE, self.starts, self.ends)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash of the first `size` bytes of each word, A-Z as a-z."""
        return _run_hashes(_LOWER_CODES[self.data], BYTE_BASE, self.starts, np.minimum(self.ends, self.starts + size))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null counts as empty) and the len + 1 offsets of its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if not (pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()  # views: a copy of a large batch would double a worker's memory
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about `size` bytes each; a longer text stands alone."""
    first, last = 0, len(offsets) - 1
    while first < last:
        until = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(until, last)
        first = until


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> Words:
    """Words of the texts data[offsets[i]:offsets[i + 1]], cut at the separating bytes; none spans two texts."""
    offsets = offsets - offsets[0]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = False
    edge[offsets] = True
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def find_terms(texts: pa.Array, separators: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, pa.Array]]:
    """For each slice of texts: first and end text, the bounds of each text's terms, and all terms, A-Z lower-cased."""
    data, offsets = text_buffer(texts)
    for a, b in slices(offsets, size):
        words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1], separators)
        cuts = np.zeros(2 * len(words.starts) + 1, np.int32)  # a term, the gap behind it, the next term ...
        cuts[:-1:2], cuts[1::2], cuts[-1] = words.starts, words.ends, words.ends[-1] if len(words.ends) else 0
        both = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(_LOWER[words.data]))
        yield a, b, words.bounds, both.take(pa.array(np.arange(0, len(both), 2)))


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside one text, and the index of its first word."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.flatnonzero(np.arange(len(words)) + size <= ends)
    return _run_hashes(words, WORD_BASE, first, first + size), first


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words[start:end]."""
    return _run_hashes(words, WORD_BASE, starts, ends)
