"""Words of whole Arrow text columns, found and hashed with a few numpy passes instead of per word.

A word is a run of bytes other than the six ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return). Such a byte never occurs inside a UTF-8 character, so
words found in the bytes are the words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\f\r"

# Texts are handled in slices of about this many bytes, so that a task's memory follows its longest
# text and not the size of an Arrow batch.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Bytes with A-Z in lower case and ASCII punctuation as spaces.
PLAIN = np.array([ord(c.lower()) if c.isalnum() or i > 127 else 32 for i, c in enumerate(map(chr, range(128)))] + [*range(128, 256)], np.uint8)

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0 .. size - 1 modulo 2 ** 64."""
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        take = min(done, size - done)
        out[done : done + take] = out[:take] * np.uint64(pow(base, done, 2**64))
        done += take
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of some consecutive texts: byte bounds in ``data`` and, per text, ``first`` and ``last``.

    Text ``i`` has the words ``first[i] : last[i]``; a null text has none.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word = ~_SPACE[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = word[inner]
        ends[inner - 1] = word[inner - 1]
        self.data = data
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        bounds = np.searchsorted(self.begin, offsets)
        self.first, self.last = bounds[:-1], bounds[1:]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, from one running polynomial sum over the bytes."""
        size = 1 << max(int(len(self.data)).bit_length(), 21)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _powers(_BASE, size)[: len(self.data)], out=total[1:])
        inverse = _powers(pow(_BASE, -1, 2**64), size)
        return mix((total[self.end] - total[self.begin]) * inverse[self.begin] + (self.end - self.begin).astype(np.uint64))


def text_slices(texts: pa.Array, fold: np.ndarray | None = None) -> Iterator[tuple[int, int, Words]]:
    """``(start, stop, words)`` for consecutive slices of a string column, in order and without gaps.

    ``fold`` replaces each byte by another first, such as :data:`PLAIN` for comparisons that ignore
    case and punctuation.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        low, high = offsets[start], offsets[stop]
        part = data[low:high] if fold is None else fold[data[low:high]]
        yield start, stop, Words(part, offsets[start : stop + 1] - low)
        start = stop


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values (fewer values than ``length``: none)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out + hashes[i : i + n]) * np.uint64(_BASE)
    return mix(out)
