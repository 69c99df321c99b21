"""Shared helpers for operators that look inside texts.

Texts reach Python as Arrow batches.  The helpers view a batch as one byte
buffer with offsets and find words in it with numpy, so that no Python object
is made per word.  A word is a maximal run of bytes other than space and
0x09-0x0D; multi-byte characters never hold such bytes.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text; a longer text stands alone."""
    if batch.num_rows == 0:
        return
    _, offsets = buffer_of(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
    release_memory()


@lru_cache(maxsize=1)
def _trim():
    """The C library's function that returns free memory to the system, where it has one."""
    try:
        return ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):
        return lambda pad: 0


def release_memory() -> None:
    """Return memory that is no longer used, which a worker kept for its next tasks would otherwise hold on to."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def pieces(text: bytes, outside: re.Pattern[bytes], limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a text into pieces of about ``limit`` bytes, each beginning with a match of ``outside``, which no word holds."""
    begin = 0
    while len(text) - begin > limit and (found := outside.search(text, begin + limit)):
        yield text[begin:found.start()]
        begin = found.start()
    yield text[begin:]


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more offset than texts); null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Words of several texts in order; ``codes`` index ``distinct``; ``at`` bounds each text's words."""

    codes: np.ndarray
    distinct: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same in every batch and on every machine."""
        return hash_each(self.distinct)[self.codes]

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def split_words(data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray | None = None) -> Words:
    """Find and dictionary-encode the words of a buffer.

    ``cut_before`` marks bytes before which a word is cut further.
    """
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    if cut_before is not None:
        first |= cut_before & solid
    starts = np.flatnonzero(first)
    held = np.concatenate(([0], np.cumsum(np.add.reduceat(solid, starts, dtype=np.int64)))) if len(starts) \
        else np.zeros(1, np.int64)
    ends = starts + np.diff(held)
    encoded = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                    [None, pa.py_buffer(held), pa.py_buffer(data[solid])]).dictionary_encode()
    return Words(encoded.indices.to_numpy(), encoded.dictionary, starts, ends, np.searchsorted(starts, offsets))


def hash_each(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each byte string: a polynomial over its bytes, scattered together with its length."""
    data, at = buffer_of(values)
    size = np.diff(at)
    out = np.zeros(len(values), np.uint64)
    if len(data):
        powers = np.cumprod(np.full(int(size.max()) + 1, _ODD), dtype=np.uint64)
        terms = (data.astype(np.uint64) + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(at[:-1], size)]
        out[size > 0] = np.add.reduceat(terms, at[:-1][size > 0])
    return mix(out + size.astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that their order and low bits look random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def run_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` consecutive values (k >= 1), by joining runs of doubling length."""
    n = len(h) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, piece, size = None, 0, h.astype(np.uint64), 1
    while True:
        if k & size:
            part = piece[done:done + n]
            out = part.copy() if out is None else out * _power(size) + part
            done += size
        if done == k:
            return mix(out)
        piece = piece[:-size] * _power(size) + piece[size:]
        size *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), n, 1 << 64))


def window_minima(h: np.ndarray, w: int) -> np.ndarray:
    """The place of the smallest value in every run of ``w`` values, by their upper halves, the leftmost on ties."""
    if len(h) < w:
        return np.zeros(0, np.int64)
    half = np.uint64(32)
    best = (h >> half << half) | np.arange(len(h), dtype=np.uint64)
    size = 1
    while size < w:
        step = min(size, w - size)
        best = np.minimum(best[:-step], best[step:])
        size += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
