"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of bytes that are not ASCII white space (0x20, 0x09 to 0x0D);
letters A-Z count as a-z. Texts arrive as one Arrow array, so a whole batch is
handled by a few numpy calls on its byte buffer and no word becomes a Python
object.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# One fixed random value per byte; capital letters share the value of their small letter.
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """Words of a batch in reading order; those of text i are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins (one more entry marks the end).

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


# The sums that hash a word repeat for long words made on purpose; longer ones get a cryptographic hash.
LONGEST_SUM = 64


def _rehash_long(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, any_case: bool) -> np.ndarray:
    """The hashes, with those of spans longer than ``LONGEST_SUM`` bytes taken anew from their bytes."""
    for i in np.flatnonzero(ends - starts > LONGEST_SUM):
        span = data[starts[i]:ends[i]].tobytes()
        hashes[i] = int.from_bytes(hashlib.blake2b(span.lower() if any_case else span, digest_size=8).digest(), "little")
    return hashes


def _slices(space: np.ndarray, size: int):
    """Cut the batch at white space into stretches of about ``SLICE_BYTES``, so working memory stays small."""
    a = 0
    while a < size:
        b = min(a + SLICE_BYTES, size)
        while b < size and not space[b]:
            ahead = np.flatnonzero(space[b:b + SLICE_BYTES])
            b = b + int(ahead[0]) if len(ahead) else min(b + SLICE_BYTES, size)
        yield a, b
        a = b


def split_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words | tuple[Words, list[np.ndarray]]:
    """All words of the batch. With ``prefixes``, also the hash of each word's first n bytes, per n."""
    data, offsets = text_bytes(texts)
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    parts, heads = [], [[] for _ in prefixes]
    for a, b in _slices(_IS_SPACE[data], len(data)):
        piece = data[a:b]
        solid = ~_IS_SPACE[piece]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | breaks[a + 1:b]
        last[:-1] &= ~solid[1:] | breaks[a + 1:b]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(max(SLICE_BYTES * 2, 1 << (b - a).bit_length()))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * up[:b - a], out=sums[1:])
        parts.append((_rehash_long(mix((sums[e] - sums[s]) * down[s]), piece, s, e, True), s + a, e + a))
        for n, out in zip(prefixes, heads):
            out.append(mix((sums[np.minimum(s + n, e)] - sums[s]) * down[s] + np.uint64(n)))
    if parts:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = Words(hashes, starts, ends, np.searchsorted(starts, offsets))
    if not prefixes:
        return words
    return words, [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in heads]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with per-text bounds; a shorter text is one run of all its words."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for i in range(size):
        nxt = words.hashes[np.minimum(first + i, len(words.hashes) - 1)] if len(first) else out
        out = np.where(i < length, mix(out + nxt), out)
    return out, bounds


# As _BYTE_VALUES, with capital letters apart from small ones.
_EXACT_VALUES = np.random.default_rng(20240502).integers(1, 2**63, 256, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, capital letters kept apart; never 0."""
    up, down = _powers(max(SLICE_BYTES * 2, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_VALUES[data] * up[:len(data)], out=sums[1:])
    return _rehash_long(mix((sums[ends] - sums[starts]) * down[starts]), data, starts, ends, False) | np.uint64(1 << 63)
