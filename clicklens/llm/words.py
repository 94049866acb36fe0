"""Words and word hashes of whole Arrow columns of text, in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Words are cut and hashed for a batch of documents
at once, so the per-document Python work stays small.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

#: Words longer than this are hashed one by one instead of in 8-byte steps.
LONG_WORD = 512

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[65:91] += 32
# Keeps the lowest n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins and the last ends.

    A null text is empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first \
        else np.zeros(0, dtype=np.uint8)
    return raw, offsets - first


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _TO_LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (plus the total)."""
    is_word = _IS_WORD[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = is_word[inner]
    ends = is_word.copy()
    ends[:-1] &= ~is_word[1:]
    ends[inner - 1] = is_word[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    loads = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(np.uint64) * _MULTIPLIER ^ (loads[starts] & _KEEP[np.minimum(length, 8)]))
    open_words, at = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
    while len(open_words):
        left = length[open_words] - at
        part = loads[starts[open_words] + at] & _KEEP[np.minimum(left, 8)]
        hashes[open_words] = mix(hashes[open_words] * _MULTIPLIER + part)
        open_words, at = open_words[left > 8], at + 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` words in a row; element i covers words i to i + size - 1."""
    count = max(0, len(hashes) - size + 1)
    shingles = hashes[:count]
    for i in range(1, size):
        shingles = mix(shingles * _MULTIPLIER + hashes[i:count + i])
    return shingles
