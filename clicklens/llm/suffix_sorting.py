"""Sort the suffixes of many short texts by recursive induction, spilling to disk.

The order of a sample of suffixes (those that begin where the text turns from
falling to rising) is found by recursion on a text of names, one name for each
distinct stretch between sampled places. It is then induced for any other
suffix: its tuple is the symbols up to the next sampled suffix and that one's
rank. Every step handles a whole array of tuples.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np

#: Tuples of a run held in memory while runs are merged.
MERGE_TUPLES = 1 << 16


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks from 0, equal for equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
    return ranks


def _pair_ranks(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks; each stays below the number of suffixes in memory."""
    return _ranks(major * (int(minor.max()) + 1) + minor)


def _stretch_names(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-preserving names of the stretches from `starts` to `ends`, both included."""
    bits = max(1, int(symbols.max()).bit_length())
    per_word = max(1, 63 // bits)

    def words(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        word = np.zeros(len(starts), dtype=np.int64)
        for i in range(per_word):
            place = np.minimum(starts + i, ends)
            word = (word << bits) | np.where(starts + i <= ends, symbols[place], 0)
        return word

    names = _ranks(words(starts, ends))
    longer = np.flatnonzero(ends - starts >= per_word)
    at = per_word
    while len(longer):
        rest = np.zeros(len(starts), dtype=np.int64)
        rest[longer] = 1 + _ranks(words(starts[longer] + at, ends[longer]))
        names = _pair_ranks(names, rest)
        at += per_word
        longer = longer[ends[longer] - starts[longer] >= at]
    return names


def suffix_ranks(text: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
    """Ranks of the suffixes at `wanted` places (all by default), equal for equal suffixes.

    `text` holds positive symbols, fewer than 2**30; each of its parts ends with
    a 0, where its suffixes end. Parts are not empty.
    """
    size = len(text)
    if wanted is None:
        wanted = np.arange(size)
    change = np.append(np.diff(text), text.dtype.type(1))
    turn = np.where(change != 0, np.arange(size, dtype=np.int32), np.int32(size - 1))
    rises = change[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    sampled = rises.copy()
    sampled[1:] &= ~rises[:-1]
    sampled[0] = text[0] == 0
    places = np.flatnonzero(sampled)
    symbols = 2 * text + rises
    inner = text[places] > 0
    known = np.zeros(len(places), dtype=np.int64)
    if inner.any():
        names = _stretch_names(symbols, places[inner], places[np.flatnonzero(inner) + 1])
        known[inner] = names + 1
        if names.max() + 1 < len(names):
            known = suffix_ranks(known)
    ranks = np.zeros(len(wanted), dtype=np.int64)
    open_places = text[wanted] > 0
    starts = wanted[open_places]
    if len(starts):
        following = np.searchsorted(places, starts, "right")
        ranks[open_places] = 1 + _pair_ranks(_stretch_names(symbols, starts, places[following]), known[following])
    return ranks


def shared_bytes(data: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix, up to `most`, of the suffixes at each pair of places."""
    padded = np.concatenate([data, np.zeros(most + 8, dtype=np.uint8)])
    loads = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    length = np.full(len(left), most, dtype=np.int64)
    alike = np.arange(len(left))
    for at in range(0, most, 8):
        differ = loads[left[alike] + at] ^ loads[right[alike] + at]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))
        length[alike[ended]] = np.minimum(most, at + np.log2(lowest.astype(np.float64)).astype(np.int64) // 8)
        alike = alike[~ended]
    return length


class SuffixQueue:
    """A priority queue of suffix tuples, kept on disk as sorted runs.

    A tuple is the first bytes of a suffix, the number of bytes it shares with
    the tuple before it in the run, and an owner and a place given by the
    caller.
    """

    def __init__(self, folder: str, width: int):
        self.folder, self.width, self.runs = folder, width, []
        self.kind = np.dtype([("prefix", f"S{width}"), ("shared", "u1"), ("owner", "i8"), ("place", "i8")])

    def push(self, prefixes: np.ndarray, shared: np.ndarray, owners: np.ndarray, places: np.ndarray) -> None:
        """Add tuples that are sorted by prefix."""
        run = np.empty(len(prefixes), dtype=self.kind)
        run["prefix"], run["shared"], run["owner"], run["place"] = prefixes, shared, owners, places
        self.runs.append(os.path.join(self.folder, f"{len(self.runs)}.npy"))
        np.save(self.runs[-1], run)

    def pop_all(self) -> Iterator[np.ndarray]:
        """All tuples in order, in parts; tuples with one prefix come in one part."""
        runs = [np.load(path, mmap_mode="r") for path in self.runs]
        at = [0] * len(runs)
        # The heap's top is the run whose loaded part ends first: up to there all runs are known.
        heap = [(bytes(run["prefix"][min(MERGE_TUPLES, len(run)) - 1]), i) for i, run in enumerate(runs) if len(run)]
        heapq.heapify(heap)
        while heap:
            limit = heap[0][0]
            parts = []
            for i, run in enumerate(runs):
                end = at[i] + int(np.searchsorted(run["prefix"][at[i]:], limit, "right"))
                parts.append(np.array(run[at[i]:end]))
                at[i] = end
            heap = [(bytes(run["prefix"][min(at[i] + MERGE_TUPLES, len(run)) - 1]), i)
                    for i, run in enumerate(runs) if at[i] < len(run)]
            heapq.heapify(heap)
            part = np.concatenate(parts)
            yield part[np.argsort(part["prefix"], kind="stable")]
