"""Find near copies of texts by HyperMinHash registers.

Hashes of a text's shingles fall into buckets. Of each bucket's smallest hash the
register keeps the number of leading zeros and the bits that follow the first
one, 16 bits in all. Short texts have fewer buckets and are hashed several times
over, so that every text has as many registers and few are empty. Texts that
agree in a band of registers meet in a shard. There, the share of equal
registers, less what falls together by chance, estimates how far two texts
overlap; pairs that may be linked are compared shingle by shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, functions as F

from clicklens.llm import linked_texts, words

#: Registers of a text.
REGISTERS = 1024
#: Shingles for each bucket at least.
BUCKET_SHINGLES = 4
#: Bits kept after the first one of a hash.
MANTISSA_BITS = 10
#: Registers of a band. A band agrees with a chance of about 0.8 ** 8 where texts overlap by 80 %,
#: so all 128 bands miss one of 10**10 such links at most.
BAND = 8
#: Two different hashes give equal registers with about this chance: equal zeros in a third of all cases, equal bits after.
CHANCE = 1 / (3 << MANTISSA_BITS)
#: Pairs estimated lower than the limit by up to so many standard deviations are compared, too.
DEVIATIONS = 6
#: Hashes held in memory at once.
HASHES_AT_ONCE = 1 << 20


def bucket_bits(sizes: np.ndarray) -> np.ndarray:
    """log2 of the number of buckets for sets of these sizes."""
    return np.clip(np.log2(np.maximum(sizes, 1) / BUCKET_SHINGLES).astype(np.int64), 0, REGISTERS.bit_length() - 1)


def _compressed(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one of 53-bit numbers; more than 53 bits stand for an empty bucket."""
    part, bits = np.frexp(hashes.astype(np.float64))
    mantissa = np.maximum(2 * part - 1, 0) * (1 << MANTISSA_BITS)
    return np.where(bits > 53, 0, ((54 - bits) << MANTISSA_BITS) + mantissa.astype(np.int64)).astype(np.uint16)


def registers(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """One row of registers for each set of 64-bit hashes, dealt to 2 ** bits buckets; an empty bucket has 0."""
    repeats = REGISTERS >> bits
    lowest = np.full(len(sets) * REGISTERS, 1 << 60, dtype=np.uint64)
    hashes, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    deal = np.arange(repeats, dtype=np.uint64)
    for at in range(0, len(hashes), max(1, HASHES_AT_ONCE // repeats)):
        part = slice(at, at + max(1, HASHES_AT_ONCE // repeats))
        dealt = words.mix(hashes[part, None] + deal)
        bucket = (dealt & np.uint64((1 << bits) - 1)).astype(np.int64)
        place = of[part, None] * REGISTERS + (np.arange(repeats) << bits) + bucket
        np.minimum.at(lowest, place.ravel(), (dealt >> np.uint64(11)).ravel())
    return _compressed(lowest).reshape(len(sets), REGISTERS)


def sketches(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of registers, the set of each and its bucket bits.

    A set that may be linked with one of fewer buckets has a second row, dealt like that one.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    own, lower = bucket_bits(sizes), bucket_bits(-(-sizes * percent // 100))
    rows, of, dealt = [np.zeros((0, REGISTERS), np.uint16)], [], []
    for bits in np.union1d(own, lower).tolist():
        members = np.flatnonzero((sizes > 0) & ((own == bits) | (lower == bits)))
        if len(members):
            rows.append(registers([sets[i] for i in members], bits))
            of.append(members)
            dealt.append(np.full(len(members), bits))
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate([*of, none]), np.concatenate([*dealt, none])


def _bands(rows: np.ndarray, dealt: np.ndarray) -> np.ndarray:
    """A key for each band of each row."""
    halves = rows.view(np.uint64).reshape(len(rows), -1, 2)
    place = np.arange(halves.shape[1]) + (dealt[:, None] << 10)
    return words.mix(words.mix(halves[..., 0] + place.astype(np.uint64)) ^ halves[..., 1])


def band_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The keys of all bands of each set's registers."""
    rows, of, dealt = sketches(sets, percent)
    order = np.argsort(of, kind="stable")
    cuts = np.searchsorted(of[order], np.arange(1, len(sets)))
    return [keys.ravel() for keys in np.split(_bands(rows, dealt)[order], cuts)]


def estimated_search(sets: list[np.ndarray], percent: int):
    """A search for the texts whose estimated overlap with one of `sets`, given by its place, may reach `percent`."""
    rows, of, dealt = sketches(sets, percent)
    keys = _bands(rows, dealt)
    order = np.argsort(keys, axis=None)
    ordered, holder = keys.ravel()[order], order // keys.shape[1]
    limit = percent / 100

    def search(i: int, matters: np.ndarray) -> np.ndarray:
        found, overlaps = [], []
        for own in np.flatnonzero(of == i):
            first, last = (np.searchsorted(ordered, keys[own], side) for side in ("left", "right"))
            near = np.zeros(len(rows), dtype=bool)
            for a, b in zip(first.tolist(), last.tolist()):
                near[holder[a:b]] = True
            near = np.flatnonzero(near & matters[of])
            used = np.count_nonzero(rows[near] | rows[own], axis=1)
            equal = np.count_nonzero((rows[near] == rows[own]) & (rows[own] > 0), axis=1)
            overlap = (equal / used - CHANCE) / (1 - CHANCE)
            likely = overlap >= limit - DEVIATIONS * np.sqrt(limit * (1 - limit) / used)
            found.append(of[near[likely]])
            overlaps.append(overlap[likely])
        return np.concatenate(found)[np.argsort(-np.concatenate(overlaps))]

    return search


def near_copy_classes(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its class of near copies.

    See `linked_texts.linked_text_classes`, also for nulls and repeats.
    `percent` is 80 or more. `kept` is true for the text with the class's
    smallest doc_id, and null without a doc_id.
    """
    return linked_texts.linked_text_classes(docs, percent, words_each, partial(band_keys, percent=percent),
                                            partial(estimated_search, percent=percent), rare_keys=True
                                            ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
