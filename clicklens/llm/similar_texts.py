"""Join texts whose sets of word shingles are nearly equal.

Every text's distinct shingles are hashed into groups. Two linked texts differ
in fewer shingles than there are groups, so at least one group is the same in
both: texts that share a group's content meet in one shard.
Within a shard the group counts of each text are a point of an R-tree. The sum
of the smaller counts of two points bounds the shingles the texts can share, so
the tree rules out most pairs; the rest are compared shingle by shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from clicklens.llm import linked_texts, words

#: Groups of a text that are used to find partners. Each is unchanged in a linked
#: text with a chance of over a third, so none is in one of 10**12 links at most.
GROUPS_USED = 64
#: Coordinates of a point in the R-tree.
COORDINATES = 128
#: Entries of an R-tree node.
FAN_OUT = 16


def size_classes() -> np.ndarray:
    """Lower bounds of the classes of set sizes that share a number of groups."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


def group_keys(sets: list[np.ndarray], percent: int, groups_used: int = GROUPS_USED) -> list[np.ndarray]:
    """Keys of the shingle groups of each set; two linked sets share one at least.

    Sets of a and b <= a shingles that overlap enough differ in at most
    b * (100 - percent) / percent shingles, so one more group than that leaves
    one unchanged. The number of groups follows from the class of the smaller
    size, hence a set also gives the keys of the class below when a partner may
    lie in it, and large sets give the keys of some groups only. A set with an empty group is dealt out again by another hash,
    since an empty group, equal in both, tells nothing.
    """
    bounds = size_classes()
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    keys: list[list[np.ndarray]] = [[] for _ in sets]
    lowest = np.searchsorted(bounds, -(-sizes * percent // 100), "right") - 1
    highest = np.searchsorted(bounds, sizes, "right") - 1
    todo = [(i, c) for i in np.flatnonzero(sizes) for c in range(lowest[i], highest[i] + 1)]
    deal = 0
    while todo:
        count = np.array([(bounds[c + 1] - 1) * (100 - percent) // percent + 1 for _, c in todo])
        groups = np.minimum(count, groups_used)
        first = np.concatenate([[0], np.cumsum(groups)])
        member = np.concatenate([sets[i] for i, _ in todo])
        of = np.repeat(np.arange(len(todo)), [sizes[i] for i, _ in todo])
        spread = words.mix(member + np.uint64(deal))
        slot = ((spread >> np.uint64(20)) % count[of].astype(np.uint64)).astype(np.int64)
        used = slot < groups_used
        spread, slot = spread[used], first[of[used]] + slot[used]
        sums = np.zeros(first[-1], dtype=np.uint64)
        np.add.at(sums, slot, spread)
        filled = np.zeros(first[-1], dtype=bool)
        filled[slot] = True
        owner = np.repeat(np.arange(len(todo)), groups)
        place = (np.arange(first[-1]) - first[owner]).astype(np.uint64)
        label = np.array([c for _, c in todo], dtype=np.uint64)[owner]
        keyed = words.mix(sums ^ words.mix(place * np.uint64(64 * 256) + label * np.uint64(64) + np.uint64(deal)))
        again = []
        for k, (i, c) in enumerate(todo):
            part = slice(first[k], first[k + 1])
            keys[i].append(keyed[part][filled[part]])
            # With many groups some are empty, but never all of the unchanged ones.
            if count[k] <= 32 and not filled[part].all():
                again.append((i, c))
        todo, deal = again, deal + 1
        if deal == 60:
            break
    return [np.concatenate(k) if k else np.zeros(0, dtype=np.uint64) for k in keys]


class CountTree:
    """R-tree over count vectors, loaded in one go; a node keeps the largest counts below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > FAN_OUT:
            counts, low = self.levels[-1]
            starts = np.arange(0, len(counts), FAN_OUT)
            self.levels.append((np.maximum.reduceat(counts, starts), np.minimum.reduceat(low, starts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points that may share enough with `point`."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            counts, low = self.levels[depth]
            shared = np.minimum(counts[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[(100 + percent) * shared >= percent * (size + low[nodes])]
            if depth:
                below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.order[nodes]


def tree_search(sets: list[np.ndarray], percent: int):
    """A search for the texts that may share enough with one of `sets`, given by its place."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(40)).astype(np.int64) % COORDINATES, minlength=COORDINATES)
                       for s in sets]).astype(np.int32)
    tree = CountTree(points, sizes)

    def search(i: int, matters: np.ndarray) -> np.ndarray:
        near = tree.search(points[i], int(sizes[i]), percent)
        return near[matters[near]]

    return search


def similar_text_classes(docs: DataFrame, percent: int = 80, words_each: int = 5,
                         groups_used: int = GROUPS_USED) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the class of texts it is linked to.

    See `linked_texts.linked_text_classes`, also for nulls and repeats.
    `percent` is 50 to 99. With more `groups_used` than the longest text has
    shingles, no link can be missed; the default misses one in 10**12 at most.
    """
    return linked_texts.linked_text_classes(docs, percent, words_each,
                                            partial(group_keys, percent=percent, groups_used=groups_used),
                                            partial(tree_search, percent=percent))


def one_text_per_class(docs: DataFrame, percent: int = 80, words_each: int = 5) -> DataFrame:
    """`docs` without the texts linked to one with a smaller doc_id; all columns stay.

    Rows with no words or no doc_id are linked with nothing and stay.
    """
    return linked_texts.one_text_per_class(docs, similar_text_classes(docs, percent, words_each))
