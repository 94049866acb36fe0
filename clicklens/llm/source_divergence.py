"""Audit how far the wording of each source is from the other sources of its language.

The counts of terms by source form a sparse matrix. It is cut into tiles of
bounded size, and each tile is indexed by a quadtree that halves rows and
columns at every level. Two sources are compared by walking their rows of
quadrants together: where both are all zero, every term has the same known
price, so the quadrant is priced by its width alone; only the leaves that hold
a count are computed term by term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from clicklens.llm import words
from clicklens.llm.frames import pieces, small_side, stored

#: Bytes of text whose terms are counted at once.
COUNTED_BYTES = 4 << 20
#: Counts that a tile of the matrix holds on average.
TILE_COUNTS = 200_000
#: Sources of a tile, per side.
TILE_SOURCES = 64
#: Rows and columns of a leaf.
LEAF = 4

# Terms are runs of letters: A-Z, a-z and every character beyond ASCII. A-Z are lower-cased, the rest is a gap.
_TERM_BYTE = np.full(256, 0x20, dtype=np.uint8)
_TERM_BYTE[128:] = np.arange(128, 256)
_TERM_BYTE[97:123] = _TERM_BYTE[65:91] = np.arange(97, 123)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The passages of `data` between `starts` and `ends` as a column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in the texts of each group, and how many of the texts hold it."""
    for batch in batches:
        for piece in pieces(batch, "text", COUNTED_BYTES):
            piece = piece.take(pc.sort_indices(piece, [("lang", "ascending"), ("source", "ascending")]))
            data, offsets = words.text_bytes(piece.column("text"))
            data = _TERM_BYTE[data]
            starts, ends, first = words.word_bounds(data, offsets)
            if not len(starts):
                continue
            text = np.repeat(np.arange(len(piece)), np.diff(first))
            named = [piece.column(c).dictionary_encode() for c in ("lang", "source")]
            lang, source = (c.indices.to_numpy() for c in named)
            group = np.cumsum(np.append(False, (lang[1:] != lang[:-1]) | (source[1:] != source[:-1])))
            hashes = words.word_hashes(data, starts, ends)
            order = np.argsort(hashes, kind="stable")
            hashes, text = hashes[order], text[order]
            new = np.append(True, hashes[1:] != hashes[:-1])
            new_text = new | np.append(True, text[1:] != text[:-1])
            cells = np.flatnonzero(new | np.append(True, np.diff(group[text]) != 0))
            at = order[cells]
            yield pa.RecordBatch.from_arrays([
                piece.column("lang").take(pa.array(text[cells])), piece.column("source").take(pa.array(text[cells])),
                _strings(data, starts[at], ends[at]), pa.array(np.diff(np.append(cells, len(order)))),
                pa.array(np.add.reduceat(new_text.astype(np.int64), cells))],
                ["lang", "source", "term", "n", "in_docs"])


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term, in parts of a billion; `terms` is the number of the language's terms.

    The product may exceed 64 bits, hence the decimal.
    """
    return F.expr(f"1 + cast(1000000000 as decimal(10, 0)) * ({count} + 1) div ({total} + terms)")


def _distance(own: str, other: str) -> Column:
    return F.expr(f"({own} - {other}) * ({own} - {other}) div {other}")


class CountQuadtree:
    """Shares of a tile's sources (rows) and terms (columns); a quadrant without counts is not stored."""

    def __init__(self, base: np.ndarray, row: np.ndarray, column: np.ndarray, share: np.ndarray):
        # Columns that the same rows hold lie side by side, so that empty quadrants are large.
        holders = np.zeros(column.max(initial=-1) + 1, dtype=np.uint64)
        np.bitwise_or.at(holders, column, np.uint64(1) << (row % 64).astype(np.uint64))
        place = np.empty(len(holders), dtype=np.int64)
        place[np.argsort(holders, kind="stable")] = np.arange(len(holders))
        column = place[column]
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(base)) / LEAF))))
        side = 1 << self.depth
        self.roots = -(-len(holders) // (LEAF * side))
        self.base = np.ones(LEAF * side, dtype=np.int64)
        self.base[:len(base)] = base
        width = self.roots * side
        leaves, leaf = np.unique((row // LEAF) * width + column // LEAF, return_inverse=True)
        self.leaf_of = np.full(side * width, -1, dtype=np.int64)
        self.leaf_of[leaves] = np.arange(len(leaves))
        self.leaf_of = self.leaf_of.reshape(side, width)
        self.shares = np.repeat(self.base.reshape(side, LEAF)[leaves // width][:, :, None], LEAF, axis=2)
        self.shares[leaf, row % LEAF, column % LEAF] = share
        self.levels = [self.leaf_of >= 0]
        for _ in range(self.depth):
            below = self.levels[-1]
            self.levels.append(below[::2, ::2] | below[1::2, ::2] | below[::2, 1::2] | below[1::2, 1::2])

    def leaves_of_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf rows `own` and `other` and leaf columns in which one of both holds a count."""
        own = other = np.zeros(self.roots, dtype=np.int64)
        column = np.arange(self.roots)
        for level in reversed(self.levels[:-1]):
            own, other, column = (np.concatenate([2 * x + (i >> bit & 1) for i in range(8)])
                                  for bit, x in enumerate((own, other, column)))
            filled = level[own, column] | level[other, column]
            own, other, column = own[filled], other[filled], column[filled]
        return own, other, column

    def _rows(self, leaf_row: int, columns: np.ndarray) -> np.ndarray:
        leaf = self.leaf_of[leaf_row, columns]
        empty = np.repeat(self.base[leaf_row * LEAF:(leaf_row + 1) * LEAF, None], LEAF, axis=1)
        return np.where((leaf >= 0)[:, None, None], self.shares[leaf], empty)

    def distances(self) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of rows, the distance over the leaves looked into, and how many columns these have."""
        total = np.zeros((len(self.base), len(self.base)), dtype=np.int64)
        looked = np.zeros_like(total)
        own, other, column = self.leaves_of_pairs()
        pair = own * len(self.base) + other
        order = np.argsort(pair, kind="stable")
        starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(order))):
            a, b = int(own[order[start]]), int(other[order[start]])
            block = slice(a * LEAF, (a + 1) * LEAF), slice(b * LEAF, (b + 1) * LEAF)
            looked[block] = (end - start) * LEAF
            for at in range(start, end, 1 << 14):
                columns = column[order[at:min(end, at + (1 << 14))]]
                p, q = self._rows(a, columns)[:, :, None], self._rows(b, columns)[:, None]
                total[block] += ((p - q) ** 2 // q).sum(axis=(0, 3))
        return total, looked


def _tile_distances(tile: pa.Table, side: int) -> pa.Table:
    """Distances of the tile's pairs of sources; a row without a term gives a source's share of an unseen one.

    The tile holds the sources of one or two blocks of `side` sources each.
    """
    lang, left, right = (tile.column(c)[0].as_py() for c in ("lang", "left", "right"))
    row, share = tile.column("row").to_numpy(), tile.column("share").to_numpy()
    is_left = row // side == left
    local = np.where(is_left, row - left * side, row - right * side + side)
    term = tile.column("term").combine_chunks().dictionary_encode().indices
    is_base = term.is_null().to_numpy(zero_copy_only=False)
    base = np.zeros(is_base.sum(), dtype=np.int64)
    name = base.copy()
    base[local[is_base]] = share[is_base]
    name[local[is_base]] = row[is_base]
    tree = CountQuadtree(base, local[~is_base], term.drop_null().to_numpy().astype(np.int64), share[~is_base])
    total, looked = tree.distances()
    own, other = np.nonzero(looked[:len(base), :len(base)])
    keep = (own != other) & ((left == right) | ((own < side) != (other < side)))
    own, other = own[keep], other[keep]
    return pa.table({"lang": pa.array([lang] * len(own), pa.string()), "row": name[own], "other": name[other],
                     "value": total[own, other], "looked": looked[own, other]})


def _pair_distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every source from every other source of its language, over all terms."""
    side = TILE_SOURCES
    tiles = stored(cells.groupBy("lang").agg(F.ceil(F.count("*") / F.lit(TILE_COUNTS)).cast("int").alias("tiles")),
                   "tiles")
    rows = groups.join(small_side(tiles), "lang").withColumn("blocks", F.ceil(F.col("sources") / side).cast("int"))
    block = F.floor(F.col("row") / side).cast("int")
    tiled = (cells.join(small_side(rows), ["lang", "source"])
             .select("lang", F.pmod(F.xxhash64("term"), F.col("tiles")).cast("int").alias("tile"), "blocks", "row", "term",
                     _share("n", "total").alias("share"))
             .unionByName(rows.select("lang", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "blocks",
                                      "row", F.lit(None).cast("string").alias("term"), _share("0", "total").alias("share")))
             .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", "tile", F.least(block, "facing").alias("left"), F.greatest(block, "facing").alias("right"),
                     "row", "term", "share"))
    found = (tiled.groupBy("lang", "tile", "left", "right")
             .applyInArrow(lambda tile: _tile_distances(tile, side),
                           "lang string, row bigint, other bigint, value bigint, looked bigint")
             .groupBy("lang", "row", "other").agg(F.sum("value").alias("value"), F.sum("looked").alias("looked")))
    own = groups.select("lang", "source", "row", "terms", F.when(F.col("terms") > 0, _share("0", "total")).alias("p"))
    other = own.select("lang", F.col("source").alias("item"), F.col("row").alias("other"), F.col("p").alias("q"))
    rest = F.col("terms") - F.coalesce("looked", F.lit(0))
    return (own.join(other, "lang").where("row <> other").join(found, ["lang", "row", "other"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item",
                    F.coalesce(F.coalesce("value", F.lit(0)) + rest * _distance("p", "q"), F.lit(0)).alias("value")))


def source_divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How the sources of each language differ, and by which terms.

    `docs` has text, lang and source. A term is a run of letters (A-Z
    lower-cased; every character beyond ASCII counts as one). A language keeps
    the terms that at least `min_docs` of its documents hold. A term's share in
    a source or language is smoothed by one occurrence and given in parts of a
    billion; a source's share p is (p - q)^2 / q away from a share q.

    Returns lang, source, part, item, value, rank. Part `pair` has a row for
    each other source of the language, with the distance summed over all terms.
    Part `term` has the `top` terms that the source uses more than its
    language does. Ranks go from the largest value down, ties by item.

    Null text, lang or source count as empty. Every row is a document, repeats
    included. A source without terms still has its pairs; a language without
    kept terms has distances of 0. No rows give no rows. Other columns are
    ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    same_term = Window.partitionBy("lang", "term")
    cells = (docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, in_docs bigint")
             .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))
             .select("lang", "source", "term", "n", F.sum("in_docs").over(same_term).alias("in_docs"),
                     F.sum("n").over(same_term).alias("lang_n"),
                     (F.min("source").over(same_term) == F.col("source")).alias("is_first"))
             .where(F.col("in_docs") >= min_docs).drop("in_docs"))
    cells = stored(cells, "term-counts")
    langs = cells.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("is_first").alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(totals, ["lang", "source"], "left").na.fill(0)
              .withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint") - 1)
              .withColumn("sources", F.count("*").over(Window.partitionBy("lang"))))
    groups = stored(groups, "sources")

    by_term = (cells.join(small_side(groups), ["lang", "source"])
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
               .where("p > q").withColumn("value", _distance("p", "q")).drop("p", "q"))
    largest = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (by_term.withColumn("rank", largest).where(F.col("rank") <= top)
            .unionByName(_pair_distances(cells, groups).withColumn("rank", largest)))
