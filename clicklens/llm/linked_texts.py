"""Classes of texts linked by the overlap of their word shingles, whatever index finds the candidates.

Texts whose sets of shingles are equal count as one. Of the rest, those that
share a key meet in a shard, named for its smallest doc_id, the hub. A shard too
large for one task is cut into parts. In each, all texts are compared with the
hub first, and only those that it does not reach are looked up among the others.
So the work on a large group of near copies grows with its size, not with its
square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clicklens.llm import words
from clicklens.llm.components import connected_components
from clicklens.llm.frames import pieces, small_side, stored

#: Shingles of all texts compared together in one task; every text counts as TEXT_SHINGLES more.
SHARD_SHINGLES, TEXT_SHINGLES = 4_000_000, 200

#: Takes the shingle sets of some texts and gives each text's keys; linked texts share one.
Keys = Callable[[list[np.ndarray]], list[np.ndarray]]
#: Takes the shingle sets of a shard and gives a search: from a text's place, and a mask of the places that
#: matter, to those it may be linked with, the likeliest first where that is known.
Index = Callable[[list[np.ndarray]], Callable[[int, np.ndarray], np.ndarray]]

_SET_COLUMNS = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of `size` words.

    A-Z are lower-cased. A text with fewer words has one shingle, the whole
    sequence; a null text or one without words has none.
    """
    data, offsets = words.text_bytes(column)
    data = words.lower_ascii(data)
    starts, ends, first = words.word_bounds(data, offsets)
    hashes = words.word_hashes(data, starts, ends)
    shingles = words.shingle_hashes(hashes, size)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            found = np.sort(shingles[begin:end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > begin:
            sets.append(words.mix(words.shingle_hashes(hashes[begin:end], end - begin) + np.uint64(end - begin)))
        else:
            sets.append(hashes[:0])
    return sets


def _set_rows(size: int, keys_of: Keys):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                sets = shingle_sets(piece.column("text"), size)
                keys = keys_of(sets)
                offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                flat = np.concatenate(keys).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(np.add.reduce(s).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(np.bitwise_xor.reduce(words.mix(s)).view(np.int64)) if len(s) else 0
                              for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64())),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])
    return rows


def overlaps(own: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least `percent` percent of their union."""
    if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
        return False
    both = np.concatenate([own, other])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def shard_links(sets: list[np.ndarray], percent: int, index: Index, hub: int = 0) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links, as places in `sets`, that connect all texts of a shard which any chain of links connects.

    A pair already connected through others is not compared again. The second
    result numbers the connected group that each text is in.
    """
    group = np.arange(len(sets))
    reached = np.array([i == hub or overlaps(sets[hub], own, percent) for i, own in enumerate(sets)])
    group[reached] = hub
    links = [(hub, i) for i in np.flatnonzero(reached).tolist() if i != hub]
    if reached.all():
        return links, group
    search = index(sets)
    for i in np.flatnonzero(~reached).tolist():
        matters = reached & (group != group[i])
        matters[i + 1:] |= group[i + 1:] != group[i]
        for j in search(i, matters).tolist():
            if group[j] != group[i] and overlaps(sets[i], sets[j], percent):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links, group


def _shard_rows(percent: int, size: int, index: Index):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, sets = None, [], []

        def found() -> Iterator[pa.RecordBatch]:
            if len(ids) < 2:
                return
            hub = shard[0]
            at = ids.index(hub) if hub in ids else 0
            places, group = shard_links(sets, percent, index, at)
            links = [(ids[i], ids[j]) for i, j in places]
            if ids[at] == hub:
                links += [(doc, None) for doc, near in zip(ids, group == group[at]) if not near]
            if links:
                node, other = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in ([hub] * len(links), node, other)],
                                                 ["hub", "node", "other"])

        for batch in batches:
            names = list(zip(*(batch.column(c).to_pylist() for c in ("hub", "part", "facing"))))
            docs, at = batch.column("doc_id").to_pylist(), 0
            for piece in pieces(batch, "text"):
                for own in shingle_sets(piece.column("text"), size):
                    if names[at] != shard:
                        yield from found()
                        shard, ids, sets = names[at], [], []
                    ids.append(docs[at])
                    sets.append(own)
                    at += 1
        yield from found()
    return rows


def _tile_links(texts: DataFrame, tiles: DataFrame, percent: int, words_each: int, index: Index) -> DataFrame:
    """Links among the texts of each tile; `tiles` has hub, part, facing and doc_id.

    Returns hub, node and other. A text that is not connected with the hub,
    where the tile holds it, comes with a null `other`.
    """
    return (texts.join(small_side(tiles), "doc_id")
            .repartition("hub", "part", "facing").sortWithinPartitions("hub", "part", "facing")
            .select("hub", "part", "facing", "doc_id", "text")
            .mapInArrow(_shard_rows(percent, words_each, index), "hub bigint, node bigint, other bigint"))


def _shard_parts(members: DataFrame) -> DataFrame:
    """`members` (hub, doc_id, n_shingles) with the number of `parts` of the shard and the text's own `part`."""
    large = stored(members.groupBy("hub").agg(F.sum(F.col("n_shingles") + TEXT_SHINGLES).alias("total"))
                   .select("hub", F.ceil(F.col("total") / F.lit(SHARD_SHINGLES // 2)).cast("int").alias("parts"))
                   .where("parts > 2"), "large-shards")
    return (members.join(small_side(large), "hub", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))


def _links_of_shards(texts: DataFrame, members: DataFrame, percent: int, words_each: int, index: Index) -> DataFrame:
    """Links (node, other) that connect the texts of every shard; `members` has hub, doc_id and n_shingles."""
    members = _shard_parts(members)
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    tiles = members.select("hub", "doc_id", F.lit(0).alias("facing"), F.explode(
        F.when(F.col("doc_id") == F.col("hub"), every("parts")).otherwise(F.array("part"))).alias("part"))
    near_hub = stored(_tile_links(texts, stored(tiles, "shard-tiles"), percent, words_each, index), "hub-links")

    cut = members.where("parts > 1")
    apart = stored(near_hub.where("other is null").select("hub", F.col("node").alias("doc_id"))
                   .join(cut, ["hub", "doc_id"]).select("hub", "doc_id", "n_shingles", F.col("parts").alias("own_parts")),
                   "texts-apart")
    apart = _shard_parts(apart).withColumnsRenamed({"parts": "sides", "part": "facing"})
    sides = apart.select("hub", "sides").distinct()
    tiles = (apart.select("hub", "doc_id", F.explode(every("own_parts")).alias("part"), "facing")
             .union(cut.join(sides, "hub").select("hub", "doc_id", "part", F.explode(every("sides")).alias("facing")))
             .distinct())
    far_links = _tile_links(texts, stored(tiles, "facing-tiles"), percent, words_each, index)
    return near_hub.unionByName(far_links).where("other is not null").select("node", "other")


def linked_text_classes(docs: DataFrame, percent: int, words_each: int, keys_of: Keys, index: Index,
                        rare_keys: bool = False) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the class of texts it is linked to.

    Returns doc_id, n_shingles (size of its shingle set) and component_id, the
    smallest doc_id it can reach over links. Texts link when their sets of
    shingles of `words_each` words overlap in at least `percent` percent of
    their union. With `rare_keys`, texts that are not alike hardly ever share a
    key; then all texts connected by keys form one shard, and each text is
    compared in one place only.

    Null or wordless texts have no shingles and are linked with nothing. Rows
    that repeat a doc_id count as one document. A row without doc_id keeps a
    null component_id and links nothing. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(texts.mapInArrow(_set_rows(words_each, keys_of), _SET_COLUMNS), "shingle-sets")
    # Texts with equal sets form one class; only its smallest doc_id goes on.
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sets.where("n_shingles > 0 and doc_id is not null")
                     .groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "set-classes")
    copies = (sets.select("doc_id", *same).join(classes.where("copies > 1"), same)
              .where("doc_id <> first_id").groupBy("doc_id").agg(F.min("first_id").alias("first_id")))
    copies = stored(copies, "set-copies")
    keys = (sets.where("doc_id is not null")
            .join(small_side(copies.select("doc_id")), "doc_id", "left_anti")
            .select("doc_id", "n_shingles", F.explode("keys").alias("key")))
    shared = stored(keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                    .where("hub <> last").select("key", "hub"), "shared-keys")
    members = stored(keys.join(small_side(shared), "key").select("hub", "doc_id", "n_shingles").distinct(),
                     "shard-members")
    if rare_keys:
        joined = connected_components(members.select(F.col("hub").alias("node"), F.col("doc_id").alias("other")))
        members = stored(members.select("doc_id", "n_shingles").distinct()
                         .join(small_side(stored(joined, "key-components")), F.col("doc_id") == F.col("node"))
                         .select(F.col("component_id").alias("hub"), "doc_id", "n_shingles"), "joined-shards")
    components = stored(connected_components(_links_of_shards(texts, members, percent, words_each, index)), "components")
    # Copies stay out of the search for components and follow their first text.
    return (sets.select("doc_id", "n_shingles").join(small_side(copies), "doc_id", "left")
            .withColumn("node", F.coalesce("first_id", "doc_id")).join(small_side(components), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id")))


def one_text_per_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """`docs` without the texts that `classes` links to one with a smaller doc_id; all columns stay.

    Rows with no words or no doc_id are linked with nothing and stay.
    """
    linked = stored(classes.where("component_id < doc_id").select("doc_id").distinct(), "linked-texts")
    return docs.join(small_side(linked), "doc_id", "left_anti")
