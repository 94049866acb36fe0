"""Remove passages that also occur in an earlier document.

Every byte string of a given length contains an anchor: the run of 16 bytes
with the smallest hash in it. Equal strings have equal anchors, so the strings
around an anchor meet in the shard that its hash names. A first pass marks the
anchors of several documents in a bitmap; text around all others cannot repeat
and stays where it is. A shard sorts the suffixes of its passages, and suffixes
that share enough bytes with their neighbours belong to one repeated string.
It sorts them in parts that stay in the CPU's cache, dealt by the anchor's hash.
Shards larger than memory are sorted in blocks and merged from disk.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from clicklens.llm import words
from clicklens.llm.frames import pieces, shared_files
from clicklens.llm.suffix_sorting import SuffixQueue, shared_bytes, suffix_ranks
from clicklens.plans.workspace import new_run_folder

#: Bytes of a repeated passage at least.
LENGTH = 50
ANCHOR_BYTES = 16
#: The bitmap of anchors has 2**29 places in this many parts. When it fills up, more text is compared.
MAP_PARTS, PART_BITS = 256, 21
#: Text whose passages are packed together, passages held in memory, and text sorted at once.
PACK_BYTES, BLOCK_BYTES, SORTED_BYTES = 4 << 20, 6 << 20, 1 << 18
#: Places looked at together; positions within them fit in 24 bits.
WINDOW_PLACES = 1 << 18


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in texts that lie end to end.

    Returns for each run the anchor's hash, where the run's first string begins
    and how many strings it has; they begin one byte apart.
    """
    inside = np.ones(len(data), dtype=bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        inside[max(start, end - length + 1):end] = False
    width = length - ANCHOR_BYTES + 1
    found = []
    for base in range(0, len(data), WINDOW_PLACES):
        valid = np.flatnonzero(inside[base:base + WINDOW_PLACES])
        if not len(valid):
            continue
        part = np.concatenate([data[base:base + WINDOW_PLACES + length], np.zeros(16, dtype=np.uint8)])
        count = len(part) - 16
        loads = np.ndarray((count + 9,), dtype="<u8", buffer=part, strides=(1,))
        hashes = words.mix(loads[:count] * np.uint64(0x9E3779B97F4A7C15) + words.mix(loads[8:count + 8]))
        # The smallest hash, then the first place: both in one number.
        lowest = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(count, dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        anchor = (lowest[valid] & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(valid) != 1)))
        found.append((hashes[anchor[first]], base + valid[first], np.diff(np.append(first, len(valid)))))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _place(hashes: np.ndarray) -> np.ndarray:
    """An anchor's place in the bitmap; anchors have small hashes, so these are mixed again."""
    return (words.mix(hashes) >> np.uint64(35)).astype(np.int64)


def _grouped(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(keys[rows[0]]), rows


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Pieces of about PACK_BYTES in all."""
    held, size = [], 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            held.append(piece)
            size += piece.column("text").nbytes
            if size >= PACK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _anchor_places(length: int):
    """For each part of the bitmap, the anchors of each document in it."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches):
            found = []
            for piece in pack:
                data, offsets = words.text_bytes(piece.column("text"))
                hashes, start, _ = anchors(data, offsets, length)
                text = np.searchsorted(offsets, start, "right") - 1
                # An anchor counts once for each document.
                found.append(np.unique((text << 30) | _place(hashes)) & ((1 << 30) - 1))
            place = np.concatenate(found)
            rows = [(part, place[of].astype("<u4").tobytes()) for part, of in _grouped(place >> PART_BITS)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary()))],
                                                 ["part", "places"])
    return places


def _shared_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each place that several documents have; rows come ordered by part."""
    part, once, twice = None, None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()),
                                           pa.array([np.packbits(twice).tobytes()], pa.binary())], ["part", "bits"])

    for batch in batches:
        for number, places in zip(batch.column("part").to_pylist(), batch.column("places")):
            if number != part:
                if part is not None:
                    yield finished()
                part, once, twice = number, np.zeros(1 << PART_BITS, dtype=bool), np.zeros(1 << PART_BITS, dtype=bool)
            place = np.frombuffer(places.as_buffer(), dtype="<u4") & ((1 << PART_BITS) - 1)
            place = np.sort(place)
            twice[place[1:][place[1:] == place[:-1]]] = True
            twice[place[once[place]]] = True
            once[place] = True
    if part is not None:
        yield finished()


@lru_cache(maxsize=1)
def _bitmap(path: str) -> np.ndarray:
    """the whole bitmap from the shared folder, 2**26 bytes whatever the corpus."""
    store, name = shared_files(path)
    bits = np.zeros((MAP_PARTS, (1 << PART_BITS) // 8), dtype=np.uint8)
    for file in store.get_file_info(fs.FileSelector(name)):
        if file.base_name.startswith("part-"):
            with store.open_input_file(file.path) as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=8):
                    for part, found in zip(batch.column("part").to_pylist(), batch.column("bits")):
                        bits[part] = np.frombuffer(found.as_buffer(), dtype=np.uint8)
    return bits.reshape(-1)


#: What a packed passage has besides its text: document, its text's hash, first place, strings, bits of its anchor.
_PASSAGE = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<u4"), ("strings", "u1"), ("anchor", "u1")])


def _packed_passages(length: int, shards: int, bitmap: str):
    """The text around anchors of several documents, packed by shard."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, codec = _bitmap(bitmap), pa.Codec("zstd")
        for pack in _packs(batches):
            heads, texts, shard = [], [], []
            for piece in pack:
                data, offsets = words.text_bytes(piece.column("text"))
                hashes, start, strings = anchors(data, offsets, length)
                place = _place(hashes)
                keep = (shared[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                hashes, start, strings = hashes[keep], start[keep], strings[keep]
                text = np.searchsorted(offsets, start, "right") - 1
                head = np.empty(len(start), dtype=_PASSAGE)
                head["doc_id"] = piece.column("doc_id").to_numpy()[text]
                head["text_key"] = piece.column("text_key").to_numpy()[text]
                head["start"], head["strings"] = start - offsets[text], strings
                # Anchors have small hashes, so their bits are mixed again.
                head["anchor"] = words.mix(hashes) & np.uint64(255)
                heads.append(head)
                shard.append((hashes % np.uint64(shards)).astype(np.int64))
                raw = data.tobytes()
                texts += [raw[a:b] for a, b in zip(start.tolist(), (start + strings + length - 1).tolist())]
            heads = np.concatenate(heads)
            rows = []
            for number, of in _grouped(np.concatenate(shard)):
                raw = heads[of].tobytes() + b"".join([texts[i] for i in of.tolist()])
                rows.append((number, len(of), len(raw), codec.compress(raw, asbytes=True)))
            if rows:
                types = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["shard", "passages", "raw_bytes", "packed"])
    return packed


class _Shard:
    """Finds, for each string of a shard's passages, the first document that has it."""

    def __init__(self, length: int, folder: str):
        self.length, self.folder, self.queue = length, folder, None
        self.blocks: list[tuple[int, str]] = []
        self.strings = 0
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.heads, self.of, self.size, self.held = [], [], 0, 0

    def add(self, heads: np.ndarray, text: bytes) -> None:
        """Add passages; each distinct one is kept once in a block."""
        ends = np.cumsum(heads["strings"].astype(np.int64) + self.length - 1).tolist()
        of, start = [], 0
        for end in ends:
            passage = text[start:end]
            number = self.known.setdefault(passage, len(self.known))
            if number == len(self.known) - 1:
                self.size += end - start
            of.append(number)
            start = end
        self.heads.append(heads)
        self.of.append(np.array(of, dtype=np.int64))
        self.held += heads.nbytes
        # A passage of many documents has little text, but a head for each of them.
        if self.size + self.held >= BLOCK_BYTES:
            self._sort_block(last=False)

    def _sorted_parts(self, heads: np.ndarray, of: np.ndarray, first: np.ndarray, strings: np.ndarray) -> Iterator[tuple]:
        """Suffixes of each part in order: text, places, bytes shared with the one before, first owner and number.

        Equal strings have equal anchors, so they are in one part.
        """
        passages = list(self.known)
        owner = np.full(len(passages), np.iinfo(np.int64).max)
        np.minimum.at(owner, of, heads["doc_id"])
        anchor = np.zeros(len(passages), dtype=np.int64)
        anchor[of] = heads["anchor"]
        for _, members in _grouped(anchor * (1 + self.size // SORTED_BYTES) >> 8):
            data = np.frombuffer(b"\0".join([passages[i] for i in members.tolist()]) + b"\0", dtype=np.uint8)
            count = strings[members]
            ends = np.cumsum(count + self.length)
            passage = np.repeat(np.arange(len(members)), count)
            inner = np.arange(len(passage)) - (np.cumsum(count) - count)[passage]
            places = (ends - count - self.length)[passage] + inner
            text = data.astype(np.int32) + 1
            text[ends - 1] = 0
            order = np.argsort(suffix_ranks(text, places), kind="stable")
            places, passage, inner = places[order], members[passage[order]], inner[order]
            shared = np.append(0, shared_bytes(data, places[:-1], places[1:], self.length))
            yield data, places, shared, owner[passage], first[passage] + inner

    def _sort_block(self, last: bool) -> Iterator[np.ndarray] | None:
        heads, of = np.concatenate(self.heads), np.concatenate(self.of)
        strings = np.fromiter(map(len, self.known), np.int64, len(self.known)) + 1 - self.length
        first = np.cumsum(strings) - strings
        parts = self._sorted_parts(heads, of, first, strings)
        if last and not self.queue:
            low = np.empty(strings.sum(), dtype=np.int64)
            for _, _, shared, owner, number in parts:
                low[number] = _first_owner(shared >= self.length, owner)
            return self._repeated(heads, first[of], low)
        self.queue = self.queue or SuffixQueue(self.folder, self.length)
        for data, places, shared, owner, number in parts:
            prefixes = np.ndarray((len(data) - self.length + 1,), dtype=f"S{self.length}", buffer=data, strides=(1,))
            self.queue.push(prefixes[places], shared, owner, number + self.strings)
        path = f"{self.folder}/passages-{len(self.blocks)}.npz"
        np.savez(path, heads=heads, first=first[of] + self.strings)
        self.blocks.append((int(strings.sum()), path))
        self.strings += int(strings.sum())
        self._clear()
        return None

    def _repeated(self, heads: np.ndarray, first: np.ndarray, low: np.ndarray) -> Iterator[np.ndarray]:
        """Runs of strings that an earlier document has, as (passage, start, strings)."""
        for at in range(0, len(heads), 1 << 17):
            head, begin = heads[at:at + (1 << 17)], first[at:at + (1 << 17)]
            strings = head["strings"].astype(np.int64)
            passage = np.repeat(np.arange(len(head)), strings)
            inner = np.arange(len(passage)) - (np.cumsum(strings) - strings)[passage]
            repeated = np.flatnonzero(low[begin[passage] + inner] < head["doc_id"][passage])
            if len(repeated):
                new = np.append(True, (np.diff(repeated) != 1) | (np.diff(passage[repeated]) != 0))
                cut = np.flatnonzero(new)
                run = head[passage[repeated[cut]]].copy()
                run["start"] += inner[repeated[cut]].astype(np.uint32)
                run["strings"] = np.diff(np.append(cut, len(repeated)))
                yield run

    def repeated(self) -> Iterator[np.ndarray]:
        if self.known and not self.queue:
            yield from self._sort_block(last=True)
            return
        if self.known:
            self._sort_block(last=False)
        if self.queue:
            low = np.memmap(f"{self.folder}/first-owners", dtype=np.int64, mode="w+", shape=(self.strings,))
            for part in self.queue.pop_all():
                same = np.append(False, part["prefix"][1:] == part["prefix"][:-1])
                low[part["place"]] = _first_owner(same, part["owner"])
            for _, path in self.blocks:
                with np.load(path) as block:
                    yield from self._repeated(block["heads"], block["first"], low)


def _first_owner(same_as_before: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The smallest owner in each run of equal strings, for every member of the run."""
    starts = np.flatnonzero(~same_as_before)
    return np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(owner)))) \
        if len(owner) else owner


def _repeated_spans(length: int):
    """Spans of repeated strings; a shard's rows come one after another."""
    def found(shard: _Shard) -> Iterator[pa.RecordBatch]:
        for run in shard.repeated():
            span = (run["start"].astype(np.int64) << 8) | run["strings"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run["doc_id"]), pa.array(run["text_key"]), pa.array(span)], ["doc_id", "text_key", "span"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker may still hold the bitmap of the stage before.
        _bitmap.cache_clear()
        codec, number, shard, folder = pa.Codec("zstd"), None, None, None
        try:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "passages", "raw_bytes", "packed"))):
                    if row[0] != number:
                        if shard:
                            yield from found(shard)
                            folder.cleanup()
                        number, folder = row[0], tempfile.TemporaryDirectory(prefix="suffixes-")
                        shard = _Shard(length, folder.name)
                    raw = codec.decompress(row[3], row[2], asbytes=True)
                    cut = row[1] * _PASSAGE.itemsize
                    shard.add(np.frombuffer(raw[:cut], dtype=_PASSAGE), raw[cut:])
            if shard:
                yield from found(shard)
        finally:
            if folder:
                folder.cleanup()
    return spans


def _without_spans(length: int, as_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = []
                for text, spans in zip(piece.column("text").cast(pa.large_binary()), piece.column("spans")):
                    text = text.as_py() or b""
                    if not spans.is_valid:
                        rows.append((len(text), 0, 0, text.decode() if as_text else text))
                        continue
                    spans = spans.values.to_numpy()
                    edge = np.zeros(len(text) + 1, dtype=np.int64)
                    np.add.at(edge, spans >> 8, 1)
                    np.add.at(edge, (spans >> 8) + (spans & 255) + length - 1, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    rows.append((len(text), int(gone.sum()), runs, kept.decode("utf-8", "ignore") if as_text else kept))
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Each row of `docs` (doc_id, text) as `row`, with what is left of its text.

    Texts are taken as UTF-8 bytes. A byte goes if a string of `length` bytes
    (32 to 200) that covers it also occurs in a document with a smaller doc_id,
    as the documents were given. Returns row (all columns of `docs`), n_bytes,
    n_removed, n_spans (runs removed) and kept (binary, the bytes left; with
    `as_text` a string, without what is left of characters that were cut).

    A null text is empty. Rows that repeat a doc_id do not take bytes from each
    other. A row without doc_id keeps its text and takes none from others.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    ).where(F.octet_length("text") >= length)
    spark = docs.sparkSession
    bitmap = new_run_folder(spark, "shared-anchors")
    (texts.select("text").mapInArrow(_anchor_places(length), "part int, places binary")
     .repartition("part").sortWithinPartitions("part").mapInArrow(_shared_places, "part int, bits binary")
     .write.parquet(bitmap))
    # Shards follow the number of shuffle partitions, which follows the size of the input.
    shards = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    spans = (texts.mapInArrow(_packed_passages(length, shards, bitmap),
                              "shard int, passages int, raw_bytes bigint, packed binary")
             .repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(_repeated_spans(length), "doc_id bigint, text_key bigint, span bigint"))
    spans = spans.groupBy(F.col("doc_id").alias("span_id"), "text_key").agg(F.collect_list("span").alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), "text", F.col("doc_id").cast("bigint").alias("own_id"),
                       F.xxhash64("text").alias("own_key"))
    joined = rows.join(spans, (F.col("own_id") == F.col("span_id")) & (F.col("own_key") == F.col("text_key")), "left")
    row_type = joined.select("row").schema["row"].dataType.simpleString()
    return joined.select("row", "text", "spans").mapInArrow(
        _without_spans(length, as_text),
        f"row {row_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}")


def texts_without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with its texts shortened by the passages of earlier documents.

    All rows and columns stay; a column n_chars follows the new text, and null
    texts stay null. See `without_repeated_passages`.
    """
    shortened = without_repeated_passages(docs, length, as_text=True)
    row = F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), F.col("kept")))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("row.text").isNotNull(), F.length("kept"))
                            .cast(docs.schema["n_chars"].dataType))
    return shortened.select(row.alias("row")).select("row.*")
