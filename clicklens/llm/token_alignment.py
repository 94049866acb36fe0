"""Align the tokens of two tokenizers, and count which of their tokens stand for the same bytes.

Both tokenizers spell the same bytes, so their tokens are compared by where they
end. In most places one token faces one token: the end arrays then agree at a
constant shift between their indices, and such a stretch is jumped over by
probes of doubling width. Where the ends part, tokens are walked one by one
until they meet again, which sets the shift for the next stretch.

Counts over the whole corpus come back to the documents by blocks: a block of
documents numbers its distinct token pairs, and only these numbers are joined
with the counts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm import words
from clicklens.llm.byte_pairs import codec
from clicklens.llm.frames import pieces, small_side, stored

#: Bytes of text whose documents form a block.
BLOCK_BYTES = 1 << 20
#: Words whose tokens a task remembers, and the longest of them in bytes.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 200_000, 64
#: What follows a pair of facing tokens: the next token of the first tokenizer, of the second, or of both.
FIRST, SECOND, BOTH = 1, 2, 3

_BLANK = "▁"
_IS_GRAPH = np.zeros(256, dtype=bool)
_IS_GRAPH[0x21:0x7F] = True


def facing_steps(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """Walk two ascending arrays of token ends whose last ends agree.

    Element i tells which side moves on after the i-th pair of overlapping
    tokens; both do where their tokens end together.
    """
    # The marks behind the last ends never agree.
    a, b = [*ends.tolist(), -1], [*other_ends.tolist(), -2]
    # Slices of bytes are compared in one go, whatever their width.
    raw_a, raw_b = (np.array(x, dtype="<i8").tobytes() for x in (a, b))
    steps, i, j = bytearray(), 0, 0
    while i < len(a) - 1:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                steps.append(FIRST)
                i += 1
                x = a[i]
            else:
                steps.append(SECOND)
                j += 1
                y = b[j]
        steps.append(BOTH)
        i, j = i + 1, j + 1
        if a[i] != b[j]:
            continue
        width, from_a, from_b = 8, 8 * i, 8 * j
        while raw_a[from_a:from_a + width] == raw_b[from_b:from_b + width]:
            from_a, from_b, width = from_a + width, from_b + width, 2 * width
        while width > 8:
            width //= 2
            if raw_a[from_a:from_a + width] == raw_b[from_b:from_b + width]:
                from_a, from_b = from_a + width, from_b + width
        steps += b"\3" * (from_a // 8 - i)
        i, j = from_a // 8, from_b // 8
    return np.frombuffer(bytes(steps), dtype=np.uint8)


class TokenizerPair:
    """A byte-level BPE tokenizer and a sentencepiece model over the same texts, without special tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.tokenizer_json = tokenizer_json
        self.bytewise = codec(tokenizer_json).fast
        self.by_piece = SentencePieceProcessor(model_proto=piece_model)
        names = [self.by_piece.id_to_piece(i) for i in range(self.by_piece.get_piece_size())]
        self.pieces = [bytes([int(name[3:-1], 16)]) if self.by_piece.is_byte(i) else name.replace(_BLANK, " ").encode()
                       for i, name in enumerate(names)]
        # Where no piece runs from a letter into a blank, words can be encoded apart.
        self.by_word = not any(_BLANK in name.lstrip(_BLANK) for name in names)
        self.sizes = np.zeros(self.bytewise.n_vocab, dtype=np.int64)
        for token in range(self.bytewise.n_vocab):
            try:
                self.sizes[token] = len(self.bytewise.decode_single_token_bytes(token))
            except KeyError:
                continue
        self.piece_sizes = np.array([len(p) for p in self.pieces])
        self.digits = np.array([str(i).encode() for i in range(max(len(self.sizes), len(names)))])
        self.remembered: dict[bytes, tuple[bytes, bytes, bool]] = {}

    def _bytewise(self, text: str) -> list[int]:
        try:
            return self.bytewise.encode_ordinary(text)
        except ValueError:
            # Its word splitter gives up on about a million blanks in a row.
            exact = Tokenizer.from_str(self.tokenizer_json)
            exact.encode_special_tokens = True
            exact.no_truncation()
            return exact.encode(text, add_special_tokens=False).ids

    def _encode(self, passages: list[bytes]) -> list[tuple[bytes, bytes, bool]]:
        """Ids of both tokenizers for passages that begin with a blank, and whether both spell the passage."""
        texts = [p.decode() for p in passages]
        ids = [self._bytewise(t) for t in texts]
        other_ids = self.by_piece.encode([t[1:] for t in texts], num_threads=1)
        spelled = [True] * len(passages)
        spell = lambda own, other: (self.bytewise.decode_bytes(own), b"".join([self.pieces[i] for i in other]))
        whole = b"".join(passages)
        if spell(list(chain(*ids)), chain(*other_ids)) != (whole, whole):
            spelled = [spell(own, other) == (p, p) for p, own, other in zip(passages, ids, other_ids)]
        return [(array("i", own).tobytes(), array("i", other).tobytes(), ok)
                for own, other, ok in zip(ids, other_ids, spelled)]

    def _ids(self, passages: list[bytes]) -> list[tuple[bytes, bytes, bool]]:
        """As `_encode`, with short passages remembered."""
        found = list(map(self.remembered.get, passages))
        new = [i for i, entry in enumerate(found) if entry is None]
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered.clear()
        for i, entry in zip(new, self._encode([passages[i] for i in new])):
            found[i] = entry
            if len(passages[i]) <= LONGEST_REMEMBERED:
                self.remembered[passages[i]] = entry
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for all texts end to end, and how many each text has.

        A text that is null, empty or not spelled by both has none.
        """
        data, offsets = words.text_bytes(pc.binary_join_element_wise("", texts.fill_null(""), " "))
        starts = offsets[:-1]
        if self.by_word:
            blanks = (data[1:-1] == 0x20) & _IS_GRAPH[data[:-2]] & (data[2:] > 0x20)
            starts = np.union1d(starts, np.flatnonzero(blanks) + 1)
        passages = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        ).dictionary_encode()
        number = passages.indices.to_numpy()
        entries = self._ids(passages.dictionary.to_pylist())
        first = np.searchsorted(starts, offsets[:-1])
        spelled = np.logical_and.reduceat(np.array([e[2] for e in entries], dtype=bool)[number], first)
        kept = np.repeat(spelled, np.diff(np.append(first, len(number))))
        sides = []
        for side in (0, 1):
            ids = [e[side] for e in entries]
            sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // array("i").itemsize
            of_passage = np.where(kept, sizes[number], 0)
            place = (np.cumsum(sizes) - sizes)[number] - (np.cumsum(of_passage) - of_passage)
            flat = np.frombuffer(b"".join(ids), dtype=np.int32)
            sides += [flat[np.repeat(place, of_passage) + np.arange(of_passage.sum())], np.add.reduceat(of_passage, first)]
        return tuple(sides)


@lru_cache(maxsize=1)
def tokenizer_pair(tokenizer_json: str, piece_model: bytes) -> TokenizerPair:
    """One pair for each worker process."""
    return TokenizerPair(tokenizer_json, piece_model)


def _group_texts(ids: np.ndarray, other_ids: np.ndarray, steps: np.ndarray, last: np.ndarray,
                 digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups written as `a1,a2|b1;a3|b2,b3`, end to end, and how long each token's part is.

    `last` marks the groups that end a text; `digits` has every id as text.
    """
    closes = np.flatnonzero(steps == BOTH)
    sizes = [np.diff(np.cumsum(steps & side > 0)[closes], prepend=0) for side in (FIRST, SECOND)]
    ends = np.cumsum(sizes[0] + sizes[1])
    begins = ends - sizes[0] - sizes[1]
    own = np.arange(len(ids)) + np.repeat(begins - (np.cumsum(sizes[0]) - sizes[0]), sizes[0])
    other = np.arange(len(other_ids)) + np.repeat(begins + sizes[0] - (np.cumsum(sizes[1]) - sizes[1]), sizes[1])
    numbers = np.empty(len(ids) + len(other_ids), dtype=np.int32)
    numbers[own], numbers[other] = ids, other_ids
    marks = np.full(len(numbers), ord(","), dtype=np.uint8)
    marks[begins + sizes[0] - 1] = ord("|")
    marks[ends - 1] = np.where(last, 0, ord(";"))
    written = np.zeros((len(numbers), digits.itemsize + 1), dtype=np.uint8)
    written[:, :-1] = digits.view(np.uint8).reshape(len(digits), -1)[numbers]
    written[:, -1] = marks
    used = written > 0
    return written[used], used.sum(axis=1)


_BLOCK_COLUMNS = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                  "links array<int>, pairs array<bigint>, pair_links array<bigint>")


def _aligned_block(pair: TokenizerPair, block: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """One row per document; the first row also has the block's distinct token pairs and their links."""
    ids, n_a, other_ids, n_b = pair.encode(docs.column("text"))
    steps = facing_steps(np.cumsum(pair.sizes[ids]), np.cumsum(pair.piece_sizes[other_ids]))
    # Moves before a link tell which tokens it joins.
    at, other_at = (np.cumsum(steps & side > 0) - (steps & side > 0) for side in (FIRST, SECOND))
    text_ends = np.cumsum(n_a)
    closes = steps == BOTH
    link_text = np.searchsorted(text_ends, at, "right")
    n_links = np.bincount(link_text, minlength=len(docs))
    n_groups = np.bincount(link_text[closes], minlength=len(docs))
    last = np.append(np.diff(link_text[closes]) != 0, True)[:closes.sum()]
    written, lengths = _group_texts(ids, other_ids, steps, last, pair.digits)
    ends = np.append(0, np.cumsum(lengths))[np.cumsum(n_a + n_b)]
    view = memoryview(written)
    digests = [hashlib.sha256(view[a:b]).hexdigest() if b > a else "" for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    code = ids[at].astype(np.int64) * len(pair.pieces) + other_ids[other_at]
    pairs, links, pair_links = np.unique(code, return_inverse=True, return_counts=True)

    def once(values: np.ndarray) -> pa.Array:
        return pa.array([values] + [None] * (len(docs) - 1), pa.list_(pa.int64()))

    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(docs), block)), docs.column("doc_id"), *(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups)),
         pa.array(digests, pa.string()),
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)).astype(np.int32)), pa.array(links.astype(np.int32))),
         once(pairs), once(pair_links)],
        ["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "pairs", "pair_links"])


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the counts of each document's links; `counts` has those of the block's pairs by `place`."""
    order = np.argsort(counts.column("place").to_numpy())
    total, best = (counts.column(c).to_numpy()[order] for c in ("total", "is_best"))
    links = docs.column("links").combine_chunks()
    ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    number = links.flatten().to_numpy()
    sums = {name: np.diff(np.append(0, np.cumsum(values[number].astype(np.int64)))[ends])
            for name, values in (("n_best", best), ("count_sum", total))}
    return pa.table({c: docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
                    | {"n_links": np.diff(ends)} | sums | {"groups_sha256": docs.column("groups_sha256")})


def aligned_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row per row of `docs` (doc_id, text): how the tokens of two tokenizers face each other.

    `tokenizer_json` is the content of a byte-level BPE tokenizer file, which
    encodes the text after a blank; `piece_model` that of a sentencepiece
    model, which adds the blank itself. Special strings are ordinary text.

    Returns doc_id, n_a and n_b (tokens), n_groups (passages between places
    where tokens of both end), n_links (overlapping tokens of both), n_best
    (links between a token of the second tokenizer and one it is linked with
    most in all documents, ties included), count_sum (links that all documents
    have between the same ids, summed over the links) and groups_sha256 (of the
    groups' ids, written as `a1,a2|b1;a3|b2,b3`).

    A text that is null, empty or not spelled by both tokenizers has zeros and
    an empty digest. Rows that repeat a doc_id are counted apart. Other columns
    are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = tokenizer_pair(tokenizer_json, piece_model), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                yield _aligned_block(pair, next(number), piece)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = stored(texts.mapInArrow(align, _BLOCK_COLUMNS), "aligned-blocks")
    numbered = (blocks.where("pairs is not null")
                .select("block", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("place", "pair"))
                .select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.pair_links").alias("n")))
    # A token of the second tokenizer has at most as many partners as the first has tokens.
    same_piece = Window.partitionBy(F.col("pair") % SentencePieceProcessor(model_proto=piece_model).get_piece_size())
    counts = stored(numbered.groupBy("pair").agg(F.sum("n").alias("total"))
                    .withColumn("is_best", (F.col("total") == F.max("total").over(same_piece)).cast("int")), "pair-counts")
    known = numbered.drop("n").join(small_side(counts), "pair").select(F.col("block").alias("of"), "place", "total", "is_best")
    return (blocks.drop("pairs", "pair_links").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        _with_counts, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                      "count_sum bigint, groups_sha256 string"))
