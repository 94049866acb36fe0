"""Encode and decode texts with a byte-level BPE vocabulary, reusing equal passages.

A rolling hash over the text cuts it into chunks whose borders depend on the
content alone, so copies of a passage give equal chunks wherever they stand.
Documents that share chunks are brought together, each chunk is encoded once
there, and the places where chunks meet are encoded again with ever more
context until the result agrees with the tokens on both sides.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from clicklens.llm import words
from clicklens.llm.frames import pieces

#: The split of text into words that byte-level BPE files of this kind stand for.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: One in so many word ends is a chunk border.
WORDS_PER_CHUNK = 256
#: Bytes of text whose tokens a task remembers.
REMEMBERED_BYTES = 8 << 20
#: Tokens on each side of a border that are encoded again at first.
SEAM_TOKENS = 4

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def chunk_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where chunks begin within texts that lie end to end, each chunk's text, and the hash that chose it.

    Chunks begin at blanks between two words that a hash of the 8 bytes before picks.
    """
    if len(data) < 16:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero((data[8:-1] == 0x20) & _IS_LETTER[data[7:-2]] & _IS_LETTER[data[9:]]) + 8
    hashes = words.mix(np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))[at - 8])
    chosen = hashes % np.uint64(WORDS_PER_CHUNK) == 0
    at, hashes = at[chosen], hashes[chosen]
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at - offsets[text] >= 8) & (at + 1 < offsets[text + 1])
    return at[inside], text[inside], hashes[inside]


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str):
        read = json.loads(tokenizer_json)
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in read["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self.tokenizer_json = tokenizer_json
        self.remembered: dict[bytes, np.ndarray] = {}
        self.size = 0

    @cached_property
    def exact(self) -> Tokenizer:
        """The slower tokenizer of the file itself, for what the fast one cannot split."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_whole(self, text: bytes) -> list[int]:
        """Tokens of a text encoded in one go."""
        text = text.decode("utf-8", "replace")
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            # Its word splitter gives up on about a million blanks in a row.
            return self.exact.encode(text, add_special_tokens=False).ids

    def _chunk(self, chunk: bytes) -> np.ndarray:
        tokens = self.remembered.get(chunk)
        if tokens is None:
            tokens = np.array(self.encode_whole(chunk), dtype=np.int32)
            self.remembered[chunk] = tokens
            self.size += len(chunk)
            while self.size > REMEMBERED_BYTES:
                oldest = next(iter(self.remembered))
                self.size -= len(oldest)
                del self.remembered[oldest]
        return tokens

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of two neighbouring passages, of which each is encoded by itself."""
        width = SEAM_TOKENS
        while True:
            whole = width >= len(left) and width >= len(right)
            seam = left[-width:].tolist() + right[:width].tolist()
            raw = self.decode_bytes(seam)
            try:
                raw.decode("utf-8")
            except UnicodeDecodeError:
                if not whole:
                    width *= 2
                    continue
            again = self.encode_whole(raw)
            # Agreement at both ends: the tokens next to the seam's outer edges are unchanged.
            if whole or again == seam or (again[:2] == seam[:2] and again[-2:] == seam[-2:] and width > SEAM_TOKENS):
                return np.concatenate([left[:-width], np.array(again, dtype=np.int32), right[width:]])
            width *= 2

    def encode(self, text: bytes, borders: list[int]) -> np.ndarray:
        """Tokens of a text, chunk by chunk; `borders` says where the second and later chunks begin."""
        borders = [0, *borders, len(text)]
        parts: list[np.ndarray] = []
        last = np.zeros(0, dtype=np.int32)
        for start, end in zip(borders[:-1], borders[1:]):
            tokens = self._chunk(text[start:end])
            if not len(last):
                last = tokens
                continue
            joined = self._join(last, tokens)
            # What lies more than a chunk back can no longer change.
            settled = max(0, len(joined) - len(tokens))
            parts.append(joined[:settled])
            last = joined[settled:]
        return np.concatenate([*parts, last])

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Tokens of each text of a column; a null text has none."""
        data, offsets = words.text_bytes(texts)
        borders, of, _ = chunk_borders(data, offsets)
        first = np.searchsorted(of, np.arange(len(offsets)))
        return [self.encode(data[start:end].tobytes(), (borders[a:b] - start).tolist())
                for start, end, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1], first[1:])]

    def decode_bytes(self, tokens: list[int]) -> bytes:
        return self.fast.decode_bytes(tokens)

    def decode(self, tokens: list[int]) -> str:
        """The text of tokens; bytes that are no UTF-8 become replacement characters."""
        return self.decode_bytes(tokens).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec for each worker process and vocabulary."""
    return BytePairCodec(tokenizer_json)


@F.arrow_udf(LongType())
def passage_signature(texts: pa.Array) -> pa.Array:
    """The smallest hash among a text's chunk borders; texts that share most chunks mostly share it.

    Texts of a single chunk are told apart by their beginning.
    """
    data, offsets = words.text_bytes(texts)
    _, of, hashes = chunk_borders(data, offsets)
    found = np.array([zlib.crc32(data[a:min(a + 64, b)]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                     dtype=np.int64)
    if len(of):
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        found[of[first]] = np.minimum.reduceat(hashes, first).view(np.int64)
    return pa.array(found, pa.int64())


def encoded_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id and `tokens`, the ids of the whole text.

    `tokenizer_json` is the content of a byte-level BPE tokenizer file. The
    tokens are those of one pass over the whole text; the file's special
    strings become their special tokens. A null or empty text has no tokens.
    Other columns are ignored.

    Texts are dealt out by a signature of their passages, so that copies meet
    in one task; adaptive execution splits groups of copies that are too large.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in batches:
            for piece in pieces(batch, "text"):
                tokens = own.encode_all(piece.column("text"))
                offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets),
                                                                      pa.array(np.concatenate(tokens)))],
                    ["doc_id", "tokens"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return (texts.withColumn("signature", passage_signature("text")).hint("rebalance", "signature")
            .select("doc_id", "text").mapInArrow(encode, "doc_id bigint, tokens array<int>"))


def decoded_digests(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode `encoded` (doc_id, tokens) and fingerprint both sides.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8). Null
    tokens count as none.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_json)
        for batch in batches:
            rows = []
            for tokens in batch.column("tokens"):
                ids = tokens.values.to_numpy() if tokens.is_valid else np.zeros(0)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(own.decode(ids.tolist()).encode()).hexdigest()))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
