"""Format conversations for training and mark the tokens that carry a loss.

A conversation is rendered whole and encoded once; the lengths of its tokens
give the offset of every token. Turns and tokens are both in text order, so a binary search finds the
tokens of each assistant text. Marks around texts are tokens of their own:
no token lies partly inside a text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clicklens.llm.byte_pairs import BytePairCodec
from clicklens.llm.frames import PIECE_BYTES

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_text|>", "<|im_end|>"
_TURN_TAIL = f"{TURN_END}\n".encode()
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_text\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(text: str) -> str:
    """`text` with a backslash more in each `<|`, `<\\|`, ...; no control string is left in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def rendered(turns: list[tuple[str, str]]) -> tuple[bytes, np.ndarray]:
    """The formatted conversation in UTF-8, and start and end of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escaped(role)}{TEXT_START}".encode()
        text = escaped(text).encode()
        spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, _TURN_TAIL]
        at = spans[-1][1] + len(_TURN_TAIL)
    return b"".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def parsed(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def chat_codec(tokenizer_json: str) -> tuple[BytePairCodec, np.ndarray]:
    """The file's vocabulary with the three marks as tokens of their own, and each token's length in bytes."""
    read = json.loads(tokenizer_json)
    first = 1 + max([*read["model"]["vocab"].values(), *(token["id"] for token in read["added_tokens"])])
    read["added_tokens"] += [{"id": first + i, "content": mark, "single_word": False, "lstrip": False, "rstrip": False,
                              "normalized": False, "special": True}
                             for i, mark in enumerate((TURN_START, TEXT_START, TURN_END))]
    codec = BytePairCodec(json.dumps(read))
    used = sorted({*read["model"]["vocab"].values(), *codec.special.values()})
    sizes = np.zeros(used[-1] + 1, dtype=np.int64)
    sizes[used] = [len(codec.decode_bytes([token])) for token in used]
    return codec, sizes


def loss_mask(starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens begin inside a span; both are sorted and spans do not overlap."""
    first, last = np.searchsorted(starts, spans[:, 0]), np.searchsorted(starts, spans[:, 1])
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def formatted_conversations(turns: DataFrame, tokenizer_json: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, `formatted` (the rendered text), `tokens` and `loss_mask`,
    which is true for the tokens of texts by `trained_role`. Turns are ordered
    by turn, then role and text; repeated rows are turns of their own. A null
    role or text is empty, a null turn comes first, and rows without conv_id
    form one conversation. Other columns are ignored.

    A conversation is one row of the result, so it must fit in a task's memory;
    a task holds one at a time.
    """
    columns = ("conv_id", "formatted", "tokens", "loss_mask")

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sizes = chat_codec(tokenizer_json)
        rows = ((conv, role or "", text or "") for batch in batches
                for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        found, size = [], 0
        for conv, group in groupby(rows, key=lambda row: row[0]):
            group = [(role, text) for _, role, text in group]
            formatted, spans = rendered(group)
            tokens = np.array(codec.encode_whole(formatted), dtype=np.int32)
            starts = np.cumsum(sizes[tokens]) - sizes[tokens]
            trained = np.array([role == trained_role for role, _ in group])
            found.append((conv, formatted, tokens, loss_mask(starts, spans[trained])))
            size += len(formatted)
            if size > PIECE_BYTES:
                yield batch_of(found)
                found, size = [], 0
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], list(columns))

    return (turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(conversations, "conv_id bigint, formatted string, tokens array<int>, loss_mask array<boolean>"))


def conversation_digests(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """Read formatted conversations back and fingerprint what they hold.

    Takes the result of `formatted_conversations`. Returns conv_id, n_turns,
    turns_sha256 (role, newline, text, newline of each turn), loss_chars and
    loss_sha256 (the text that the tokens under the loss mask spell) and
    formatted_chars.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, _ = chat_codec(tokenizer_json)
        for batch in batches:
            rows = []
            for formatted, tokens, mask in zip(*(batch.column(c) for c in ("formatted", "tokens", "loss_mask"))):
                formatted, ids = formatted.as_py(), tokens.values.to_numpy()
                under = np.concatenate([[False], mask.values.to_numpy(zero_copy_only=False), [False]])
                edges = np.flatnonzero(under[1:] != under[:-1]).reshape(-1, 2)
                loss = "".join(unescaped(codec.decode(ids[a:b].tolist()))
                               for a, b in edges)
                turns = parsed(formatted)
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                rows.append((len(turns), digest.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
                             len(formatted)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            values = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(v, t) for v, t in zip(values, types))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                         "loss_sha256 string, formatted_chars bigint")
