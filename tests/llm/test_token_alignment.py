"""Aligned tokens against every overlap of byte ranges; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm import byte_pairs, token_alignment
from clicklens.llm.queries import piece_model, tokenizer_file

ODD = [None, "", " ", "  two  blanks ", "a\n\n b\t c　d ", "l'été naïve; don't!", "▁ x", "x ▁", "<|endoftext|> and </s> <0x41>",
       "\x00\x01 \x7f", "茶を飲む", "🙂🙂 ok", "  nbsp   em", "word " * 3000, "z" * 5000, "one two", "one two", " \r\n x", "é è ê"]


def _overlaps(text: str | None, first: Tokenizer, second: SentencePieceProcessor) -> tuple[list, list, list]:
    """Tokens of both with their byte ranges, and all overlapping pairs, found by trying every byte."""
    letters = byte_pairs._byte_of_letter()
    ids = first.encode(" " + (text or ""), add_special_tokens=False).ids
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in ids]
    b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    whole = (" " + (text or "")).encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return [], [], []
    owner = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
    return [i for i, _ in a], [i for i, _ in b], sorted(set(zip(*owner)))


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_alignment_equals_every_overlap(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block)
    rng = random.Random(1)
    parts = ["the", " cat", "é", "ou", "12", "  ", "\n", ",", "Straße", "ing", " <s>", "　", "'s", "xq"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(60)]
    first = Tokenizer.from_str(tokenizer_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model())
    found = [_overlaps(t, first, second) for t in texts]
    total = Counter((a[i], b[j]) for a, b, links in found for i, j in links)
    best = Counter()
    for (_, other), n in total.items():
        best[other] = max(best[other], n)
    expected = []
    for number, (a, b, links) in enumerate(found):
        groups, own, other = [], [], []
        for k, (i, j) in enumerate(links):
            own, other = own + [a[i]] * (i not in (x for x, _ in links[k - 1:k])), other + [b[j]] * (j not in (y for _, y in links[k - 1:k]))
            if k + 1 == len(links) or (links[k + 1][0] > i and links[k + 1][1] > j):
                groups.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
                own, other = [], []
        counts = [total[a[i], b[j]] for i, j in links]
        expected.append((number, len(a), len(b), len(groups), len(links),
                         sum(n == best[b[j]] for n, (_, j) in zip(counts, links)), sum(counts),
                         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, block int, pairs string")
    rows = token_alignment.aligned_tokens(docs.repartition(3), tokenizer_file(), piece_model()).collect()
    assert sorted(map(tuple, rows)) == expected


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_alignment.aligned_tokens(docs, tokenizer_file(), piece_model()).count() == 0


def test_steps_of_long_runs():
    ends = np.cumsum(np.array([1] * 1000 + [2, 1, 3] + [1] * 777))
    other = np.cumsum(np.array([1] * 1000 + [1, 2, 2, 1] + [1] * 777))
    steps = token_alignment.facing_steps(ends, other)
    assert (steps == token_alignment.BOTH).sum() == len(np.intersect1d(ends, other))
    assert len(steps) == len(np.union1d(ends, other))
