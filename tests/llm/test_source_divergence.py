"""Distances between sources against a plain count of every term; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from clicklens.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows: list[tuple], top: int) -> set[tuple]:
    texts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        texts[lang or "", source or ""].append(TERM.findall(lowered))
    found = set()
    for lang in {lang for lang, _ in texts}:
        own = {s: docs for (of, s), docs in texts.items() if of == lang}
        held = Counter(t for docs in own.values() for doc in docs for t in set(doc))
        kept = {t for t, n in held.items() if n >= 3}
        counts = {s: Counter(t for doc in docs for t in doc if t in kept) for s, docs in own.items()}

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count.values()) + len(kept)) for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {s: shares(c) for s, c in counts.items()}
        for s, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in by_source.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize(("tile_counts", "tile_sources"), [(200_000, 64), (50, 4)])
def test_divergences_equal_a_plain_count(spark, monkeypatch, tile_counts, tile_sources):
    monkeypatch.setattr(source_divergence, "TILE_COUNTS", tile_counts)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile_sources)
    rng = random.Random(3)
    common = ["tea", "été", "naïve", "Über", "x", "z" * 600, "茶", "don't", "A1b"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(rng.choices(common[s % 5:20 + s], k=rng.randint(0, 60))), lang, f"site{s}")
            for s in range(11) for lang in ("en", "fr") for _ in range(rng.randint(1, 6))]
    rows += [(None, "en", "silent"), ("", None, None), ("one two", "de", "a"), ("three", "de", "b"), ("tea " * 9, "en", None)]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    result = source_divergence.source_divergences(docs.repartition(3), top=7).collect()
    assert len(result) == len(set(result))
    assert {tuple(r) for r in result} == _expected(rows, 7)


def test_no_documents_give_no_divergences(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
