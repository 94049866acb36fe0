"""Corpus operators against brute-force versions on small rows.

All texts, urls, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicklens.llm import (byte_pairs, chat_format, components, language_centroids, linked_texts, near_copies,
                           quality_rules, repeated_passages,
                           similar_texts, source_mixing, suffix_sorting, url_reputation, vector_neighbors, web_archive)
from clicklens.llm.queries import tokenizer_file

WORDS = [a + b for a in "the on re sta mi lo".split() for b in "ne ta ri po lu dem".split()]


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    found = {i: _text(rng, rng.randint(1, 150)) for i in range(40)}
    for i in range(40, 70):
        words = found[i % 8].split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        found[i] = " ".join(words).upper() if i % 5 == 0 else " ".join(words)
    passage = _text(rng, 30)
    found |= {i: f"{_text(rng, 20)} {passage} {_text(rng, 20)}" for i in range(70, 80)}
    return found | {80: None, 81: "", 82: " \n\t", 83: "é" * 300, 84: "é" * 400, 85: "one two", 86: "One Two",
                    87: "one", 88: "x" * 2000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those the operators use."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "mine", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, hub string, copies int").repartition(5)


def _shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[i:] for i in range(size)))) if len(words) >= size else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize(("percent", "size", "shard"), [(90, 3, 4_000_000), (80, 5, 4_000_000), (80, 5, 100), (60, 2, 60)])
def test_similar_texts_equal_all_pairs(docs, texts, monkeypatch, percent, size, shard):
    monkeypatch.setattr(linked_texts, "SHARD_SHINGLES", shard)
    monkeypatch.setattr(linked_texts, "TEXT_SHINGLES", 0)
    sets = {i: _shingles(t, size) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    expected = {i: (len(sets[i]), label[i]) for i in texts}
    rows = similar_texts.similar_text_classes(docs, percent, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    if percent >= 80:
        rows = near_copies.near_copy_classes(docs, percent, size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_registers_estimate_the_overlap():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64) * np.uint64(2)
    for common in (5_000, 10_000, 18_000):
        sets = [np.sort(shared[:20_000]), np.sort(shared[20_000 - common:40_000 - common])]
        found = near_copies.registers(sets, 10)
        assert np.mean(found[0] == found[1]) == pytest.approx(common / (40_000 - common), abs=0.08)


def test_work_on_near_copies_grows_with_their_number(monkeypatch):
    """Texts that the first one reaches are compared once each."""
    rng = np.random.default_rng(2)
    base = np.sort(rng.integers(0, 1 << 63, 300, dtype=np.uint64))
    compared = []
    overlaps = linked_texts.overlaps
    monkeypatch.setattr(linked_texts, "overlaps", lambda *a: compared.append(1) or overlaps(*a))
    sets = [np.delete(base, i % 300) for i in range(1000)] + [base[:5]]
    links, group = linked_texts.shard_links(sets, 90, lambda s: similar_texts.tree_search(s, 90))
    assert len(links) == 999 and len(set(group[:1000])) == 1 and group[1000] != group[0]
    assert len(compared) < 1100


def test_components_of_chains_stars_and_no_links(spark):
    links = [(i + 1, i) for i in range(100, 130)] + [(7, i) for i in range(8, 20)] + [(3, 3), (None, 1)]
    found = components.connected_components(spark.createDataFrame(links, "node bigint, other bigint"))
    assert {r.node: r.component_id for r in found.collect()} == {
        **{i: 100 for i in range(100, 131)}, **{i: 7 for i in range(7, 20)}}


def _without_repeats(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    first: dict[bytes, int] = {}
    raw = {i: (t or "").encode() for i, t in sorted(texts.items())}
    for i, t in raw.items():
        for at in range(len(t) - length + 1):
            first.setdefault(t[at:at + length], i)
    left = {}
    for i, t in raw.items():
        gone = {at + k for at in range(len(t) - length + 1) if first[t[at:at + length]] < i for k in range(length)}
        left[i] = bytes(c for k, c in enumerate(t) if k not in gone)
    return left


def test_repeated_passages_equal_brute_force(docs, texts):
    found = repeated_passages.without_repeated_passages(docs).select("row.doc_id", "kept", "row.hub").collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == _without_repeats(texts, 50)
    assert {r.hub for r in found} == {"mine"}


def test_a_shard_sorted_in_blocks_gives_the_same_spans(tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 60_000, dtype=np.uint8).tobytes()
    heads = np.zeros(900, dtype=repeated_passages._PASSAGE)
    heads["doc_id"], heads["strings"] = rng.integers(0, 50, 900), rng.integers(1, 36, 900)
    passages = b"".join(text[(i % 300) * 20:][:int(n) + 49] for i, n in enumerate(heads["strings"]))

    def spans(folder):
        shard, at = repeated_passages._Shard(50, str(folder)), 0
        for part in np.split(heads, 9):
            size = int((part["strings"].astype(int) + 49).sum())
            shard.add(part, passages[at:at + size])
            at += size
        return sorted(row for run in shard.repeated() for row in run.tolist())

    whole = spans(tmp_path)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(suffix_sorting, "MERGE_TUPLES", 100)
    assert whole and spans(tmp_path) == whole


def test_suffix_ranks_equal_sorting():
    rng = random.Random(1)
    for _ in range(200):
        parts = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(rng.randint(1, 9))]
        suffixes = [part[i:] for part in parts for i in range(len(part) + 1)]
        order = {s: i for i, s in enumerate(sorted(set(suffixes)))}
        flat = np.array([c for part in parts for c in [*map(ord, part), 0]])
        assert suffix_sorting.suffix_ranks(flat).tolist() == [order[s] for s in suffixes]


def test_tokens_equal_the_tokenizer_library(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    found = byte_pairs.encoded_texts(docs, tokenizer_file())
    tokens = {r.doc_id: r.tokens for r in found.collect()}
    assert tokens == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    decoded = {r.doc_id: r.decoded_sha256 for r in byte_pairs.decoded_digests(found, tokenizer_file()).collect()}
    assert decoded == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_chunked_encoding_of_odd_texts():
    tokenizer, codec = Tokenizer.from_str(tokenizer_file()), byte_pairs.codec(tokenizer_file())
    rng = random.Random(2)
    parts = ["hello", " world", "'s", "  ", "\n", "12", "é", "<|endoftext|>", "日本", "...", " a b", "😀"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 900)))
        assert codec.encode_all(byte_pairs.pa.array([text]))[0].tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a b\n" + "\n" * 1_500_000, "word" + " " * 1_500_000 + "word", "x" * 300_000 + " y"])
def test_encoding_of_very_long_runs(text):
    tokenizer, codec = Tokenizer.from_str(tokenizer_file()), byte_pairs.codec(tokenizer_file())
    assert codec.encode_all(byte_pairs.pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_measures_and_policies(spark):
    assert quality_rules.text_measures("a b c a b c\n\na b c a b c\n#$ é") == (14, 15, 2, 1, 12)
    assert quality_rules.text_measures(None) == (0, 0, 0, 0, 0)
    good = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 2))
    rows = [(1, good), (2, good.replace(" ", "$$ ")), (3, "too short"), (4, None), (None, good)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judged_texts(docs).collect()}
    assert judged == {1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False), None: (False, True)}
    assert {r.doc_id for r in quality_rules.texts_that_pass(docs).collect()} == {1, None}
    ablation = {r.rule: (r.n_failed, r.n_only) for r in
                quality_rules.rule_ablation(quality_rules.rule_ledger(docs), "v1").collect()}
    assert ablation["many_symbols"] == (1, 1) and ablation["few_words"][0] == 2


def test_poisson_counts_and_mixture(spark, docs):
    rates = F.element_at(F.array(F.lit(0.4), F.lit(20.0), F.lit(900.0)), (F.col("id") % 3 + 1).cast("int"))
    drawn = spark.range(60_000).select(rates.alias("rate"), source_mixing._uniform(1, "id").alias("u")).select(
        "rate", source_mixing.poisson_count(F.col("rate"), F.col("u")).alias("k"))
    for row in drawn.groupBy("rate").agg(F.avg("k").alias("mean"), F.var_samp("k").alias("variance")).collect():
        assert abs(row["mean"] / row.rate - 1) < 0.05 and abs(row.variance / row.rate - 1) < 0.1
    # A Poisson count of a large rate is nearly normal: its excess kurtosis is 1 / rate.
    assert abs(drawn.where("rate = 900").agg(F.kurtosis("k")).first()[0]) < 0.25
    mixed = source_mixing.mixed_sources(docs, "if(source = 's1', 1, 0)")
    assert mixed.columns == docs.columns
    assert {r.source for r in mixed.collect()} == {"s1"}
    assert sorted(mixed.collect()) == sorted(mixed.collect())


def test_url_rules_and_reputation(spark):
    rules = [url_reputation.UrlRule("allow", "org", "/"), url_reputation.UrlRule("block", "a.org", "/x/"),
             url_reputation.UrlRule("block", "bad.net", "/old")]
    urls = ["https://WWW.a.org/x/1?q#f", "http://a.org/y", "http://a.org", "http://ba.org/x/", None, "no scheme",
            *[f"http://ok.org/{i}" for i in range(90)], *[f"http://bad.net/old{i}" for i in range(30)], "http://bad.net/new", "http://Ä.org?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_reputation.judged_urls(pages, rules).orderBy("page_id").collect()]
    assert found[:6] == [("www.a.org", "/x/1", "a.org/x/", "block"), ("a.org", "/y", "org/", "allow"),
                         ("a.org", "", None, "allow"), ("ba.org", "/x/", "org/", "allow"),
                         ("", "", None, "allow"), ("", "", None, "allow")]
    assert found[-2:] == [("bad.net", "/new", None, "block"), ("Ä.org", "", None, "allow")]


def test_several_archives_are_read_by_several_tasks(spark):
    pages = spark.range(40).selectExpr("id page_id", "'https://a.example/' url", "repeat('x', id) html").repartition(4)
    archives = web_archive.written_archives(pages)
    rows = web_archive.archived_chunks(archives).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert archives.count() > 1 and len({r.task for r in rows}) == archives.count()
    assert {r.page_id for r in rows} == set(range(40))


def test_archives_give_back_every_payload(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CHUNK_BYTES", 100)
    html = {1: "é" * 333, 2: "same", 3: "same", 4: None, 5: "", 6: "a\r\n\r\nWARC/1.1\r\n\r\nb", 7: "x" * 200}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/\n{i}", h) for i, h in html.items()],
                                  "page_id bigint, url string, html string")
    rows = web_archive.archived_chunks(web_archive.written_archives(pages)).orderBy("page_id", "chunk_no").collect()
    payload = {i: b"".join(bytes(r.chunk) for r in rows if r.page_id == i) for i in html}
    assert payload == {i: b"" if i in (3, 5) else (h or "").encode() for i, h in html.items()}
    last = {r.page_id: r for r in rows if r.is_last}
    for i, h in html.items():
        raw = (h or "").encode()
        assert (last[i].payload_bytes, last[i].payload_digest) == (
            len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert {i: r.refers_to for i, r in last.items() if r.record_type == "revisit"} == {3: 2, 5: 4}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbors, "CANDIDATE_BLOCK", 60)
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(200)}
    vectors |= {i: vectors[0] for i in range(200, 215)}
    odd = [(300, None), (301, [0.0] * 6), (302, [None] * 6), (303, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in vector_neighbors.nearest_vectors(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    near = lambda q: sorted((float(np.sqrt(((np.array(vectors[q]) - v) ** 2).sum())), i)
                            for i, v in vectors.items() if i != q)[:10]
    assert found == {q: near(q) for q in vectors if q % 20 == 0}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    made_up = {"aa": "kalo mirta sen dulo vari".split(), "bb": "schrum wechtig unter krafz pfle".split()}
    rows = [(i, " ".join(rng.choices(made_up[lang], k=30)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_centroids.fit_languages(table.where("doc_id < 50"))
    odd = spark.createDataFrame([(100, None), (101, "12 .. ?"), (102, ""), (103, "5² ½")], "doc_id bigint, text string")
    found = {r.doc_id: r.lang_pred for r in language_centroids.predicted_languages(
        table.where("doc_id >= 50").select("doc_id", "text").unionByName(odd), model).collect()}
    assert found == {i: lang for i, _, lang in rows if i >= 50} | dict.fromkeys(range(100, 104), "und")


def test_chat_format_round_trip_and_loss(spark):
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<\\|x <|im_start|>assistant ok"),
             (1, 2, "assistant", " \n"), (2, 0, None, None), (3, 0, "assistant", "\n\né😀<")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = chat_format.conversation_digests(chat_format.formatted_conversations(table, tokenizer_file()), tokenizer_file())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rows.collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert similar_texts.one_text_per_class(none).count() == 0
    assert repeated_passages.texts_without_repeated_passages(none).count() == 0
    assert quality_rules.texts_that_pass(none).count() == 0
    assert source_mixing.mixed_sources(none).count() == 0
    assert byte_pairs.encoded_texts(none, tokenizer_file()).count() == 0
    model = language_centroids.fit_languages(none.withColumn("lang", F.lit("en")))
    assert language_centroids.predicted_languages(docs.limit(2), model).count() == 2
    assert os.environ["TOKENIZER_DIR"]
