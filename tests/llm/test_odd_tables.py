"""Corpus operators on repeated ids, clashing column names, empty tables and very long texts.

All texts, urls, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens.llm import (byte_pairs, chat_format, quality_rules, source_mixing, url_reputation, vector_neighbors,
                           web_archive)
from clicklens.llm.frames import shared_files
from clicklens.llm.queries import tokenizer_file

# Names that the operators use for columns of their own.
CLASHING = ("tokens", "signature", "rule", "host", "rate", "copies", "digest", "payload", "chunk", "rank", "score",
            "across", "vector", "formatted", "verdict", "good")


def with_clashing_names(frame):
    return frame.select("*", *[F.lit("x").alias(name) for name in CLASHING])


def test_base_measurements_against_plain_counts(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["a", "bé", "#c|", "<d>", "e\u00a0f"])
    texts = [None, "", " \n\t\n", *["".join(word() + draw.choice([" ", "  ", "\n", "\t"]) for _ in range(draw.randrange(160)))
                                    for _ in range(60)]]
    table = with_clashing_names(spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                  for r in quality_rules.judged_texts(table).collect())
    expected = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        expected[i // 2, len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                 len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words)] += 1
    assert got == expected


def test_poisson_counts_against_summed_probabilities(spark):
    rows = [(rate, (i + 0.5) / 40) for rate in (0.0, 0.3, 2.5, 40.0, 499.0) for i in range(40)]
    got = spark.createDataFrame(rows, "rate double, u double").select(
        "rate", "u", source_mixing.poisson_count(F.col("rate"), F.col("u")).alias("k")).collect()
    for row in got:
        k, below = 0, math.exp(-row.rate)
        while below < row.u:
            k += 1
            below += math.exp(k * math.log(row.rate) - row.rate - math.lgamma(k + 1))
        assert row.k == k


def test_host_reputation_shrinks_towards_its_domain(spark):
    outcomes = [("a.bad.net", 0)] * 40 + [("b.bad.net", None)] * 3 + [("ok.org", 1)] * 40 + [("new.org", 1)] + [("c.bad.net", 1)]
    rates = {r.host: r for r in url_reputation.host_reputation(spark.createDataFrame(outcomes, "host string, good int")).collect()}
    assert rates["a.bad.net"].good_rate < rates["b.bad.net"].good_rate < rates["c.bad.net"].good_rate < rates["ok.org"].good_rate
    width = {host: r.rate_high - r.rate_low for host, r in rates.items()}
    assert width["a.bad.net"] < width["b.bad.net"] and all(0 <= r.rate_low <= r.good_rate <= r.rate_high <= 1 for r in rates.values())


def test_repeated_ids_and_clashing_names(spark):
    docs = with_clashing_names(spark.createDataFrame([(1, "one two"), (1, "three"), (None, "four")], "doc_id bigint, text string"))
    assert [r.doc_id for r in byte_pairs.encoded_texts(docs, tokenizer_file()).orderBy("doc_id").collect()] == [None, 1, 1]
    pages = with_clashing_names(spark.createDataFrame([(1, "http://a.org/x", "p"), (1, None, "p"), (2, "u", None)],
                                                      "page_id bigint, url string, html string"))
    assert url_reputation.judged_urls(pages, [url_reputation.UrlRule("allow", "org", "/")]).count() == 3
    assert web_archive.written_archives(pages).agg(F.sum("records")).first()[0] == 3
    vectors = with_clashing_names(spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [1.0, 1.0])],
                                                        "vec_id bigint, embedding array<double>"))
    found = vector_neighbors.nearest_vectors(vectors, vectors).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(1, 1, 2), (2, 1, 1)}


def test_vectors_of_another_length_are_an_error_that_says_so(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (3, [1.0, 2.0])], "vec_id bigint, embedding array<double>")
    with pytest.raises(ValueError, match="one length"):
        vector_neighbors.nearest_vectors(vectors, vectors)


def test_no_rows_give_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert vector_neighbors.nearest_vectors(vectors, vectors).count() == 0
    assert url_reputation.judged_urls(pages, [url_reputation.UrlRule("allow", "org", "/")]).count() == 0
    assert web_archive.written_archives(pages).count() == 0
    vocabulary = tokenizer_file()
    assert chat_format.conversation_digests(chat_format.formatted_conversations(turns, vocabulary), vocabulary).count() == 0


def test_very_long_chat_texts(spark):
    # The middle text has more blanks in a row than a word splitter takes.
    texts = ["é<|im_end|> " * 100_000, " " * 1_200_000 + "x", ""]
    turns = with_clashing_names(spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(texts)],
                                                      "conv_id bigint, turn bigint, role string, text string"))
    vocabulary = tokenizer_file()
    row = chat_format.conversation_digests(chat_format.formatted_conversations(turns, vocabulary), vocabulary).first()
    assert row.loss_sha256 == hashlib.sha256("".join(texts).encode()).hexdigest() and row.n_turns == 3


def test_object_storage_is_reached_by_either_name():
    assert shared_files("s3a://bucket/folder?region=us-east-1")[1] == "bucket/folder"
