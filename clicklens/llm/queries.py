"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder of the tables and returns the
operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens.llm import (byte_pairs, language_centroids, near_copies, quality_rules, repeated_passages as passages,
                           similar_texts, source_divergence, source_mixing, token_alignment, url_reputation,
                           vector_neighbors, web_archive)

#: What editors decided about parts of the web; other pages are judged by their host's reputation.
URL_RULES = [
    url_reputation.UrlRule("allow", "org", "/"),
    url_reputation.UrlRule("block", "example.org", "/es/"),
    url_reputation.UrlRule("block", "example.org", "/en/1"),
    url_reputation.UrlRule("allow", "com", "/fr/"),
    url_reputation.UrlRule("block", "com", "/de/"),
]


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a sentencepiece model in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings to every hundredth one."""
    embeddings = _table(spark, folder, "embeddings")
    return vector_neighbors.nearest_vectors(embeddings.where("vec_id % 100 = 0"), embeddings)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return quality_rules.judged_texts(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    vocabulary = tokenizer_file()
    return byte_pairs.decoded_digests(byte_pairs.encoded_texts(_table(spark, folder, "documents"), vocabulary),
                                      vocabulary)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that a source weighs as much as the square root of its size."""
    return source_mixing.mixed_sources(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return url_reputation.judged_urls(_table(spark, folder, "pages"), URL_RULES)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads in the archives written from the pages."""
    archives = web_archive.written_archives(_table(spark, folder, "pages"))
    return web_archive.archived_chunks(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return similar_texts.similar_text_classes(_table(spark, folder, "documents"), percent=90, words_each=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = _table(spark, folder, "documents")
    quarter = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    model = language_centroids.fit_languages(documents.where(quarter != 2))
    return (language_centroids.predicted_languages(documents, model)
            .withColumn("held_out", F.coalesce(quarter == 2, F.lit(False)))
            .select("doc_id", "held_out", "lang_pred", "score", "fits"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of earlier ones, as counts and a digest."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return passages.without_repeated_passages(documents).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart."""
    return source_divergence.source_divergences(_table(spark, folder, "documents"))


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers face each other in every document."""
    return token_alignment.aligned_tokens(_table(spark, folder, "documents"), tokenizer_file(), piece_model())


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of each document, and whether it is the one to keep."""
    return near_copies.near_copy_classes(_table(spark, folder, "documents"), percent=80, words_each=2)
