"""Prepare `documents` for language-model training, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns the documents
it keeps, with their columns; the last returns token ids. Stages are written as
Parquet, so a failed run loses one stage at most and each stage is planned from
the sizes its predecessor really left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm import byte_pairs, quality_rules, repeated_passages, similar_texts, source_mixing
from clicklens.llm.frames import stored
from clicklens.llm.queries import tokenizer_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.texts_that_pass(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_texts.one_text_per_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, too."""
    return repeated_passages.texts_without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources weigh as the square root of their size; shuffle."""
    return source_mixing.mixed_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encoded_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
