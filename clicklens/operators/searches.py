"""What visitors search for and whether a search leads them to a product."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clicklens.functions.columns import half_up_ratio


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in composed Unicode form (NFC), for which Spark has no function."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def _one_spaced(keyword: Column) -> Column:
    """Lower case, no outer white space and one space for each inner run of it."""
    return F.lower(F.trim(F.regexp_replace(keyword, r"(?U)\s+", " ")))


def term_success(actions: DataFrame) -> DataFrame:
    """Per search term: its searches, its spellings, and the searches that succeed.

    A term stands for all keywords that differ only in case, white space or
    Unicode form. A search succeeds if its session clicks a product before it
    searches again. Only searches and product clicks are shuffled; among these
    a search succeeds exactly if the next one is no search. Keywords are
    counted as stored first, so Python sees each spelling once.
    """
    spaced = _one_spaced(F.col("search_keyword"))
    steps = actions.select(
        "session_id", "action_time", "action_id", "search_keyword",
        F.coalesce(spaced != "", F.lit(False)).alias("is_search"), F.col("click_product_id").isNotNull().alias("clicks"))
    steps = steps.where(F.col("is_search") | F.col("clicks"))
    in_session = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    searches = steps.withColumn("succeeds", ~F.lead("is_search", 1, True).over(in_session)).where("is_search")
    spellings = searches.groupBy("search_keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("succeeds").alias("successes"))
    terms = spellings.select(composed(spaced).alias("term"), "searches", "successes").groupBy("term").agg(
        F.sum("searches").alias("search_count"), F.count(F.lit(1)).alias("spelling_count"),
        F.sum("successes").alias("success_count"))
    return terms.withColumn("success_rate", half_up_ratio(F.col("success_count"), F.col("search_count")))
