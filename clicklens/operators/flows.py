"""The page flows that visitors follow most, of any length."""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import half_up_ratio

# Share of the sessions, in percent, that a frequent flow is found in at least.
LEAST_PERCENT = 1


def frequent_flows(actions: DataFrame, folder: str, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Flows of two or more pages viewed directly one after another in at least
    `least_percent` of the sessions that view a page.

    Returns flow (page ids joined by commas), page_count, session_count and
    continue_rate, the share of sessions with the flow less its last page that
    go on to that page.

    A flow is frequent only if it is without its first and without its last
    page. So flows grow by one page at a time from places where both parts are
    frequent, and every step leaves fewer places. Each step is written to
    `folder`, a new folder, so that a lost executor costs one step at most.
    """
    spark = actions.sparkSession
    in_session = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    page = F.col("page_id").cast("string")
    places = actions.where(F.col("page_id").isNotNull()).select(
        "session_id", F.row_number().over(in_session).alias("place"), page.alias("page"), page.alias("flow"),
        F.lit(None).cast("string").alias("shorter"))
    sessions, found = None, []

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    for length in count(1):
        places = written(places, f"places-{length}")
        if sessions is None:
            sessions = places.select("session_id").distinct().count()
        counts = places.groupBy("flow", "shorter").agg(F.count_distinct("session_id").alias("session_count"))
        frequent = written(counts.where(F.col("session_count") * 100 >= sessions * least_percent).withColumn(
            "page_count", F.lit(length)), f"flows-{length}")
        found.append(frequent)
        if frequent.isEmpty():
            break
        # There are at most 100 / least_percent times as many frequent flows as a session has views on average.
        kept = places.join(F.broadcast(frequent.select("flow")), "flow", "left_semi")
        before = F.lag(F.struct("place", "flow")).over(Window.partitionBy("session_id").orderBy("place"))
        places = kept.withColumn("before", before).where(F.col("before.place") == F.col("place") - 1).select(
            "session_id", "place", "page", F.concat_ws(",", "before.flow", "page").alias("flow"),
            F.col("before.flow").alias("shorter"))

    flows = found[0]
    for longer in found[1:]:
        flows = flows.unionByName(longer)
    parts = flows.select(F.col("flow").alias("shorter"), F.col("session_count").alias("_before"))
    return flows.join(parts, "shorter").select(
        "flow", "page_count", "session_count",
        half_up_ratio(F.col("session_count"), F.col("_before")).alias("continue_rate"))
