"""How often users come back, and what happens on the site each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import half_up_ratio


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Per week of first action and weeks since: how many of its users act.

    Weeks begin on Monday, UTC. One shuffle brings each user's distinct weeks
    together; everything after it works on a row per user and week.
    """
    week = F.to_date(F.date_trunc("week", "action_time"))
    users = actions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias(
        "weeks_after")).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_week", "weeks_after", "cohort_users", "active_users",
        half_up_ratio(F.col("active_users"), F.col("cohort_users")).alias("retention"))


def _kinds() -> dict:
    return {"search_count": F.col("search_keyword") != "",
            "click_count": F.col("click_product_id").isNotNull(),
            "order_count": F.col("order_product_ids") != "",
            "pay_count": F.col("pay_product_ids") != ""}


def session_days(actions: DataFrame) -> DataFrame:
    """Action counts per UTC day, session and user: what daily reports add up.

    Rows of several parts of a log can be put together before `site_days`.
    """
    return actions.groupBy(F.to_date("action_time").alias("day"), "session_id", "user_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        *[F.count_if(is_kind).alias(name) for name, is_kind in _kinds().items()])


def site_days(parts: DataFrame) -> DataFrame:
    """One row per day from rows of `session_days`: traffic, sales and the share of paying sessions."""
    counts = ["action_count", *_kinds()]
    sessions = parts.groupBy("day", "session_id").agg(*[F.sum(c).alias(c) for c in counts])
    totals = sessions.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in counts], F.count(F.lit(1)).alias("session_count"),
        F.count_if(F.col("pay_count") > 0).alias("paying_sessions"))
    users = parts.where(F.col("user_id").isNotNull()).select("day", "user_id").distinct().groupBy(
        "day").agg(F.count(F.lit(1)).alias("user_count"))
    return totals.join(users, "day", "left").select(
        "day", "action_count", "session_count",
        F.coalesce("user_count", F.lit(0).cast("bigint")).alias("user_count"), *_kinds(),
        "paying_sessions",
        half_up_ratio(F.col("paying_sessions"), F.col("session_count")).alias("pay_rate"))
