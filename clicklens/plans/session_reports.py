"""Reports over all sessions of the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import approx, sessions
from clicklens.plans.inputs import actions, raw_actions, table
from clicklens.sources.actions import clean_actions

# Size of the time-proportional session sample and the seed of its draw.
SAMPLE_SIZE = 100
SAMPLE_SEED = 0


def all_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(actions(spark, root, *sessions.ACTION_COLUMNS))


def session_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per session."""
    return all_sessions(spark, root).select(*sessions.SUMMARY_COLUMNS)


def session_user_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Each session with its user's profile; sessions of unknown users drop out."""
    profiled = sessions.with_user_profile(all_sessions(spark, root),
                                          table(spark, root, "user_profiles"))
    return profiled.select("session_id", "user_id", "age", "professional", "city", "sex")


def visit_length_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.visit_length_histogram(all_sessions(spark, root))


def step_length_histogram_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.step_length_histogram(all_sessions(spark, root))


def session_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Session count and bucket shares over the whole log."""
    return sessions.session_stats(all_sessions(spark, root))


def sessions_per_hour_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions_per_hour(all_sessions(spark, root))


def sample_quotas_report(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sample_quotas(all_sessions(spark, root), SAMPLE_SIZE)


def sampled_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sample_sessions(all_sessions(spark, root), SAMPLE_SIZE, SAMPLE_SEED)


def session_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """The drawn sessions with keywords and categories as comma-joined text."""
    drawn = sampled_sessions(spark, root)
    return drawn.select(
        "session_id", "start_time",
        F.array_join("search_keywords", ",").alias("search_keywords"),
        F.array_join(F.transform("click_category_ids", lambda c: c.cast("string")), ",").alias(
            "click_category_ids"))


def sampled_session_details_report(spark: SparkSession, root: str) -> DataFrame:
    """Every action of the sampled sessions, each once.

    The sample has at most SAMPLE_SIZE rows, so it is broadcast to the semi
    join, and copies are removed among the actions of these sessions only.
    """
    drawn = F.broadcast(sampled_sessions(spark, root).select("session_id"))
    rows = clean_actions(raw_actions(spark, root).join(drawn, "session_id", "left_semi"))
    return rows.select("action_id", "user_id", "session_id", "page_id", "action_time",
                       "search_keyword", "click_category_id", "click_product_id",
                       "order_category_ids", "order_product_ids", "pay_category_ids",
                       "pay_product_ids")


def user_session_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user: sessions, actions and mean visit length in seconds."""
    s = all_sessions(spark, root).where(F.col("user_id").isNotNull())
    return s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("step_length").cast("long").alias("action_count"),
        F.avg("visit_length").cast("double").alias("avg_visit_length"))


def visit_length_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visit length."""
    return approx.approx_quantiles(all_sessions(spark, root), "visit_length", [0.5, 0.9, 0.99])


def daily_active_users_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per date column value."""
    return approx.approx_distinct_per(actions(spark, root, "date", "user_id"), ["date"], "user_id",
                                      "active_users")


def keyword_search_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches and distinct searching sessions per keyword, exactly as stored."""
    searched = actions(spark, root, "session_id", "search_keyword").where(
        F.col("search_keyword") != F.lit(""))
    return searched.groupBy("search_keyword").agg(
        F.count(F.lit(1)).alias("search_count"),
        F.count_distinct("session_id").alias("session_count"))
