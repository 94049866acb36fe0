"""Category reports over the whole action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.columns import area_level
from clicklens.operators import categories
from clicklens.plans.inputs import actions, raw_actions, table
from clicklens.sources.actions import clean_actions

TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def category_actions(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """Actions with the columns that category counts need."""
    return actions(spark, root, "click_category_id", "order_category_ids", "pay_category_ids", *more)


def category_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_counts(category_actions(spark, root))


def top_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading categories with rank."""
    return categories.top_categories(category_counts_report(spark, root), TOP_CATEGORIES)


def distinct_categories_report(spark: SparkSession, root: str) -> DataFrame:
    return categories.distinct_categories(category_actions(spark, root))


def session_category_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    return categories.session_category_clicks(
        actions(spark, root, "session_id", "click_category_id"))


def top_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """For each of the ten leading categories, its ten most clicking sessions."""
    counts = categories.category_counts(category_actions(spark, root, "session_id"), ("session_id",))
    top = categories.top_categories(categories.totals(counts), TOP_CATEGORIES)
    return categories.top_sessions_per_category(counts, top, TOP_SESSIONS)


def top_session_details_report(spark: SparkSession, root: str) -> DataFrame:
    """Every action of the sessions that lead a top category, each action once.

    At most TOP_CATEGORIES * TOP_SESSIONS sessions lead, so the list is
    broadcast, and copies are removed among their actions only.
    """
    leaders = top_sessions_report(spark, root).select("session_id").distinct()
    rows = clean_actions(raw_actions(spark, root).join(F.broadcast(leaders), "session_id", "left_semi"))
    return rows.select("action_id", "session_id", "user_id", "page_id", "action_time",
                       "search_keyword", "click_category_id", "click_product_id")


def daily_top_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading categories of each date column value."""
    counts = categories.category_counts(category_actions(spark, root, "date"), keys=("date",))
    return categories.top_categories_by(counts, "date", TOP_CATEGORIES)


def category_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_conversion(category_counts_report(spark, root))


def area_level_category_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Category counts per area tier of the action's city (known cities only)."""
    cities = table(spark, root, "city_dim").select("city_id", area_level("area").alias(
        "area_level"))
    tiered = category_actions(spark, root, "city_id").join(cities, "city_id", "inner")
    return categories.category_counts(tiered, keys=("area_level",))
