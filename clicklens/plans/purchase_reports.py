"""Reports on purchases and the customers who make them, over the whole action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import purchases, recommendations, searches
from clicklens.plans.inputs import actions

# Recommendations learn from the actions before this time (UTC); later ones show how good they are.
LEARN_UNTIL = "2026-03-23 00:00:00"


def product_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product, how many users clicked it, then ordered it, then paid for it."""
    return purchases.product_funnel(actions(spark, root, "user_id", "action_time", "click_product_id",
                                            "order_product_ids", "pay_product_ids"))


def keyword_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per search keyword, each credited to the last search before it in its session."""
    return purchases.orders_by_keyword(actions(spark, root, "session_id", "action_time", "search_keyword",
                                               "order_product_ids"))


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Products ordered in the same session, and how much more often than chance."""
    return purchases.products_ordered_together(actions(spark, root, "session_id", "order_product_ids"))


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Ordered products that their users haven't paid for by the end of the log, for reminders."""
    return purchases.unpaid_orders(actions(spark, root, "user_id", "action_time", "click_product_id",
                                           "order_product_ids", "pay_product_ids"))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """How recently, how often and how much every paying customer buys, scored from 1 to 5."""
    return purchases.customer_scores(actions(spark, root, "user_id", "action_time", "pay_product_ids"))


def search_term_success(spark: SparkSession, root: str) -> DataFrame:
    """Per search term, all its spellings together, how many searches lead to a product."""
    return searches.term_success(actions(spark, root, "session_id", "action_time", "search_keyword",
                                         "click_product_id"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for every user, learned from what all users clicked, ordered and paid for."""
    log = actions(spark, root, "user_id", "action_time", "click_product_id", "order_product_ids", "pay_product_ids")
    return recommendations.recommended_products(log.where(F.col("action_time") < F.lit(LEARN_UNTIL).cast("timestamp")))
