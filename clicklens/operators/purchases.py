"""What leads to a purchase and what follows: unpaid orders and the value of customers.

All functions take cleaned actions. Orders and payments name their products in
comma-separated id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import half_up_ratio, parse_id_list

_CLICKED, _ORDERED, _PAID = "click", "order", "payment"


def product_events(actions: DataFrame) -> DataFrame:
    """One row per product that an action clicks, orders or pays for."""
    def events(ids, kind: str):
        return F.transform(F.coalesce(ids, F.array().cast("array<bigint>")),
                           lambda p: F.struct(p.alias("product_id"), F.lit(kind).alias("event")))

    clicked = F.filter(F.array("click_product_id"), lambda p: p.isNotNull())
    return actions.select("user_id", "action_time", "action_id", F.inline(F.concat(
        events(clicked, _CLICKED), events(parse_id_list("order_product_ids"), _ORDERED),
        events(parse_id_list("pay_product_ids"), _PAID))))


def product_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked product: users who clicked it, then ordered it, then paid for it.

    Each step must come after the one before in the user's actions, whatever
    the session. Actions without a user are ignored. The windows run over one
    user's events of one product, so an account that holds a large share of all
    actions is spread by product.
    """
    history = Window.partitionBy("user_id", "product_id").orderBy("action_time", "action_id")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    # An action that both clicks and orders a product does not follow itself.
    at = F.struct("action_time", "action_id")

    def follows(kind: str, step):
        first = F.min(F.when(step, at)).over(before)
        return (F.col("event") == kind) & F.coalesce(first < at, F.lit(False))

    events = product_events(actions.where(F.col("user_id").isNotNull()))
    ordered = events.withColumn("ordered", follows(_ORDERED, F.col("event") == _CLICKED))
    paid = ordered.withColumn("paid", follows(_PAID, F.col("ordered")))
    users = paid.groupBy("user_id", "product_id").agg(
        F.max(F.col("event") == _CLICKED).alias("clicked"), F.max("ordered").alias("ordered"),
        F.max("paid").alias("paid"))
    counts = users.where("clicked").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("clicked_users"), F.count_if("ordered").alias("ordered_users"),
        F.count_if("paid").alias("paid_users"))
    return counts.select(
        "*", half_up_ratio(F.col("ordered_users"), F.col("clicked_users")).alias("order_rate"),
        F.coalesce(half_up_ratio(F.col("paid_users"), F.col("ordered_users")),
                   F.lit(0.0)).alias("pay_rate"))


def orders_by_keyword(actions: DataFrame) -> DataFrame:
    """Orders credited to the last search before them in their session.

    Orders without an earlier search have a null keyword. Only searches and
    orders are shuffled and sorted, not the other actions of a session.
    """
    keyword = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    steps = actions.select(
        "session_id", "action_time", "action_id", keyword.alias("keyword"),
        F.coalesce(F.size(parse_id_list("order_product_ids")), F.lit(0)).alias("products"))
    steps = steps.where(F.col("keyword").isNotNull() | (F.col("products") > 0))
    before = Window.partitionBy("session_id").orderBy("action_time", "action_id").rowsBetween(
        Window.unboundedPreceding, -1)
    orders = steps.withColumn("search_keyword", F.last("keyword", ignorenulls=True).over(before))
    per_session = orders.where(F.col("products") > 0).groupBy("search_keyword", "session_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("products").alias("products"))
    return per_session.groupBy("search_keyword").agg(
        F.sum("orders").alias("order_count"), F.sum("products").alias("product_count"),
        F.count(F.lit(1)).alias("session_count"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products ordered in one session, with confidence and lift.

    A basket holds each product once, however often a session orders it, so it
    is bounded by the catalog. Pairs are made row by row, never as one array,
    and counted map-side before they are shuffled.
    """
    baskets = actions.select("session_id", F.explode(parse_id_list("order_product_ids")).alias(
        "product")).groupBy("session_id").agg(F.collect_set("product").alias("products"))
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("baskets"))
    pairs = baskets.select("products", F.explode("products").alias("product_a")).select(
        "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("session_count"))
    first = singles.select(F.col("product").alias("product_a"), F.col("baskets").alias("with_a"))
    second = singles.select(F.col("product").alias("product_b"), F.col("baskets").alias("with_b"))
    both = F.col("session_count").cast("double")
    return pairs.join(first, "product_a").join(second, "product_b").select(
        "product_a", "product_b", "session_count", (both / F.col("with_a")).alias("confidence_ab"),
        (both / F.col("with_b")).alias("confidence_ba"),
        (both * baskets.agg(F.count(F.lit(1))).scalar()
         / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per order action and product, the ordered units that were never paid for.

    A paid unit settles the user's oldest open unit of the product from an
    earlier action; if there is none, it settles nothing. So the open units are
    always the newest ones. Their number at the end is the total of orders less
    payments, plus the payments that found nothing to settle: the deepest the
    running balance ever falls below zero. That takes running sums instead of
    matching unit by unit. The windows run over one user's orders and payments
    of one product. Actions without a user are ignored.
    """
    units = product_events(actions.where(F.col("user_id").isNotNull())).where(
        F.col("event") != _CLICKED).groupBy("user_id", "product_id", "action_time", "action_id").agg(
        F.count_if(F.col("event") == _ORDERED).alias("ordered_units"),
        F.count_if(F.col("event") == _PAID).alias("paid"))
    history = Window.partitionBy("user_id", "product_id")
    so_far = history.orderBy("action_time", "action_id").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("ordered_units") - F.col("paid")
    sums = units.withColumns({"_balance": F.sum(change).over(so_far), "_ordered": F.sum("ordered_units").over(so_far)})
    # An action's payments come before its orders, which they can't settle.
    lowest = F.min(F.col("_balance") - F.col("ordered_units")).over(history)
    left = sums.withColumns({
        "_open": F.sum(change).over(history) - F.least(F.lit(0), lowest),
        "_later": F.sum("ordered_units").over(history) - F.col("_ordered")})
    unpaid = F.least(F.col("ordered_units"), F.col("_open") - F.col("_later"))
    return left.select("action_id", "product_id", "user_id", F.col("action_time").alias("order_time"),
                       "ordered_units", unpaid.alias("unpaid_units")).where(F.col("unpaid_units") > 0)


def customer_scores(actions: DataFrame) -> DataFrame:
    """Per paying user: last payment day, payments, paid products, and a score
    from 1 to 5 for each, 1 + floor(5 * users with a lower value / users).

    Users are ranked through the distinct values. Few exist: all payments
    together hold at most about the square root of twice their number in
    different counts. So that table is ordered in one task and broadcast.
    """
    paid = actions.where(F.col("user_id").isNotNull()).select(
        "user_id", "action_time", F.size(parse_id_list("pay_product_ids")).alias("products")).where("products > 0")
    users = paid.groupBy("user_id").agg(
        F.to_date(F.max("action_time")).alias("last_payment_day"), F.count(F.lit(1)).alias("payment_count"),
        F.sum("products").alias("product_count"))
    values = {"recency_score": F.unix_date("last_payment_day").cast("bigint"),
              "frequency_score": F.col("payment_count"), "volume_score": F.col("product_count")}
    counts = users.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in values.items()]))).groupBy(
        "name", "value").agg(F.count(F.lit(1)).alias("users"))
    named = Window.partitionBy("name")
    lower = F.sum("users").over(named.orderBy("value")) - F.col("users")
    fifths = F.floor(lower * 5 / F.sum("users").over(named))
    scores = counts.select("name", "value", (fifths + 1).cast("int").alias("score"))
    for name, value in values.items():
        score = scores.where(F.col("name") == name).select(F.col("value").alias("_value"), F.col("score").alias(name))
        users = users.join(F.broadcast(score), value == F.col("_value")).drop("_value")
    return users
