"""Products to recommend to each user, learned from everyone's actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.purchases import product_events

# How many of a user's own events weigh as much as what all users like.
PRIOR_EVENTS = 50
# Parts that products liked by equally many users are numbered in.
_PARTS = 64


def _by_popularity(products: DataFrame) -> DataFrame:
    """Numbers `products` (product_id, users) from 1, those with most users first.

    Products are numbered within (users, part) and moved on by the number of
    products before that group, so no task sorts the whole catalog. There are
    few groups: different user counts are at most about the square root of
    twice the number of users' products.
    """
    parted = products.withColumn("_part", F.pmod(F.xxhash64("product_id"), F.lit(_PARTS)))
    sizes = parted.groupBy("users", "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy(F.desc("users"), "_part")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy("users", "_part").orderBy("product_id"))
    return parted.withColumn("_within", within).join(
        sizes.select("users", "_part", before.alias("_before")), ["users", "_part"]).select(
        "product_id", "users", (F.col("_before") + F.col("_within")).alias("place"))


def recommended_products(actions: DataFrame, n: int = 10, prior_events: int = PRIOR_EVENTS) -> DataFrame:
    """The `n` products that each user is likeliest to want next, none of which they have ordered.

    Returns user_id, rank, product_id and score, the expected share of the
    product in the user's next events. It mixes the user's own clicks, orders
    and payments with how many users have the product, which counts as much as
    `prior_events` events. One account with very many actions so can't make a
    product popular. Users without a product get no row.

    Products that a user has not touched rank by popularity alone. So a user's
    own products and the most popular ones, `n` more than the user has products,
    always hold the best `n`; no other pair of user and product is looked at.
    """
    events = product_events(actions.where(F.col("user_id").isNotNull()))
    own = events.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("events"), F.max(F.col("event") == "order").alias("ordered"))
    catalog = _by_popularity(own.groupBy("product_id").agg(F.count(F.lit(1)).alias("users")))
    users = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"), F.sum("events").alias("all_events"))

    popular = users.select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("products") + n)).alias(
        "place")).join(catalog, "place").select(
        "user_id", "product_id", "users", F.lit(0).cast("bigint").alias("events"), F.lit(False).alias("ordered"))
    touched = own.join(catalog, "product_id").select("user_id", "product_id", "users", "events", "ordered")
    candidates = touched.unionByName(popular).groupBy("user_id", "product_id").agg(
        F.max("users").alias("users"), F.max("events").alias("events"), F.max("ordered").alias("ordered"))
    share = F.col("users") / own.agg(F.count(F.lit(1))).scalar()
    scored = candidates.where(~F.col("ordered")).join(users, "user_id").select(
        "user_id", "product_id",
        ((F.col("events") + prior_events * share) / (F.col("all_events") + prior_events)).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user_id", "rank", "product_id", "score")
