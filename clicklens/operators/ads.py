"""Ad-click statistics: per-user counts, the blacklist and blacklist-free totals.

All functions take clicks as produced by `clicklens.sources.ad_lines.ad_clicks`
(one row per distinct valid line) and return DataFrames, so the same code
serves the batch reports and each micro-batch of the streaming job.

One abusive user may send a large share of all clicks. Wherever clicks meet
the blacklist, they are first aggregated down to (key, user) rows, which
Spark combines map-side; the hot user then costs a handful of rows in the
join instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import with_time_keys

# Clicks by one user on one ad in one day at which the user is banned.
BLACKLIST_THRESHOLD = 100


def user_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, user_id, ad_id), blacklisted users included."""
    return clicks.groupBy("date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def offenders(daily: DataFrame, threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """Distinct users with at least `threshold` clicks on one ad on one day."""
    return daily.where(F.col("click_count") >= threshold).select("user_id").distinct()


def blacklist(clicks: DataFrame, blocked: DataFrame,
              threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """Pre-listed users plus offenders, each once."""
    listed = blocked.select("user_id").where(F.col("user_id").isNotNull())
    return listed.unionByName(offenders(user_daily_clicks(clicks), threshold)).distinct()


def drop_blacklisted(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows whose user is not on the list (the ban covers every ad)."""
    return rows.join(listed.select("user_id"), "user_id", "left_anti")


def _clean_counts(clicks: DataFrame, listed: DataFrame, keys: list) -> DataFrame:
    per_user = clicks.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))
    kept = drop_blacklisted(per_user, listed)
    return kept.groupBy(*keys).agg(F.sum("n").cast("long").alias("click_count"))


def running_stats(clicks: DataFrame, listed: DataFrame) -> DataFrame:
    """Blacklist-free clicks per (date, province, city, ad_id)."""
    return _clean_counts(clicks, listed, ["date", "province", "city", "ad_id"])


def province_clicks(stats: DataFrame) -> DataFrame:
    """City totals summed to (date, province, ad_id)."""
    return stats.groupBy("date", "province", "ad_id").agg(
        F.sum("click_count").cast("long").alias("click_count"))


def province_top(province_totals: DataFrame, k: int = 3) -> DataFrame:
    """The k most clicked ads per (date, province), ties by ad_id, with rank."""
    w = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    ranked = province_totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", "province", "rank", "ad_id", "click_count")


def minute_clicks(clicks: DataFrame, listed: DataFrame) -> DataFrame:
    """Blacklist-free clicks per UTC event minute and ad:
    date, hour, minute, ad_id, click_count."""
    minute = with_time_keys(clicks.drop("date"), "event_time")
    return _clean_counts(minute, listed, ["date", "hour", "minute", "ad_id"])


def minute_clicks_last_hour(clicks: DataFrame, listed: DataFrame,
                            horizon_minutes: int = 60) -> DataFrame:
    """Per-minute clicks per ad for the `horizon_minutes` minutes ending at the
    minute of the latest event time, that minute included.

    The latest minute is a scalar subquery: Spark computes the single value
    first and filters with it, with no join.
    """
    minute = clicks.withColumn("minute_start", F.date_trunc("minute", "event_time"))
    latest = clicks.agg(F.date_trunc("minute", F.max("event_time"))).scalar()
    lower = latest - F.expr(f"INTERVAL {int(horizon_minutes) - 1} MINUTES")
    recent = minute.where((F.col("minute_start") >= lower) & (F.col("minute_start") <= latest))
    return _clean_counts(recent, listed, ["minute_start", "ad_id"])


# Lateness bands: (column, lowest seconds or None, highest seconds exclusive or None).
LATENESS_BANDS = (
    ("on_time", None, 60),
    ("minutes", 60, 3600),
    ("hours", 3600, 86400),
    ("days", 86400, None),
)


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Per UTC arrival date, valid messages counted by lateness band.

    `messages` are valid messages with received_at and event_time (one row
    per message). Lateness is received_at minus event_time in milliseconds.
    """
    late_ms = F.unix_millis("received_at") - F.unix_millis("event_time")
    aggs = []
    for name, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (late_ms >= F.lit(lo * 1000))
        if hi is not None:
            cond = cond & (late_ms < F.lit(hi * 1000))
        aggs.append(F.count_if(cond).alias(name))
    return messages.groupBy(F.to_date("received_at").alias("arrival_date")).agg(*aggs)
