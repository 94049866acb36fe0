"""Validation reports of the raw inputs: how many rows carry each defect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import parse_action_time
from clicklens.sources.actions import ID_LIST_COLUMNS, partition_date
from clicklens.sources.ad_lines import parse_messages

# A well-formed id list element: an optionally signed integer, no padding.
_CLEAN_ELEMENT = r"^-?[0-9]+$"


def _report(row: DataFrame, checks: list[str]) -> DataFrame:
    """Turns a one-row frame of counts into (check, bad_rows) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("bad_rows"))
                      for c in checks])
    return row.select(F.inline(pairs))


def _bad_list(c: str):
    elements = F.split(F.col(c), ",")
    return F.coalesce(F.exists(elements, lambda x: ~x.rlike(_CLEAN_ELEMENT)), F.lit(False))


ACTION_CHECKS = ("repeated_row", "bad_time", "late_partition", "null_user", "unknown_user",
                 "unknown_city", "bad_list_element", "empty_keyword")


def action_quality_report(raw: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """(check, bad_rows) for every defect of the raw action log.

    Repeats are counted once under repeated_row; every other check looks at
    one row per action_id. Defects are counted per user and city before these
    are looked up, so a very active user is a few rows in the joins.
    """
    ts = parse_action_time("action_time")
    bad_list = F.lit(False)
    for c in ID_LIST_COLUMNS:
        bad_list = bad_list | _bad_list(c)
    defects = {
        "bad_time": ts.isNull(),
        "late_partition": ts.isNotNull() & (F.to_date(ts) != partition_date("date")),
        "null_user": F.col("user_id").isNull(),
        "bad_list_element": bad_list,
        "empty_keyword": F.col("search_keyword") == F.lit(""),
    }
    once = (raw.select("action_id", "user_id", "city_id", *(found.alias(c) for c, found in defects.items()))
            .groupBy("action_id")
            .agg(F.count(F.lit(1)).alias("copies"), *(F.first(c).alias(c) for c in ("user_id", "city_id", *defects))))
    counts = once.groupBy("user_id", "city_id").agg(
        F.count(F.lit(1)).alias("actions"), F.sum(F.col("copies") - 1).alias("repeated_row"),
        *(F.count_if(c).alias(c) for c in defects))
    user_ids = users.select("user_id", F.lit(True).alias("_known_user")).distinct()
    city_ids = cities.select("city_id", F.lit(True).alias("_known_city")).distinct()

    def unknown(key: str, known: str):
        return F.sum(F.when(F.col(key).isNotNull() & F.col(known).isNull(), F.col("actions")).otherwise(0))

    totals = counts.join(user_ids, "user_id", "left").join(city_ids, "city_id", "left").agg(
        *(F.sum(c).alias(c) for c in ("repeated_row", *defects)),
        unknown("user_id", "_known_user").alias("unknown_user"),
        unknown("city_id", "_known_city").alias("unknown_city"))
    return _report(totals.na.fill(0), list(ACTION_CHECKS))


AD_LINE_CHECKS = ("malformed", "redelivered", "late_hour")


def ad_line_quality_report(lines: DataFrame) -> DataFrame:
    """(check, bad_rows): malformed lines, redelivered copies of valid lines,
    and valid messages received an hour or more after their event time."""
    parsed = parse_messages(lines)
    late = (F.unix_millis("received_at") - F.unix_millis("event_time")) >= F.lit(3600 * 1000)
    counts = parsed.agg(
        F.count_if(~F.col("valid")).alias("malformed"),
        F.count_if(F.col("valid")).alias("valid_messages"),
        F.count_distinct(F.when(F.col("valid"), F.col("line"))).alias("valid_lines"),
        F.count_if(F.col("valid") & late).alias("late_hour"),
    ).select("malformed",
             (F.col("valid_messages") - F.col("valid_lines")).alias("redelivered"),
             "late_hour")
    return _report(counts, list(AD_LINE_CHECKS))


def late_logged_actions(actions: DataFrame) -> DataFrame:
    """Per partition date: actions whose time falls on an earlier UTC day, and
    the largest difference in days."""
    days_late = F.datediff(F.col("date"), F.to_date("action_time"))
    return actions.where(days_late > 0).groupBy("date").agg(
        F.count(F.lit(1)).alias("late_count"),
        F.max(days_late).cast("int").alias("max_days_late"))
