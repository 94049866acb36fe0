"""The user action log: cleaning, typing and date-range scans.

The raw log is delivered with repeats (a re-delivered row repeats its
action_id with every other column equal), with unparsable times and with
comma-separated id lists. Every analysis starts from `clean_actions`, which
keeps one row per action_id whose time parses, and types the date and time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import parse_action_time, parse_id_list

ID_LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

# Column order of a typed action row.
ACTION_COLUMNS = (
    "action_id", "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", *ID_LIST_COLUMNS, "city_id",
)


def partition_date(c: str = "date"):
    """The `yyyy-MM-dd` partition string as a date; null when malformed."""
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def _date_of(raw: DataFrame):
    """The date column as a date: used as is when the table already stores a
    date (e.g. the ingested, date-partitioned log, where a join on it can
    prune partitions), parsed from text otherwise."""
    if dict(raw.dtypes).get("date") == "date":
        return F.col("date")
    return partition_date("date")


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Adds `ts`, the parsed action time (null when it does not parse)."""
    return raw.withColumn("ts", parse_action_time("action_time"))


def clean_actions(raw: DataFrame, columns: Sequence[str] | None = None, by: str | None = None) -> DataFrame:
    """One row per action_id whose action_time parses, with typed date and time.

    Rows of one action_id are copies. With `columns`, those a caller needs
    besides action_id, whole rows are compared, which Spark does by hashing;
    without it, one row per action_id is picked, which takes a sort. `by` names
    one of `columns` that brings rows together, so that grouping by it (and by
    more keys) doesn't shuffle them again.

    The id lists stay as the comma-separated strings they were logged as;
    `parse_id_list` turns them into arrays where a job needs the elements.
    The time filter runs before the de-duplication so that rows which are
    dropped anyway are never shuffled. De-duplicating on action_id hashes a
    unique key, so it spreads evenly even when one user or session is hot.
    """
    parsed = with_parsed_time(raw).where(F.col("ts").isNotNull())
    if columns is not None:
        typed = {"date": _date_of(raw).alias("date"), "action_time": F.col("ts").alias("action_time")}
        rows = parsed.select("action_id", *[typed.get(c, F.col(c)) for c in columns])
        return (rows if by is None else rows.repartition(by)).distinct()
    deduped = parsed.dropDuplicates(["action_id"])
    return deduped.select(
        "action_id",
        _date_of(raw).alias("date"),
        "user_id", "session_id", "page_id",
        F.col("ts").alias("action_time"),
        "search_keyword", "click_category_id", "click_product_id",
        *ID_LIST_COLUMNS,
        "city_id",
    )


def typed_actions(raw: DataFrame) -> DataFrame:
    """Typed rows of the log as it should be stored: id lists become arrays of
    bigint and an empty keyword becomes null. Rows are not de-duplicated and
    unparsable times are kept as null, so callers can route them."""
    return raw.select(
        "action_id",
        partition_date("date").alias("date"),
        "user_id", "session_id", "page_id",
        parse_action_time("action_time").alias("action_time"),
        F.nullif(F.col("search_keyword"), F.lit("")).alias("search_keyword"),
        "click_category_id", "click_product_id",
        *[parse_id_list(c).alias(c) for c in ID_LIST_COLUMNS],
        "city_id",
    )


def _as_date_string(d: dt.date | str) -> str:
    if isinstance(d, dt.date):
        return d.isoformat()
    return dt.date.fromisoformat(str(d).strip()).isoformat()


def scan_actions(raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Raw actions whose partition date lies in [start, end], both inclusive.

    The comparison on the `yyyy-MM-dd` string reaches the parquet scan as a
    pushed filter (and prunes partitions of a date-partitioned table); the
    date comparison after it keeps the result exact for malformed strings.
    """
    lo, hi = _as_date_string(start), _as_date_string(end)
    if dict(raw.dtypes).get("date") == "date":
        return raw.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    day = partition_date("date")
    return raw.where(
        (F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi))
        & (day >= F.lit(lo).cast("date")) & (day <= F.lit(hi).cast("date"))
    )


def distinct_actions(raw: DataFrame) -> DataFrame:
    """One raw row per action_id, all columns as stored."""
    return raw.dropDuplicates(["action_id"])
