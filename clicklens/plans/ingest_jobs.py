"""Ingest jobs: typed, de-duplicated tables plus quarantines of bad rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.inputs import table
from clicklens.plans.workspace import new_run_folder
from clicklens.functions.columns import parse_action_time
from clicklens.sinks.tables import observed_dates, replace_dates
from clicklens.sources.actions import ACTION_COLUMNS, partition_date, typed_actions
from clicklens.sources.ad_lines import malformed_messages, valid_messages

CLICK_INGEST_COLUMNS = ("msg_id", "received_at", "event_time", "date", "province", "city",
                        "user_id", "ad_id")


def ingest_action_log(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Writes the typed action log partitioned by date (one row per action_id
    whose date and time parse) and the raw rows of which either does not to a
    quarantine, by date too. Re-running replaces the dates present in the
    input, in both; quarantined rows without a date are replaced together.
    Each of the two tables takes one scan of the log. Returns their folders."""
    raw = table(spark, root, "visit_actions")
    typed, dates = observed_dates(typed_actions(raw), "date")
    good = typed.where(F.col("action_time").isNotNull() & F.col("date").isNotNull())
    actions_dir = os.path.join(out, "actions")
    quarantine_dir = os.path.join(out, "quarantine")
    replace_dates(good.dropDuplicates(["action_id"]), actions_dir, "date", dates)
    bad = raw.where(parse_action_time("action_time").isNull() | partition_date("date").isNull())
    replace_dates(bad.dropDuplicates(["action_id"]).withColumn("date", partition_date("date")),
                  quarantine_dir, "date", dates)
    return actions_dir, quarantine_dir


def action_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the action log into a new folder and returns the written table."""
    actions_dir, _ = ingest_action_log(spark, root, new_run_folder(spark, "action-log"))
    schema = typed_actions(table(spark, root, "visit_actions")).schema
    return spark.read.schema(schema).parquet(actions_dir).select(*ACTION_COLUMNS)


def ingest_ad_clicks(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Writes typed clicks (one row per valid message) and, to a quarantine,
    the malformed messages with their msg_id.

    Both are partitioned by the day of arrival: clicks arrive late, so a later
    batch has clicks of earlier event dates and must not replace those.
    Re-running replaces the arrival days present in the input."""
    lines = table(spark, root, "ad_click_lines").withColumn(
        "arrival_date", F.to_date("received_at"))
    clicks_dir = os.path.join(out, "clicks")
    quarantine_dir = os.path.join(out, "quarantine")
    observed, arrivals = observed_dates(lines, "arrival_date")
    replace_dates(valid_messages(observed).select(*CLICK_INGEST_COLUMNS, "arrival_date"), clicks_dir,
                  "arrival_date", arrivals)
    replace_dates(malformed_messages(lines).withColumn("arrival_date", F.to_date("received_at")),
                  quarantine_dir, "arrival_date", arrivals)
    return clicks_dir, quarantine_dir


def ad_click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the ad-click messages into a new folder and returns the clicks."""
    clicks_dir, _ = ingest_ad_clicks(spark, root, new_run_folder(spark, "ad-clicks"))
    schema = ("msg_id bigint, received_at timestamp, event_time timestamp, province string, "
              "city string, user_id bigint, ad_id bigint, date date")
    return spark.read.schema(schema).parquet(clicks_dir).select(*CLICK_INGEST_COLUMNS)
