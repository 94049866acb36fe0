"""User retention, and a daily site report that follows the log as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import visits
from clicklens.plans.inputs import actions, raw_actions
from clicklens.plans.workspace import new_run_folder
from clicklens.sinks.tables import BatchStore
from clicklens.sources.actions import clean_actions

SESSION_DAYS, SITE_DAYS = "session_days", "site_days"
REPORT_COLUMNS = ("session_id", "user_id", "action_time", "search_keyword", "click_product_id",
                  "order_product_ids", "pay_product_ids")


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many act in each later week."""
    return visits.weekly_retention(actions(spark, root, "user_id", "action_time"))


def take_in_partition(store: BatchStore, partition: DataFrame, log_date: str) -> None:
    """Take the raw actions of one date partition of the log into the daily report.

    The partition's counts per day and session are stored, and the days it has
    actions of, late ones included, are reported anew from the counts of all
    partitions. Taking a partition in again replaces what it gave before.
    """
    batch = store.next_batch()
    rows = visits.session_days(clean_actions(partition, REPORT_COLUMNS)).withColumn(
        "log_date", F.lit(log_date))
    before = store.read(SESSION_DAYS, rows.schema, [log_date])
    store.stage_parts(SESSION_DAYS, rows, batch, "log_date", [log_date])
    new = store.staged(SESSION_DAYS, batch)
    days = [r[0] for r in before.select("day").union(new.select("day")).select(
        F.col("day").cast("string")).distinct().collect()]
    others = store.read(SESSION_DAYS, rows.schema).where(
        (F.col("log_date") != log_date) & F.col("day").isin([F.lit(d).cast("date") for d in days]))
    store.stage_parts(SITE_DAYS, visits.site_days(others.unionByName(new)), batch, "day", days)
    store.commit(batch, [SESSION_DAYS, SITE_DAYS])


def daily_site_report(spark: SparkSession, root: str) -> DataFrame:
    """Takes in the log partition by partition, in date order, and returns the stored report."""
    log = raw_actions(spark, root)
    store = BatchStore(spark, new_run_folder(spark, "site-report"))
    dates = sorted(r[0] for r in log.select(F.col("date").cast("string")).distinct().collect())
    for date in dates:
        take_in_partition(store, log.where(F.col("date") == date), date)
    return store.read(SITE_DAYS, visits.site_days(visits.session_days(clean_actions(log, REPORT_COLUMNS))).schema)
