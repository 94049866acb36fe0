"""Loading the inputs of a report from a table folder.

Every report of `clicklens.plans` takes the SparkSession and the folder that
holds the tables (one `<name>.parquet` per table) and returns a DataFrame
without running it. Times are interpreted in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.actions import clean_actions
from clicklens.sources.ad_lines import ad_clicks
from clicklens.sources.tables import read_table


def use_utc(spark: SparkSession) -> None:
    """Dates, hours and minutes of the reports are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def raw_actions(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "visit_actions")


def actions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per action_id with a parseable time; only `columns`, if given (see `clean_actions`)."""
    return clean_actions(raw_actions(spark, root), columns or None)


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """One typed ad click per distinct valid message line."""
    return ad_clicks(table(spark, root, "ad_click_lines"))
