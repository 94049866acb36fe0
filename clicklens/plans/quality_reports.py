"""Validation reports of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import quality
from clicklens.plans.inputs import actions, raw_actions, table
from clicklens.sources.actions import distinct_actions, scan_actions

# Date range of the fixed range-scan report.
SCAN_START = "2026-03-09"
SCAN_END = "2026-03-15"


def action_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.action_quality_report(raw_actions(spark, root),
                                         table(spark, root, "user_profiles"),
                                         table(spark, root, "city_dim"))


def ad_line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.ad_line_quality_report(table(spark, root, "ad_click_lines"))


def late_logged_actions_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_logged_actions(actions(spark, root))


def scan_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct actions whose partition date lies in the fixed range, as stored."""
    return distinct_actions(scan_actions(raw_actions(spark, root), SCAN_START, SCAN_END))
