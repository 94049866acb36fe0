"""Page-flow reports over the whole action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import flows, funnel
from clicklens.plans.inputs import actions
from clicklens.plans.workspace import new_run_folder

# The page flow the fixed reports follow.
DEFAULT_FLOW = (1, 2, 3, 4, 5)


def page_actions(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """Actions with the columns that page flows need."""
    return actions(spark, root, "session_id", "action_time", "page_id", *more)


def page_hops_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.page_hops(page_actions(spark, root))


def page_hop_counts_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.hop_counts(funnel.page_hops(page_actions(spark, root)))


def page_views_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.page_views(actions(spark, root, "page_id"))


def page_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.flow_conversion(page_actions(spark, root), DEFAULT_FLOW)


def conversion_report_text(spark: SparkSession, root: str) -> DataFrame:
    return funnel.conversion_report(page_conversion_report(spark, root))


def daily_page_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    return funnel.daily_flow_conversion(page_actions(spark, root, "date"), DEFAULT_FLOW)


def frequent_page_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows found in at least 1% of all sessions: candidates for page-conversion tasks."""
    return flows.frequent_flows(page_actions(spark, root), new_run_folder(spark, "page-flows"))
