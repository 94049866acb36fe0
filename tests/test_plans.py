"""Plan shape: filters reach the scan, columns are pruned, no Python in hot paths."""

from __future__ import annotations

from clicklens.plans import category_reports, page_reports, quality_reports, session_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(quality_reports.scan_range_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-09)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(category_reports.category_counts_report(spark, sf001))
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "search_keyword" not in schema and "city_id" not in schema


def test_reports_use_no_python_udfs(spark, sf001):
    for df in (category_reports.top_sessions_report(spark, sf001),
               session_reports.session_stats_report(spark, sf001),
               page_reports.page_conversion_report(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def scans_run(df) -> int:
    """Scans that a run of `df` made; a reused shuffle does not scan again."""
    df = df.select("*")
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    return plan.toString().split("== Initial Plan ==")[0].count("FileScan")


def test_reports_scan_the_log_once(spark, sf001):
    for report in (category_reports.top_sessions_report, page_reports.page_conversion_report,
                   page_reports.page_hops_report):
        assert scans_run(report(spark, sf001)) == 1, report.__name__
