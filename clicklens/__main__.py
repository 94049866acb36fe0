"""Command line: run a report, a task job or the ad-click stream.

    python -m clicklens report top_categories /data/tables --show 10
    python -m clicklens report area_top_products /data/tables --out /data/out/area_top3
    python -m clicklens tasks session /data/tables /data/results/session
    python -m clicklens stream /data/ad-messages /data/ad-store /data/ad-checkpoint \\
        --blocked /data/tables/blocked_users.parquet

The same works under spark-submit; the session picks up the cluster's
settings and `clicklens.session.DEFAULTS` fill in what is unset.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clicklens.plans import (ad_reports, category_reports, page_reports, product_reports,
                             quality_reports, session_reports, task_jobs, task_reports)
from clicklens.session import builder_with_defaults

REPORTS = {
    "category_counts": category_reports.category_counts_report,
    "top_categories": category_reports.top_categories_report,
    "top_sessions": category_reports.top_sessions_report,
    "daily_top_categories": category_reports.daily_top_categories_report,
    "category_conversion": category_reports.category_conversion_report,
    "session_summary": session_reports.session_summary_report,
    "session_stats": session_reports.session_stats_report,
    "visit_length_histogram": session_reports.visit_length_histogram_report,
    "step_length_histogram": session_reports.step_length_histogram_report,
    "session_sample": session_reports.session_sample_report,
    "user_session_stats": session_reports.user_session_stats_report,
    "page_conversion": page_reports.page_conversion_report,
    "daily_page_conversion": page_reports.daily_page_conversion_report,
    "area_top_products": product_reports.area_top_products_report,
    "ad_blacklist": ad_reports.blacklist_report,
    "ad_running_stats": ad_reports.running_stats_report,
    "ad_province_top": ad_reports.province_top_report,
    "ad_click_trend": ad_reports.click_trend_report,
    "ad_late_arrivals": ad_reports.late_arrivals_report,
    "action_quality": quality_reports.action_quality_report,
    "ad_line_quality": quality_reports.ad_line_quality_report,
    "task_params": task_reports.task_params_report,
}

TASK_JOBS = {
    "session": task_jobs.run_session_tasks,
    "page": task_jobs.run_page_tasks,
    "product": task_jobs.run_product_tasks,
}


def _spark() -> SparkSession:
    builder = SparkSession.builder.appName("clicklens")
    existing = SparkSession.getActiveSession()
    if existing is not None:
        return existing
    return builder_with_defaults(builder).getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clicklens")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run one report")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("tables", help="folder holding <table>.parquet inputs")
    report.add_argument("--out", help="write the result as parquet here")
    report.add_argument("--show", type=int, default=20, help="rows to print without --out")

    tasks = sub.add_parser("tasks", help="run every runnable task of a type")
    tasks.add_argument("type", choices=sorted(TASK_JOBS))
    tasks.add_argument("tables")
    tasks.add_argument("store", help="folder of the result tables")
    tasks.add_argument("--task-id", type=int, action="append", help="only these tasks")

    stream = sub.add_parser("stream", help="run the ad-click streaming job")
    stream.add_argument("source", help="folder of message files, or Kafka servers with --topic")
    stream.add_argument("store")
    stream.add_argument("checkpoint")
    stream.add_argument("--blocked", required=True, help="parquet of pre-listed users")
    stream.add_argument("--topic", help="read this Kafka topic from the servers in source")
    stream.add_argument("--every", default="5 seconds", help="micro-batch interval")
    stream.add_argument("--dedupe-horizon", help="forget lines this long after they arrived, e.g. '2 days'")
    stream.add_argument("--once", action="store_true", help="process what is there, then stop")

    args = parser.parse_args(argv)
    spark = _spark()
    if args.command == "report":
        df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "tasks":
        TASK_JOBS[args.type](spark, args.tables, args.store, args.task_id)
    else:
        from clicklens.streaming.ad_stream import AdClickStreamJob, read_ad_stream
        job = AdClickStreamJob(spark, args.store, lambda: spark.read.parquet(args.blocked))
        if args.topic:
            messages = read_ad_stream(spark, args.source, fmt="kafka", options={
                "kafka.bootstrap.servers": args.source, "subscribe": args.topic,
                "startingOffsets": "earliest"})
        else:
            messages = read_ad_stream(spark, args.source)
        query = job.start(messages, args.checkpoint, available_now=args.once,
                          processing_time=None if args.once else args.every,
                          dedupe_horizon=args.dedupe_horizon)
        query.awaitTermination()


if __name__ == "__main__":
    main()
