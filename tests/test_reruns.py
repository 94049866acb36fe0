"""Jobs run twice with different input: nothing is lost, kept or doubled.

The rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clicklens.functions.columns import product_status
from clicklens.operators.approx import approx_distinct_per
from clicklens.plans import ingest_jobs
from clicklens.sinks.tables import replace_groups
from clicklens.sources.ad_lines import with_parsed_line


def _folder_with(spark, name, rows):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_ingesting_one_date_again_keeps_the_quarantine_of_others(spark, sf001):
    actions = spark.read.parquet(f"{sf001}/visit_actions.parquet").where("date <= '2026-03-04'")
    out = tempfile.mkdtemp(prefix="ingest-")
    good, bad = ingest_jobs.ingest_action_log(spark, _folder_with(spark, "visit_actions", actions), out)
    count = lambda path: {str(r.date): r["count"] for r in
                          spark.read.parquet(path).groupBy("date").count().collect()}
    before, before_bad = count(good), count(bad)
    assert before_bad
    day = min(before_bad)
    # The same day again, now without its unreadable times.
    clean = actions.where((F.col("date") == day) & F.col("action_time").rlike(r"^\d{4}-\d\d-\d\d \d"))
    ingest_jobs.ingest_action_log(spark, _folder_with(spark, "visit_actions", clean), out)
    assert count(good) == before
    assert count(bad) == {d: n for d, n in before_bad.items() if d != day}


def test_ingesting_later_messages_keeps_earlier_clicks(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/ad_click_lines.parquet")
    whole = [spark.read.parquet(p).count() for p in ingest_jobs.ingest_ad_clicks(
        spark, _folder_with(spark, "ad_click_lines", lines), tempfile.mkdtemp(prefix="ingest-"))]
    out = tempfile.mkdtemp(prefix="ingest-")
    for half in (F.to_date("received_at") < "2026-03-12", F.to_date("received_at") >= "2026-03-12"):
        paths = ingest_jobs.ingest_ad_clicks(spark, _folder_with(spark, "ad_click_lines", lines.where(half)), out)
    assert [spark.read.parquet(p).count() for p in paths] == whole


def test_a_task_without_rows_loses_its_old_ones(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "task_id bigint, name string")
    ran = spark.createDataFrame([(1,)], "task_id bigint")
    assert [r.task_id for r in replace_groups(stored, stored.limit(0), ["task_id"], ran).collect()] == [2]


def test_epochs_no_date_can_hold_and_trailing_newlines_are_malformed(spark):
    lines = ["1772841600000 p c 1 2", "1772841600000000 p c 1 2", "9223372036854775807 p c 1 2",
             "1772841600000 p c 1 2\n"]
    rows = with_parsed_line(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.valid for r in rows] == [True, False, False, False]


def test_product_status_takes_only_zero_in_valid_json(spark):
    texts = ['{"product_status": 0}', '{"product_status": "0"}', '{"product_status": "0.0"}',
             '{"product_status": " 0"}', '{"product_status": 0} junk', '{"product_status": false}', '"0"', None]
    rows = spark.createDataFrame([(x,) for x in texts], "info string").select(product_status("info").alias("s"))
    assert [r.s == "Self" for r in rows.collect()] == [True, True] + [False] * 6


def test_distinct_counts_of_small_and_large_groups(spark):
    rows = spark.range(150_005).select(F.when(F.col("id") < 5, "small").otherwise("large").alias("g"), "id")
    counts = {r.g: r.n for r in approx_distinct_per(rows, ["g"], "id", "n").collect()}
    assert counts["small"] == 5 and abs(counts["large"] - 150_000) < 3_000
