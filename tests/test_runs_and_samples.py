"""Page steps per date, the mergeable session sample, and writes that touch only what changed."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from clicklens.operators import sessions
from clicklens.plans import ingest_jobs, session_reports
from tests.test_plans import scans_run

ACTION = ("action_id bigint, date date, session_id string, action_time timestamp, page_id bigint")
DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4)]


def test_sample_fills_every_quota_with_the_lowest_hashes(spark):
    """Against the quotas computed apart, with hours of one session up to a very busy one."""
    draw = random.Random(3)
    rows = [(f"{draw.getrandbits(64):x}", dt.datetime(2026, 3, d, h, draw.randrange(60)))
            for d, h, count in ((2, 0, 1), (2, 5, 900), (2, 6, 90), (3, 5, 7), (4, 1, 1), (4, 2, 1), (4, 3, 1))
            for _ in range(count)]
    table = spark.createDataFrame(rows, "session_id string, start_time timestamp").withColumn("task_id", F.lit(1))
    for n, keys in ((0, ()), (2, ()), (30, ()), (30, ("task_id",)), (5000, ())):
        quotas = {(r.start_date, r.start_hour): r.quota for r in sessions.sample_quotas(table, n, keys).collect()}
        ranked = {}
        for r in table.select("session_id", "start_time", F.xxhash64(F.lit(0), "session_id").alias("h")).collect():
            ranked.setdefault((r.start_time.date(), r.start_time.hour), []).append((r.h, r.session_id))
        expected = {s for hour, found in ranked.items() for _, s in sorted(found)[:quotas[hour]]}
        drawn = [r.session_id for r in sessions.sample_sessions(table, n, keys=keys).collect()]
        assert len(drawn) == len(set(drawn)) and set(drawn) == expected


def test_sample_scans_the_log_once(spark, sf001):
    assert scans_run(session_reports.session_sample_report(spark, sf001)) == 1


def files_under(path: str) -> set[str]:
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_rows_without_a_readable_date_go_to_the_quarantine(spark, odd_dir, tmp_path):
    """Made-up log: a good row, a bad time, a bad date; the table stays readable after a re-run."""
    log = spark.read.parquet(os.path.join(odd_dir, "visit_actions.parquet")).where("action_time is not null").limit(1)
    made = [log.withColumns({"action_id": F.lit(i).cast("bigint"), "date": F.lit(day), "action_time": F.lit(time)})
            for i, day, time in ((1, "2026-03-02", "2026-03-02 1:00:00"), (2, "2026-03-03", "soon"),
                                 (3, "yesterday", "2026-03-02 1:00:00"))]
    root = str(tmp_path / "tables")
    made[0].union(made[1]).union(made[2]).write.parquet(os.path.join(root, "visit_actions.parquet"))
    for _ in range(2):
        good, bad = ingest_jobs.ingest_action_log(spark, root, str(tmp_path / "out"))
        assert [r.action_id for r in spark.read.parquet(good).collect()] == [1]
        assert sorted((r.action_id, r.date) for r in spark.read.parquet(bad).collect()) == [
            (2, dt.date(2026, 3, 3)), (3, None)]
