"""Jobs that write: the JDBC export, task jobs, the ingest job and the command line."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from clicklens.__main__ import main
from clicklens.plans import ingest_jobs


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_ingest_replaces_only_rerun_dates(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    actions_dir, quarantine_dir = ingest_jobs.ingest_action_log(spark, sf001, out)
    before = spark.read.parquet(actions_dir).count()
    ingest_jobs.ingest_action_log(spark, sf001, out)
    assert spark.read.parquet(actions_dir).count() == before
    assert spark.read.parquet(quarantine_dir).count() > 0


def test_command_line_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["report", "top_categories", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 10
