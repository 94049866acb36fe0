"""Approximate reports against exact answers computed on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicklens.plans import session_reports
from clicklens.plans.inputs import actions


def test_daily_active_users_within_tolerance(spark, sf001):
    approx = {r.date: r.active_users for r in
              session_reports.daily_active_users_report(spark, sf001).collect()}
    exact = {r.date: r.n for r in actions(spark, sf001).groupBy("date").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.06 * max(exact[d], 1) for d in exact)


def test_visit_length_quantiles_rank_error(spark, sf001):
    lengths = sorted(r.visit_length for r in
                     session_reports.all_sessions(spark, sf001).select("visit_length").collect())
    n = len(lengths)
    for row in session_reports.visit_length_quantiles_report(spark, sf001).collect():
        below = sum(1 for v in lengths if v < row.visit_length_q)
        upto = sum(1 for v in lengths if v <= row.visit_length_q)
        target = row.q * n
        assert below - 0.01 * n <= target <= upto + 0.01 * n
