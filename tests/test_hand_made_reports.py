"""Reports on small tables whose answers can be counted by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from clicklens.operators import ads, quality
from clicklens.plans import category_reports
from clicklens.sources.actions import clean_actions
from clicklens.streaming import ad_stream
from clicklens.streaming.ad_stream import AdClickStreamJob
from tests.test_purchases_and_visits import actions, as_set
from tests.test_streaming_and_sinks import click, messages


def test_every_defect_of_the_action_log_is_counted_once_per_action(spark):
    raw = actions(
        spark,
        {"city_id": 1}, {"city_id": 1, "action_id": 0}, {"city_id": 1, "action_id": 0},   # two repeats
        {"action_time": None}, {"action_time": ""}, {"action_time": "2026-03-02T09:00:00"},
        {"date": "2026-03-03"},
        {"user_id": None}, {"user_id": 99}, {"user_id": 99, "city_id": 77},
        {"order_category_ids": "1,,2"}, {"pay_product_ids": "1, 2"}, {"order_product_ids": "x", "pay_category_ids": "y"},
        {"order_category_ids": "1,2"}, {"search_keyword": ""}, {"search_keyword": " "})
    users = spark.createDataFrame([(1,), (1,), (2,)], "user_id long")
    cities = spark.createDataFrame([(1,)], "city_id long")
    assert as_set(quality.action_quality_report(raw, users, cities)) == {
        ("repeated_row", 2), ("bad_time", 3), ("late_partition", 1), ("null_user", 1), ("unknown_user", 2),
        ("unknown_city", 1), ("bad_list_element", 3), ("empty_keyword", 1)}
    assert {r.bad_rows for r in quality.action_quality_report(raw.limit(0), users, cities).collect()} == {0}


def test_late_logged_actions_per_partition(spark):
    acts = clean_actions(actions(
        spark, {}, {"date": "2026-03-03"}, {"date": "2026-03-03", "action_time": "2026-03-01 23:59:59"},
        {"date": "2026-03-01"}))
    assert {(str(r.date), r.late_count, r.max_days_late) for r in quality.late_logged_actions(acts).collect()} == {
        ("2026-03-03", 2, 2)}


def test_edges_of_the_lateness_bands(spark):
    event = dt.datetime(2026, 3, 2, 10, 0)
    late = [-5, 0, 59.999, 60, 3599.999, 3600, 86399.999, 86400]
    rows = spark.createDataFrame([(event, event + dt.timedelta(seconds=s)) for s in late],
                                 "event_time timestamp, received_at timestamp")
    got = {(str(r[0]), *r[1:]) for r in ads.late_arrivals(rows).collect()}
    assert got == {("2026-03-02", 3, 2, 1, 0), ("2026-03-03", 0, 0, 1, 1)}


def test_sessions_leading_several_categories_are_listed_once(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    # Session a leads both categories; b only searches.
    actions(spark, {"session_id": "a", "click_category_id": 1}, {"session_id": "a", "click_category_id": 2},
            {"session_id": "a", "action_id": 1, "click_category_id": 2}, {"session_id": "a"},
            {"session_id": "b", "search_keyword": "kw"}).write.parquet(f"{folder}/visit_actions.parquet")
    rows = category_reports.top_session_details_report(spark, folder).collect()
    assert sorted((r.action_id, r.session_id) for r in rows) == [(0, "a"), (1, "a"), (3, "a")]


def test_stream_ranks_the_ads_of_each_province(spark):
    job = AdClickStreamJob(spark, tempfile.mkdtemp(prefix="ads-"), lambda: spark.createDataFrame([(7,)], "user_id long"))
    job.process_batch(messages(spark, [click(i, 5, ad=ad) for i, ad in enumerate([1, 2, 2, 3, 4])]), 0)
    # User 7 is banned; the new clicks lift ad 4 past the others.
    job.process_batch(messages(spark, [click(10 + i, u, ad=4) for i, u in enumerate([5, 5, 7, 7])], first_id=10), 1)
    rows = job.table(ad_stream.PROVINCE_TOP).collect()
    assert {(r.province, r["rank"], r.ad_id, r.click_count) for r in rows} == {("P", 1, 4, 3), ("P", 2, 2, 2), ("P", 3, 1, 1)}
