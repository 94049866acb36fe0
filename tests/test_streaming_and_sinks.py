"""The merge rules, the batch store and the ad-click streaming job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clicklens.sinks.tables import (BatchStore, insert_new_keys, replace_groups, upsert_add,
                                    upsert_replace)
from clicklens.sources.tables import AD_CLICK_LINES
from clicklens.streaming import ad_stream
from clicklens.streaming.ad_stream import AdClickStreamJob, read_ad_stream

EPOCH = int(dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
ARRIVAL = dt.datetime(2026, 3, 2, 10, 0, 5)


def messages(spark, lines, first_id=1):
    rows = [(first_id + i, 0, first_id + i, ARRIVAL, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, AD_CLICK_LINES)


def click(ms_offset, user, ad=1, province="P", city="C"):
    return f"{EPOCH + ms_offset} {province} {city} {user} {ad}"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_merge_rules(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, click_count long")
    new = spark.createDataFrame([("b", 5), ("c", 1)], "k string, click_count long")
    assert as_set(upsert_replace(cur, new, ["k"])) == {("a", 1), ("b", 5), ("c", 1)}
    assert as_set(upsert_add(cur, new, ["k"])) == {("a", 1), ("b", 7), ("c", 1)}
    groups = spark.createDataFrame([("g", 1), ("g", 2), ("h", 1)], "g string, r long")
    rows = spark.createDataFrame([("g", 9)], "g string, r long")
    assert as_set(replace_groups(groups, rows, ["g"])) == {("g", 9), ("h", 1)}
    users = spark.createDataFrame([(1,), (1,)], "user_id long")
    more = spark.createDataFrame([(1,), (2,)], "user_id long")
    assert as_set(insert_new_keys(users, more, ["user_id"])) == {(1,), (2,)}


def test_store_commits_atomically_and_skips_replays(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(1,)], "x long")
    assert store.read("t", "x long").count() == 0
    store.stage("t", df, 0)
    assert store.read("t", "x long").count() == 0
    store.commit(0, ["t"])
    assert store.is_committed(0)
    reopened = BatchStore(spark, store.root)
    assert reopened.read("t", "x long").count() == 1


def test_blacklist_feedback_and_replay(spark):
    root = tempfile.mkdtemp(prefix="ads-")
    blocked = spark.createDataFrame([], "user_id long")
    job = AdClickStreamJob(spark, root, lambda: blocked, threshold=3)
    first = messages(spark, [click(0, 5), click(1, 5), "not a click", click(2, 6)])
    second = messages(spark, [click(3, 5), click(4, 5)], first_id=10)
    job.process_batch(first, 0)
    job.process_batch(second, 1)
    job.process_batch(second, 1)
    counts = {(r.user_id, r.click_count) for r in job.table(ad_stream.USER_COUNTS).collect()}
    assert counts == {(5, 4), (6, 1)}
    assert {r.user_id for r in job.table(ad_stream.BLACKLIST).collect()} == {5}
    stats = {r.click_count for r in job.table(ad_stream.STATS).collect()}
    # User 5's two clicks of batch 0 stay counted; batch 1 is dropped.
    assert stats == {3}
    assert [r.line for r in job.table(ad_stream.QUARANTINE).collect()] == ["not a click"]
    trend = job.table(ad_stream.TREND).collect()
    assert sum(r.click_count for r in trend) == 3


def test_single_batch_equals_batch_report(spark):
    from clicklens.operators import ads
    from clicklens.sources.ad_lines import ad_clicks
    blocked = spark.createDataFrame([(7,)], "user_id long")
    # Made-up click lines: user 7 is pre-listed, user 8 crosses the threshold.
    lines = [click(i, 8) for i in range(3)] + [click(10, 7), click(11, 1, ad=2),
                                               click(11, 1, ad=2)]
    msgs = messages(spark, lines)
    job = AdClickStreamJob(spark, tempfile.mkdtemp(prefix="ads-"), lambda: blocked, threshold=3)
    job.process_batch(msgs, 0)
    clicks = ad_clicks(msgs)
    expected = ads.running_stats(clicks, ads.blacklist(clicks, blocked, 3))
    assert as_set(job.table(ad_stream.STATS)) == as_set(expected)


def _write(spark, folder, name, lines, first_id):
    staging = tempfile.mkdtemp(prefix="stage-")
    messages(spark, lines, first_id).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(folder, name))


def test_restart_from_checkpoint_neither_loses_nor_double_counts(spark):
    run = tempfile.mkdtemp(prefix="restart-")
    source, checkpoint = os.path.join(run, "source"), os.path.join(run, "checkpoint")
    blocked = spark.createDataFrame([], "user_id long")
    first = [click(0, 1), click(1, 1), click(2, 2)]
    later = [click(1, 1), click(3, 1), click(4, 3)]  # click(1, 1) is a redelivery
    _write(spark, source, "a.parquet", first, 1)

    def run_once():
        job = AdClickStreamJob(spark, os.path.join(run, "store"), lambda: blocked, threshold=3)
        reader = read_ad_stream(spark, source, options={"maxFilesPerTrigger": "1"})
        job.start(reader, checkpoint).awaitTermination()
        return job

    run_once()
    _write(spark, source, "b.parquet", later, 100)
    job = run_once()
    counts = {(r.user_id, r.click_count) for r in job.table(ad_stream.USER_COUNTS).collect()}
    assert counts == {(1, 3), (2, 1), (3, 1)}
    assert {r.user_id for r in job.table(ad_stream.BLACKLIST).collect()} == {1}


def test_a_batch_writes_only_its_own_counts(spark):
    root = tempfile.mkdtemp(prefix="ads-")
    blocked = spark.createDataFrame([], "user_id long")
    job = AdClickStreamJob(spark, root, lambda: blocked, threshold=3, ban_from_next_batch=True)
    job.process_batch(messages(spark, [click(i, 5) for i in range(3)] + [click(9, 6)]), 0)
    job.process_batch(messages(spark, [click(20, 6), click(21, 5)], first_id=10), 1)
    added = spark.read.parquet(os.path.join(root, ad_stream.STATS, "batch=1"))
    # User 5 is banned from the batch after the one that lists them.
    assert [r.click_count for r in added.collect()] == [1]
    assert {r.click_count for r in job.table(ad_stream.STATS).collect()} == {5}
    assert [tuple(r)[1:] for r in job.table(ad_stream.PROVINCE_TOP).collect()] == [("P", 1, 1, 5)]
    before = {name: as_set(job.table(name)) for name in ad_stream.SCHEMAS}
    job.compact()
    again = AdClickStreamJob(spark, root, lambda: blocked)
    assert again.store.file_sets(ad_stream.STATS) == 1 and again.store.is_committed(1)
    assert {name: as_set(again.table(name)) for name in ad_stream.SCHEMAS} == before
