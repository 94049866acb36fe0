"""Reading a topic by offset, landing its clicks, and the stored rankings; all messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F
from clicklens.sources.tables import AD_CLICK_LINES
from clicklens.streaming import ad_stream
from clicklens.streaming.ad_stream import AdClickStreamJob, read_ad_stream
from clicklens.streaming.click_landing import ARCHIVE, ClickLandingJob
from clicklens.streaming.topic_log import TopicLogReader, append_messages

MORNING = dt.datetime(2026, 3, 2, 10)
EPOCH = int(MORNING.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _click(n, user=1, ad=1, province="P", city="C"):
    return f"{EPOCH + n} {province} {city} {user} {ad}"


def _messages(spark, rows, day=0):
    """Rows are (partition, offset, line)."""
    return spark.createDataFrame([(100 * p + o, p, o, MORNING + dt.timedelta(days=day), line) for p, o, line in rows],
                                 AD_CLICK_LINES)


def test_a_stopped_stream_resumes_in_the_middle_of_a_partition(spark):
    run = tempfile.mkdtemp(prefix="topic-")
    topic, seen = os.path.join(run, "topic"), []

    def run_once():
        query = (read_ad_stream(spark, topic, "topic_log").writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(run, "checkpoint"))
                 .foreachBatch(lambda batch, _: seen.append(sorted(map(tuple, batch.collect())))).start())
        query.awaitTermination()

    first = _messages(spark, [(0, o, f"a{o}") for o in range(5)] + [(1, 0, "b0")])
    later = _messages(spark, [(0, o, f"a{o}") for o in range(5, 9)] + [(2, 7, "c7"), (2, 7, "c7 again"), (1, 3, None)])
    for part in (first, later):
        append_messages(part, topic)
        run_once()
    run_once()
    assert [batch for batch in seen if batch] == [sorted(map(tuple, part.collect())) for part in (first, later)]


def test_offsets_cut_files(spark):
    topic = tempfile.mkdtemp(prefix="topic-")
    append_messages(_messages(spark, [(3, o, str(o)) for o in range(10)]), topic)
    reader = TopicLogReader(topic, AD_CLICK_LINES.names)
    assert reader.latestOffset() == {"3": 10}
    parts = reader.partitions({"3": 4}, {"3": 6})
    assert [r for p in parts for b in reader.read(p) for r in b.column("line").to_pylist()] == ["4", "5"]
    assert reader.partitions({"3": 10}, {"3": 10}) == []


def test_every_message_is_landed_once_and_accounted_for(spark):
    store = tempfile.mkdtemp(prefix="landing-")
    first = _messages(spark, [(0, 0, _click(1)), (0, 1, _click(1)), (0, 2, "no click"), (1, 0, _click(1))])
    later = _messages(spark, [(0, 3, _click(1)), (0, 4, _click(2)), (0, 4, None)])
    for batch_id, batch in enumerate((first, later, later)):
        ClickLandingJob(spark, store).process_batch(batch.withColumn("topic", F.lit("web")), min(batch_id, 1))
    job = ClickLandingJob(spark, store)
    assert {tuple(r) for r in job.account().collect()} == {("web", 0, 4, 7 - 1, 2, 2, 2), ("web", 1, 0, 1, 0, 1, 0)}
    assert job.store.read(ARCHIVE, parts=["2026-03-02"]).count() == 3


def test_rankings_are_stored_for_touched_groups_only(spark):
    root = tempfile.mkdtemp(prefix="ads-")
    job = AdClickStreamJob(spark, root, lambda: spark.createDataFrame([], "user_id long"), threshold=50)
    lines = [_click(n, user=n, ad=ad, province=p) for n, (ad, p) in enumerate([(1, "P"), (1, "P"), (2, "P"), (1, "Q")])]
    job.process_batch(_messages(spark, [(0, i, line) for i, line in enumerate(lines)]), 0)
    more = [_click(10 + n, user=n, ad=2, province="P") for n in range(3)]
    job.process_batch(_messages(spark, [(0, 10 + i, line) for i, line in enumerate(more)], day=1), 1)
    written = spark.read.parquet(os.path.join(root, ad_stream.PROVINCE_TOP, "batch=1"))
    assert {r.province for r in written.collect()} == {"P"}
    day = MORNING.date()
    expected = {(day, "P", 1, 2, 4, day + dt.timedelta(days=1)), (day, "P", 2, 1, 2, day + dt.timedelta(days=1)),
                (day, "Q", 1, 1, 1, day)}
    assert {tuple(r) for r in job.province_top().collect()} == expected
    job.compact()
    assert {tuple(r) for r in job.province_top().collect()} == expected
