"""A small micro-batch leaves few files, whatever the number of shuffle partitions."""

from __future__ import annotations

import datetime as dt

from clicklens.sources.tables import AD_CLICK_LINES
from clicklens.streaming.ad_stream import AdClickStreamJob, read_ad_stream


def test_a_stream_of_small_batches_can_keep_its_state_in_few_partitions(spark, tmp_path):
    # A click made up for this test.
    rows = [(0, 0, 0, dt.datetime(2026, 3, 2), "1772409600000 P C 1 2")]
    spark.createDataFrame(rows, AD_CLICK_LINES).write.parquet(str(tmp_path / "source"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job = AdClickStreamJob(spark, str(tmp_path / "store"), lambda: spark.range(0).withColumnRenamed("id", "user_id"))
    job.start(read_ad_stream(spark, str(tmp_path / "source")), str(tmp_path / "checkpoint"),
              state_partitions=3).awaitTermination()
    assert job.table("ad_stat").count() == 1
    assert sorted(p.name for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
