"""The ad-click streaming job.

Messages are read as a stream (Kafka, or files with the message columns),
de-duplicated by line text in Spark's state store, and handed to one
`foreachBatch` function that per micro-batch

1. sets malformed messages aside in a quarantine,
2. adds the batch's per-user daily counts to `ad_user_click_count`,
3. lists in `ad_blacklist` the pre-listed users (re-read every batch) and every
   user who now reaches the threshold on one ad and day,
4. adds the clicks of unlisted users to `ad_stat` (date, province, city, ad)
   and `ad_click_trend` (minute, ad),
5. ranks the ads of every date and province with new clicks again and stores
   their new `ad_province_top3`,
6. commits all of it under the batch id (see `clicklens.sinks.tables.BatchStore`).

A batch writes only its own counts, so its cost follows its size and not that
of the days it touches; tables are summed when they are read, and `compact`
puts the files of many batches together. Of a stored ranking the newest version
counts. The blacklist is needed whole in every batch, so it is stored whole.

A listed user is dropped from the batch that lists them, or with
`ban_from_next_batch` from the one after it; clicks counted before stay. With
the whole input in one batch the tables equal the batch reports of
`clicklens.operators.ads`. The streaming checkpoint holds the source offsets
and the de-duplication state; committed batches are skipped when replayed, so a
restart neither loses nor double counts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators import ads
from clicklens.sinks.tables import BatchStore
from clicklens.sources.ad_lines import CLICK_COLUMNS, line_is_valid, with_parsed_line
from clicklens.sources.tables import AD_CLICK_LINES
from clicklens.streaming.topic_log import TopicLog

USER_COUNTS = "ad_user_click_count"
BLACKLIST = "ad_blacklist"
STATS = "ad_stat"
PROVINCE_TOP = "ad_province_top3"
TREND = "ad_click_trend"
QUARANTINE = "quarantine"

SCHEMAS = {
    USER_COUNTS: "date date, user_id bigint, ad_id bigint, click_count bigint",
    BLACKLIST: "user_id bigint",
    STATS: "date date, province string, city string, ad_id bigint, click_count bigint",
    TREND: "date date, hour int, minute int, ad_id bigint, click_count bigint",
    PROVINCE_TOP: "date date, province string, rank int, ad_id bigint, click_count bigint, updated_on date, "
                  "version bigint",
    QUARANTINE: "msg_id bigint, topic_partition int, topic_offset bigint, "
                "received_at timestamp, line string",
}

KEYS = {
    USER_COUNTS: ["date", "user_id", "ad_id"],
    STATS: ["date", "province", "city", "ad_id"],
    TREND: ["date", "hour", "minute", "ad_id"],
}


#: Keeps a stream's state on the executors' disks, with only a cache of it in memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Saves what a batch changed in the state, and whole snapshots only now and then.
CHANGED_STATE_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Messages that one task takes on; a smaller batch is counted without any shuffle of its rows.
MESSAGES_PER_TASK = 100_000


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state on disk; a checkpoint stays with what it began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    spark.conf.set(CHANGED_STATE_ONLY, "true")


def read_ad_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Messages as a streaming DataFrame with the `ad_click_lines` columns.

    `fmt="kafka"` reads a topic (`options` carry the servers and topic) and
    maps partition, offset and timestamp; `topic_log` reads a folder written by
    `topic_log.append_messages`, also by offset; any file format reads folders
    of files that already hold the message columns.
    """
    options = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("line"))
    if fmt == TopicLog.name():
        spark.dataSource.register(TopicLog)
        return spark.readStream.format(fmt).options(**options).option("path", source).load()
    reader = spark.readStream.schema(AD_CLICK_LINES).options(**options)
    return reader.format(fmt).load(source)


def at_once(*steps: Callable[[], None]) -> None:
    """Run `steps` at the same time, so that the jobs of a small batch don't wait for each other."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(inheritable_thread_target(s)) for s in steps]:
            step.result()


def dedupe_messages(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drops redelivered valid lines; malformed messages are all kept.

    Without `horizon` the state keeps every line seen (exact). With a
    horizon such as "1 day" Spark keeps lines only that long after their
    arrival, bounding the state for an endless stream.
    """
    valid = line_is_valid("line")
    keyed = messages.withColumn(
        "_dedupe_key",
        F.when(valid, F.col("line")).otherwise(F.concat(F.lit("#"), F.col("msg_id").cast("string"))))
    if horizon is None:
        return keyed.dropDuplicates(["_dedupe_key"]).drop("_dedupe_key")
    return keyed.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(
        ["_dedupe_key"]).drop("_dedupe_key")


class AdClickStreamJob:
    """State and per-batch logic of the ad-click job; see the module docstring."""

    def __init__(self, spark: SparkSession, store_root: str,
                 blocked_users: Callable[[], DataFrame],
                 threshold: int = ads.BLACKLIST_THRESHOLD, top_k: int = 3,
                 ban_from_next_batch: bool = False, compact_after: int = 500):
        self.spark = spark
        self.store = BatchStore(spark, store_root)
        self.blocked_users = blocked_users
        self.threshold = threshold
        self.top_k = top_k
        self.ban_from_next_batch = ban_from_next_batch
        self.compact_after = compact_after

    def table(self, name: str) -> DataFrame:
        """The committed state of result table `name`."""
        if name == PROVINCE_TOP:
            return self.province_top().drop("updated_on")
        rows = self.store.read(name, SCHEMAS[name])
        if name not in KEYS:
            return rows
        return rows.groupBy(*KEYS[name]).agg(F.sum("click_count").alias("click_count"))

    def _newest_rankings(self) -> DataFrame:
        same_group = Window.partitionBy("date", "province")
        return (self.store.read(PROVINCE_TOP, SCHEMAS[PROVINCE_TOP])
                .withColumn("newest", F.max("version").over(same_group)).where("version = newest").drop("newest"))

    def province_top(self) -> DataFrame:
        """The stored top ads of every date and province, and the day of the last batch that counted a click there."""
        return self._newest_rankings().drop("version")

    def _rank_touched(self, batch_id: int, dates: list[dt.date], updated_on: dt.date) -> None:
        """Store new rankings of the dates and provinces that the batch has counted clicks for."""
        added = self.store.staged(STATS, batch_id)
        totals = (self.store.read(STATS, SCHEMAS[STATS]).where(F.col("date").isin(dates))
                  .join(added, ["date", "province"], "left_semi").unionByName(added))
        self.store.stage_rows(PROVINCE_TOP, ads.province_top(ads.province_clicks(totals), self.top_k)
                              .withColumns({"updated_on": F.lit(updated_on).cast("date"),
                                            "version": F.lit(int(batch_id)).cast("bigint")}), batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: update every table for one micro-batch."""
        if self.store.is_committed(batch_id):
            return
        # The state store must be asked once only, however many tables follow.
        held = with_parsed_line(batch).persist()
        view = f"ad_messages_{uuid.uuid4().hex}"
        try:
            # A handful of dates, late clicks included; filters on them skip the files of all others.
            dates, updated_on, messages = held.agg(
                F.collect_set("date"), F.max(F.to_date("received_at")), F.count(F.lit(1))).first()
            # A stream's own session plans without adaptive execution; this job's session, which may have it,
            # sees the batch as a view. So a small batch makes few tasks and files.
            held.coalesce(1 + messages // MESSAGES_PER_TASK).createGlobalTempView(view)
            parsed = self.spark.table(f"global_temp.{view}")
            clicks = parsed.where(F.col("valid")).dropDuplicates(["line"]).select(*CLICK_COLUMNS)
            at_once(
                lambda: self.store.stage_rows(QUARANTINE, parsed.where(~F.col("valid")).select(
                    "msg_id", "topic_partition", "topic_offset", "received_at", "line"), batch_id),
                lambda: self._count_users(clicks, batch_id, dates))
            banned = (self.table(BLACKLIST).unionByName(self._blocked()) if self.ban_from_next_batch
                      else self.store.staged(BLACKLIST, batch_id))

            def count_places() -> None:
                self.store.stage_rows(STATS, ads.running_stats(clicks, banned), batch_id)
                self._rank_touched(batch_id, dates, updated_on)

            at_once(count_places,
                    lambda: self.store.stage_rows(TREND, ads.minute_clicks(clicks, banned), batch_id))
        finally:
            self.spark.catalog.dropGlobalTempView(view)
            held.unpersist()
        self.store.commit(batch_id, [QUARANTINE, USER_COUNTS, BLACKLIST, STATS, TREND, PROVINCE_TOP])
        if self.store.file_sets(STATS) > self.compact_after:
            self.compact()

    def _blocked(self) -> DataFrame:
        return self.blocked_users().select("user_id").where(F.col("user_id").isNotNull())

    def _count_users(self, clicks: DataFrame, batch_id: int, dates: list[dt.date]) -> None:
        """Store the batch's clicks of each user and all users that are listed from now on."""
        self.store.stage_rows(USER_COUNTS, ads.user_daily_clicks(clicks), batch_id)
        counts = (self.store.read(USER_COUNTS, SCHEMAS[USER_COUNTS]).where(F.col("date").isin(dates))
                  .unionByName(self.store.staged(USER_COUNTS, batch_id)))
        offenders = ads.offenders(counts.groupBy(*KEYS[USER_COUNTS]).agg(
            F.sum("click_count").alias("click_count")), self.threshold)
        listed = self.table(BLACKLIST).unionByName(self._blocked()).unionByName(offenders).distinct()
        self.store.stage(BLACKLIST, listed, batch_id)

    def compact(self) -> None:
        """Put the files of all batches together; run it between batches."""
        for name in SCHEMAS:
            self.store.compact(name, self._newest_rankings() if name == PROVINCE_TOP else self.table(name))

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None,
              dedupe_horizon: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
        """Start the streaming query over `messages` (a streaming DataFrame).

        Every batch opens and saves each of the `state_partitions` (by default the session's
        number of shuffle partitions), however few messages it has, so a stream of small
        batches wants few. A checkpoint stays with the number it began with.
        """
        keep_state_on_disk(self.spark)
        writer = dedupe_messages(messages, dedupe_horizon).writeStream.foreachBatch(
            self.process_batch).option("checkpointLocation", checkpoint)
        if processing_time is not None:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        # A query keeps the settings that its session has when it starts.
        held = self.spark.conf.get(SHUFFLE_PARTITIONS)
        try:
            self.spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or held))
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS, held)
