"""Event-time streaming aggregates with a late-data limit.

Counts are kept per UTC event day in Spark's state store. The watermark
trails the largest event time seen in earlier batches; a click whose day
has already closed behind the watermark is dropped as too late, and the
state of closed days is evicted, so the state stays bounded however long
the stream runs. Each batch adds its changed counts to a `BatchStore` table,
which is read as the latest count of every (date, user, ad).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sinks.tables import BatchStore
from clicklens.sources.ad_lines import with_parsed_line

DAILY_COUNTS = "ad_user_daily_clicks"
DAILY_SCHEMA = "date date, user_id bigint, ad_id bigint, click_count bigint"


def daily_user_clicks_stream(messages: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Streaming counts per (UTC day, user_id, ad_id) of distinct valid lines."""
    parsed = with_parsed_line(messages.select("line")).where(F.col("valid"))
    watermarked = parsed.withWatermark("event_time", watermark)
    # A line's event time is part of the line, so keying the de-duplication
    # on both lets Spark evict a line's state once its time is behind the
    # watermark.
    distinct_clicks = watermarked.dropDuplicates(["line", "event_time"])
    return distinct_clicks.groupBy(F.window("event_time", "1 day").alias("day"), "user_id",
                                   "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


class DailyUserClicksJob:
    """Runs `daily_user_clicks_stream` into a replay-safe table."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = BatchStore(spark, store_root)

    def table(self) -> DataFrame:
        """The current count of every key: counts only grow, so it is the largest."""
        return self.store.read(DAILY_COUNTS, DAILY_SCHEMA).groupBy("date", "user_id", "ad_id").agg(
            F.max("click_count").alias("click_count"))

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        rows = changed.select(F.to_date(F.col("day.start")).alias("date"), "user_id", "ad_id",
                              "click_count")
        self.store.stage_rows(DAILY_COUNTS, rows, batch_id)
        self.store.commit(batch_id, [DAILY_COUNTS])

    def compact(self) -> None:
        """Replace the files of all batches by one; run it between batches."""
        self.store.compact(DAILY_COUNTS, self.table())

    def start(self, messages: DataFrame, checkpoint: str, watermark: str = "2 hours",
              available_now: bool = True) -> StreamingQuery:
        writer = daily_user_clicks_stream(messages, watermark).writeStream.outputMode(
            "update").foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
