"""Land the messages of several ad-click topics in one click archive, exactly once.

Each micro-batch adds the clicks that the archive lacks to their date's part,
sets malformed messages aside and counts what it read, all in one commit under
the batch id. So every message is accounted for, however often the job stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.sinks.tables import BatchStore
from clicklens.sources.ad_lines import with_parsed_line

ARCHIVE, QUARANTINE, READ = "click_archive", "quarantine", "messages_read"
SOURCE = ["topic", "topic_partition"]
SCHEMAS = {
    ARCHIVE: "topic string, topic_partition int, line string, event_time timestamp, date date, province string, city string, "
             "user_id bigint, ad_id bigint",
    READ: "topic string, topic_partition int, last_offset bigint, message_count bigint, malformed_count bigint, "
          "click_count bigint",
}
ARCHIVE_COLUMNS = [c.split()[0] for c in SCHEMAS[ARCHIVE].split(", ")]


class ClickLandingJob:
    """Keeps the archive under `store_root`; each topic partition has every distinct line once."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.store = BatchStore(spark, store_root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch; a batch that is already committed changes nothing."""
        if self.store.is_committed(batch_id):
            return
        parsed = with_parsed_line(batch).persist()
        try:
            self.store.stage_rows(QUARANTINE, parsed.where("not valid").select(*batch.columns), batch_id)
            clicks = parsed.where("valid").select(*ARCHIVE_COLUMNS).dropDuplicates([*SOURCE, "line"])
            # A handful of dates, late clicks included; other parts of the archive are not read.
            dates = [str(r.date) for r in clicks.select("date").distinct().collect()]
            known = self.store.read(ARCHIVE, SCHEMAS[ARCHIVE], parts=dates).select(*SOURCE, "line")
            self.store.stage_rows(ARCHIVE, clicks.join(known, [*SOURCE, "line"], "left_anti").select(*ARCHIVE_COLUMNS),
                                  batch_id, part_by="date")
            landed = self.store.staged(ARCHIVE, batch_id).groupBy(*SOURCE).agg(F.count("*").alias("click_count"))
            read = parsed.groupBy(*SOURCE).agg(
                F.max("topic_offset").alias("last_offset"), F.count("*").alias("message_count"),
                F.count_if(~F.col("valid")).alias("malformed_count"))
            self.store.stage_rows(READ, read.join(landed, SOURCE, "left").na.fill(0, ["click_count"]), batch_id)
        finally:
            parsed.unpersist()
        self.store.commit(batch_id, [QUARANTINE, ARCHIVE, READ])

    def account(self) -> DataFrame:
        """For each topic partition: its last offset, and its messages by what became of them."""
        counts = ["message_count", "malformed_count", "click_count"]
        return (self.store.read(READ, SCHEMAS[READ]).groupBy(*SOURCE)
                .agg(F.max("last_offset").alias("last_offset"), *(F.sum(c).alias(c) for c in counts))
                .withColumn("repeated_count", F.col("message_count") - F.col("malformed_count") - F.col("click_count")))

    def start(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Land what has arrived of `messages`, a stream with the message columns and `topic`."""
        return (messages.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
