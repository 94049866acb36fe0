"""A folder of ad messages that is read like a topic: as a stream with an offset for each partition.

`append_messages` lands messages in one folder per topic partition, in files
sorted by offset. The stream source `topic_log` keeps in its checkpoint the next
offset of every partition, so a restarted query resumes in the middle of a
partition, wherever it stopped. File footers tell which offsets a file holds;
only files with unread ones are opened, one task for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from clicklens.sources.tables import AD_CLICK_LINES

FOLDER = "topic_partition="
# Bytes of a column and rows that a task holds while it reads a file.
READ_BUFFER, READ_ROWS = 1 << 20, 16_384


def append_messages(messages: DataFrame, path: str) -> None:
    """Add `messages` (columns of `ad_click_lines`) to the log at `path`.

    Offsets of a partition must lie above those it already has. The files of
    one call appear one by one, so append between two runs of a reading query.
    """
    (messages.repartitionByRange("topic_partition", "topic_offset")
     .sortWithinPartitions("topic_partition", "topic_offset")
     .write.mode("append").partitionBy("topic_partition").parquet(path))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), path


@dataclass
class Segment(InputPartition):
    """The offsets from `start` up to `end` (not included) of one file."""

    file: str
    topic_partition: int
    start: int
    end: int


class TopicLogReader(DataSourceStreamReader):
    """Offsets are a map from topic partition to the next offset; a partition that it lacks begins at 0."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.files: dict[str, Segment] = {}

    def _segments(self) -> list[Segment]:
        """What each file holds; a footer is read once."""
        store, folder = _opened(self.path)
        for found in store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True)):
            place = found.path.rpartition(FOLDER)[2].split("/")[0]
            if found.path in self.files or not found.base_name.endswith(".parquet") or not place.isdigit():
                continue
            with store.open_input_file(found.path) as source:
                footer = pq.ParquetFile(source).metadata
            column = footer.schema.names.index("topic_offset")
            held = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
            if held:
                self.files[found.path] = Segment(found.path, int(place), min(h.min for h in held),
                                                 max(h.max for h in held) + 1)
        return list(self.files.values())

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        latest: dict[str, int] = {}
        for segment in self._segments():
            place = str(segment.topic_partition)
            latest[place] = max(latest.get(place, 0), segment.end)
        return latest

    def partitions(self, start: dict, end: dict) -> list[Segment]:
        unread = []
        for held in self._segments():
            place = str(held.topic_partition)
            first, last = max(held.start, start.get(place, 0)), min(held.end, end.get(place, 0))
            if first < last:
                unread.append(Segment(held.file, held.topic_partition, first, last))
        return unread

    def read(self, partition: Segment) -> Iterator[pa.RecordBatch]:
        store, _ = _opened(self.path)
        with store.open_input_file(partition.file) as source:
            # With a buffer size, columns are read piece by piece; without it, a row group's are held whole.
            rows = pq.ParquetFile(source, coerce_int96_timestamp_unit="us", buffer_size=READ_BUFFER)
            for batch in rows.iter_batches(batch_size=READ_ROWS):
                offset = batch.column("topic_offset")
                batch = batch.filter(pc.and_(pc.greater_equal(offset, partition.start), pc.less(offset, partition.end)))
                if batch.num_rows:
                    column = {c: batch.column(c) for c in batch.schema.names} | {
                        "topic_partition": pa.array([partition.topic_partition] * batch.num_rows, pa.int32()),
                        "received_at": batch.column("received_at").cast(pa.timestamp("us", "UTC"))}
                    yield pa.RecordBatch.from_arrays([column[c] for c in self.columns], self.columns)


class TopicLog(DataSource):
    """The stream source; its option `path` names the folder of the log."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> StructType:
        return AD_CLICK_LINES

    def streamReader(self, schema: StructType) -> TopicLogReader:
        return TopicLogReader(self.options["path"], schema.names)
