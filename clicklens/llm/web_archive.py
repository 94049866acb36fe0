"""Write pages as WARC archives and read them back, piece by piece.

Both sides handle a table of chunks: a record's payload is several rows of
record id, chunk number and bytes. Digests are carried from chunk to chunk, so
neither the writer nor the reader ever holds a whole record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clicklens.llm.frames import shared_files, small_side, stored
from clicklens.plans.workspace import new_run_folder

#: Payload bytes of one row.
CHUNK_BYTES = 16 << 10
#: Compressed bytes read from an archive at once.
READ_BYTES = 1 << 18

_RECORD_ID = "urn:clicklens:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNK_COLUMNS = ("page_id bigint, record_type string, refers_to bigint, chunk_no int, chunk binary, "
                  "payload_bytes bigint, payload_digest string, is_last boolean")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record_head(row: dict) -> bytes:
    """The WARC header of a page's record and the HTTP header it begins with."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"] or "about:blank")
    revisit = row["refers_to"] is not None
    length = len(_HTTP_HEAD) + (0 if revisit else row["payload_bytes"])
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_RECORD_ID}{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {row['date']}", f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        # An extension field: a revisit has no payload of its own to measure.
        f"Payload-Length: {row['payload_bytes']}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    if revisit:
        fields += [f"WARC-Refers-To: <{_RECORD_ID}{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + _HTTP_HEAD


def _writer(folder: str):
    """Writes the chunk rows of a task to one archive with a gzip member for each record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes another file; only files that are reported count.
        path, records, out, member, sha1 = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None, None, None
        for batch in batches:
            chunks = batch.column("chunk")
            for row, chunk in zip(batch.drop_columns(["chunk"]).to_pylist(), chunks):
                if out is None:
                    store, name = shared_files(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name, compression=None)
                if row["chunk_no"] == 0:
                    member, sha1, records = zlib.compressobj(6, wbits=31), hashlib.sha1(), records + 1
                    out.write(member.compress(_record_head(row)))
                chunk = chunk.as_py() or b""
                sha1.update(chunk)
                if row["refers_to"] is None:
                    out.write(member.compress(chunk))
                if row["chunk_no"] == row["last_chunk"]:
                    if sha1.hexdigest() != row["digest"]:
                        raise ValueError(f"the chunks of page {row['page_id']} are not its payload")
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])
    return write


def written_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z",
                     least_revisit_bytes: int = 0) -> DataFrame:
    """Write a WARC record for each row of `pages` (page_id, url, html); returns path and records of each file.

    The payload is the html in UTF-8; null is empty. Of the pages with equal
    payloads of at least `least_revisit_bytes`, the one with the smallest
    page_id is a response record and the others are revisit records that refer
    to it. Rows that repeat that page_id are responses too; a row without
    page_id never is what others refer to. Other columns are ignored.

    `folder` is one that all executors reach, by default a new one in the work
    folder. Lost tasks are repeated and leave at most a file that is not listed.
    """
    folder = folder or new_run_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.sha1(payload).alias("digest"))
    first = stored(rows.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1")
                   .select("digest", "first_id"), "repeated-payloads")
    last = F.floor(F.greatest(F.col("payload_bytes") - 1, F.lit(0)) / CHUNK_BYTES).cast("int")
    # Each chunk is cut when its row is made: there is never a second copy of a payload.
    table = (rows.join(small_side(first), "digest", "left")
             .select("page_id", "url", "digest", "payload_bytes", F.lit(date).alias("date"),
                     F.when(F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull()),
                            F.col("first_id")).alias("refers_to"), last.alias("last_chunk"), "payload")
             .select("*", F.explode(F.sequence(F.lit(0), "last_chunk")).alias("chunk_no"))
             .withColumn("chunk", F.substring("payload", F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
             .drop("payload"))
    return stored(table.mapInArrow(_writer(folder), "path string, records bigint"), "archive-list")


class _ArchiveStream:
    """The uncompressed bytes of an archive, a bounded part at a time."""

    def __init__(self, path: str):
        store, name = shared_files(path)
        self.file = store.open_input_stream(name, compression=None)
        self.member, self.raw, self.ready = zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        """Add to `ready`; false at the end."""
        while True:
            if self.member.eof:
                self.raw, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
            self.raw = self.raw or self.file.read(READ_BYTES)
            if not self.raw:
                return False
            part = self.member.decompress(self.raw, READ_BYTES)
            self.raw = self.member.unconsumed_tail
            if part:
                self.ready += part
                return True

    def until(self, end: bytes) -> bytes | None:
        """Everything up to and with `end`; null at the end of the file."""
        while end not in self.ready:
            if not self.more():
                return None
        head, _, self.ready = self.ready.partition(end)
        return head + end

    def take(self, most: int) -> bytes:
        """Between one and `most` bytes, none only at the end of the file."""
        if not self.ready:
            self.more()
        part, self.ready = self.ready[:most], self.ready[most:]
        return part


def _records(path: str) -> Iterator[tuple]:
    """Chunk rows of an archive, each with length and digest of the payload so far."""
    stream = _ArchiveStream(path)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
        page = fields["WARC-Record-ID"].removeprefix(f"<{_RECORD_ID}")[:-1]
        page, kind = int(page) if page else None, fields["WARC-Type"]
        left = int(fields["Content-Length"]) - len(stream.until(b"\r\n\r\n"))
        if kind == "revisit":
            refers = int(fields["WARC-Refers-To"].removeprefix(f"<{_RECORD_ID}")[:-1])
            yield page, kind, refers, 0, b"", int(fields["Payload-Length"]), \
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), True
        else:
            sha1, size, number = hashlib.sha1(), 0, 0
            while True:
                chunk = stream.take(min(left, CHUNK_BYTES)) if left else b""
                if left and not chunk:
                    raise ValueError(f"{path} ends within page {page}")
                left, size = left - len(chunk), size + len(chunk)
                sha1.update(chunk)
                yield page, kind, None, number, chunk, size, _digest(sha1), not left
                number += 1
                if not left:
                    break
            if f"sha1:{_digest(sha1)}" != fields["WARC-Payload-Digest"]:
                raise ValueError(f"the payload of page {page} in {path} is damaged")
        stream.until(b"\r\n\r\n")


def archived_chunks(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of `archives` (path), one row for each chunk of a payload.

    Returns page_id, record_type, refers_to, chunk_no (from 0), chunk, and
    length and SHA-1 digest (base 32) of the payload up to and with the chunk.
    The row with `is_last` has those of the whole payload; a revisit has only
    that row, with the values of the payload it refers to. Without
    `with_payload` only the last rows are returned and their chunk is null.
    """
    names = [column.split()[0] for column in _CHUNK_COLUMNS.split(", ")]
    types = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for row in _records(path):
                    if with_payload:
                        rows.append(row)
                    elif row[-1]:
                        rows.append((*row[:4], None, *row[5:]))
                    if len(rows) == 512:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # The list is tiny however large the archives are, so the number of tasks has to be given.
    return archives.select("path").repartitionByRange(max(archives.count(), 1), "path").mapInArrow(read, _CHUNK_COLUMNS)
