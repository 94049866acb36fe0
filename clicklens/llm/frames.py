"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from clicklens.plans.workspace import new_run_folder

#: A join side of up to this many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000
#: Texts are processed in pieces of about this many bytes, which stay in the CPU's cache.
PIECE_BYTES = 1 << 18


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shared_files(path: str) -> tuple[fs.FileSystem, str]:
    """PyArrow's file system for a path of Spark's, and the path in it.

    Hadoop calls object storage `s3a` or `s3n`, PyArrow `s3`.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def small_side(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`side`, marked for broadcast if it has at most `rows` rows; else left to a shuffled join.

    `side` holds a few numbers per row and is cheap to read (a stored table).
    """
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def pieces(batch: pa.RecordBatch, column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of whole rows holding about `size` bytes of text each."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    number = np.cumsum(lengths.astype(np.int64)) // size
    cuts = np.append(np.flatnonzero(np.diff(number, prepend=-1)), batch.num_rows)
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(start), int(end - start))
