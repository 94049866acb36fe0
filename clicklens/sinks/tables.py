"""Result tables: merge rules and atomic, replay-safe storage.

The merge rules are DataFrame functions (no I/O):

* `upsert_replace`  - new keys inserted, existing keys overwritten
* `upsert_add`      - new keys inserted, existing keys incremented
* `replace_groups`  - every group present in the new rows is replaced whole
* `insert_new_keys` - keys added once, never removed

`BatchStore` keeps a set of tables as immutable files under one folder. A
batch that is already committed can be skipped, so a replayed batch changes
nothing, and a batch that failed before its commit is simply written again. No
plan ever overwrites the folder it reads from.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def upsert_replace(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `updates` replace rows of `current` with the same key; other
    current rows stay."""
    keys = list(keys)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates)


def upsert_add(current: DataFrame, deltas: DataFrame, keys: Sequence[str],
               value: str = "click_count") -> DataFrame:
    """One row per key in either input; `value` is the sum, missing as 0."""
    keys = list(keys)
    both = current.select(*keys, value).unionByName(deltas.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).cast("long").alias(value))


def replace_groups(current: DataFrame, rows: DataFrame, group_keys: Sequence[str],
                   groups: DataFrame | None = None) -> DataFrame:
    """Every group of `group_keys` present in `groups` (by default in `rows`)
    takes `rows` only, even if it has none left; other groups keep their
    current rows."""
    group_keys = list(group_keys)
    touched = (rows if groups is None else groups).select(*group_keys).distinct()
    kept = current.join(touched, group_keys, "left_anti")
    return kept.unionByName(rows)


def insert_new_keys(current: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`current` plus the keys of `new_rows` it lacks, each key once."""
    keys = list(keys)
    return current.select(*keys).unionByName(new_rows.select(*keys)).distinct()


class BatchStore:
    """Tables under `root` that change together, batch by batch.

    A batch writes files of its own: a whole new version of a table (`stage`),
    new versions of some of its parts (`stage_parts`) or only rows to add
    (`stage_rows`). `commit` then writes one small manifest that names the
    current files of every table. Readers take the newest manifest, so they see
    all of a batch or nothing, and a restart reads one file however long the
    history is. Batch ids grow; an id up to the last committed one is done.

    Tables that grow by added rows gain files with every batch; `compact`
    replaces them by one version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._staged: dict[tuple[int, str], dict] = {}
        self._manifest = self._newest_manifest()

    def _filesystem(self, *names: str):
        """(Hadoop FileSystem, Path) of a place under the root, for metadata calls."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _newest_manifest(self) -> dict:
        fs, folder = self._filesystem("_manifests")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        names = [n for n in names if n.endswith(".json")]
        if not names:
            return {"number": 0, "last_batch": None, "tables": {}}
        fs, path = self._filesystem("_manifests", max(names))
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, manifest: dict) -> None:
        """Write the next manifest; fails if another writer was faster."""
        number = manifest["number"] = self._manifest["number"] + 1
        fs, draft = self._filesystem("_manifests", f"_{uuid.uuid4().hex}")
        _, final = self._filesystem("_manifests", f"{number:012d}.json")
        stream = fs.create(draft)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer committed to {self.root}")
        self._manifest = manifest

    def last_batch(self) -> int | None:
        return self._manifest["last_batch"]

    def is_committed(self, batch_id: int) -> bool:
        last = self.last_batch()
        return last is not None and int(batch_id) <= last

    def next_batch(self) -> int:
        last = self.last_batch()
        return 0 if last is None else last + 1

    def file_sets(self, table: str) -> int:
        """Folders that the current state of `table` is read from."""
        return sum(map(len, self._manifest["tables"].get(table, {}).get("parts", {}).values()))

    def _read(self, entry: dict | None, schema, parts: Sequence[str] | None) -> DataFrame:
        held = {} if entry is None else entry["parts"]
        paths = [os.path.join(self.root, p) for part, found in sorted(held.items())
                 if parts is None or part in parts for p in found]
        if schema is None:
            if entry is None:
                raise KeyError("a table that was never written has no schema")
            schema = StructType.fromJson(entry["schema"])
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]).limit(0)

    def read(self, table: str, schema: StructType | str | None = None,
             parts: Sequence[str] | None = None) -> DataFrame:
        """The committed rows of `table` (only of `parts`, if given). Before its
        first commit it is empty and needs a `schema`."""
        return self._read(self._manifest["tables"].get(table), schema, parts)

    def staged(self, table: str, batch_id: int) -> DataFrame:
        """What this batch staged of `table`, read back from its files."""
        return self._read(self._staged[(int(batch_id), table)], None, None)

    def _write(self, table: str, df: DataFrame, folder: str) -> str:
        path = os.path.join(table, folder)
        df.write.mode("overwrite").parquet(os.path.join(self.root, path))
        return path

    def _stage(self, table: str, df: DataFrame, batch_id: int, kind: str, parts: dict) -> None:
        self._staged[(int(batch_id), table)] = {"kind": kind, "parts": parts, "schema": df.schema.jsonValue()}

    def stage(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the new state of `table` (not visible until commit)."""
        self._stage(table, df, batch_id, "whole", {"": [self._write(table, df, f"batch={int(batch_id)}")]})

    def stage_rows(self, table: str, df: DataFrame, batch_id: int, part_by: str | None = None) -> None:
        """Write `df` as rows to add to `table`, or to its parts by the values of the column `part_by`."""
        if part_by is not None:
            self._stage(table, df, batch_id, "rows", self._write_parts(table, df, batch_id, part_by))
            return
        self._stage(table, df, batch_id, "rows", {"": [self._write(table, df, f"batch={int(batch_id)}")]})

    def stage_merge(self, table: str, updates: DataFrame, batch_id: int, keys: Sequence[str],
                    merge: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame], parts: int = 64) -> None:
        """Merge `updates` into `table`, whose rows are dealt to `parts` by a hash of their `keys`.

        `merge` is a merge rule such as `upsert_replace`. Only parts that hold a
        key of `updates` are read and written again, so a small update costs
        little however large the table is. A table keeps the number of parts and
        the keys it began with. `updates` are written first, so they are computed once.
        """
        part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("string")
        written = self._write("_updates", updates, f"{table}-batch={int(batch_id)}")
        updates = self._read({"parts": {"": [written]}}, updates.schema, None)
        touched = [r[0] for r in updates.select(part).distinct().collect()]
        merged = merge(self.read(table, updates.schema, parts=touched), updates, keys)
        self.stage_parts(table, merged.select(*updates.columns), batch_id, part, touched)

    def stage_parts(self, table: str, df: DataFrame, batch_id: int, column: str | Column,
                    replaced: Sequence[str] = ()) -> None:
        """Write `df` as new versions of the parts of `table` it holds, by the
        values of `column`, and empty those of `replaced` that it has no rows
        of; other parts keep theirs. The column stays inside the files; the
        folders only name the part."""
        self._stage(table, df, batch_id, "parts",
                    {part: [] for part in replaced} | self._write_parts(table, df, batch_id, column))

    def _write_parts(self, table: str, df: DataFrame, batch_id: int, column: str | Column) -> dict[str, list[str]]:
        value = F.col(column) if isinstance(column, str) else column
        keyed = df.withColumn("part", value.cast("string")).hint("rebalance", F.col("part"))
        base = os.path.join(table, f"batch={int(batch_id)}")
        keyed.write.mode("overwrite").partitionBy("part").parquet(os.path.join(self.root, base))
        fs, path = self._filesystem(base)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        return {unquote(n[len("part="):]): [os.path.join(base, n)] for n in names if n.startswith("part=")}

    def commit(self, batch_id: int, tables: Sequence[str]) -> None:
        """Make what the batch staged of `tables` visible together."""
        current = dict(self._manifest["tables"])
        for table in tables:
            new = self._staged.pop((int(batch_id), table))
            parts = dict(current.get(table, {}).get("parts", {})) if new["kind"] != "whole" else {}
            for part, paths in new["parts"].items():
                parts[part] = parts.get(part, []) + paths if new["kind"] == "rows" else paths
            current[table] = {"parts": parts, "schema": new["schema"]}
        last = max(int(batch_id), -1 if self.last_batch() is None else self.last_batch())
        self._publish({"last_batch": last, "tables": current})

    def compact(self, table: str, df: DataFrame) -> None:
        """Replace the files of `table` by one version holding `df`, its rows put together."""
        path = self._write(table, df, f"compacted={self._manifest['number']}")
        entry = {"parts": {"": [path]}, "schema": df.schema.jsonValue()}
        self._publish({"last_batch": self.last_batch(), "tables": {**self._manifest["tables"], table: entry}})


def write_partitioned(df: DataFrame, path: str, partition_by: str, replace_partitions: bool = True
                      ) -> None:
    """Write `df` partitioned by `partition_by`; with `replace_partitions` a
    re-run replaces only the partitions present in `df`.

    Rows of one partition are brought together first, so it has few files;
    adaptive execution splits a large partition over several tasks."""
    writer = df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def observed_dates(df: DataFrame, column: str) -> tuple[DataFrame, Observation]:
    """`df`, and what will hold the distinct dates of `column` once it has been computed."""
    dates = Observation()
    return df.observe(dates, F.collect_set(column).alias("dates")), dates


def replace_dates(df: DataFrame, path: str, column: str, arrived: Observation) -> None:
    """Write `df` partitioned by `column`, a date, replacing every partition that
    `arrived` (see `observed_dates`) names, even those for which `df` has no
    rows left. Other partitions stay. Rows without a date are a partition of
    their own. `df` is computed once."""
    rows, written = observed_dates(df, column)
    write_partitioned(rows, path, column)
    for day in sorted(set(arrived.get["dates"]) - set(written.get["dates"])):
        df.limit(0).drop(column).write.mode("overwrite").parquet(os.path.join(path, f"{column}={day}"))
