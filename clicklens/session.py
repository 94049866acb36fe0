"""Spark settings the jobs are written for.

`builder_with_defaults` applies them to a SparkSession builder without
overriding anything the cluster or the caller already set. Adaptive
execution re-plans joins and shuffle sizes from run-time statistics:
small join sides become broadcasts after their real size is known, small
shuffle partitions are merged, and a skewed sort-merge join partition is
split. Times are UTC so dates and hours do not depend on the machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Parquet split size: one task reads at most this much of a file.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Joins under this estimated size are broadcast; larger ones shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder_with_defaults(builder: SparkSession.Builder,
                          already_set: dict[str, str] | None = None) -> SparkSession.Builder:
    """`builder` with every default not in `already_set` applied."""
    for key, value in DEFAULTS.items():
        if not already_set or key not in already_set:
            builder = builder.config(key, value)
    return builder
