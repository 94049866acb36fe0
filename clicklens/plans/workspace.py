"""Where jobs keep checkpoints, stores and written tables.

Jobs write under the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor and a restarted driver see the
same files. Only a local session without that setting (a test or a laptop)
falls back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="clicklens-")
    return _LOCAL_FALLBACK[key]


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, for one run of job `name`."""
    return os.path.join(work_root(spark), "clicklens", f"{name}-{uuid.uuid4().hex}")
