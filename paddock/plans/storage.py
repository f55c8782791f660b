"""Where jobs write: versioned folders under a shared location.

A rebuild never deletes an earlier one: each run writes a fresh
``run-<time>-<id>`` folder and readers take the newest complete run, so a
rerun replaces what readers see while a failed run leaves the last good one in
place.  Pruning old runs is left to the operator.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_RUN_COMPLETE"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required.  A single-machine session
    (``local`` master) with no setting gets a fresh folder of its own, since
    there every task runs on the machine that owns it.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-checkpoints-", dir="/tmp"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(base: str) -> str:
    return f"{base.rstrip('/')}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    fs, p, _ = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def mark_complete(spark: SparkSession, run_dir: str) -> None:
    fs, p, jvm = _fs(spark, run_dir)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, COMPLETE_MARKER), False).close()


def latest_run(spark: SparkSession, base: str) -> str | None:
    """Newest run folder under ``base`` that finished writing."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return None
    runs = sorted(st.getPath().toString() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith("run-"))
    for r in reversed(runs):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(r, COMPLETE_MARKER)):
            return r
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def write_small(df, folder: str, name: str):
    """Write a small derived table under ``folder`` and read it back.

    Reading it back gives the planner the table's true size (a broadcast when
    it is under ``spark.sql.autoBroadcastJoinThreshold``, a shuffle join
    beyond it) and cuts its lineage.
    """
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
