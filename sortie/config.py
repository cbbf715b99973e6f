"""Default parameters of the cleaning and triage rules, and session helpers."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# A step of this many ticks or more between frames is a logging gap.
MAX_GAP_TICKS = 500_000
# Logger ticks per second.
TICKS_PER_SECOND = 1_000_000
# Mean tracking error above this raises the drift alert.
DRIFT_THRESHOLD = 0.05
# Peak shock above this raises the critical trauma alert.
TRAUMA_THRESHOLD = 50.0

# Ordered per-flight scans run in time chunks of this many ticks (one minute),
# so a long flight spreads over many tasks instead of one.
CHUNK_TICKS = 60_000_000
# Chunks are grouped into spans of this many chunks (one day) to carry values
# from chunk to chunk without putting a whole flight's chunks in one task.
CHUNKS_PER_SPAN = 1_440
# Frames that a task orders, or rids of copies, are about so many at most.
FRAMES_PER_TASK = 250_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints this library writes.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh private folder, because there
    the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder every executor can reach "
                "(HDFS, S3, a shared mount) before running jobs that write state"
            )
        root = tempfile.mkdtemp(prefix="sortie-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/sortie/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting output folder of ``job`` for the data at ``source``: every run
    gets the same one, so it can go on from or replace what is there."""
    return f"{work_root(spark)}/sortie/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
