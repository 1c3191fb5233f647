"""Where jobs keep the tables, checkpoints and stream state they write.

Everything a job writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``: executors can be lost at any time, so state and
intermediate tables must live on storage every node sees.  The folder is read
from the session and never invented here.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            # setCheckpointDir adds a per-application folder; keep the parent.
            root = found.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared "
            "storage (for example an object-store prefix) before running jobs"
        )
    return root.rstrip("/")


def input_key(*paths: str) -> str:
    """Short stable name for a set of input locations."""
    digest = hashlib.sha1("\0".join(paths).encode("utf-8")).hexdigest()
    return digest[:16]


# Bumped whenever the layout of stored state changes, so a new release never
# resumes from state an older one wrote.
STATE_LAYOUT = "v3"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Home folder of one job over given inputs; stream progress kept here survives restarts."""
    return f"{shared_root(spark)}/consentlake/{STATE_LAYOUT}/{job}/{input_key(*inputs)}"


def new_run_id() -> str:
    """A name no earlier run used, for a run's own output folder.

    Jobs write each run's tables into a fresh folder and point the registered
    table names at it, so a rerun replaces what the names show without
    deleting files an earlier run made.
    """
    return f"run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A fresh output folder for one run of a job."""
    return f"{job_folder(spark, job, *inputs)}/{new_run_id()}"
