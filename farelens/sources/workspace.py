"""Where jobs keep the tables and stream progress they create.

Jobs write into the shared folder the session names in
``spark.checkpoint.dir`` - the same folder ``DataFrame.checkpoint()`` uses -
so every executor can read what another wrote. Each run takes a fresh
sub-folder and never removes anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the SparkContext). When neither is set, a local session - one process,
    so one machine's disk is shared by every task - gets a fresh temporary
    folder; on a cluster the job fails instead, because a machine-local
    folder would not be visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} is not set: name a folder every executor "
                "can reach (for example on HDFS or object storage)"
            )
        root = tempfile.mkdtemp(prefix="farelens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/farelens/{purpose}-{uuid.uuid4().hex}"
