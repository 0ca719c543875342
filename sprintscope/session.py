"""Session settings and the shared working folder.

``session_settings`` lists the settings the jobs are designed for: UTC
timestamps, ANSI arithmetic, adaptive execution with skew-join splitting
and runtime broadcast of small join sides.  ``work_dir`` returns the shared
folder named by ``spark.checkpoint.dir``; jobs keep their state tables,
checkpoints and outboxes under it so that a lost executor never loses
committed work.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def apply_settings(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime SQL settings only)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` or from the checkpoint folder already
    set on the context.  When neither is set, a session that runs in this
    process alone gets a fresh temporary folder; on a cluster this raises,
    because other machines can't read a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    The result reads from the checkpoint files, so later stages plan against
    a small relation instead of the whole lineage, and a lost executor does
    not force a recomputation.  The data is cached while the checkpoint is
    written so it is computed only once.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved
