"""Session helpers: a tuned local session for command-line runs and the shared folder for lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ticketyard") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave `master` unset and let `spark-submit` decide; shuffle width is left to adaptive
    execution, which coalesces small partitions and splits skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (`spark.checkpoint.dir`).

    It is read from the session and never invented here: on a cluster a machine-local folder would vanish
    with the executor that wrote it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/ticketyard/{purpose}-{uuid.uuid4().hex[:12]}"
