"""Session helpers: building a session and finding the shared work folder.

Jobs that must leave files behind (quarantine tables, CSV copies, saved models,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so it
survives the loss of any one machine.  Each call takes a fresh sub-folder, so a
job never overwrites or removes what another run wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "leakproof", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Models that are fitted at the same time share the executors evenly.
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; jobs never invent a machine-local
    folder.  When the context already has a checkpoint directory (set through
    ``SparkContext.setCheckpointDir``) that one is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared work folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/leakproof/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Reliable checkpoint of ``df`` into the shared folder (never local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
