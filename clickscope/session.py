"""Spark session defaults and the shared working folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, leave ``master`` unset and pass ``spark.checkpoint.dir``
    (a shared folder) through ``extra`` or the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and the tables jobs write.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local
    session without that setting gets a fresh private folder, which is then
    registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="clickscope-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Layout version of the folders jobs keep state in; raised whenever a job changes
# what it stores, so state written by an older layout is never resumed.
STATE_LAYOUT = "s5"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of one job over one input folder.

    The same job over the same input always lands in the same folder, so a
    rerun replaces its earlier output and a restarted stream finds its
    checkpoint.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/clickscope-{STATE_LAYOUT}/{job}/{tag}"


def materialize(df):
    """Compute ``df`` once and cut its lineage: an eager checkpoint into the
    session's shared checkpoint folder. Used for reduced tables that several
    later steps read, so upstream work is not repeated; a lost executor
    then re-reads the checkpoint instead of recomputing the plan."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
