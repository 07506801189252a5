"""Session construction and shared-folder helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "lakekit") -> SparkSession:
    """Start (or reuse) a session with the settings the library relies on.

    The number of shuffle partitions is the cluster's unless it is given.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints here. When the setting is
    missing on a local session a fresh folder is created and registered; a
    cluster session must name one, because executors cannot see a
    machine-local folder.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    if conf_dir:
        if context is not None:
            context.setCheckpointDir(conf_dir)
        return conf_dir
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="lakekit-shared-")
    if context is not None:
        context.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's output over one source folder.

    The same job over the same source always lands in the same place, so a
    rerun replaces its earlier output instead of piling up copies.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    base = shared_dir(spark).rstrip("/")
    return f"{base}/lakekit-jobs/{job}/{digest}"
