"""Session-level helpers: the shared work folder and partition sizing."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When that setting is
    missing and Spark runs in local mode, a fresh temporary folder is made and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    local = tempfile.mkdtemp(prefix="staffcast-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def task_slots(spark: SparkSession) -> int:
    """Number of tasks the cluster runs at once (used to size model fitting)."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


def tables_root(spark: SparkSession, source: str) -> str:
    """Where the tables that jobs keep for one source folder live.

    ``spark.staffcast.tables.dir`` names their root, which outlives the
    application, so a later run resumes where this one stopped. Without it they
    live in the work folder and are found again by this application only.
    """
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    configured = spark.conf.get("spark.staffcast.tables.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/{key}"
    return f"{work_dir(spark)}/tables/{spark.sparkContext.applicationId}/{key}"
