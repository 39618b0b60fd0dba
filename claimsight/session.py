"""Spark session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every claims job relies on: adaptive execution (runtime coalescing,
# skew splitting, broadcast conversion by measured size), UTC session time and
# Arrow transfer for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "claimsight", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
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


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this must be configured (shared storage); a machine-local
    temporary folder is only ever chosen for a local-mode session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="claimsight-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared folder that all runs of a job over one input share."""
    return os.path.join(shared_dir(spark), f"{name}-{job_tag(source)}")


def tables_dir(spark: SparkSession) -> str:
    """Where published tables keep their versions."""
    return os.path.join(shared_dir(spark), "tables")


def job_tag(source: str) -> str:
    """A short name for an input path."""
    return hashlib.md5(source.rstrip("/").encode()).hexdigest()[:12]


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read from there.

    Used where a result feeds several later steps (sizes, then the work
    itself): it is computed once, and a lost executor re-reads the written
    files instead of recomputing the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs with pandas steps run library functions on the executors. A zip of the
    package is added to the context once per session; Spark sends it to every
    executor. The zip's folder goes when this process ends.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="claimsight-code-")
    sc.addPyFile(shutil.make_archive(os.path.join(folder.name, "claimsight"), "zip",
                                     root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)))
    _SHIPPED[sc.applicationId] = folder
