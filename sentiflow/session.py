"""Helpers that read, and only where missing set, session-level settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), which every executor can reach; a cluster
    session without one is an error.  Only a local session without one, as in
    tests, gets a fresh local folder, registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder every executor can reach; "
                    "jobs write their intermediate tables and outputs under it"
                )
            root = tempfile.mkdtemp(prefix="sentiflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the scratch root that no earlier call has used."""
    return f"{scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Tasks that run Python (Arrow batch maps, grouped pandas functions) import
    the package on executors, which may not have it installed; the package is
    zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sentiflow-pkg-"), "sentiflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than task slots over all of them.

    Per-row text and JSON work is CPU-bound; a small input stored as one or two
    row groups would otherwise run in one or two tasks.  Inputs that already
    have at least as many partitions as the session's default parallelism,
    as large tables do, are returned unchanged.  Call it on scans and simple
    projections, whose partition count is known without running a job.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
