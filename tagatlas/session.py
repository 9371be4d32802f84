"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tagatlas",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators are written for.

    Adaptive execution re-plans joins and coalesces shuffles at run time,
    timestamps are UTC, and the web UI stays off for batch runs.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it,
    so that every executor sees the files and a lost executor loses nothing.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share (for example on HDFS or object storage)")
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for this run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions used in ``mapInPandas`` and similar calls are then carried in
    the task itself, so executors need not have this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
