"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the library relies on.

    Adaptive execution stays on so that skewed joins are split and small
    shuffles are coalesced at run time; the session time zone is UTC because
    every date and hour in the reports is a UTC one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates, hours and text renderings are UTC."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from the session. Only a local-mode session without one gets its own
    fresh folder, since there the driver's disk is every executor's disk; on a
    cluster an unset folder is an error.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and spark.sparkContext.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables or cut "
            "lineage need a folder shared by all executors")
    return found.rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's tables under the shared checkpoint folder.

    With ``fresh`` every call gets its own sub-folder, so concurrent or
    repeated runs never write into each other's output.
    """
    base = f"{checkpoint_dir(spark)}/vitrine/{job}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base
