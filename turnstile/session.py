"""Session settings the jobs rely on: UTC time and a shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The application's checkpoint folder, from the SparkContext or `spark.checkpoint.dir`.

    Lineage is cut and derived tables are written there, so on a cluster it must
    be a shared file system. Only a local-mode session without any setting gets
    a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-checkpoint-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder on a shared file system")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/turnstile/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> Iterator[None]:
    """Jobs run inside send their Python workers batches of about `most_bytes`, so that long texts don't fill an executor's memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most_bytes))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def use_utc(spark: SparkSession) -> None:
    """Jobs read and write times as UTC instants; date parts follow the session zone, so pin it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
