"""Parquet folders that readers see whole or not at all, on any store that Spark can reach."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, path: str):
    """Hadoop's file system and path object for a path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _locate(spark, path)
    return files.exists(place)


def signature(spark: SparkSession, path: str) -> str:
    """Changes whenever a file, or the set of files directly in a folder, changes; `?` if there is none."""
    files, place = _locate(spark, path)
    if not files.exists(place):
        return "?"
    found = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files.listStatus(place))
    return ",".join(found)


def write_once(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write rows as a new Parquet folder; False, and nothing written, if the folder is there already.

    The rows go to a hidden folder beside it, which gets its name when it is
    complete. A job that fails on the way leaves nothing that readers see, and a
    job that runs again leaves the first result alone. One writer per path at a
    time is assumed, and a store that renames folders in one step.
    """
    spark = frame.sparkSession
    if exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(hidden)
    files, place = _locate(spark, path)
    if not files.rename(_locate(spark, hidden)[1], place):
        raise OSError(f"{hidden} could not be renamed to {path}")
    return True


def write_text(spark: SparkSession, folder: str, version: int, text: str) -> None:
    """Store a small text as a numbered file that appears when it is complete; a number can be used once."""
    files, place = _locate(spark, f"{folder}/{version}.txt")
    _, hidden = _locate(spark, f"{folder}/.{version}-{uuid.uuid4().hex}")
    out = files.create(hidden)
    out.write(bytearray(text.encode()))
    out.close()
    if files.exists(place) or not files.rename(hidden, place):
        raise OSError(f"{folder} has a version {version} already")


def newest_text(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """The highest numbered text of a folder and its number; 0 and None if there is none."""
    files, place = _locate(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    versions = [int(n[:-4]) for n in names if n.endswith(".txt") and not n.startswith(".")]
    if not versions:
        return 0, None
    stream = files.open(_locate(spark, f"{folder}/{max(versions)}.txt")[1])
    try:
        return max(versions), bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
