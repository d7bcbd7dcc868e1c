"""Versioned outputs of streaming jobs: one folder per micro-batch, complete when marked.

A micro-batch writes into ``<root>/epoch=<n>/<attempt>/`` and marks the
attempt complete last.  Readers take a complete attempt of the newest epoch.
Interrupted attempts are left in place and ignored, so no job ever deletes
files, and a replay of the same epoch reproduces the same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_EPOCH_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def complete_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    """Map each epoch that has a complete attempt to that attempt's folder."""
    fs, p = _fs(spark, root)
    found: dict[int, str] = {}
    if not fs.exists(p):
        return found
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("epoch="):
            continue
        epoch = int(name.split("=", 1)[1])
        for attempt in fs.listStatus(st.getPath()):
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), COMPLETE)):
                found[epoch] = attempt.getPath().toString()
                break
    return found


def latest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Folder of the newest complete epoch (strictly below ``before`` when given), or None."""
    epochs = {e: p for e, p in complete_epochs(spark, root).items() if before is None or e < before}
    return epochs[max(epochs)] if epochs else None


def new_attempt(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch:012d}/{uuid.uuid4().hex}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, _ = _fs(spark, folder)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(folder + "/" + COMPLETE), True).close()


def is_done(spark: SparkSession, root: str, epoch: int) -> bool:
    return epoch in complete_epochs(spark, root)


def store(folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table of an attempt and return it as stored, so that what builds on it does not compute it again."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_epoch(spark: SparkSession, root: str, epoch: int, frames: dict[str, DataFrame], folder: str | None = None) -> str:
    """Write named frames as one complete epoch; a completed epoch is not written again.

    ``folder`` is an attempt that already holds some of the epoch's tables.
    """
    done = complete_epochs(spark, root)
    if epoch in done:
        return done[epoch]
    folder = folder or new_attempt(root, epoch)
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    mark_complete(spark, folder)
    return folder


def holding(spark: SparkSession, root: str, name: str, before: int | None = None) -> list[str]:
    """Folders of the complete epochs (below ``before`` when given) that hold table ``name``, oldest first."""
    epochs = sorted(complete_epochs(spark, root).items())
    return [p for e, p in epochs if (before is None or e < before) and _exists(spark, f"{p}/{name}.parquet")]


def latest_with(spark: SparkSession, root: str, name: str, before: int | None = None) -> str | None:
    """Folder of the newest complete epoch (below ``before`` when given) that holds table ``name``."""
    folders = holding(spark, root, name, before)
    return folders[-1] if folders else None
