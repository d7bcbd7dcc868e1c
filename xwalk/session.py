"""Session settings and lineage cuts used by the jobs."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs expect: UTC wall time, adaptive execution with skew-join
#: splitting, and no web UI.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings, for command-line runs and tests.

    The number of shuffle partitions stays as configured unless given; a
    local session without one takes 8.
    """
    builder = SparkSession.builder.master(master)
    if shuffle_partitions is None and re.match(r"local(\[|\Z)", master):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, taking it from the session's settings.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a missing setting is an error there.  Only a
    local-mode session without the setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not re.match(r"local(\[|\Z)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that cut lineage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="xwalk-checkpoint-"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into reliable checkpoint storage and return it.

    Used where later steps read the same rows twice and must see identical
    partitions (row numbering) and where a long chain of edits would
    otherwise grow the plan.  Reliable checkpoints survive executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside it, Spark drops a query's shuffle files when the query ends, not only when its plan is garbage.

    For jobs of many queries that each write their result, so that the disks
    hold the files of one query at a time.  Running one DataFrame twice there
    would shuffle twice.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
