"""Snapshots that hold what a job changed: rewritten tables, added rows, and a reference to the store they build on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xwalk.session import ensure_checkpoint_dir
from xwalk.sources import schemas
from xwalk.sources.tables import Tables, load_table, table_path

#: Table that lists how each stored table is kept; it is written last, so a snapshot with it is complete.
MANIFEST = "manifest"
_SAME, _ADDED, _WHOLE = "same", "added", "whole"


def new_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's snapshot, in the shared checkpoint storage."""
    return f"{ensure_checkpoint_dir(spark)}/store-{job}-{uuid.uuid4().hex}"


def save_changes(before: Tables, after: Tables, base_root: str, root: str, added: dict[str, DataFrame] | None = None) -> None:
    """Write the tables in which ``after`` differs from ``before``, the store at ``base_root``, under a new ``root``.

    Of the tables in ``added``, which only grow, just the new rows are
    written.  An existing folder is never overwritten.
    """
    spark = before.mappings.sparkSession
    added = added or {}
    kinds = []
    for name, schema in schemas.STORED_TABLES.items():
        frame = added.get(name, getattr(after, name))
        kind = _ADDED if name in added else _SAME if frame is getattr(before, name) else _WHOLE
        if kind != _SAME:
            frame.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(table_path(root, name))
        kinds.append((name, kind, base_root))
    spark.createDataFrame(kinds, "name string, kind string, base string").coalesce(1).write.parquet(table_path(root, MANIFEST))


def load_snapshot(spark: SparkSession, root: str) -> Tables:
    """The six tables as a job left them; fails for a snapshot that was not completed."""
    tables = {}
    for name, kind, base in spark.read.parquet(table_path(root, MANIFEST)).collect():
        own = load_table(spark, root, name) if kind != _SAME else None
        stored = load_table(spark, base, name) if kind != _WHOLE else None
        tables[name] = own if stored is None else stored if own is None else stored.unionByName(own)
    return Tables(**tables)
