"""Typed scans and snapshot writes of the crosswalk tables.

A store root holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of parts).  Reads always use the documented schema,
after checking that the file's own schema agrees with it, so a missing column
or a changed type fails loudly at the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xwalk.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the documented columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _same_type(found: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        have = {f.name: f.dataType for f in found.fields}
        return all(f.name in have and _same_type(have[f.name], f.dataType) for f in expected.fields)
    if isinstance(expected, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(found.elementType, expected.elementType)
    return type(found) is type(expected)


def check_schema(found: T.StructType, expected: T.StructType, name: str) -> None:
    """Raise SchemaMismatch when a documented column is absent or typed differently."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_CHECKED: dict[tuple[int, str, str], bool] = {}


def load_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table of a store root with its documented schema.

    The footer-only schema read costs no data scan; the explicit schema then
    keeps the plan's ReadSchema to exactly the documented columns, so later
    projections prune further.  Store roots are immutable snapshots (every
    write goes to a new root), so a path's schema is checked once per session.
    """
    schema = schema or schemas.ALL_TABLES[name]
    path = table_path(root, name)
    key = (id(spark), path, schema.json())
    if key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, schema, name)
        _CHECKED[key] = True
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """The six stored crosswalk tables as DataFrames."""

    mappings: DataFrame
    targets: DataFrame
    audit_log: DataFrame
    import_batches: DataFrame
    import_batch_mappings: DataFrame
    user_sessions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STORED_TABLES}

    def replace(self, **changes: DataFrame) -> "Tables":
        values = self.as_dict()
        values.update(changes)
        return Tables(**values)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Load the six stored tables of a snapshot root."""
    return Tables(**{name: load_table(spark, root, name) for name in schemas.STORED_TABLES})


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


SNAPSHOT_MARKER = "_SNAPSHOT_COMPLETE"


def save_tables(tables: Tables | dict[str, DataFrame], root: str) -> DataFrame:
    """Write a snapshot of the six tables under a new root.

    Each table goes to its own folder, projected onto its documented schema.
    The root must not exist yet, so an existing snapshot is never overwritten.
    The marker file that declares the snapshot complete is written only after
    all six tables are written; a reader should accept a root only if it is
    there.  Returns one row per table with the number of rows written, counted
    from the written files.
    """
    frames = tables.as_dict() if isinstance(tables, Tables) else dict(tables)
    missing = set(schemas.STORED_TABLES) - set(frames)
    if missing:
        raise ValueError(f"snapshot lacks tables: {sorted(missing)}")
    spark = next(iter(frames.values())).sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        raise FileExistsError(f"snapshot root already exists: {root}")
    counts = []
    for name, schema in schemas.STORED_TABLES.items():
        df = frames[name].select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        path = table_path(root, name)
        df.write.mode("errorifexists").parquet(path)
        written = spark.read.schema(schema).parquet(path)
        counts.append((name, written.count()))
    marker = spark._jvm.org.apache.hadoop.fs.Path(root + "/" + SNAPSHOT_MARKER)
    fs.create(marker, False).close()
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def is_complete_snapshot(spark: SparkSession, root: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(root + "/" + SNAPSHOT_MARKER)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
