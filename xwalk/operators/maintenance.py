"""Store maintenance: row counts, audit retention and repair of dangling references."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.operators.ordering import join_parents
from xwalk.operators.sessions import expire_sessions
from xwalk.sources.tables import Tables
from xwalk.functions.times import wall_time

AUDIT_RETENTION_DAYS = 180
MIN_AUDIT_RETENTION_DAYS = 30


def table_counts(tables: Tables) -> DataFrame:
    """One labelled row count per stored table, deleted and repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in sorted(tables.as_dict().items())
    ]
    return reduce(DataFrame.unionByName, parts)


@dataclass
class Maintenance:
    """A maintenance job's report and the tables it leaves behind."""

    report: DataFrame
    tables: Tables


def purge_audit(tables: Tables, now: dt.datetime, retention_days: int = AUDIT_RETENTION_DAYS) -> Maintenance:
    """Drop audit rows strictly older than ``now - retention_days`` and expire idle sessions.

    A retention below the minimum is refused with ValueError before anything
    changes.  Rows with no time are kept.  The report counts deleted and kept
    rows and the sessions that expiry removes at the same ``now``.
    """
    if retention_days < MIN_AUDIT_RETENTION_DAYS:
        raise ValueError(f"retention must be at least {MIN_AUDIT_RETENTION_DAYS} days")
    cutoff = now - dt.timedelta(days=retention_days)
    old = F.coalesce(F.col("created_at") < wall_time(cutoff), F.lit(False))
    kept_audit = tables.audit_log.where(~old)
    expiry = expire_sessions(tables.user_sessions, kept_audit, tables.import_batches, now)
    # Two one-row counts combined by a union and a sum, so no join is needed.
    audit_counts = tables.audit_log.select(
        old.cast("bigint").alias("deleted"), (~old).cast("bigint").alias("kept"), F.lit(0).cast("bigint").alias("sessions_expired")
    )
    expired = expiry.report.select(
        F.lit(0).cast("bigint").alias("deleted"), F.lit(0).cast("bigint").alias("kept"), F.lit(1).cast("bigint").alias("sessions_expired")
    )
    report = audit_counts.unionByName(expired).agg(
        wall_time(cutoff).alias("cutoff"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("deleted", "kept", "sessions_expired")],
    )
    return Maintenance(
        report,
        tables.replace(
            audit_log=expiry.audit_log, user_sessions=expiry.user_sessions, import_batches=expiry.import_batches
        ),
    )


def _null_missing(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> tuple[DataFrame, DataFrame]:
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    j = join_parents(child, keys, col)
    missing = F.col(col).isNotNull() & F.col("_hit").isNull()
    fixed = j.withColumn(col, F.when(missing, F.lit(None)).otherwise(F.col(col))).select(*child.columns)
    return fixed, j.where(missing)


def cascade_deletes(tables: Tables) -> Maintenance:
    """Repair references to missing parents as foreign-key actions would.

    Links whose batch or mapping is gone are removed (a link missing both is
    counted under both); batch references in mappings and audit rows and
    session references in audit rows and batches are set to NULL.
    """
    b_ids = tables.import_batches.select(F.col("id").alias("import_batch_id")).distinct().withColumn("_b", F.lit(True))
    m_ids = tables.mappings.select(F.col("id").alias("mapping_id")).distinct().withColumn("_m", F.lit(True))
    links = tables.import_batch_mappings.join(b_ids, "import_batch_id", "left").join(m_ids, "mapping_id", "left")
    kept_links = links.where(F.col("_b").isNotNull() & F.col("_m").isNotNull()).select(*tables.import_batch_mappings.columns)
    link_counts = links.agg(
        F.count_if(F.col("_b").isNull()).alias("by_batch"), F.count_if(F.col("_m").isNull()).alias("by_mapping")
    )
    m_fixed, m_miss = _null_missing(tables.mappings, "import_batch_id", tables.import_batches, "id")
    a_fixed, a_miss_b = _null_missing(tables.audit_log, "import_batch_id", tables.import_batches, "id")
    a_fixed, a_miss_s = _null_missing(a_fixed, "session_id", tables.user_sessions, "session_id")
    b_fixed, b_miss_s = _null_missing(tables.import_batches, "session_id", tables.user_sessions, "session_id")

    def _count(df: DataFrame, relation: str, action: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(relation).alias("relation"), F.lit(action).alias("action"), "rows")

    report = reduce(
        DataFrame.unionByName,
        [
            link_counts.select(F.lit("import_batch_mappings.import_batch_id").alias("relation"), F.lit("cascade").alias("action"), F.col("by_batch").alias("rows")),
            link_counts.select(F.lit("import_batch_mappings.mapping_id").alias("relation"), F.lit("cascade").alias("action"), F.col("by_mapping").alias("rows")),
            _count(m_miss, "mappings.import_batch_id", "set_null"),
            _count(a_miss_b, "audit_log.import_batch_id", "set_null"),
            _count(a_miss_s, "audit_log.session_id", "set_null"),
            _count(b_miss_s, "import_batches.session_id", "set_null"),
        ],
    )
    return Maintenance(
        report,
        tables.replace(mappings=m_fixed, audit_log=a_fixed, import_batches=b_fixed, import_batch_mappings=kept_links),
    )


# DuckDB statements of what the maintenance reports return (reporting instant
# 2025-01-01), over the tables as views named after them; used to test the jobs.
TABLE_COUNTS_SQL = """
SELECT 'audit_log' AS table_name, count(*) AS row_count FROM audit_log
UNION ALL SELECT 'import_batch_mappings', count(*) FROM import_batch_mappings
UNION ALL SELECT 'import_batches', count(*) FROM import_batches
UNION ALL SELECT 'mappings', count(*) FROM mappings
UNION ALL SELECT 'targets', count(*) FROM targets
UNION ALL SELECT 'user_sessions', count(*) FROM user_sessions
"""

PURGE_AUDIT_SQL = """
SELECT TIMESTAMP '2024-07-05 00:00:00' AS cutoff,
       count(*) FILTER (WHERE created_at < TIMESTAMP '2024-07-05 00:00:00') AS deleted,
       count(*) FILTER (WHERE created_at IS NULL OR created_at >= TIMESTAMP '2024-07-05 00:00:00') AS kept,
       (SELECT count(*) FROM user_sessions WHERE last_activity < TIMESTAMP '2024-12-02 00:00:00') AS sessions_expired
FROM audit_log
"""

CASCADE_DELETES_SQL = """
SELECT 'import_batch_mappings.import_batch_id' AS relation, 'cascade' AS action,
       count(*) FILTER (WHERE import_batch_id IS NULL OR import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL)) AS rows
FROM import_batch_mappings
UNION ALL SELECT 'import_batch_mappings.mapping_id', 'cascade',
       count(*) FILTER (WHERE mapping_id IS NULL OR mapping_id NOT IN (SELECT id FROM mappings WHERE id IS NOT NULL))
FROM import_batch_mappings
UNION ALL SELECT 'mappings.import_batch_id', 'set_null',
       count(*) FILTER (WHERE import_batch_id IS NOT NULL AND import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL))
FROM mappings
UNION ALL SELECT 'audit_log.import_batch_id', 'set_null',
       count(*) FILTER (WHERE import_batch_id IS NOT NULL AND import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL))
FROM audit_log
UNION ALL SELECT 'audit_log.session_id', 'set_null',
       count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM user_sessions WHERE session_id IS NOT NULL))
FROM audit_log
UNION ALL SELECT 'import_batches.session_id', 'set_null',
       count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM user_sessions WHERE session_id IS NOT NULL))
FROM import_batches
"""
