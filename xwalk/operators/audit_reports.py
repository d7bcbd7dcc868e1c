"""Reports over the audit log: activity summaries, search, timeline and history.

Time filters are literal bounds on ``created_at``, so they reach the Parquet
scan as pushed filters; a store laid out by date prunes whole files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.operators.ordering import take_page
from xwalk.functions.times import wall_time


def since(now: dt.datetime, days: int) -> dt.datetime:
    return now - dt.timedelta(days=days)


def _recent(audit: DataFrame, now: dt.datetime, days: int) -> DataFrame:
    return audit.where(F.col("created_at") >= wall_time(since(now, days)))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def audit_summary(audit: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """One row for changes since ``now - days``: counts by action, sessions and the most active one.

    Rows are first counted per session (map-side partial aggregation, so a
    busy session costs one partial row per task), then a global aggregate of
    those counts gives one row, also when nothing matches.  The most active
    session is the least (-count, session_id) pair: most rows, ties to the
    lowest id.
    """
    per_session = _recent(audit, now, days).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("action") == "INSERT").alias("ins"),
        F.count_if(F.col("action") == "UPDATE").alias("upd"),
        F.count_if(F.col("action") == "DELETE").alias("dele"),
        F.count_if(F.col("table_name") == "mappings").alias("maps"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    known = F.col("session_id").isNotNull()
    return per_session.agg(
        _sum0("n").alias("total_changes"),
        _sum0("ins").alias("inserts"),
        _sum0("upd").alias("updates"),
        _sum0("dele").alias("deletes"),
        _sum0("maps").alias("mapping_changes"),
        F.count_if(known).alias("unique_sessions"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("k"), F.col("session_id").alias("s")))).getField("s").alias("most_active_session"),
        F.min("first").alias("earliest_change"),
        F.max("last").alias("latest_change"),
    )


def audit_daily(audit: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Changes and distinct sessions per calendar day since ``now - days``; quiet days are absent."""
    return (
        _recent(audit, now, days)
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("session_id").alias("sessions"))
    )


def approx_daily_sessions(audit: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day over the whole log: exact changes and an HLL estimate of distinct sessions."""
    return (
        audit.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("changes"), F.hll_sketch_agg("session_id", lg_k).alias("_sk"))
        .select("date", "changes", F.hll_sketch_estimate("_sk").alias("sessions_approx"))
    )


def _bound(value: str | dt.datetime | None) -> Column | None:
    if value is None or value == "":
        return None
    if isinstance(value, str):
        return F.to_timestamp_ntz(F.lit(value))
    return wall_time(value)


def audit_filter(
    table_name: str | None = None,
    record_id: int | None = None,
    action: str | None = None,
    session_id: str | None = None,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
) -> Column:
    """The audit search predicate; both time bounds inclusive, a date-only bound meaning midnight."""
    cond = F.lit(True)
    if table_name:
        cond = cond & (F.col("table_name") == table_name)
    if record_id is not None:
        cond = cond & (F.col("record_id") == record_id)
    if action:
        cond = cond & (F.col("action") == action)
    if session_id:
        cond = cond & (F.col("session_id") == session_id)
    lo, hi = _bound(start), _bound(end)
    if lo is not None:
        cond = cond & (F.col("created_at") >= lo)
    if hi is not None:
        cond = cond & (F.col("created_at") <= hi)
    return cond


def audit_count(audit: DataFrame, **filters) -> DataFrame:
    """Number of audit rows matching the search filters, before paging."""
    return audit.where(audit_filter(**filters)).agg(F.count(F.lit(1)).alias("total"))


def query_audit(audit: DataFrame, sessions: DataFrame, limit: int | None = None, offset: int = 0, **filters) -> DataFrame:
    """Matching audit rows newest first, numbered, with the acting session's address and start: all, or ``limit`` from ``offset`` on."""
    rows = audit.where(audit_filter(**filters)).select(
        "id", "record_id", "action", "changed_fields", "session_id", "ip_address",
        "change_reason", "import_batch_id", "created_at",
    )
    s = sessions.select("session_id", F.col("ip_address").alias("session_ip"), F.col("created_at").alias("session_start"))
    s = s.dropDuplicates(["session_id"])
    numbered = take_page(rows, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], limit, offset).join(s, "session_id", "left")
    return numbered.select(
        "position", "id", "record_id", "action", "changed_fields", "session_id", "ip_address",
        "change_reason", "import_batch_id", "created_at", "session_ip", "session_start",
    )


def audit_timeline(
    audit: DataFrame, sessions: DataFrame, start: dt.datetime, end: dt.datetime, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """A newest-first feed of changes in [start, end] with readable names and session details: all, or ``limit`` from ``offset`` on."""
    rows = audit.where(audit_filter(start=start, end=end))
    agents = sessions.select("session_id", F.col("user_agent").alias("_agent")).dropDuplicates(["session_id"])
    rows = rows.join(agents, "session_id", "left")
    feed = rows.select(
        "id",
        F.lower("action").alias("action"),
        "table_name",
        "record_id",
        F.coalesce(
            F.col("new_values.source"),
            F.col("old_values.source"),
            F.concat(F.col("table_name"), F.lit(" #"), F.col("record_id").cast("string")),
        ).alias("record_name"),
        F.col("new_values.domain").alias("domain"),
        "changed_fields",
        "change_reason",
        F.struct(F.col("session_id").alias("id"), F.col("ip_address").alias("ip"), F.col("_agent").alias("user_agent")).alias("session"),
        "created_at",
    )
    numbered = take_page(feed, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], limit, offset)
    return numbered.select("position", *feed.columns)


# DuckDB statements of what the audit reports return with their default
# parameters (reporting instant 2025-01-01, 30 days; June 2024 search; December
# 2024 timeline), over the tables as views named after them; used to test the jobs.
AUDIT_SUMMARY_SQL = """
WITH r AS (SELECT * FROM audit_log WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00'),
     s AS (SELECT session_id, count(*) AS n FROM r WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT count(*) AS total_changes,
       count(*) FILTER (WHERE action = 'INSERT') AS inserts,
       count(*) FILTER (WHERE action = 'UPDATE') AS updates,
       count(*) FILTER (WHERE action = 'DELETE') AS deletes,
       count(*) FILTER (WHERE table_name = 'mappings') AS mapping_changes,
       count(DISTINCT session_id) AS unique_sessions,
       (SELECT session_id FROM s ORDER BY n DESC, session_id LIMIT 1) AS most_active_session,
       min(created_at) AS earliest_change, max(created_at) AS latest_change
FROM r
"""

AUDIT_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*) AS changes, count(DISTINCT session_id) AS sessions
FROM audit_log WHERE created_at >= TIMESTAMP '2024-12-02 00:00:00' GROUP BY 1
"""

_JUNE_UPDATES = """table_name = 'mappings' AND action = 'UPDATE'
  AND created_at >= TIMESTAMP '2024-06-01 00:00:00' AND created_at <= TIMESTAMP '2024-06-30 00:00:00'"""

AUDIT_COUNT_SQL = f"SELECT count(*) AS total FROM audit_log WHERE {_JUNE_UPDATES}"

QUERY_AUDIT_SQL = f"""
SELECT row_number() OVER (ORDER BY a.created_at DESC, a.id DESC) AS position,
       a.id, a.record_id, a.action, a.changed_fields, a.session_id, a.ip_address, a.change_reason, a.import_batch_id,
       a.created_at, s.ip_address AS session_ip, s.created_at AS session_start
FROM audit_log a LEFT JOIN user_sessions s ON s.session_id = a.session_id
WHERE {_JUNE_UPDATES.replace('table_name', 'a.table_name').replace('action', 'a.action').replace('created_at', 'a.created_at')}
"""

AUDIT_TIMELINE_SQL = """
SELECT row_number() OVER (ORDER BY a.created_at DESC, a.id DESC) AS position,
       a.id, lower(a.action) AS action, a.table_name, a.record_id,
       coalesce(a.new_values.source, a.old_values.source, a.table_name || ' #' || CAST(a.record_id AS VARCHAR)) AS record_name,
       a.new_values.domain AS domain, a.changed_fields, a.change_reason,
       struct_pack(id := a.session_id, ip := a.ip_address, user_agent := s.user_agent) AS session,
       a.created_at
FROM audit_log a LEFT JOIN user_sessions s ON s.session_id = a.session_id
WHERE a.created_at >= TIMESTAMP '2024-12-01 00:00:00' AND a.created_at <= TIMESTAMP '2025-01-01 00:00:00'
"""
