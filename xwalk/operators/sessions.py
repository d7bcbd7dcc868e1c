"""Sessions from the API request log: client resolution, upserts, activity and expiry."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.functions.clients import client_agent, client_ip
from xwalk.operators.ordering import clear_references, rank_within
from xwalk.operators.requests import distinct_requests
from xwalk.functions.times import wall_time

SESSION_IDLE_DAYS = 30


def resolve_clients(requests: DataFrame) -> DataFrame:
    """Each distinct request with the client address and user agent the session tracker records."""
    return distinct_requests(requests).select(
        "request_id",
        "session_id",
        client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr")).alias("ip"),
        client_agent(F.col("user_agent")).alias("user_agent"),
    )


def request_sessions(requests: DataFrame) -> DataFrame:
    """Per session in the log: first and last request time and the client of its first request.

    Aggregates only (``min_by`` by (ts, request_id)), so a session sending a
    large share of all requests is reduced map-side.
    """
    r = distinct_requests(requests).select(
        "session_id",
        "ts",
        "request_id",
        client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr")).alias("ip"),
        client_agent(F.col("user_agent")).alias("agent"),
    )
    return r.groupBy("session_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by(F.struct("ip", "agent"), F.struct("ts", "request_id")).alias("first_client"),
    )


def upsert_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge the request log into the session table.

    Stored sessions keep their first-seen facts and advance ``last_activity``;
    new sessions start at their first request with its client.  Arrival order
    of the log does not matter.
    """
    seen = request_sessions(requests)
    merged = sessions.withColumn("_stored", F.lit(True)).join(seen, "session_id", "full_outer")
    stored = F.col("_stored").isNotNull()
    return merged.select(
        "session_id",
        F.when(stored, F.col("ip_address")).otherwise(F.col("first_client.ip")).alias("ip_address"),
        F.when(stored, F.col("user_agent")).otherwise(F.col("first_client.agent")).alias("user_agent"),
        F.when(stored, F.col("created_at")).otherwise(F.col("first_ts")).alias("created_at"),
        F.greatest("last_activity", "last_ts").alias("last_activity"),
    )


def session_activity(requests: DataFrame, audit: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session seen in the log or the audit: requests, writes, changes, request span and whether it is known."""
    r = distinct_requests(requests).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("method") != "GET").alias("writes"),
        F.min("ts").alias("first_request"),
        F.max("ts").alias("last_request"),
    )
    a = audit.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count(F.lit(1)).alias("changes"))
    known = sessions.select("session_id").distinct().withColumn("known", F.lit(True))
    out = r.join(a, "session_id", "full_outer").join(known, "session_id", "left")
    return out.select(
        "session_id",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("writes", F.lit(0)).alias("writes"),
        F.coalesce("changes", F.lit(0)).alias("changes"),
        "first_request",
        "last_request",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def session_changes(sessions: DataFrame, audit: DataFrame, m: DataFrame) -> DataFrame:
    """Each known session's changes newest first, with the mapping's current source and the session's total."""
    rows = audit.join(sessions.select("session_id").distinct(), "session_id", "left_semi").select(
        "session_id", F.col("id").alias("audit_id"), "action", "record_id", "table_name", "created_at"
    )
    names = m.select(F.col("id").alias("record_id"), F.col("source").alias("_src"))
    rows = rows.join(names, "record_id", "left").withColumn(
        "record_name", F.when(F.col("table_name") == "mappings", F.col("_src"))
    )
    totals = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("session_changes"))
    numbered = rank_within(rows, [F.col("created_at").desc_nulls_last(), F.col("audit_id").desc()], ["session_id"])
    return numbered.join(totals, "session_id").select(
        "session_id", "audit_id", "position", "action", "record_id", "record_name", "created_at", "session_changes"
    )


@dataclass
class Expiry:
    """Result of expiring sessions: the report and the next three tables."""

    report: DataFrame
    user_sessions: DataFrame
    audit_log: DataFrame
    import_batches: DataFrame


def expire_sessions(
    sessions: DataFrame, audit: DataFrame, batches: DataFrame, now: dt.datetime, idle_days: int = SESSION_IDLE_DAYS
) -> Expiry:
    """Drop sessions idle since before ``now - idle_days`` and null references to them."""
    cutoff = wall_time(now - dt.timedelta(days=idle_days))
    expired = sessions.where(F.col("last_activity") < cutoff).select("session_id", "last_activity")
    gone = expired.select("session_id").distinct()
    a_counts = audit.join(gone, "session_id", "left_semi").groupBy("session_id").agg(F.count(F.lit(1)).alias("audit_rows"))
    b_counts = batches.join(gone, "session_id", "left_semi").groupBy("session_id").agg(F.count(F.lit(1)).alias("batches"))
    report = (
        expired.join(a_counts, "session_id", "left")
        .join(b_counts, "session_id", "left")
        .select(
            "session_id",
            "last_activity",
            F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"),
            F.coalesce("batches", F.lit(0)).alias("batches"),
        )
    )

    return Expiry(
        report=report,
        user_sessions=sessions.join(gone, "session_id", "left_anti"),
        audit_log=clear_references(audit, "session_id", gone),
        import_batches=clear_references(batches, "session_id", gone),
    )


# DuckDB statements of what the session jobs return (reporting instant
# 2025-01-01), over the tables as views named after them; used to test the jobs.
# IP is the client address rule of client_ip; the trim class is JavaScript's white space.
_WS = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
_IP = f"""CASE WHEN coalesce(x_forwarded_for, '') <> ''
            THEN regexp_replace(split_part(x_forwarded_for, ',', 1), '^{_WS}+|{_WS}+$', '', 'g')
          WHEN coalesce(x_real_ip, '') <> '' THEN x_real_ip
          WHEN coalesce(remote_addr, '') <> '' THEN remote_addr ELSE 'unknown' END"""
_AGENT = "CASE WHEN coalesce(user_agent, '') <> '' THEN user_agent ELSE 'unknown' END"

RESOLVE_CLIENTS_SQL = f"""
SELECT DISTINCT ON (request_id) request_id, session_id, {_IP} AS ip, {_AGENT} AS user_agent FROM request_log
"""

UPSERT_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
     seen AS (SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts,
                     arg_min({_IP}, (ts, request_id)) AS ip, arg_min({_AGENT}, (ts, request_id)) AS agent
              FROM r GROUP BY session_id)
SELECT coalesce(s.session_id, seen.session_id) AS session_id,
       CASE WHEN s.session_id IS NOT NULL THEN s.ip_address ELSE seen.ip END AS ip_address,
       CASE WHEN s.session_id IS NOT NULL THEN s.user_agent ELSE seen.agent END AS user_agent,
       CASE WHEN s.session_id IS NOT NULL THEN s.created_at ELSE seen.first_ts END AS created_at,
       CASE WHEN s.last_activity IS NULL THEN seen.last_ts WHEN seen.last_ts IS NULL THEN s.last_activity
            ELSE greatest(s.last_activity, seen.last_ts) END AS last_activity
FROM user_sessions s FULL OUTER JOIN seen ON s.session_id = seen.session_id
"""

SESSION_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
     q AS (SELECT session_id, count(*) AS requests, count(*) FILTER (WHERE method <> 'GET') AS writes,
                  min(ts) AS first_request, max(ts) AS last_request FROM r GROUP BY session_id),
     a AS (SELECT session_id, count(*) AS changes FROM audit_log WHERE session_id IS NOT NULL GROUP BY session_id),
     ids AS (SELECT session_id FROM q UNION SELECT session_id FROM a)
SELECT ids.session_id, coalesce(requests, 0) AS requests, coalesce(writes, 0) AS writes, coalesce(changes, 0) AS changes,
       first_request, last_request, ids.session_id IN (SELECT session_id FROM user_sessions WHERE session_id IS NOT NULL) AS known
FROM ids LEFT JOIN q ON q.session_id = ids.session_id LEFT JOIN a ON a.session_id = ids.session_id
"""

SESSION_CHANGES_SQL = """
SELECT a.session_id, a.id AS audit_id,
       row_number() OVER (PARTITION BY a.session_id ORDER BY a.created_at DESC, a.id DESC) AS position,
       a.action, a.record_id,
       CASE WHEN a.table_name = 'mappings' THEN (SELECT source FROM mappings m WHERE m.id = a.record_id) END AS record_name,
       a.created_at, count(*) OVER (PARTITION BY a.session_id) AS session_changes
FROM audit_log a WHERE a.session_id IN (SELECT session_id FROM user_sessions)
"""

EXPIRE_SESSIONS_SQL = """
SELECT s.session_id, s.last_activity,
       (SELECT count(*) FROM audit_log a WHERE a.session_id = s.session_id) AS audit_rows,
       (SELECT count(*) FROM import_batches b WHERE b.session_id = s.session_id) AS batches
FROM user_sessions s WHERE s.last_activity < TIMESTAMP '2024-12-02 00:00:00'
"""
