"""Jobs over the audit log, sessions, requests and batches."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from xwalk.operators import audit_reports, batches, capture, history, maintenance, requests, sessions
from xwalk.session import ensure_checkpoint_dir
from xwalk.sources import json_io
from xwalk.sources.snapshots import load_snapshot, new_root, save_changes
from xwalk.sources.tables import Tables, load_table, load_tables

#: The reporting instant used by the dated jobs: the end of the stored year.
REPORT_NOW = dt.datetime(2025, 1, 1)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the last 30 days of audit activity: counts by action, sessions, the most active one."""
    return audit_reports.audit_summary(_t(spark, root, "audit_log"), REPORT_NOW, 30)


def audit_daily(spark: SparkSession, root: str) -> DataFrame:
    """Changes and distinct sessions per calendar day over the last 30 days."""
    return audit_reports.audit_daily(_t(spark, root, "audit_log"), REPORT_NOW, 30)


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Exact changes and approximate distinct sessions per day over the whole audit log."""
    return audit_reports.approx_daily_sessions(_t(spark, root, "audit_log"))


AUDIT_SEARCH = {"table_name": "mappings", "action": "UPDATE", "start": "2024-06-01", "end": "2024-06-30"}


def audit_count(spark: SparkSession, root: str) -> DataFrame:
    """Updates of mappings in June 2024 (the end bound is midnight of the 30th)."""
    return audit_reports.audit_count(_t(spark, root, "audit_log"), **AUDIT_SEARCH)


def query_audit(spark: SparkSession, root: str) -> DataFrame:
    """June 2024 updates of mappings, newest first, with the acting session's address and start."""
    return audit_reports.query_audit(_t(spark, root, "audit_log"), _t(spark, root, "user_sessions"), **AUDIT_SEARCH)


def audit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """December 2024's activity feed."""
    return audit_reports.audit_timeline(
        _t(spark, root, "audit_log"), _t(spark, root, "user_sessions"), dt.datetime(2024, 12, 1), REPORT_NOW
    )


def mapping_history(spark: SparkSession, root: str) -> DataFrame:
    """The change history of every existing mapping of the default tenant, newest first."""
    return history.mapping_history(_t(spark, root, "audit_log"), _t(spark, root, "mappings"), "default")


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per changed field of every audited update, with before and after values as text."""
    return history.field_changes(_t(spark, root, "audit_log"))


def field_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and field, the audited updates that changed it and the mappings they touched."""
    return history.field_change_daily(_t(spark, root, "audit_log"))


def stale_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Live mappings not changed in the last 90 days of 2024, with their last audit entry, for review."""
    return history.stale_mappings(_t(spark, root, "mappings"), _t(spark, root, "audit_log"), REPORT_NOW - dt.timedelta(days=90))


def export_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole audit log as JSON lines, row images included, and return each row's object by id.

    The files go to ``out_dir``, by default a new folder in the shared
    checkpoint storage.
    """
    audit = _t(spark, root, "audit_log")
    json_io.export_json(audit, out_dir or f"{ensure_checkpoint_dir(spark)}/audit-json-{uuid.uuid4().hex}")
    return json_io.json_rows(audit, "id")


def mappings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk as it stood at midnight on 1 July 2024."""
    return history.mappings_as_of(_t(spark, root, "audit_log"), dt.datetime(2024, 7, 1))


def audit_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored mappings that are not as the audit log left them, with both row images: changes that nobody logged."""
    return history.audit_drift(_t(spark, root, "audit_log"), _t(spark, root, "mappings"))


def compare_snapshots(spark: SparkSession, before_root: str, after_root: str) -> DataFrame:
    """The mappings that changed between two snapshots which jobs left, with both row images."""
    return capture.snapshot_changes(load_snapshot(spark, before_root).mappings, load_snapshot(spark, after_root).mappings)


def top_changed_mappings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 mappings with most audited changes, with their last change and current source."""
    return history.top_changed_mappings(_t(spark, root, "audit_log"), _t(spark, root, "mappings"), 20)


def source_merge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Data sources connected by audited relabels, grouped into connected components."""
    return history.source_merge_groups(_t(spark, root, "audit_log"))


def parse_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request log without repeated deliveries, each path parsed into route and arguments."""
    return requests.parse_requests(_t(spark, root, "request_log"))


def resolve_clients(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request's client address and user agent as the session tracker resolves them."""
    return sessions.resolve_clients(_t(spark, root, "request_log"))


def _save(spark: SparkSession, root: str, out_root: str | None, job: str, before: Tables, **changed: DataFrame) -> str:
    """Write changed tables as a snapshot, by default in a new folder of the shared checkpoint storage."""
    out_root = out_root or new_root(spark, job)
    save_changes(before, before.replace(**changed), root, out_root)
    return out_root


def upsert_sessions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merge the request log into the session table, write it as a snapshot and return it.

    First-seen facts are kept and the last activity advances.
    """
    tables = load_tables(spark, root)
    merged = sessions.upsert_sessions(tables.user_sessions, _t(spark, root, "request_log"))
    return _t(spark, _save(spark, root, out_root, "upsert_sessions", tables, user_sessions=merged), "user_sessions")


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per session: requests, write requests, audited changes and the span of its requests."""
    return sessions.session_activity(
        _t(spark, root, "request_log"), _t(spark, root, "audit_log"), _t(spark, root, "user_sessions")
    )


def session_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each known session's changes newest first, with the mapping's current source and the session total."""
    return sessions.session_changes(_t(spark, root, "user_sessions"), _t(spark, root, "audit_log"), _t(spark, root, "mappings"))


def expire_sessions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Expire sessions idle for more than 30 days at the start of 2025, and report the references that this clears.

    Sessions, audit log and batches are written as a snapshot.
    """
    tables = load_tables(spark, root)
    done = sessions.expire_sessions(tables.user_sessions, tables.audit_log, tables.import_batches, REPORT_NOW)
    changed = {"user_sessions": done.user_sessions, "audit_log": done.audit_log, "import_batches": done.import_batches}
    _save(spark, root, out_root, "expire_sessions", tables, **changed)
    return done.report


def purge_audit(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Drop audit rows older than 180 days and expire idle sessions, as a snapshot; returns the cutoff and counts."""
    tables = load_tables(spark, root)
    done = maintenance.purge_audit(tables, REPORT_NOW, 180)
    save_changes(tables, done.tables, root, out_root or new_root(spark, "purge_audit"))
    return done.report


def cascade_deletes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Remove links to missing parents and clear other references to them, as a snapshot; returns rows per relation."""
    tables = load_tables(spark, root)
    done = maintenance.cascade_deletes(tables)
    save_changes(tables, done.tables, root, out_root or new_root(spark, "cascade_deletes"))
    return done.report


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One labelled row count per stored table."""
    return maintenance.table_counts(load_tables(spark, root))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each live import batch with its stored counters and its links counted by action."""
    return batches.batch_summary(_t(spark, root, "import_batches"), _t(spark, root, "import_batch_mappings"))


def import_history(spark: SparkSession, root: str) -> DataFrame:
    """Live import batches newest first with counters and distinct linked mappings by action."""
    return batches.import_history(_t(spark, root, "import_batches"), _t(spark, root, "import_batch_mappings"))


def batch_details(spark: SparkSession, root: str) -> DataFrame:
    """For every live batch, the current state of each mapping it linked."""
    return batches.batch_details(
        _t(spark, root, "import_batches"), _t(spark, root, "import_batch_mappings"), _t(spark, root, "mappings")
    )


def rollback_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per live batch, the live mappings a rollback would soft-delete now."""
    return batches.rollback_preview(
        _t(spark, root, "import_batches"), _t(spark, root, "mappings"), _t(spark, root, "import_batch_mappings")
    )


def batch_audit_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's stored counters reconciled with its audit rows and links."""
    return batches.batch_audit_activity(
        _t(spark, root, "import_batches"), _t(spark, root, "audit_log"), _t(spark, root, "import_batch_mappings")
    )


def mapping_versions(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each mapping held its values, to translate dated data with."""
    return history.mapping_versions(_t(spark, root, "audit_log"))


def undo_imports(spark: SparkSession, root: str) -> DataFrame:
    """What would undo each import's changes, and which later changes stand in the way."""
    return history.undo_imports(_t(spark, root, "audit_log"))
