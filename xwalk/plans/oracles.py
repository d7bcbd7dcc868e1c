"""DuckDB statements of what the jobs return, used to test them.

Each statement reads the crosswalk tables as views named after the tables
and encodes the same parameters as the job in ``xwalk.plans``.  The SQL
lives beside the operators it checks; this module only gathers it by job
name.
"""

from __future__ import annotations

from xwalk.operators import audit_reports, batches, capture, checks, history, imports, listing, lookup, maintenance, sessions

ORACLE_SQL: dict[str, str] = {
    "active_mappings": listing.ACTIVE_MAPPINGS_SQL,
    "list_mappings": listing.LIST_MAPPINGS_SQL,
    "search_mappings_pattern": listing.SEARCH_MAPPINGS_PATTERN_SQL,
    "search_mappings_literal": listing.SEARCH_MAPPINGS_LITERAL_SQL,
    "list_deleted": listing.LIST_DELETED_SQL,
    "list_targets": listing.LIST_TARGETS_SQL,
    "validate_targets": checks.VALIDATE_TARGETS_SQL,
    "validate_sources": checks.VALIDATE_SOURCES_SQL,
    "check_unique_keys": checks.CHECK_UNIQUE_KEYS_SQL,
    "check_references": checks.CHECK_REFERENCES_SQL,
    "apply_defaults": checks.APPLY_DEFAULTS_SQL,
    "find_duplicates": checks.FIND_DUPLICATES_SQL,
    "unknown_targets": checks.UNKNOWN_TARGETS_SQL,
    "mapping_coverage": checks.MAPPING_COVERAGE_SQL,
    "near_duplicate_sources": checks.NEAR_DUPLICATE_SOURCES_SQL,
    "batch_summary": batches.BATCH_SUMMARY_SQL,
    "import_history": batches.IMPORT_HISTORY_SQL,
    "batch_details": batches.BATCH_DETAILS_SQL,
    "rollback_preview": batches.ROLLBACK_PREVIEW_SQL,
    "batch_audit_activity": batches.BATCH_AUDIT_ACTIVITY_SQL,
    "audit_summary": audit_reports.AUDIT_SUMMARY_SQL,
    "audit_daily": audit_reports.AUDIT_DAILY_SQL,
    "audit_count": audit_reports.AUDIT_COUNT_SQL,
    "query_audit": audit_reports.QUERY_AUDIT_SQL,
    "audit_timeline": audit_reports.AUDIT_TIMELINE_SQL,
    "audit_drift": capture.AUDIT_DRIFT_SQL,
    "mapping_history": history.MAPPING_HISTORY_SQL,
    "field_changes": history.FIELD_CHANGES_SQL,
    "mappings_as_of": history.MAPPINGS_AS_OF_SQL,
    "top_changed_mappings": history.TOP_CHANGED_MAPPINGS_SQL,
    "resolve_clients": sessions.RESOLVE_CLIENTS_SQL,
    "upsert_sessions": sessions.UPSERT_SESSIONS_SQL,
    "session_activity": sessions.SESSION_ACTIVITY_SQL,
    "session_changes": sessions.SESSION_CHANGES_SQL,
    "expire_sessions": sessions.EXPIRE_SESSIONS_SQL,
    "table_counts": maintenance.TABLE_COUNTS_SQL,
    "purge_audit": maintenance.PURGE_AUDIT_SQL,
    "cascade_deletes": maintenance.CASCADE_DELETES_SQL,
    "classify_import": imports.CLASSIFY_IMPORT_SQL,
    "import_dry_run": imports.IMPORT_DRY_RUN_SQL,
    "import_rejects": imports.IMPORT_REJECTS_SQL,
    "failed_imports": imports.FAILED_IMPORTS_SQL,
    "field_change_daily": history.FIELD_CHANGE_DAILY_SQL,
    "stale_mappings": history.STALE_MAPPINGS_SQL,
    "translate_records": lookup.TRANSLATE_RECORDS_SQL,
    "mapping_versions": history.MAPPING_VERSIONS_SQL,
    "undo_imports": history.UNDO_IMPORTS_SQL,
    "unmapped_values": lookup.UNMAPPED_VALUES_SQL,
    "suggest_targets": lookup.SUGGEST_TARGETS_SQL,
}
