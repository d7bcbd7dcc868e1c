"""Explicit schemas of the stored crosswalk tables and their landed inputs.

Every table is read with one of these, so a missing column or a type change
fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MAPPING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", L),
    ("client_id", S),
    ("source", S),
    ("target", S),
    ("domain", S),
    ("status", S),
    ("data_source", S),
    ("created_at", TS),
    ("updated_at", TS),
    ("created_by", S),
    ("updated_by", S),
    ("deleted_at", TS),
    ("deleted_by", S),
    ("import_batch_id", L),
)
MAPPING_COLUMNS: list[str] = [n for n, _ in MAPPING_FIELDS]

MAPPINGS = _struct(*MAPPING_FIELDS)

TARGETS = _struct(("id", L), ("client_id", S), ("code", S), ("name", S), ("domain", S))

AUDIT_LOG = _struct(
    ("id", L),
    ("table_name", S),
    ("record_id", L),
    ("action", S),
    ("old_values", MAPPINGS),
    ("new_values", MAPPINGS),
    ("changed_fields", T.ArrayType(S)),
    ("session_id", S),
    ("ip_address", S),
    ("change_reason", S),
    ("import_batch_id", L),
    ("created_at", TS),
)
AUDIT_COLUMNS: list[str] = AUDIT_LOG.fieldNames()

IMPORT_DETAILS = _struct(
    ("filename", S),
    ("data_source", S),
    ("errors", T.ArrayType(S)),
    ("duplicates", T.ArrayType(S)),
    ("timestamp", TS),
)

IMPORT_BATCHES = _struct(
    ("id", L),
    ("filename", S),
    ("file_size", L),
    ("total_rows", L),
    ("imported_rows", L),
    ("skipped_rows", L),
    ("duplicate_rows", L),
    ("error_rows", L),
    ("import_details", IMPORT_DETAILS),
    ("session_id", S),
    ("ip_address", S),
    ("status", S),
    ("deleted_at", TS),
    ("deleted_by", S),
    ("created_at", TS),
    ("completed_at", TS),
)
BATCH_COLUMNS: list[str] = IMPORT_BATCHES.fieldNames()

IMPORT_BATCH_MAPPINGS = _struct(("id", L), ("import_batch_id", L), ("mapping_id", L), ("action", S))

USER_SESSIONS = _struct(
    ("session_id", S), ("ip_address", S), ("user_agent", S), ("created_at", TS), ("last_activity", TS)
)

REQUEST_BODY = _struct(
    ("source", S),
    ("target", S),
    ("domain", S),
    ("status", S),
    ("data_source", S),
    ("change_reason", S),
    ("ids", T.ArrayType(L)),
    ("sources_to_merge", T.ArrayType(S)),
    ("target_source", S),
    ("new_source_name", S),
    ("retention_days", L),
)

REQUEST_LOG = _struct(
    ("request_id", L),
    ("ts", TS),
    ("session_id", S),
    ("method", S),
    ("path", S),
    ("x_forwarded_for", S),
    ("x_real_ip", S),
    ("remote_addr", S),
    ("user_agent", S),
    ("body", REQUEST_BODY),
)

IMPORT_FILES = _struct(
    ("file_id", L),
    ("file_name", S),
    ("file_size", L),
    ("received_at", TS),
    ("session_id", S),
    ("ip_address", S),
    ("header", T.ArrayType(S)),
)

IMPORT_RECORDS = _struct(("file_id", L), ("record_no", L), ("cells", T.ArrayType(S)))

#: The six tables that make up one stored crosswalk snapshot.
STORED_TABLES: dict[str, T.StructType] = {
    "audit_log": AUDIT_LOG,
    "import_batch_mappings": IMPORT_BATCH_MAPPINGS,
    "import_batches": IMPORT_BATCHES,
    "mappings": MAPPINGS,
    "targets": TARGETS,
    "user_sessions": USER_SESSIONS,
}

#: Every table the jobs read: the snapshot plus the raw request log and landed CSV records.
ALL_TABLES: dict[str, T.StructType] = {
    **STORED_TABLES,
    "request_log": REQUEST_LOG,
    "import_files": IMPORT_FILES,
    "import_records": IMPORT_RECORDS,
}
