"""Reports over import batches and their links.

Links are aggregated per batch before they meet the batch table, so each join
is one-to-one and a batch with millions of links costs partial counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.operators.ordering import take_page

_COUNTS = ["total_mappings", "created_count", "updated_count", "skipped_count"]


def link_counts(links: DataFrame, distinct_mappings: bool = False) -> DataFrame:
    """Per batch: links (or distinct linked mappings) and links of each action."""
    total = F.count_distinct("mapping_id") if distinct_mappings else F.count(F.lit(1))
    return links.groupBy(F.col("import_batch_id").alias("id")).agg(
        total.alias("total_mappings"),
        F.count_if(F.col("action") == "created").alias("created_count"),
        F.count_if(F.col("action") == "updated").alias("updated_count"),
        F.count_if(F.col("action") == "skipped").alias("skipped_count"),
    )


def _with_counts(batches: DataFrame, counts: DataFrame) -> DataFrame:
    joined = batches.join(counts, "id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in _COUNTS})


def batch_summary(batches: DataFrame, links: DataFrame) -> DataFrame:
    """Each live batch with its stored counters and its links counted by action."""
    live = batches.where(F.col("deleted_at").isNull()).select(
        "id", "filename", "status", "created_at", "total_rows", "imported_rows",
        "skipped_rows", "duplicate_rows", "error_rows",
    )
    return _with_counts(live, link_counts(links))


def import_history(batches: DataFrame, links: DataFrame, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Live batches newest first, numbered, with distinct linked mappings and links by action: all, or ``limit`` from ``offset`` on."""
    live = batches.where(F.col("deleted_at").isNull()).select(
        "id", "filename", "file_size", "total_rows", "imported_rows", "skipped_rows",
        "duplicate_rows", "error_rows", "status", "created_at", "completed_at",
    )
    page = take_page(live, [F.col("created_at").desc_nulls_last(), F.col("id").desc()], limit, offset)
    numbered = _with_counts(page, link_counts(links, distinct_mappings=True))
    return numbered.select("position", *live.columns, *_COUNTS)


def batch_details(batches: DataFrame, links: DataFrame, m: DataFrame) -> DataFrame:
    """Each link of a live batch with the linked mapping's current values, soft-deleted ones included."""
    live = batches.where(F.col("deleted_at").isNull()).select(F.col("id").alias("batch_id"))
    lk = links.select(F.col("import_batch_id").alias("batch_id"), "mapping_id", F.col("action").alias("import_action"))
    rows = m.select(
        F.col("id").alias("mapping_id"), "source", "target", "domain", "status", "data_source", "deleted_at"
    )
    return (
        lk.join(live, "batch_id", "left_semi")
        .join(rows, "mapping_id", "inner")
        .select("batch_id", "mapping_id", "source", "target", "domain", "status", "data_source", "deleted_at", "import_action")
    )


def rollback_preview(batches: DataFrame, m: DataFrame, links: DataFrame) -> DataFrame:
    """Per live batch: live rows a rollback would soft-delete now, those it only updated, and its links."""
    live_rows = m.where(F.col("deleted_at").isNull() & F.col("import_batch_id").isNotNull()).select(
        F.col("import_batch_id").alias("batch_id"), F.col("id").alias("mapping_id")
    )
    updated_links = links.where(F.col("action") == "updated").select(
        F.col("import_batch_id").alias("batch_id"), "mapping_id"
    ).distinct().withColumn("_upd", F.lit(True))
    per_batch_rows = (
        live_rows.join(updated_links, ["batch_id", "mapping_id"], "left")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("would_delete"), F.count_if(F.col("_upd").isNotNull()).alias("updated_by_batch"))
    )
    linked = links.groupBy(F.col("import_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("linked"))
    out = (
        batches.where(F.col("deleted_at").isNull())
        .select(F.col("id").alias("batch_id"))
        .join(per_batch_rows, "batch_id", "left")
        .join(linked, "batch_id", "left")
    )
    return out.select(
        "batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("would_delete", "updated_by_batch", "linked")],
    )


def batch_audit_activity(batches: DataFrame, audit: DataFrame, links: DataFrame) -> DataFrame:
    """Each batch, deleted ones too, with its audit rows by action and its links by action."""
    by_audit = audit.where(F.col("import_batch_id").isNotNull()).groupBy(F.col("import_batch_id").alias("batch_id")).agg(
        F.count_if(F.col("action") == "INSERT").alias("audit_inserts"),
        F.count_if(F.col("action") == "UPDATE").alias("audit_updates"),
        F.count_if(F.col("action") == "DELETE").alias("audit_deletes"),
    )
    by_links = links.groupBy(F.col("import_batch_id").alias("batch_id")).agg(
        F.count_if(F.col("action") == "created").alias("links_created"),
        F.count_if(F.col("action") == "updated").alias("links_updated"),
        F.count_if(F.col("action") == "skipped").alias("links_skipped"),
    )
    out = (
        batches.select(F.col("id").alias("batch_id"), "imported_rows", "total_rows")
        .join(by_audit, "batch_id", "left")
        .join(by_links, "batch_id", "left")
    )
    counts = ["audit_inserts", "audit_updates", "audit_deletes", "links_created", "links_updated", "links_skipped"]
    return out.select("batch_id", "imported_rows", "total_rows", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


# DuckDB statements of what the batch reports return, over the tables as views named
# after them; used to test the jobs.
_LINK_COUNTS = """
  SELECT import_batch_id AS id, {total} AS total_mappings,
         count(*) FILTER (WHERE action = 'created') AS created_count,
         count(*) FILTER (WHERE action = 'updated') AS updated_count,
         count(*) FILTER (WHERE action = 'skipped') AS skipped_count
  FROM import_batch_mappings GROUP BY import_batch_id
"""

BATCH_SUMMARY_SQL = f"""
SELECT b.id, filename, status, created_at, total_rows, imported_rows, skipped_rows, duplicate_rows, error_rows,
       coalesce(total_mappings, 0) AS total_mappings, coalesce(created_count, 0) AS created_count,
       coalesce(updated_count, 0) AS updated_count, coalesce(skipped_count, 0) AS skipped_count
FROM import_batches b LEFT JOIN ({_LINK_COUNTS.format(total="count(*)")}) l ON l.id = b.id
WHERE b.deleted_at IS NULL
"""

IMPORT_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC, b.id DESC) AS position,
       b.id, filename, file_size, total_rows, imported_rows, skipped_rows, duplicate_rows, error_rows, status,
       created_at, completed_at,
       coalesce(total_mappings, 0) AS total_mappings, coalesce(created_count, 0) AS created_count,
       coalesce(updated_count, 0) AS updated_count, coalesce(skipped_count, 0) AS skipped_count
FROM import_batches b LEFT JOIN ({_LINK_COUNTS.format(total="count(DISTINCT mapping_id)")}) l ON l.id = b.id
WHERE b.deleted_at IS NULL
"""

BATCH_DETAILS_SQL = """
SELECT l.import_batch_id AS batch_id, l.mapping_id, m.source, m.target, m.domain, m.status, m.data_source, m.deleted_at,
       l.action AS import_action
FROM import_batch_mappings l
JOIN mappings m ON m.id = l.mapping_id
WHERE l.import_batch_id IN (SELECT id FROM import_batches WHERE deleted_at IS NULL)
"""

ROLLBACK_PREVIEW_SQL = """
SELECT b.id AS batch_id,
  (SELECT count(*) FROM mappings m WHERE m.deleted_at IS NULL AND m.import_batch_id = b.id) AS would_delete,
  (SELECT count(*) FROM mappings m WHERE m.deleted_at IS NULL AND m.import_batch_id = b.id
     AND EXISTS (SELECT 1 FROM import_batch_mappings l WHERE l.import_batch_id = b.id AND l.mapping_id = m.id AND l.action = 'updated')) AS updated_by_batch,
  (SELECT count(*) FROM import_batch_mappings l WHERE l.import_batch_id = b.id) AS linked
FROM import_batches b WHERE b.deleted_at IS NULL
"""

BATCH_AUDIT_ACTIVITY_SQL = """
SELECT b.id AS batch_id, b.imported_rows, b.total_rows,
  (SELECT count(*) FROM audit_log a WHERE a.import_batch_id = b.id AND a.action = 'INSERT') AS audit_inserts,
  (SELECT count(*) FROM audit_log a WHERE a.import_batch_id = b.id AND a.action = 'UPDATE') AS audit_updates,
  (SELECT count(*) FROM audit_log a WHERE a.import_batch_id = b.id AND a.action = 'DELETE') AS audit_deletes,
  (SELECT count(*) FROM import_batch_mappings l WHERE l.import_batch_id = b.id AND l.action = 'created') AS links_created,
  (SELECT count(*) FROM import_batch_mappings l WHERE l.import_batch_id = b.id AND l.action = 'updated') AS links_updated,
  (SELECT count(*) FROM import_batch_mappings l WHERE l.import_batch_id = b.id AND l.action = 'skipped') AS links_skipped
FROM import_batches b
"""
