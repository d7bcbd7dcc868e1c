"""Listing and search of mappings and of the target catalog.

Every filter is a plain predicate on the scan, so Parquet pushdown and column
pruning apply; pages are top-k selections bounded by the page end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.functions.text import like_pattern
from xwalk.operators.ordering import rank_within, take_page
from xwalk.sources.schemas import MAPPING_COLUMNS


def live(m: DataFrame) -> Column:
    return F.col("deleted_at").isNull()


def active_mappings(m: DataFrame) -> DataFrame:
    """Every live mapping (no tombstone), whatever its status or tenant, all columns."""
    return m.where(F.col("deleted_at").isNull())


def _given(value: str | None) -> bool:
    return value is not None and value != ""


def search_pattern(m: DataFrame, term: str) -> Column:
    """Case-insensitive '%term%' on source or target; '%' and '_' in the term stay wildcards."""
    pattern = like_pattern(term).lower()
    return F.lower("source").like(pattern) | F.lower("target").like(pattern)


def list_mappings(
    m: DataFrame,
    client_id: str = "default",
    domain: str | None = None,
    data_source: str | None = None,
    status: str | None = None,
    search: str | None = None,
    page: int = 1,
    limit: int = 100,
) -> DataFrame:
    """One page of a tenant's live mappings in display order (domain, source, id).

    ``'all'`` disables the domain and data-source filters; an absent or empty
    filter is skipped.  ``position`` is the row's place in the whole filtered
    order, so pages are slices of one ordering.
    """
    rows = m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id))
    if _given(domain) and domain != "all":
        rows = rows.where(F.col("domain") == domain)
    if _given(data_source) and data_source != "all":
        rows = rows.where(F.col("data_source") == data_source)
    if _given(status):
        rows = rows.where(F.col("status") == status)
    if _given(search):
        rows = rows.where(search_pattern(rows, search))
    cols = [c for c in MAPPING_COLUMNS if c not in ("deleted_at", "deleted_by")]
    page_rows = take_page(
        rows.select(*cols), [F.col("domain").asc_nulls_last(), F.col("source").asc_nulls_last(), F.col("id")],
        limit, (max(page, 1) - 1) * limit,
    )
    return page_rows.select("position", *cols)


def search_mappings_pattern(m: DataFrame, term: str, client_id: str = "default") -> DataFrame:
    """Live mappings of a tenant whose source or target matches the wildcard term."""
    rows = m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id))
    return rows.where(search_pattern(rows, term)).select("id", "source", "target", "domain")


def search_mappings_literal(m: DataFrame, term: str, domain: str, client_id: str = "default") -> DataFrame:
    """Live mappings of a tenant and domain containing the term as a plain substring, ignoring case."""
    needle = F.lit(term.lower())
    rows = m.where(
        F.col("deleted_at").isNull() & (F.col("client_id") == client_id) & (F.col("domain") == domain)
    )
    hit = F.lower("source").contains(needle) | (F.col("target").isNotNull() & F.lower("target").contains(needle))
    return rows.where(hit).select("id", "source", "target")


def list_deleted(
    m: DataFrame, client_id: str = "default", domain: str | None = None, search: str | None = None, page: int = 1, limit: int | None = None
) -> DataFrame:
    """A tenant's soft-deleted mappings, newest deletion first, numbered: all of them, or one page of ``limit`` rows.

    Filters work as in ``list_mappings``.
    """
    cols = ["id", "client_id", "source", "target", "domain", "status", "data_source",
            "created_at", "updated_at", "deleted_at", "deleted_by"]
    rows = m.where(F.col("deleted_at").isNotNull() & (F.col("client_id") == client_id)).select(*cols)
    if _given(domain) and domain != "all":
        rows = rows.where(F.col("domain") == domain)
    if _given(search):
        rows = rows.where(search_pattern(rows, search))
    offset = (max(page, 1) - 1) * (limit or 0)
    return take_page(rows, [F.col("deleted_at").desc(), F.col("id").desc()], limit, offset).select("position", *cols)


def list_targets(targets: DataFrame, domain: str) -> DataFrame:
    """Catalog rows of one domain, all tenants, in code order."""
    rows = targets.where(F.col("domain") == domain)
    numbered = rank_within(rows, [F.col("code").asc_nulls_last(), F.col("id")])
    return numbered.select("position", "id", "client_id", "code", "name", "domain")


# DuckDB statements of what the listing jobs return with their default parameters,
# over the tables as views named after them; used to test the jobs.
ACTIVE_MAPPINGS_SQL = "SELECT * FROM mappings WHERE deleted_at IS NULL"

LIST_MAPPINGS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY domain, source, id) AS position,
         id, client_id, source, target, domain, status, data_source,
         created_at, updated_at, created_by, updated_by, import_batch_id
  FROM mappings
  WHERE deleted_at IS NULL AND client_id = 'default' AND domain = 'account' AND status = 'active'
    AND (lower(source) LIKE '%bank%' OR lower(target) LIKE '%bank%')
) WHERE position BETWEEN 101 AND 200
"""

SEARCH_MAPPINGS_PATTERN_SQL = """
SELECT id, source, target, domain FROM mappings
WHERE deleted_at IS NULL AND client_id = 'default'
  AND (lower(source) LIKE '%ca_h%' OR lower(target) LIKE '%ca_h%')
"""

SEARCH_MAPPINGS_LITERAL_SQL = """
SELECT id, source, target FROM mappings
WHERE deleted_at IS NULL AND client_id = 'default' AND domain = 'account'
  AND (contains(lower(source), 'bank') OR (target IS NOT NULL AND contains(lower(target), 'bank')))
"""

LIST_DELETED_SQL = """
SELECT row_number() OVER (ORDER BY deleted_at DESC, id DESC) AS position,
       id, client_id, source, target, domain, status, data_source, created_at, updated_at, deleted_at, deleted_by
FROM mappings WHERE deleted_at IS NOT NULL AND client_id = 'default'
"""

LIST_TARGETS_SQL = """
SELECT row_number() OVER (ORDER BY code, id) AS position, id, client_id, code, name, domain
FROM targets WHERE domain = 'account'
"""
