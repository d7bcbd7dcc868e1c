"""Table-wide validation: formats, constraints, keys, references and catalog coverage.

The store keeps these rules in application code and constraints; here each
is a scan that returns the offending rows with a reason, so a whole table is
checked in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.functions import rules
from xwalk.functions.rules import format_hint, is_blank, target_error
from xwalk.operators.ordering import join_null_safe
from xwalk.operators.requests import distinct_requests


def validate_targets(m: DataFrame) -> DataFrame:
    """Mappings, live or deleted, whose target breaks their domain's code format."""
    err = target_error(F.col("domain"), F.col("target"))
    return (
        m.select("id", "domain", "target", err.alias("error"))
        .where(F.col("error").isNotNull())
        .withColumn("hint", F.when(F.col("error") != rules.INVALID_DOMAIN, format_hint(F.col("domain"))))
    )


def create_requests(requests: DataFrame) -> DataFrame:
    """Distinct POST /api/mappings requests."""
    r = requests.where((F.col("method") == "POST") & (F.col("path") == "/api/mappings"))
    return distinct_requests(r)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def source_error(body: Column) -> Column:
    """Why a create request's source or domain is unusable, else NULL."""
    src, dom = body.getField("source"), body.getField("domain")
    return (
        F.when(body.isNull() | _empty(src) | _empty(dom), F.lit("Source and domain are required"))
        .when(is_blank(src), F.lit("Source cannot be empty"))
        .when(F.length(src) > 255, F.lit("Source cannot exceed 255 characters"))
    )


def validate_sources(requests: DataFrame) -> DataFrame:
    """Create requests whose source or domain is missing, blank or too long."""
    r = create_requests(requests)
    return r.select(
        "request_id",
        F.col("body.source").alias("source"),
        F.col("body.domain").alias("domain"),
        source_error(F.col("body")).alias("error"),
    ).where(F.col("error").isNotNull())


# Length limits of the stored columns, in characters, by column name.
LENGTH_LIMITS: dict[str, int] = {
    "client_id": 50,
    "source": 255,
    "target": 255,
    "domain": 50,
    "status": 20,
    "data_source": 255,
    "created_by": 100,
    "updated_by": 100,
    "deleted_by": 100,
    "code": 100,
    "name": 255,
    "table_name": 50,
    "action": 10,
    "session_id": 100,
    "ip_address": 45,
    "filename": 255,
}

# Not-null columns and allowed values of each stored table.
NOT_NULL: dict[str, list[str]] = {
    "mappings": ["id", "source", "domain"],
    "targets": ["id", "code", "name", "domain"],
    "audit_log": ["id", "table_name", "record_id", "action"],
    "import_batches": [],
    "import_batch_mappings": ["id", "import_batch_id", "mapping_id", "action"],
    "user_sessions": ["session_id"],
}
ALLOWED: dict[str, dict[str, list[str]]] = {
    "mappings": {"domain": rules.DOMAINS, "status": rules.MAPPING_STATUSES},
    "targets": {"domain": rules.DOMAINS},
    "audit_log": {"action": rules.AUDIT_ACTIONS},
    "import_batches": {"status": rules.BATCH_STATUSES},
    "import_batch_mappings": {"action": rules.LINK_ACTIONS},
    "user_sessions": {},
}


def _violations(df: DataFrame, table: str) -> DataFrame:
    key = "session_id" if table == "user_sessions" else "id"
    found: list[Column] = []
    for c in NOT_NULL[table]:
        found.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule"))))
    for c, values in ALLOWED[table].items():
        found.append(F.when(~F.col(c).isin(values), F.struct(F.lit(c).alias("column_name"), F.lit("allowed").alias("rule"))))
    for c in df.columns:
        if c in LENGTH_LIMITS:
            found.append(
                F.when(F.length(c) > LENGTH_LIMITS[c], F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule")))
            )
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.array_compact(F.array(*found)).alias("_v"))
        .where(F.size("_v") > 0)
        .select(F.lit(table).alias("table_name"), "row_key", F.inline("_v"))
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every not-null, allowed-value and length violation, one row per row, column and rule."""
    parts = [_violations(tables[name], name) for name in NOT_NULL]
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(m: DataFrame) -> DataFrame:
    """Business keys held by two or more live mappings, with their ids and the one imports update."""
    return (
        m.where(F.col("deleted_at").isNull() & F.col("client_id").isNotNull())
        .groupBy("client_id", "source", "domain")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("keep_id"))
        .where(F.col("rows") > 1)
    )


def _orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str, child_id: str = "id") -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    rows = child.select(F.col(child_id).alias("child_id"), F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
    return rows.join(keys, "_k", "left_anti").select(
        F.lit(relation).alias("relation"), "child_id", F.col("_k").cast("string").alias("missing")
    )


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references to batches, mappings and sessions that do not exist (six relations)."""
    m, a, b = tables["mappings"], tables["audit_log"], tables["import_batches"]
    links, s = tables["import_batch_mappings"], tables["user_sessions"]
    parts = [
        _orphans(m, "import_batch_id", b, "id", "mappings.import_batch_id"),
        _orphans(a, "import_batch_id", b, "id", "audit_log.import_batch_id"),
        _orphans(links, "import_batch_id", b, "id", "import_batch_mappings.import_batch_id"),
        _orphans(links, "mapping_id", m, "id", "import_batch_mappings.mapping_id"),
        _orphans(a, "session_id", s, "session_id", "audit_log.session_id"),
        _orphans(b, "session_id", s, "session_id", "import_batches.session_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def apply_defaults(m: DataFrame) -> DataFrame:
    """Fill the stored defaults into NULL tenant, status and data source; store '' targets as NULL."""
    return m.withColumns(
        {
            "client_id": F.coalesce("client_id", F.lit(rules.DEFAULT_CLIENT)),
            "status": F.coalesce("status", F.lit(rules.DEFAULT_STATUS)),
            "data_source": F.coalesce("data_source", F.lit(rules.DEFAULT_DATA_SOURCE)),
            "target": F.nullif(F.col("target"), F.lit("")),
        }
    )


def find_duplicates(
    requests: DataFrame,
    m: DataFrame,
    client_id: str = "default",
    include_deleted: bool = False,
    exclude_self: bool = False,
) -> DataFrame:
    """Create requests whose exact (source, domain) already has a mapping in the tenant.

    By default only live rows count.  ``include_deleted`` counts
    soft-deleted rows too; ``exclude_self`` ignores a stored row whose id
    equals the request body's first id (an edit checking against itself).
    The stored keys are aggregated before the join when no id is excluded, so
    each request meets at most one row and a heavily repeated key does not
    fan out.
    """
    r = create_requests(requests).select(
        "request_id",
        F.col("body.source").alias("source"),
        F.col("body.domain").alias("domain"),
        F.get(F.col("body.ids"), 0).alias("_self"),
    )
    r = r.where((F.col("source") != "") & (F.col("domain") != ""))
    rows = m.where(F.col("client_id") == client_id)
    if not include_deleted:
        rows = rows.where(F.col("deleted_at").isNull())
    if not exclude_self:
        keys = rows.groupBy("source", "domain").agg(F.min("id").alias("existing_id"), F.count(F.lit(1)).alias("matches"))
        return r.join(keys, ["source", "domain"], "inner").select("request_id", "source", "domain", "existing_id", "matches")
    pairs = r.join(rows.select("source", "domain", "id"), ["source", "domain"], "inner").where(
        F.col("_self").isNull() | (F.col("id") != F.col("_self"))
    )
    return pairs.groupBy("request_id", "source", "domain").agg(
        F.min("id").alias("existing_id"), F.count(F.lit(1)).alias("matches")
    )


def near_duplicate_sources(m: DataFrame) -> DataFrame:
    """Live source spellings of a tenant and domain that differ only by case or white space.

    Sources are compared after lower-casing, trimming and collapsing runs of
    white space.  One row per exact spelling in a group with two or more
    spellings: the normalised form, the spelling, its live rows and the
    number of spellings in the group.  Aggregates only, so a common spelling
    costs partial counts.
    """
    live = m.where(F.col("deleted_at").isNull())
    norm = F.regexp_replace(F.lower(F.trim(F.regexp_replace("source", r"\s+", " "))), r"\s+", " ")
    spellings = live.groupBy("client_id", "domain", norm.alias("normalized"), "source").agg(
        F.count(F.lit(1)).alias("rows")
    )
    groups = spellings.groupBy("client_id", "domain", "normalized").agg(F.count(F.lit(1)).alias("spellings")).where(
        F.col("spellings") > 1
    )
    return join_null_safe(spellings, groups, ["client_id", "domain", "normalized"]).select(
        "client_id", "domain", "normalized", "source", "rows", "spellings"
    )


def _catalog_codes(targets: DataFrame) -> DataFrame:
    return targets.select("client_id", "domain", F.col("code").alias("target")).distinct()


def unknown_targets(m: DataFrame, targets: DataFrame) -> DataFrame:
    """Live mappings per (tenant, domain, target) whose non-blank target is not in that tenant's catalog."""
    used = m.where(F.col("deleted_at").isNull() & ~is_blank(F.col("target")))
    unknown = used.join(_catalog_codes(targets), ["client_id", "domain", "target"], "left_anti")
    return unknown.groupBy("client_id", "domain", "target").agg(
        F.count(F.lit(1)).alias("mappings"), F.count_if(F.col("status") == "active").alias("active_mappings")
    )


def mapping_coverage(m: DataFrame, targets: DataFrame) -> DataFrame:
    """Per tenant and domain: live, active, mapped, unmapped and catalogued rows."""
    rows = m.where(F.col("deleted_at").isNull()).select("client_id", "domain", "target", "status")
    known = _catalog_codes(targets).withColumn("_known", F.lit(True))
    rows = rows.join(known, ["client_id", "domain", "target"], "left")
    mapped = ~is_blank(F.col("target"))
    return (
        rows.groupBy("client_id", "domain")
        .agg(
            F.count(F.lit(1)).alias("mappings"),
            F.count_if(F.col("status") == "active").alias("active"),
            F.count_if(mapped).alias("mapped"),
            F.count_if(mapped & F.col("_known").isNotNull()).alias("in_catalog"),
        )
        .withColumn("unmapped", F.col("mappings") - F.col("mapped"))
        .select("client_id", "domain", "mappings", "active", "mapped", "unmapped", "in_catalog")
    )


#: Sketch size of the approximate distinct counts: 2^16 registers give a
#: relative standard error near 0.4%, and sketches stay exact (coupon lists)
#: for small groups.
DISTINCT_SKETCH_LG_K = 16


def approx_distinct_sources(m: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Per tenant and domain: live rows and an HLL estimate of distinct source strings.

    Only fixed-size sketches cross the shuffle, never the distinct values.
    """
    return (
        m.where(F.col("deleted_at").isNull())
        .groupBy("client_id", "domain")
        .agg(F.count(F.lit(1)).alias("mappings"), F.hll_sketch_agg("source", lg_k).alias("_sk"))
        .select("client_id", "domain", "mappings", F.hll_sketch_estimate("_sk").alias("sources_approx"))
    )


# DuckDB statements of what the check jobs return, over the tables as views named
# after them; used to test the jobs.


def _blank(column: str) -> str:
    """SQL test for a NULL or white-space-only value (the class of is_blank)."""
    space = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*"
    return f"({column} IS NULL OR regexp_full_match({column}, '{space}'))"


_PREFIX = "CASE domain WHEN 'account' THEN 'ACC' WHEN 'entity' THEN 'ENT' WHEN 'product' THEN 'PROD' WHEN 'department' THEN 'DEPT' WHEN 'location' THEN 'LOC' END"
_KNOWN = "domain IN ('account', 'entity', 'product', 'department', 'location')"

VALIDATE_TARGETS_SQL = f"""
SELECT id, domain, target,
       CASE WHEN NOT coalesce({_KNOWN}, false) THEN 'Invalid domain' ELSE 'Invalid format for ' || domain END AS error,
       CASE WHEN coalesce({_KNOWN}, false) THEN {_PREFIX} || '###' END AS hint
FROM mappings
WHERE NOT {_blank('target')}
  AND (NOT coalesce({_KNOWN}, false) OR NOT regexp_full_match(target, {_PREFIX} || '[0-9]{{3}}'))
"""

VALIDATE_SOURCES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log WHERE method = 'POST' AND path = '/api/mappings')
SELECT request_id, body.source AS source, body.domain AS domain,
  CASE WHEN body IS NULL OR coalesce(body.source, '') = '' OR coalesce(body.domain, '') = '' THEN 'Source and domain are required'
       WHEN {_blank('body.source')} THEN 'Source cannot be empty'
       WHEN length(body.source) > 255 THEN 'Source cannot exceed 255 characters' END AS error
FROM r
WHERE body IS NULL OR coalesce(body.source, '') = '' OR coalesce(body.domain, '') = ''
   OR {_blank('body.source')} OR length(body.source) > 255
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT client_id, source, domain, count(*) AS rows, list(id ORDER BY id) AS ids, min(id) AS keep_id
FROM mappings WHERE deleted_at IS NULL AND client_id IS NOT NULL
GROUP BY client_id, source, domain HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = """
SELECT 'mappings.import_batch_id' AS relation, id AS child_id, CAST(import_batch_id AS VARCHAR) AS missing FROM mappings
 WHERE import_batch_id IS NOT NULL AND import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL)
UNION ALL
SELECT 'audit_log.import_batch_id', id, CAST(import_batch_id AS VARCHAR) FROM audit_log
 WHERE import_batch_id IS NOT NULL AND import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL)
UNION ALL
SELECT 'import_batch_mappings.import_batch_id', id, CAST(import_batch_id AS VARCHAR) FROM import_batch_mappings
 WHERE import_batch_id IS NOT NULL AND import_batch_id NOT IN (SELECT id FROM import_batches WHERE id IS NOT NULL)
UNION ALL
SELECT 'import_batch_mappings.mapping_id', id, CAST(mapping_id AS VARCHAR) FROM import_batch_mappings
 WHERE mapping_id IS NOT NULL AND mapping_id NOT IN (SELECT id FROM mappings WHERE id IS NOT NULL)
UNION ALL
SELECT 'audit_log.session_id', id, session_id FROM audit_log
 WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM user_sessions WHERE session_id IS NOT NULL)
UNION ALL
SELECT 'import_batches.session_id', id, session_id FROM import_batches
 WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM user_sessions WHERE session_id IS NOT NULL)
"""

APPLY_DEFAULTS_SQL = """
SELECT id, coalesce(client_id, 'default') AS client_id, source, nullif(target, '') AS target, domain,
       coalesce(status, 'active') AS status, coalesce(data_source, 'manual') AS data_source,
       created_at, updated_at, created_by, updated_by, deleted_at, deleted_by, import_batch_id
FROM mappings
"""

FIND_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body.source AS source, body.domain AS domain
           FROM request_log WHERE method = 'POST' AND path = '/api/mappings'),
     k AS (SELECT source, domain, min(id) AS existing_id, count(*) AS matches FROM mappings
           WHERE deleted_at IS NULL AND client_id = 'default' GROUP BY source, domain)
SELECT request_id, r.source, r.domain, existing_id, matches
FROM r JOIN k ON r.source = k.source AND r.domain = k.domain
WHERE r.source <> '' AND r.domain <> ''
"""

UNKNOWN_TARGETS_SQL = f"""
SELECT client_id, domain, target, count(*) AS mappings, count(*) FILTER (WHERE status = 'active') AS active_mappings
FROM mappings m
WHERE deleted_at IS NULL AND NOT {_blank('target')}
  AND NOT EXISTS (SELECT 1 FROM targets c WHERE c.client_id = m.client_id AND c.domain = m.domain AND c.code = m.target)
GROUP BY client_id, domain, target
"""

MAPPING_COVERAGE_SQL = f"""
SELECT client_id, domain, count(*) AS mappings,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE NOT {_blank('target')}) AS mapped,
       count(*) - count(*) FILTER (WHERE NOT {_blank('target')}) AS unmapped,
       count(*) FILTER (WHERE NOT {_blank('target')}
                        AND EXISTS (SELECT 1 FROM targets c WHERE c.client_id = m.client_id AND c.domain = m.domain AND c.code = m.target)) AS in_catalog
FROM mappings m WHERE deleted_at IS NULL GROUP BY client_id, domain
"""

NEAR_DUPLICATE_SOURCES_SQL = """
WITH s AS (
  SELECT client_id, domain, regexp_replace(lower(trim(regexp_replace(source, '\\s+', ' ', 'g'))), '\\s+', ' ', 'g') AS normalized,
         source, count(*) AS rows
  FROM mappings WHERE deleted_at IS NULL GROUP BY ALL
)
SELECT client_id, domain, normalized, source, rows, count(*) OVER (PARTITION BY client_id, domain, normalized) AS spellings
FROM s QUALIFY spellings > 1
"""
