"""Change history derived from the audit log's row images."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.operators.capture import snapshot_changes
from xwalk.operators.graph import connected_components
from xwalk.operators.ordering import previous_value, rank_within, top_k
from xwalk.session import cut_lineage
from xwalk.sources.schemas import MAPPINGS
from xwalk.functions.times import wall_time

_IMAGE_OUT = ["client_id", "source", "target", "domain", "status", "data_source", "deleted_at", "import_batch_id"]


def mapping_history(audit: DataFrame, m: DataFrame, client_id: str = "default") -> DataFrame:
    """Audit entries of every existing mapping of a tenant, newest first per mapping."""
    ids = m.where(F.col("client_id") == client_id).select(F.col("id").alias("record_id")).distinct()
    rows = audit.where(F.col("table_name") == "mappings").join(ids, "record_id", "left_semi").select(
        "record_id", F.col("id").alias("audit_id"), "action", "changed_fields", "change_reason", "session_id", "created_at"
    )
    numbered = rank_within(rows, [F.col("created_at").desc_nulls_last(), F.col("audit_id").desc()], ["record_id"])
    return numbered.select("record_id", "audit_id", "position", "action", "changed_fields", "change_reason", "session_id", "created_at")


def image_as_text(image: str) -> Column:
    """A map from each field of a row image to its value as text (timestamps with microseconds)."""
    entries = []
    for f in MAPPINGS.fields:
        value = F.col(f"{image}.{f.name}")
        if f.dataType.typeName() == "timestamp_ntz":
            text = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            text = value.cast("string")
        entries += [F.lit(f.name), text]
    return F.create_map(*entries)


def field_changes(audit: DataFrame) -> DataFrame:
    """One row per changed field of each audited update, with its before and after value as text."""
    rows = audit.where((F.col("action") == "UPDATE") & F.col("changed_fields").isNotNull()).select(
        F.col("id").alias("audit_id"),
        "record_id",
        "created_at",
        F.posexplode("changed_fields").alias("_pos", "field"),
        image_as_text("old_values").alias("_old"),
        image_as_text("new_values").alias("_new"),
    )
    return rows.select(
        "audit_id",
        (F.col("_pos") + 1).cast("bigint").alias("position"),
        "record_id",
        "field",
        F.try_element_at("_old", F.col("field")).alias("old_value"),
        F.try_element_at("_new", F.col("field")).alias("new_value"),
        "created_at",
    )


def field_change_daily(audit: DataFrame) -> DataFrame:
    """Per day and field: how many audited updates changed it, and how many mappings they touched."""
    rows = audit.where((F.col("action") == "UPDATE") & F.col("created_at").isNotNull() & F.col("changed_fields").isNotNull())
    fields = rows.select(F.to_date("created_at").alias("date"), "record_id", F.explode(F.array_distinct("changed_fields")).alias("field"))
    by_mapping = fields.where(F.col("field").isNotNull()).groupBy("date", "field", "record_id").agg(F.count(F.lit(1)).alias("n"))
    return by_mapping.groupBy("date", "field").agg(F.sum("n").alias("updates"), F.count("record_id").alias("mappings"))


def stale_mappings(m: DataFrame, audit: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Live mappings without a change since ``cutoff``, with their last audit entry (by time, then id).

    Mappings whose own times are unknown count as stale unless the log shows
    a later change.
    """
    last = F.max(F.struct("created_at", F.col("id").alias("audit_id"), "action", "session_id", "change_reason")).alias("last")
    entries = audit.where(F.col("table_name") == "mappings").groupBy(F.col("record_id").alias("id")).agg(last)
    own = F.greatest("created_at", "updated_at")
    quiet = m.where(F.col("deleted_at").isNull() & F.coalesce(own < wall_time(cutoff), F.lit(True)))
    rows = quiet.join(entries, "id", "left").withColumn("last_change", F.greatest("created_at", "updated_at", "last.created_at"))
    return rows.where(F.coalesce(F.col("last_change") < wall_time(cutoff), F.lit(True))).select(
        "id", "client_id", "source", "domain", "target", "last_change",
        "last.audit_id", "last.action", "last.session_id", "last.change_reason", F.col("last.created_at").alias("audited_at"),
    )


def mappings_as_of(audit: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each mapping's state at ``cutoff``, from the latest earlier audit image (by time, then id).

    ``max_by`` is an aggregate with partial aggregation, so the mapping that
    owns a large share of the log costs one partial row per task.
    """
    rows = audit.where(
        (F.col("table_name") == "mappings") & (F.col("created_at") < wall_time(cutoff))
    )
    latest = rows.groupBy("record_id").agg(
        F.max_by(
            F.struct(F.col("id").alias("as_of_audit_id"), "action", "new_values"),
            F.struct("created_at", "id"),
        ).alias("_last")
    )
    return latest.where(F.col("_last.action") != "DELETE").select(
        "record_id", "_last.as_of_audit_id", *[F.col(f"_last.new_values.{c}").alias(c) for c in _IMAGE_OUT]
    )


def logged_mappings(audit: DataFrame) -> DataFrame:
    """The mappings table as the audit log tells it: each mapping's last image, by time, then id; deleted ones are absent."""
    last = F.max_by(F.struct("action", "new_values"), F.struct("created_at", "id")).alias("last")
    rows = audit.where("table_name = 'mappings'").groupBy("record_id").agg(last)
    there = rows.where("last.action != 'DELETE' AND last.new_values IS NOT NULL")
    return there.select("record_id", "last.new_values.*").withColumn("id", F.col("record_id")).select(*MAPPINGS.fieldNames())


def audit_drift(audit: DataFrame, m: DataFrame) -> DataFrame:
    """How the stored mappings differ from what the audit log tells: the changes that nobody logged.

    One row per mapping, in the form of ``snapshot_changes``: an INSERT is
    stored but not in the log, a DELETE is in the log but not stored, and an
    UPDATE has fields that differ from the last logged image.
    """
    return snapshot_changes(cut_lineage(logged_mappings(audit)), m)


def top_changed_mappings(audit: DataFrame, m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` mappings with most audit rows (ties to the lower id), with last change and current source."""
    counts = (
        audit.where(F.col("table_name") == "mappings")
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("changes"), F.max("created_at").alias("last_change"))
    )
    top = top_k(counts, [F.col("changes").desc(), F.col("record_id").asc()], k, name="rank")
    current = m.select(F.col("id").alias("record_id"), F.col("source").alias("current_source"))
    return top.join(current, "record_id", "left").select("rank", "record_id", "changes", "last_change", "current_source")


_STATE = ["client_id", "source", "target", "domain", "status", "data_source"]


def mapping_versions(audit: DataFrame) -> DataFrame:
    """When each mapping held which values: ``record_id, valid_from, valid_to, audit_id`` and the values.

    Every audit row sets its mapping's state from its time until the next
    row's; of several at one time the last counts.  Consecutive rows with one
    state make one period, ``valid_to`` is exclusive and null for the current
    one, and a deleted mapping has none.  To translate dated data, join on the
    period that holds its date.
    """
    new = F.col("new_values")
    there = (F.col("action") != "DELETE") & new.isNotNull() & new.deleted_at.isNull()
    state = F.when(there, F.struct(*[new[c].alias(c) for c in _STATE]))
    rows = audit.where((F.col("table_name") == "mappings") & F.col("created_at").isNotNull()).select("record_id", "created_at", "id", state.alias("state"))
    rows = rows.groupBy("record_id", "created_at").agg(F.max_by(F.struct("id", "state"), "id").alias("row"))
    seq = rank_within(rows.select("record_id", "created_at", "row.*"), [F.col("record_id"), F.col("created_at")], name="seq")
    seq = previous_value(seq, ["record_id"], [], "seq", F.struct("state"), "before")
    turns = cut_lineage(seq.where(~F.col("state").eqNullSafe(F.col("before.state"))).drop("before").withColumn("back", -F.col("seq")))
    turns = previous_value(turns, ["record_id"], [], "back", F.col("created_at"), "valid_to")
    return turns.where(F.col("state").isNotNull()).select(
        "record_id", F.col("created_at").alias("valid_from"), "valid_to", F.col("id").alias("audit_id"), "state.*"
    )


def undo_imports(audit: DataFrame) -> DataFrame:
    """For each import and mapping it changed, what would undo it: ``restore`` the values before it, or ``remove`` the mapping.

    A batch rollback deletes what an import only updated; this plan keeps it.
    The mapping's first change by the import, in commit order, tells its
    values before.  ``changes`` counts the import's changes and
    ``later_changes`` those made after them, which an undo would overwrite.
    The action is ``unknown`` where the log has no earlier values.
    """
    rows = audit.where(F.col("table_name") == "mappings")
    own = F.col("import_batch_id").isNotNull()
    old = F.col("old_values")
    kept = ["source", "target", "domain", "status", "data_source"]
    before = F.struct("action", old.isNotNull().alias("known"), *[old[c].alias(c) for c in kept])
    first = rows.where(own).groupBy("import_batch_id", "record_id").agg(F.min_by(before, "id").alias("first"), F.count(F.lit(1)).alias("changes"))
    placed = rank_within(rows.select("record_id", "id", "import_batch_id"), [F.col("id")], ["record_id"])
    last = placed.where(own).groupBy("import_batch_id", "record_id").agg(F.max("position").alias("last"))
    total = rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("total"))
    inserted = F.col("first.action") == "INSERT"
    action = F.when(inserted, "remove").when(F.col("first.known"), "restore").otherwise("unknown")
    return first.join(last, ["import_batch_id", "record_id"]).join(total, "record_id").select(
        "import_batch_id", "record_id", action.alias("action"), *[F.when(~inserted, F.col(f"first.{c}")).alias(c) for c in kept],
        "changes", (F.col("total") - F.col("last")).alias("later_changes"),
    )


def relabel_edges(audit: DataFrame) -> DataFrame:
    """Distinct undirected data-source relabels recorded by audited updates."""
    old, new = F.col("old_values.data_source"), F.col("new_values.data_source")
    rows = audit.where(
        (F.col("action") == "UPDATE")
        & F.array_contains("changed_fields", "data_source")
        & old.isNotNull()
        & new.isNotNull()
        & (old != new)
    )
    return rows.select(F.least(old, new).alias("a"), F.greatest(old, new).alias("b")).distinct()


def source_merge_groups(audit: DataFrame) -> DataFrame:
    """Data sources joined by audited relabels, directly or through chains, grouped by component."""
    groups = cut_lineage(connected_components(relabel_edges(audit)))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("data_source"), F.col("component").alias("group_id"), "group_size"
    )


# DuckDB statements of what the history jobs return with their default parameters,
# over the tables as views named after them; used to test the jobs.
MAPPING_HISTORY_SQL = """
SELECT record_id, id AS audit_id,
       row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC, id DESC) AS position,
       action, changed_fields, change_reason, session_id, created_at
FROM audit_log
WHERE table_name = 'mappings' AND record_id IN (SELECT id FROM mappings WHERE client_id = 'default')
"""

_TEXT_OF = " ".join(
    f"WHEN '{f.name}' THEN "
    + (
        f"strftime({{img}}.{f.name}, '%Y-%m-%d %H:%M:%S.%f')"
        if f.dataType.typeName() == "timestamp_ntz"
        else f"CAST({{img}}.{f.name} AS VARCHAR)"
    )
    for f in MAPPINGS.fields
)

FIELD_CHANGES_SQL = f"""
WITH u AS (
  SELECT id AS audit_id, record_id, created_at, old_values, new_values,
         unnest(changed_fields) AS field, generate_subscripts(changed_fields, 1) AS position
  FROM audit_log WHERE action = 'UPDATE' AND changed_fields IS NOT NULL
)
SELECT audit_id, position, record_id, field,
       CASE field {_TEXT_OF.format(img='old_values')} END AS old_value,
       CASE field {_TEXT_OF.format(img='new_values')} END AS new_value,
       created_at
FROM u
"""

MAPPINGS_AS_OF_SQL = """
SELECT record_id, id AS as_of_audit_id, new_values.client_id AS client_id, new_values.source AS source,
       new_values.target AS target, new_values.domain AS domain, new_values.status AS status,
       new_values.data_source AS data_source, new_values.deleted_at AS deleted_at,
       new_values.import_batch_id AS import_batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC, id DESC) AS rn
  FROM audit_log WHERE table_name = 'mappings' AND created_at < TIMESTAMP '2024-07-01 00:00:00'
) WHERE rn = 1 AND action <> 'DELETE'
"""

TOP_CHANGED_MAPPINGS_SQL = """
SELECT row_number() OVER (ORDER BY changes DESC, record_id) AS rank, record_id, changes, last_change,
       (SELECT source FROM mappings m WHERE m.id = c.record_id) AS current_source
FROM (SELECT record_id, count(*) AS changes, max(created_at) AS last_change
      FROM audit_log WHERE table_name = 'mappings' GROUP BY record_id
      ORDER BY changes DESC, record_id LIMIT 20) c
"""

FIELD_CHANGE_DAILY_SQL = """
SELECT created_at::DATE AS date, field, count(DISTINCT id) AS updates, count(DISTINCT record_id) AS mappings
FROM (SELECT id, record_id, created_at, unnest(changed_fields) AS field FROM audit_log WHERE action = 'UPDATE')
WHERE created_at IS NOT NULL AND field IS NOT NULL GROUP BY ALL
"""

STALE_MAPPINGS_SQL = """
WITH last AS (
  SELECT * FROM audit_log WHERE table_name = 'mappings'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
SELECT m.id, m.client_id, m.source, m.domain, m.target, greatest(m.created_at, m.updated_at, l.created_at) AS last_change,
  l.id AS audit_id, l.action, l.session_id, l.change_reason, l.created_at AS audited_at
FROM mappings m LEFT JOIN last l ON l.record_id = m.id
WHERE m.deleted_at IS NULL
  AND coalesce(greatest(m.created_at, m.updated_at, l.created_at) < TIMESTAMP '2024-10-03', true)
"""

MAPPING_VERSIONS_SQL = """
WITH r AS (
  SELECT record_id, created_at, id, CASE WHEN action <> 'DELETE' AND new_values IS NOT NULL AND new_values.deleted_at IS NULL
    THEN {'client_id': new_values.client_id, 'source': new_values.source, 'target': new_values.target, 'domain': new_values.domain,
          'status': new_values.status, 'data_source': new_values.data_source} END AS state
  FROM audit_log WHERE table_name = 'mappings' AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id, created_at ORDER BY id DESC) = 1
), turns AS (
  SELECT * FROM r QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY record_id ORDER BY created_at)
), spans AS (SELECT *, lead(created_at) OVER (PARTITION BY record_id ORDER BY created_at) AS valid_to FROM turns)
SELECT record_id, created_at AS valid_from, valid_to, id AS audit_id, unnest(state) FROM spans WHERE state IS NOT NULL
"""

UNDO_IMPORTS_SQL = """
WITH g AS (
  SELECT import_batch_id, record_id, arg_min({'a': action, 'o': old_values}, id) AS f, count(*) AS changes, max(id) AS last
  FROM audit_log WHERE table_name = 'mappings' AND import_batch_id IS NOT NULL GROUP BY ALL)
SELECT import_batch_id, record_id,
  CASE WHEN f.a = 'INSERT' THEN 'remove' WHEN f.o IS NULL THEN 'unknown' ELSE 'restore' END AS action,
  CASE WHEN f.a <> 'INSERT' THEN f.o.source END AS source, CASE WHEN f.a <> 'INSERT' THEN f.o.target END AS target,
  CASE WHEN f.a <> 'INSERT' THEN f.o.domain END AS domain, CASE WHEN f.a <> 'INSERT' THEN f.o.status END AS status,
  CASE WHEN f.a <> 'INSERT' THEN f.o.data_source END AS data_source, changes,
  (SELECT count(*) FROM audit_log a WHERE a.table_name = 'mappings' AND a.record_id = g.record_id AND a.id > g.last) AS later_changes
FROM g
"""
