"""Edits replayed from the API request log, as set-based jobs.

Each job takes the write requests of one kind, applies them in log order
(``ts``, then ``request_id``) and returns an ``Edit``: one result row per
request with its outcome, the next tables, and the audit rows the changes
produce.  The log order matters only where a request's outcome depends on an
earlier one (a second delete of a row finds nothing); those rules reduce to
"the first eligible request per row wins" or to a lag per row, computed with
aggregates and two-level lags rather than a sequential loop.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.functions import rules
from xwalk.functions.clients import client_ip
from xwalk.functions.rules import format_ok, is_blank, known_domain, target_error
from xwalk.operators.capture import audit_rows, image
from xwalk.operators.imports import high_water
from xwalk.operators.ordering import clear_references, previous_value, rank_within
from xwalk.operators.requests import decode_path_segment, decode_query_value, distinct_requests, path_only, query_param
from xwalk.session import cut_lineage
from xwalk.sources.schemas import MAPPING_COLUMNS, MAPPINGS
from xwalk.sources.tables import Tables
from xwalk.functions.times import wall_time


class Edit:
    """The outcome of replaying one kind of edit: per-request results, next tables and new audit rows.

    The result is planned at once, the next tables and the audit rows on first
    use.
    """

    def __init__(self, result: DataFrame, build: Callable[[], tuple[Tables, DataFrame]], rewrites_audit: bool = False):
        self.result = result
        self._build = build
        #: True where stored audit rows change as well; else the audit log only grows by ``audit``.
        self.rewrites_audit = rewrites_audit

    @cached_property
    def _built(self) -> tuple[Tables, DataFrame]:
        return self._build()

    @property
    def tables(self) -> Tables:
        return self._built[0]

    @property
    def audit(self) -> DataFrame:
        return self._built[1]


def logged(requests: DataFrame, method: str, pattern: str, whole_path: bool = False) -> DataFrame:
    """Distinct requests of one method whose path matches ``pattern``: up to '?', or with ``whole_path`` all of it.

    Repeats in the log are exact copies, so they are dropped after the filter.
    Adds ``path_id`` (the first integer segment), ``ip`` (the client address)
    and the ``order`` struct (ts, request_id) that sequences the log.
    """
    p = F.col("path") if whole_path else path_only(F.col("path"))
    r = distinct_requests(requests.where((F.col("method") == method) & p.rlike(pattern)))
    return r.withColumns(
        {
            "path_id": F.regexp_extract(p, r"/([0-9]+)(/|\z)", 1).try_cast("bigint"),
            "ip": client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr")),
            "order": F.struct("ts", "request_id"),
        }
    )


def first_eligible(df: DataFrame, key: list[str], eligible: Column, name: str) -> DataFrame:
    """Flag ``name`` on the earliest eligible request per key; later ones see the row already changed.

    The earliest request is an aggregate per key, joined back, so a row with
    many requests costs partial aggregates, not one task.
    """
    firsts = df.where(eligible).groupBy(*key).agg(F.min("order").alias("_first"))
    return df.join(firsts, key, "left").withColumn(
        name, F.coalesce(eligible & (F.col("order") == F.col("_first")), F.lit(False))
    ).drop("_first")


def set_fields(m: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply per-id field changes: ``changes`` has ``id`` and a struct ``_set`` of new values, one row per id."""
    fields = changes.schema["_set"].dataType.fieldNames()
    j = m.join(changes.select("id", "_set"), "id", "left")
    return j.select(
        *[
            F.when(F.col("_set").isNotNull(), F.col(f"_set.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
            for c in MAPPING_COLUMNS
        ]
    )


def _no_image() -> Column:
    return F.lit(None).cast(MAPPINGS)


def change_rows(df: DataFrame, action: str, old: Column | None, new: Column | None, reason: Column) -> DataFrame:
    """Audit change rows for requests: images, the request's session, client address and time."""
    return df.select(
        F.lit(action).alias("action"),
        (old if old is not None else _no_image()).alias("old_values"),
        (new if new is not None else _no_image()).alias("new_values"),
        F.col("session_id"),
        F.col("ip").alias("ip_address"),
        reason.alias("change_reason"),
        F.lit(None).cast("bigint").alias("import_batch_id"),
        F.col("ts").alias("created_at"),
        F.col("request_id").alias("_rid"),
    )


def number_audit(changes: DataFrame, tables: Tables) -> DataFrame:
    """Audit rows with ids above the stored ones, rising in log order."""
    order = [F.col("created_at"), F.col("_rid"), F.coalesce(F.col("new_values.id"), F.col("old_values.id"))]
    return audit_rows(changes, high_water(tables.audit_log, "id"), order)


def _reason_or(c: Column, default: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit("")), c).otherwise(default)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def _with_rows(r: DataFrame, m: DataFrame) -> DataFrame:
    """Attach the stored row (as ``_row`` image plus a few plain fields) of each request's ``path_id``."""
    rows = m.select(
        F.col("id").alias("path_id"),
        image().alias("_row"),
        F.col("client_id").alias("_client"),
        F.col("deleted_at").alias("_deleted_at"),
        F.col("domain").alias("_domain"),
    )
    return r.join(rows, "path_id", "left")


def _ts(c: str = "ts") -> Column:
    return F.col(c).cast("timestamp_ntz")


# ---------------------------------------------------------------- create


def invalid_create() -> Column:
    """Whether a create request (``body``, ``source``, ``domain`` and ``status``) breaks a rule."""
    b, source, domain = F.col("body"), F.col("source"), F.col("domain")
    bad_target = ~is_blank(b.target) & ~F.coalesce(format_ok(domain, b.target), F.lit(False))
    unfit = ~known_domain(domain) | ~F.col("status").isin(rules.MAPPING_STATUSES)
    return F.coalesce(b.isNull() | _empty(source) | _empty(domain) | bad_target | unfit, F.lit(True))


def create_mappings(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Insert mappings from POST /api/mappings requests; reject invalid ones and live duplicates.

    A request conflicts when a live row of the tenant, stored or created by
    an earlier request, has exactly its source and domain; so per key only
    the first valid request creates, and none does when the key is stored.
    """
    m = tables.mappings
    r = logged(requests, "POST", r"\A/api/mappings\z", whole_path=True)
    b = F.col("body")
    r = r.select(
        "*",
        b.source.alias("source"),
        b.domain.alias("domain"),
        b.target.alias("_sent"),
        F.coalesce(b.status, F.lit(rules.DEFAULT_STATUS)).alias("status"),
        F.coalesce(b.data_source, F.lit(rules.DEFAULT_DATA_SOURCE)).alias("data_source"),
    )
    r = r.withColumn("_invalid", invalid_create())
    live = m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id)).select("source", "domain").distinct()
    r = r.join(live.withColumn("_stored", F.lit(True)), ["source", "domain"], "left")
    r = first_eligible(r, ["source", "domain"], ~F.col("_invalid") & F.col("_stored").isNull(), "_creates")
    r = r.withColumn(
        "outcome",
        F.when(F.col("_invalid"), F.lit("invalid")).when(F.col("_creates"), F.lit("created")).otherwise(F.lit("conflict")),
    ).withColumn("target", F.nullif(F.col("_sent"), F.lit("")))
    r = cut_lineage(r)
    result = r.select("request_id", "outcome", "source", "domain", "target", "status", "data_source")

    def build() -> tuple[Tables, DataFrame]:
        base = max(high_water(m, "id"), high_water(tables.audit_log, "record_id"))
        created = rank_within(r.where(F.col("outcome") == "created"), [F.col("ts"), F.col("request_id")], name="_n")
        created = created.withColumns(
            {
                "id": F.col("_n") + F.lit(base),
                "client_id": F.lit(client_id),
                "created_at": _ts(),
                "updated_at": _ts(),
                "created_by": F.col("session_id"),
                "updated_by": F.col("session_id"),
                "deleted_at": F.lit(None).cast("timestamp_ntz"),
                "deleted_by": F.lit(None).cast("string"),
                "import_batch_id": F.lit(None).cast("bigint"),
            }
        )
        new_rows = created.select(*MAPPING_COLUMNS)
        audit = number_audit(change_rows(created, "INSERT", None, image(), F.col("body.change_reason")), tables)
        return tables.replace(mappings=m.unionByName(new_rows), audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


# ---------------------------------------------------------------- single and bulk target edits


def _target_chain(m: DataFrame, edits: DataFrame, tables: Tables, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Apply target edits (``path_id``, ``new_target``, request fields) in log order.

    Returns the next mappings (each row takes its last edit's target and
    stamp) and one UPDATE audit row per edit, whose old image is the row as
    the previous edit of that row left it.
    """
    edits = edits.drop("_row")
    seq = rank_within(edits, [F.col("ts"), F.col("request_id"), F.col("path_id")], name="seq")
    state = F.struct(F.col("new_target").alias("target"), _ts().alias("at"), F.col("session_id").alias("by"))
    seq = previous_value(seq, ["path_id"], [], "seq", state, "_prev")
    seq = seq.join(m.select(F.col("id").alias("path_id"), image().alias("_row")), "path_id")
    prev = F.col("_prev")
    old = image(
        "_row",
        target=F.when(prev.isNotNull(), prev.target).otherwise(F.col("_row.target")),
        updated_at=F.when(prev.isNotNull(), prev.at).otherwise(F.col("_row.updated_at")),
        updated_by=F.when(prev.isNotNull(), prev.by).otherwise(F.col("_row.updated_by")),
    )
    new = image("_row", target=F.col("new_target"), updated_at=_ts(), updated_by=F.col("session_id"))
    audit = number_audit(change_rows(seq, "UPDATE", old, new, reason), tables)
    last = edits.groupBy(F.col("path_id").alias("id")).agg(
        F.max_by(F.struct(F.col("new_target").alias("target"), _ts().alias("updated_at"), F.col("session_id").alias("updated_by")), F.col("order")).alias("_set")
    )
    return set_fields(m, last), audit


def update_targets(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Apply PUT /api/mappings/<id> target edits, validated against each row's domain.

    Only target edits are applied, so a row's liveness and domain are those
    stored; every valid edit stamps the row, even when the value is
    unchanged, and the last one sets the target.
    """
    m = tables.mappings
    r = _with_rows(logged(requests, "PUT", r"\A/api/mappings/[0-9]+\z"), m)
    found = F.col("_row").isNotNull() & F.col("_deleted_at").isNull() & (F.col("_client") == client_id)
    sent = F.col("body.target")
    invalid = target_error(F.col("_domain"), sent).isNotNull()
    r = r.withColumn(
        "outcome", F.when(~F.coalesce(found, F.lit(False)), F.lit("not_found")).when(invalid, F.lit("invalid")).otherwise(F.lit("updated"))
    ).withColumn("new_target", F.when(F.col("outcome") == "updated", sent))
    r = cut_lineage(r)
    result = r.select("request_id", F.col("path_id").alias("mapping_id"), "outcome", "new_target")

    def build() -> tuple[Tables, DataFrame]:
        edits = r.where(F.col("outcome") == "updated")
        reason = _reason_or(F.col("body.change_reason"), F.lit(None).cast("string"))
        nxt, audit = _target_chain(m, edits, tables, reason)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


def _bulk_selection(requests: DataFrame, m: DataFrame, client_id: str) -> DataFrame:
    r = logged(requests, "PUT", r"\A/api/mappings/bulk\z", whole_path=True)
    ids = r.where(F.size("body.ids") > 0).select(
        "request_id", "order", "ts", "session_id", "ip", "body", F.explode("body.ids").alias("path_id")
    ).dropDuplicates(["request_id", "path_id"])
    live = m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id)).select(
        F.col("id").alias("path_id"), "domain"
    )
    return ids.join(live, "path_id")


def check_bulk_target(requests: DataFrame, m: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> DataFrame:
    """Per bulk edit and distinct domain of its selected live rows: is the one target valid there?"""
    sel = _bulk_selection(requests, m, client_id).select("request_id", "domain", F.col("body.target").alias("target")).distinct()
    err = target_error(F.col("domain"), F.col("target"))
    return sel.select("request_id", "domain", err.isNull().alias("valid"), err.alias("error"))


def bulk_update(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Apply PUT /api/mappings/bulk edits all-or-nothing.

    A request with no ids, or whose target is invalid for any domain among
    its selected rows, changes nothing.  Bulk edits change neither domains
    nor liveness, so outcomes do not depend on order; the last applied
    request touching a row sets its target.
    """
    m = tables.mappings
    r = logged(requests, "PUT", r"\A/api/mappings/bulk\z", whole_path=True)
    sel = _bulk_selection(requests, m, client_id)
    err = target_error(F.col("domain"), F.col("body.target"))
    per_req = sel.groupBy("request_id").agg(
        F.count_if(err.isNotNull()).alias("_bad"), F.count_distinct("path_id").alias("_rows")
    )
    r = r.join(per_req, "request_id", "left")
    no_ids = F.col("body.ids").isNull() | (F.size("body.ids") == 0)
    r = r.withColumn(
        "outcome", F.when(no_ids | (F.coalesce(F.col("_bad"), F.lit(0)) > 0), F.lit("invalid")).otherwise(F.lit("updated"))
    )
    n_ids = F.coalesce(F.size("body.ids"), F.lit(0))
    r = r.withColumn(
        "reason",
        _reason_or(F.col("body.change_reason"), F.concat(F.lit("Bulk update of "), n_ids.cast("string"), F.lit(" mappings"))),
    ).withColumn("rows", F.when(F.col("outcome") == "updated", F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0)))
    r = cut_lineage(r)
    result = r.select("request_id", "outcome", F.col("rows").cast("bigint").alias("rows"), "reason")

    def build() -> tuple[Tables, DataFrame]:
        applied = sel.join(r.where(F.col("outcome") == "updated").select("request_id", "reason"), "request_id")
        edits = applied.withColumn("new_target", F.col("body.target"))
        nxt, audit = _target_chain(m, edits, tables, F.col("reason"))
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


# ---------------------------------------------------------------- delete and restore of single mappings


def _one_change_per_row(
    tables: Tables, r: DataFrame, eligible: Column, set_cols: dict[str, Column], reason: Column, result_cols: list[Column],
    outcome_hit: str, outcome_miss: str,
) -> tuple[DataFrame, Callable[[], tuple[Tables, DataFrame]]]:
    """Shared shape of edits where the first eligible request per row changes it and later ones miss.

    Returns the per-request result and a builder of the next tables and audit rows.
    """
    r = first_eligible(r, ["path_id"], F.coalesce(eligible, F.lit(False)), "_hit")
    r = r.withColumn("outcome", F.when(F.col("_hit"), F.lit(outcome_hit)).otherwise(F.lit(outcome_miss)))
    r = cut_lineage(r)

    def build() -> tuple[Tables, DataFrame]:
        hits = r.where(F.col("_hit"))
        changes = hits.select(F.col("path_id").alias("id"), F.struct(*[v.alias(k) for k, v in set_cols.items()]).alias("_set"))
        nxt = set_fields(tables.mappings, changes)
        new = image("_row", **set_cols)
        audit = number_audit(change_rows(hits, "UPDATE", F.col("_row"), new, reason), tables)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return r.select(*result_cols), build


def soft_delete(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Apply DELETE /api/mappings/<id> without permanent=true: tombstone, status inactive and stamp."""
    r = logged(requests, "DELETE", r"\A/api/mappings/[0-9]+\z")
    r = r.where(F.coalesce(query_param(F.col("path"), "permanent"), F.lit("")) != "true")
    r = _with_rows(r, tables.mappings)
    live = F.col("_row").isNotNull() & F.col("_deleted_at").isNull() & (F.col("_client") == client_id)
    sets = {
        "deleted_at": _ts(),
        "deleted_by": F.col("session_id"),
        "status": F.lit("inactive"),
        "updated_at": _ts(),
        "updated_by": F.col("session_id"),
    }
    reason = _reason_or(decode_query_value(query_param(F.col("path"), "changeReason")), F.lit("User deletion"))
    return Edit(*_one_change_per_row(
        tables, r, live, sets, reason, ["request_id", F.col("path_id").alias("mapping_id"), "outcome"], "deleted", "not_found"
    ))


def restore_mappings(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Apply POST /api/mappings/<id>/restore: clear the tombstone, force active, stamp; no duplicate check."""
    r = _with_rows(logged(requests, "POST", r"\A/api/mappings/[0-9]+/restore\z"), tables.mappings)
    deleted = F.col("_row").isNotNull() & F.col("_deleted_at").isNotNull() & (F.col("_client") == client_id)
    sets = {
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
        "deleted_by": F.lit(None).cast("string"),
        "status": F.lit("active"),
        "updated_at": _ts(),
        "updated_by": F.col("session_id"),
    }
    return Edit(*_one_change_per_row(
        tables, r, deleted, sets, F.lit("Restore deleted mapping"),
        ["request_id", F.col("path_id").alias("mapping_id"), "outcome"], "restored", "not_found",
    ))


def hard_delete(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> Edit:
    """Apply DELETE /api/mappings/<id>?permanent=true: remove the row and its import links."""
    r = logged(requests, "DELETE", r"\A/api/mappings/[0-9]+\z")
    r = r.where(query_param(F.col("path"), "permanent") == "true")
    r = _with_rows(r, tables.mappings)
    exists = F.col("_row").isNotNull() & (F.col("_client") == client_id)
    r = first_eligible(r, ["path_id"], F.coalesce(exists, F.lit(False)), "_hit")
    links = tables.import_batch_mappings.groupBy(F.col("mapping_id").alias("path_id")).agg(F.count(F.lit(1)).alias("_links"))
    r = r.join(links, "path_id", "left").withColumns(
        {
            "outcome": F.when(F.col("_hit"), F.lit("deleted")).otherwise(F.lit("not_found")),
            "links": F.when(F.col("_hit"), F.coalesce(F.col("_links"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        }
    )
    r = cut_lineage(r)
    result = r.select("request_id", F.col("path_id").alias("mapping_id"), "outcome", "links")

    def build() -> tuple[Tables, DataFrame]:
        gone = r.where(F.col("_hit")).select(F.col("path_id").alias("id"))
        nxt = tables.mappings.join(gone, "id", "left_anti")
        next_links = tables.import_batch_mappings.join(gone.withColumnRenamed("id", "mapping_id"), "mapping_id", "left_anti")
        reason = _reason_or(decode_query_value(query_param(F.col("path"), "changeReason")), F.lit("User deletion"))
        audit = number_audit(change_rows(r.where(F.col("_hit")), "DELETE", F.col("_row"), None, reason), tables)
        return tables.replace(mappings=nxt, import_batch_mappings=next_links, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


# ---------------------------------------------------------------- data sources


def delete_source(tables: Tables, requests: DataFrame) -> Edit:
    """Apply DELETE /api/sources/<name>: soft-delete the live rows of an imported data source, without a stamp.

    Names that are empty, 'all', 'manual' or not starting 'import_' are
    refused.  The first accepted request per name deletes every live row of
    every tenant with that data source; a repeat finds none.
    """
    m = tables.mappings
    r = logged(requests, "DELETE", r"\A/api/sources/[^/]*\z")
    seg = F.regexp_extract(path_only(F.col("path")), r"\A/api/sources/([^/]*)\z", 1)
    r = r.where(seg != "sample").withColumn("name", decode_path_segment(seg))
    refused = _empty(F.col("name")) | F.col("name").isin("all", "manual") | ~F.col("name").startswith("import_")
    r = r.withColumn("_refused", F.coalesce(refused, F.lit(True)))
    r = first_eligible(r, ["name"], ~F.col("_refused"), "_hit")
    live = m.where(F.col("deleted_at").isNull())
    counts = live.groupBy(F.col("data_source").alias("name")).agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(counts, "name", "left").withColumns(
        {
            "outcome": F.when(F.col("_refused"), F.lit("refused")).otherwise(F.lit("deleted")),
            "rows": F.when(F.col("_hit"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        }
    )
    r = cut_lineage(r)
    result = r.select("request_id", "name", "outcome", "rows")

    def build() -> tuple[Tables, DataFrame]:
        hits = r.where(F.col("_hit")).select("name", "ts", "session_id", "ip", "request_id")
        touched = live.join(hits, live["data_source"] == hits["name"]).select(
            image().alias("_row"), "name", "ts", "session_id", "ip", "request_id", F.col("id")
        )
        sets = {"deleted_at": _ts(), "deleted_by": F.col("session_id"), "status": F.lit("inactive")}
        changes = touched.select("id", F.struct(*[v.alias(k) for k, v in sets.items()]).alias("_set"))
        nxt = set_fields(m, changes)
        reason = F.concat(F.lit("Delete data source: "), F.col("name"))
        audit = number_audit(change_rows(touched, "UPDATE", F.col("_row"), image("_row", **sets), reason), tables)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


def restore_source(tables: Tables, name: str, now, session_id: str, ip_address: str | None = None) -> Edit:
    """Restore and stamp every soft-deleted row of one data source, however it was deleted.

    'all' is refused (no rows change).  Business-key duplicates are not checked.
    """
    m = tables.mappings
    if name == "all":
        rows = m.limit(0)
    else:
        rows = m.where((F.col("data_source") == name) & F.col("deleted_at").isNotNull())
    ctx = rows.select(
        image().alias("_row"),
        "id",
        wall_time(now).alias("ts"),
        F.lit(session_id).alias("session_id"),
        F.lit(ip_address).cast("string").alias("ip"),
        F.lit(0).cast("bigint").alias("request_id"),
    )
    sets = {
        "deleted_at": F.lit(None).cast("timestamp_ntz"),
        "deleted_by": F.lit(None).cast("string"),
        "status": F.lit("active"),
        "updated_at": _ts(),
        "updated_by": F.col("session_id"),
    }
    changes = ctx.select("id", F.struct(*[v.alias(k) for k, v in sets.items()]).alias("_set"))
    nxt = set_fields(m, changes)
    result = ctx.select(
        "id",
        F.col("_row.source").alias("source"),
        F.col("_row.domain").alias("domain"),
        F.lit("active").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        _ts().alias("updated_at"),
        F.col("session_id").alias("updated_by"),
    )

    def build() -> tuple[Tables, DataFrame]:
        reason = F.lit(f"Restore data source: {name}")
        audit = number_audit(change_rows(ctx, "UPDATE", F.col("_row"), image("_row", **sets), reason), tables)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


def _next_listing(points: DataFrame, listed: DataFrame) -> DataFrame:
    """For each point in the log (``node, name, seq``) the first later merge that lists its name, as ``to``.

    A two-level lag over the reversed log, so a name in very many merges is
    split over tasks.
    """
    marks = listed.select("name", (2 * F.col("seq")).alias("place"), F.col("seq").alias("to"))
    asked = points.select("node", "name", (2 * F.col("seq") + 1).alias("place"))
    both = asked.unionByName(marks, allowMissingColumns=True).withColumn("back", -F.col("place"))
    placed = previous_value(both, ["name"], [], "back", F.col("to"), "next")
    return placed.where("node IS NOT NULL AND next IS NOT NULL").select("node", F.col("next").alias("to"), F.col("name").alias("from_name"))


def merge_steps(requests: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow data-source names through POST /api/sources/merge requests in log order.

    ``names`` has one column ``d0``: the starting names.  Every live row with
    the same data source moves together, so the walk runs per distinct name,
    not per row.  A merge leads to the next one that lists the name it gives;
    these pointers are doubled in every round, so a chain of a thousand merges
    takes ten.  Returns the steps (``d0``, request, ``from_name``, ``to_name``)
    and the final state (``d0``, ``cur``, ``relabels``).
    """
    r = logged(requests, "POST", r"\A/api/sources/merge\z")
    b = F.col("body")
    final = F.when(~_empty(b.new_source_name), b.new_source_name).otherwise(b.target_source)
    ok = (F.coalesce(F.size(b.sources_to_merge), F.lit(0)) >= 2) & ~(_empty(b.new_source_name) & _empty(b.target_source))
    r = r.where(ok).withColumns(
        {"to_name": final, "reason": F.concat(F.lit("Merge sources: "), F.array_join(b.sources_to_merge, ", "))}
    )
    r = cut_lineage(rank_within(r, [F.col("ts"), F.col("request_id")], name="seq"))
    listed = r.select("seq", F.explode(F.array_distinct(b.sources_to_merge)).alias("name"))

    starts = _next_listing(names.select(F.col("d0").alias("node"), F.col("d0").alias("name"), F.lit(0).alias("seq")), listed)
    walk = cut_lineage(starts.select(F.col("node").alias("d0"), F.col("to").alias("seq"), "from_name"))
    jumps = cut_lineage(_next_listing(r.select(F.col("seq").alias("node"), F.col("to_name").alias("name"), "seq"), listed))
    while True:
        further = cut_lineage(walk.select("d0", F.col("seq").alias("node")).join(jumps, "node").select("d0", F.col("to").alias("seq"), "from_name"))
        if further.isEmpty():
            break
        walk = walk.union(further)
        jumps = cut_lineage(jumps.select("node", F.col("to").alias("via")).join(jumps.select(F.col("node").alias("via"), "to", "from_name"), "via").drop("via"))
    steps = walk.join(r.select("seq", "request_id", "ts", "session_id", "ip", "to_name", "reason"), "seq")
    ends = steps.groupBy("d0").agg(F.max_by("to_name", "seq").alias("cur"), F.count(F.lit(1)).alias("relabels"))
    return steps, ends


def merge_sources(tables: Tables, requests: DataFrame) -> Edit:
    """Apply data-source merges in log order: relabel live rows of the listed names, stamped, no deduplication."""
    m = tables.mappings
    live = m.where(F.col("deleted_at").isNull())
    names = live.select(F.col("data_source").alias("d0")).where(F.col("d0").isNotNull()).distinct()
    steps, final = merge_steps(requests, names)
    rows = live.select(F.col("data_source").alias("d0"), "id", image().alias("_row")).join(final, "d0")
    rows = cut_lineage(rows)
    last = steps.groupBy("d0").agg(F.max_by(F.struct("ts", "session_id"), F.col("seq")).alias("_last"))
    sets = rows.join(last, "d0").select(
        "id",
        F.struct(
            F.col("cur").alias("data_source"), _ts("_last.ts").alias("updated_at"), F.col("_last.session_id").alias("updated_by")
        ).alias("_set"),
    )
    nxt = set_fields(m, sets)
    result = rows.select("id", F.col("cur").alias("data_source"), F.col("relabels").cast("bigint").alias("relabels"))

    def build() -> tuple[Tables, DataFrame]:
        chained = previous_value(
            steps, ["d0"], [], "seq", F.struct(_ts().alias("at"), F.col("session_id").alias("by")), "_prev"
        )
        per_row = rows.select("d0", "id", "_row").join(chained, "d0")
        prev = F.col("_prev")
        old = image(
            "_row",
            data_source=F.col("from_name"),
            updated_at=F.when(prev.isNotNull(), prev.at).otherwise(F.col("_row.updated_at")),
            updated_by=F.when(prev.isNotNull(), prev.by).otherwise(F.col("_row.updated_by")),
        )
        new = image("_row", data_source=F.col("to_name"), updated_at=_ts(), updated_by=F.col("session_id"))
        audit = number_audit(change_rows(per_row, "UPDATE", old, new, F.col("reason")), tables)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


# ---------------------------------------------------------------- undo from the audit log


def _rollback_requests(requests: DataFrame, audit: DataFrame) -> DataFrame:
    r = logged(requests, "POST", r"\A/api/audit/rollback/[0-9]+\z")
    entries = audit.select(
        F.col("id").alias("path_id"),
        F.lit(True).alias("_entry"),
        F.col("action").alias("_action"),
        F.col("table_name").alias("_table"),
        F.col("record_id").alias("_record"),
        F.col("old_values").alias("_old"),
    )
    return r.join(entries, "path_id", "left")


_REVERTED = ["source", "target", "domain", "status", "data_source"]


def revert_updates(tables: Tables, requests: DataFrame) -> Edit:
    """Apply audit rollbacks of INSERT/UPDATE entries: copy the old business values back, stamped.

    DELETE entries belong to ``undo_deletes``.  The tombstone is left as it
    is, so a soft-deleted row may become 'active' yet stay deleted.  The last
    reverting request of a row sets its values.
    """
    m = tables.mappings
    r = _rollback_requests(requests, tables.audit_log).where(F.coalesce(F.col("_action"), F.lit("")) != "DELETE")
    exists = m.select(F.col("id").alias("_record")).distinct().withColumn("_exists", F.lit(True))
    r = r.join(exists, "_record", "left")
    r = r.withColumn(
        "outcome",
        F.when(F.col("_entry").isNull(), F.lit("not_found"))
        .when((F.col("_action") == "INSERT") | (F.col("_table") != "mappings"), F.lit("invalid"))
        .when(F.col("_exists").isNull(), F.lit("not_found"))
        .otherwise(F.lit("reverted")),
    )
    r = cut_lineage(r)
    ok = F.col("outcome") == "reverted"
    result = r.select(
        "request_id",
        F.col("path_id").alias("audit_id"),
        F.col("_record").alias("mapping_id"),
        "outcome",
        *[F.when(ok, F.col(f"_old.{c}")).alias(c) for c in _REVERTED],
    )

    def build() -> tuple[Tables, DataFrame]:
        edits = rank_within(r.where(ok), [F.col("ts"), F.col("request_id")], name="seq")
        values = F.struct(*[F.col(f"_old.{c}").alias(c) for c in _REVERTED], _ts().alias("updated_at"), F.col("session_id").alias("updated_by"))
        edits = previous_value(edits.withColumn("_vals", values), ["_record"], [], "seq", F.col("_vals"), "_prev")
        edits = edits.join(m.select(F.col("id").alias("_record"), image().alias("_row")), "_record")
        prev = F.col("_prev")
        fields = _REVERTED + ["updated_at", "updated_by"]
        old = image("_row", **{c: F.when(prev.isNotNull(), prev.getField(c)).otherwise(F.col(f"_row.{c}")) for c in fields})
        new = image("_row", **{c: F.col(f"_vals.{c}") for c in fields})
        reason = F.concat(F.lit("Rollback to audit #"), F.col("path_id").cast("string"))
        audit = number_audit(change_rows(edits, "UPDATE", old, new, reason), tables)
        last = edits.groupBy(F.col("_record").alias("id")).agg(F.max_by("_vals", F.col("order")).alias("_set"))
        nxt = set_fields(m, last)
        return tables.replace(mappings=nxt, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


def undo_deletes(tables: Tables, requests: DataFrame) -> Edit:
    """Apply audit rollbacks of DELETE entries: re-insert the row with its old id, live and stamped.

    A request conflicts when a row with that id exists, stored or re-inserted
    by an earlier request, so per id only the first request can restore.
    """
    m = tables.mappings
    r = _rollback_requests(requests, tables.audit_log).where(
        (F.col("_action") == "DELETE") & (F.col("_table") == "mappings")
    )
    exists = m.select(F.col("id").alias("_record")).distinct().withColumn("_exists", F.lit(True))
    r = r.join(exists, "_record", "left")
    r = first_eligible(r, ["_record"], F.col("_exists").isNull(), "_hit")
    r = r.withColumn("outcome", F.when(F.col("_hit"), F.lit("restored")).otherwise(F.lit("conflict")))
    old = F.col("_old")
    defaults = {
        "client_id": _reason_or(old.client_id, F.lit(rules.DEFAULT_CLIENT)),
        "status": _reason_or(old.status, F.lit(rules.DEFAULT_STATUS)),
        "data_source": _reason_or(old.data_source, F.lit(rules.DEFAULT_DATA_SOURCE)),
    }
    r = cut_lineage(r.withColumns({f"_{k}": v for k, v in defaults.items()}))
    hit = F.col("_hit")
    result = r.select(
        "request_id",
        F.col("path_id").alias("audit_id"),
        F.col("_record").alias("mapping_id"),
        "outcome",
        F.when(hit, F.col("_client_id")).alias("client_id"),
        F.when(hit, old.source).alias("source"),
        F.when(hit, old.domain).alias("domain"),
        F.when(hit, F.col("_status")).alias("status"),
        F.when(hit, F.col("_data_source")).alias("data_source"),
    )

    def build() -> tuple[Tables, DataFrame]:
        restored = r.where(hit).select(
            "*",
            F.col("_record").alias("id"),
            F.col("_client_id").alias("client_id"),
            old.source.alias("source"),
            old.target.alias("target"),
            old.domain.alias("domain"),
            F.col("_status").alias("status"),
            F.col("_data_source").alias("data_source"),
            old.created_at.alias("created_at"),
            _ts().alias("updated_at"),
            old.created_by.alias("created_by"),
            F.col("session_id").alias("updated_by"),
            F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
            F.lit(None).cast("string").alias("deleted_by"),
            F.lit(None).cast("bigint").alias("import_batch_id"),
        )
        new_rows = restored.select(*MAPPING_COLUMNS)
        reason = F.concat(F.lit("Rollback to audit #"), F.col("path_id").cast("string"))
        audit = number_audit(change_rows(restored, "INSERT", None, image(), reason), tables)
        return tables.replace(mappings=m.unionByName(new_rows), audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


# ---------------------------------------------------------------- import batches


def _batch_requests(requests: DataFrame, permanent: bool) -> DataFrame:
    r = logged(requests, "DELETE", r"\A/api/import/batch/[0-9]+\z")
    has = query_param(F.col("path"), "permanent").isNotNull()
    return r.where(has if permanent else ~has)


def rollback_batches(tables: Tables, requests: DataFrame) -> Edit:
    """Apply DELETE /api/import/batch/<id> without 'permanent': soft-delete the rows each batch last wrote.

    The rows are the live mappings whose current import_batch_id is the
    batch, including rows it only updated; they get a tombstone and status
    'inactive' without a stamp, and the batch is marked rolled back.
    """
    m, batches = tables.mappings, tables.import_batches
    r = _batch_requests(requests, permanent=False)
    live_batches = batches.where(F.col("deleted_at").isNull()).select(F.col("id").alias("path_id")).distinct().withColumn("_live", F.lit(True))
    r = r.join(live_batches, "path_id", "left")
    r = first_eligible(r, ["path_id"], F.col("_live").isNotNull(), "_hit")
    live = m.where(F.col("deleted_at").isNull() & F.col("import_batch_id").isNotNull())
    counts = live.groupBy(F.col("import_batch_id").alias("path_id")).agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(counts, "path_id", "left").withColumns(
        {
            "outcome": F.when(F.col("_hit"), F.lit("rolled_back")).otherwise(F.lit("not_found")),
            "rows": F.when(F.col("_hit"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint"),
        }
    )
    r = cut_lineage(r)
    result = r.select("request_id", F.col("path_id").alias("batch_id"), "outcome", "rows")

    def build() -> tuple[Tables, DataFrame]:
        hits = r.where(F.col("_hit")).select("path_id", "ts", "session_id", "ip", "request_id")
        touched = live.join(hits, live["import_batch_id"] == hits["path_id"]).select(
            image().alias("_row"), "id", "path_id", "ts", "session_id", "ip", "request_id"
        )
        sets = {"deleted_at": _ts(), "deleted_by": F.col("session_id"), "status": F.lit("inactive")}
        nxt = set_fields(m, touched.select("id", F.struct(*[v.alias(k) for k, v in sets.items()]).alias("_set")))
        marks = hits.select(F.col("path_id").alias("id"), _ts().alias("_at"), F.col("session_id").alias("_by"))
        b = batches.join(marks, "id", "left")
        next_batches = b.withColumns(
            {
                "status": F.when(F.col("_at").isNotNull(), F.lit("rolled_back")).otherwise(F.col("status")),
                "deleted_at": F.coalesce("_at", "deleted_at"),
                "deleted_by": F.when(F.col("_at").isNotNull(), F.col("_by")).otherwise(F.col("deleted_by")),
            }
        ).select(*batches.columns)
        reason = F.concat(F.lit("Rollback import batch "), F.col("path_id").cast("string"))
        audit = number_audit(change_rows(touched, "UPDATE", F.col("_row"), image("_row", **sets), reason), tables)
        return tables.replace(mappings=nxt, import_batches=next_batches, audit_log=tables.audit_log.unionByName(audit)), audit

    return Edit(result, build)


def without_batches(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows with their reference to a batch in ``gone`` (column ``id``) set to NULL."""
    return clear_references(rows, "import_batch_id", gone.select(F.col("id").alias("import_batch_id")))


def purge_batches(tables: Tables, requests: DataFrame) -> Edit:
    """Apply DELETE /api/import/batch/<id> with 'permanent' (any value): remove the batch, its rows and links.

    A link goes with whichever comes first: the purge of its own batch or
    the purge of the batch that last wrote its mapping; it is counted under
    that request.
    """
    m, batches, links = tables.mappings, tables.import_batches, tables.import_batch_mappings
    r = _batch_requests(requests, permanent=True)
    known = batches.select(F.col("id").alias("path_id")).distinct().withColumn("_known", F.lit(True))
    r = r.join(known, "path_id", "left")
    r = first_eligible(r, ["path_id"], F.col("_known").isNotNull(), "_hit")
    r = cut_lineage(r)
    purges = r.where(F.col("_hit")).select("path_id", "order", "request_id")
    rows_per = m.where(F.col("import_batch_id").isNotNull()).groupBy(F.col("import_batch_id").alias("path_id")).agg(F.count(F.lit(1)).alias("_n"))
    by_batch = purges.select(F.col("path_id").alias("import_batch_id"), F.col("order").alias("_t1"), F.col("request_id").alias("_r1"))
    owner = m.select(F.col("id").alias("mapping_id"), F.col("import_batch_id").alias("_owner")).join(
        purges.select(F.col("path_id").alias("_owner"), F.col("order").alias("_t2"), F.col("request_id").alias("_r2")), "_owner"
    )
    lk = links.join(by_batch, "import_batch_id", "left").join(owner.drop("_owner"), "mapping_id", "left")
    lk = lk.withColumn(
        "_by",
        F.when(F.col("_t1").isNull(), F.col("_r2"))
        .when(F.col("_t2").isNull(), F.col("_r1"))
        .when(F.col("_t1") <= F.col("_t2"), F.col("_r1"))
        .otherwise(F.col("_r2")),
    )
    link_counts = lk.where(F.col("_by").isNotNull()).groupBy(F.col("_by").alias("request_id")).agg(F.count(F.lit(1)).alias("_links"))
    out = r.join(rows_per, "path_id", "left").join(link_counts, "request_id", "left")
    result = out.select(
        "request_id",
        F.col("path_id").alias("batch_id"),
        F.when(F.col("_hit"), F.lit("purged")).otherwise(F.lit("not_found")).alias("outcome"),
        F.when(F.col("_hit"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("_links"), F.lit(0)).cast("bigint").alias("links"),
    )

    def build() -> tuple[Tables, DataFrame]:
        gone_batches = purges.select(F.col("path_id").alias("id"))
        removed = m.join(
            r.where(F.col("_hit")).select(F.col("path_id").alias("import_batch_id"), "ts", "session_id", "ip", "request_id"),
            "import_batch_id",
        )
        reason = F.concat(F.lit("Rollback import batch "), F.col("import_batch_id").cast("string"))
        audit = number_audit(change_rows(removed.withColumn("_row", image()), "DELETE", F.col("_row"), None, reason), tables)
        next_links = lk.where(F.col("_by").isNull()).select(*links.columns)
        return tables.replace(
            mappings=m.join(removed.select("id"), "id", "left_anti"),
            import_batches=batches.join(gone_batches, "id", "left_anti"),
            import_batch_mappings=next_links,
            audit_log=without_batches(tables.audit_log, gone_batches).unionByName(without_batches(audit, gone_batches)),
        ), audit

    return Edit(result, build, rewrites_audit=True)


# ---------------------------------------------------------------- clearing


def clear_mappings(tables: Tables, requests: DataFrame) -> Edit:
    """Apply DELETE /api/sources/sample: hard-delete every mapping of every tenant, each one audited.

    Only clears are applied, so the first request removes every stored row
    and later ones find nothing.  Links of removed mappings cascade; batches
    stay.  Reason 'Clear all data'.
    """
    m, links = tables.mappings, tables.import_batch_mappings
    r = logged(requests, "DELETE", r"\A/api/sources/sample\z")
    r = r.withColumn("_k", F.lit(0))
    r = first_eligible(r, ["_k"], F.lit(True), "_hit").drop("_k")
    totals = m.agg(F.count(F.lit(1)).alias("_n")).unionByName(
        links.agg((-F.count(F.lit(1))).alias("_n"))
    )
    counts = totals.agg(
        F.sum(F.when(F.col("_n") >= 0, F.col("_n"))).alias("_rows"), (-F.sum(F.when(F.col("_n") < 0, F.col("_n")))).alias("_links")
    )
    r = cut_lineage(r.withColumn("_one", F.lit(1)).join(F.broadcast(counts.withColumn("_one", F.lit(1))), "_one", "left").drop("_one"))
    result = r.select(
        "request_id",
        F.when(F.col("_hit"), F.lit("cleared")).otherwise(F.lit("empty")).alias("outcome"),
        F.when(F.col("_hit"), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("_hit"), F.coalesce("_links", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("links"),
    )

    def build() -> tuple[Tables, DataFrame]:
        hit = r.where(F.col("_hit")).select("ts", "session_id", "ip", "request_id")
        first = hit.withColumn("_one", F.lit(1))
        removed = m.select(image().alias("_row"), F.lit(1).alias("_one")).join(F.broadcast(first), "_one").drop("_one")
        audit = number_audit(change_rows(removed, "DELETE", F.col("_row"), None, F.lit("Clear all data")), tables)
        cleared = hit.limit(1).count() > 0
        nxt = tables.replace(
            mappings=m.limit(0) if cleared else m,
            import_batch_mappings=links.limit(0) if cleared else links,
            audit_log=tables.audit_log.unionByName(audit),
        )
        return nxt, audit

    return Edit(result, build)
