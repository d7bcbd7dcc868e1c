"""CSV import of crosswalk mappings as set-based Spark jobs.

Landed files are described by ``import_files`` (name, arrival, header) and
their parsed records by ``import_records`` (raw cells in header order).
Files apply in arrival order (``received_at``, then ``file_id``), records in
``record_no`` order, and each record sees the effect of every earlier one.

That sequential rule needs no loop.  After any valid record, the stored
(target, status) of its business key equals that record's values, whether it
created, updated or repeated the row.  So the state a record meets is the
previous valid record of the same key, or else the stored live row, and the
outcome follows from comparing the two.  The previous record is found with a
two-level lag (``previous_value``), so a key or file holding a large share of
all records never lands in one task.

One materialised classification feeds every output: the next mappings table,
batch rows, lineage links, audit rows, rejects and the per-file reply.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.functions import rules
from xwalk.functions.text import clean_name, file_stem, trim_spaces_tabs
from xwalk.operators.capture import audit_rows, image
from xwalk.operators.ordering import first_n, previous_value, running_totals
from xwalk.session import cut_lineage
from xwalk.sources.schemas import BATCH_COLUMNS, MAPPING_COLUMNS
from xwalk.sources.tables import Tables

#: Messages of each kind kept on a batch row, and shown in the import reply.
STORED_MESSAGES = 100
REPLY_MESSAGES = 10

IMPORT_COLUMNS = ["source", "target", "domain", "status"]
_ORDER = ["received_at", "file_id", "record_no"]


def data_source_name(file_name: Column, received_at: Column) -> Column:
    """'import_' + cleaned file stem + '_' + arrival time as YYYYMMDD_HHMMSS."""
    return F.concat(
        F.lit("import_"), clean_name(file_stem(file_name)), F.lit("_"), F.date_format(received_at, "yyyyMMdd_HHmmss")
    )


def tag_provenance(files: DataFrame) -> DataFrame:
    """The data source name each landed file's mappings will carry."""
    return files.select("file_id", "file_name", data_source_name(F.col("file_name"), F.col("received_at")).alias("data_source"))


def ragged_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files with at least one record whose cell count differs from the header's length."""
    widths = files.select("file_id", F.size("header").alias("_width"))
    bad = records.join(widths, "file_id").where(F.size("cells") != F.col("_width"))
    return bad.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("ragged_records"), F.min("record_no").alias("first_ragged_record")
    )


def failed_imports(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files that the import refuses whole, with the line and cell count of their first ragged record.

    Lines count from 1 for the header.
    """
    cells = F.size("cells").cast("long")
    widths = files.select("file_id", F.size("header").cast("long").alias("header_cells"))
    ragged = cells != F.col("header_cells")
    counts = records.join(widths, "file_id").groupBy("file_id", "header_cells").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ragged).alias("ragged_records"),
        F.min(F.when(ragged, F.struct((F.col("record_no") + 1).alias("row_no"), cells.alias("cells")))).alias("first"),
    )
    named = files.select("file_id", "file_name", "session_id", "received_at").join(counts.where("ragged_records > 0"), "file_id")
    return named.select(
        "file_id", "file_name", "session_id", "received_at", "header_cells", "records", "ragged_records",
        F.col("first.row_no").alias("first_row_no"), F.col("first.cells").alias("first_cells"),
    )


def _cell(name: str) -> Column:
    pos = F.array_position("header", name)
    return F.when(pos > 0, trim_spaces_tabs(F.element_at("cells", pos.cast("int"))))


def good_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Landed files without ragged records; only these are imported."""
    return files.join(ragged_files(files, records), "file_id", "left_anti")


def bind_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Records of well-formed files with their cells bound to the import columns by header name.

    Binding is by exact header name; absent columns give NULL.  Values lose
    surrounding spaces and tabs.  File facts needed downstream ride along.
    """
    return _bound(good_files(files, records), records)


def _bound(files: DataFrame, records: DataFrame, *facts: str) -> DataFrame:
    """``bind_records`` of files known to be well-formed, with further columns of theirs."""
    return records.join(files, "file_id").select(
        "file_id",
        "record_no",
        (F.col("record_no") + 1).alias("row_no"),
        *[_cell(c).alias(c) for c in IMPORT_COLUMNS],
        "received_at",
        "file_name",
        "session_id",
        "ip_address",
        *facts,
    )


def sequence_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Well-formed files with their place in import order and an offset for their records.

    ``number`` counts the files from 0.  ``file_offset`` plus ``record_no`` is
    a record's ``ordinal``: unique, and rising in import order over all files;
    ``ordinal_end`` is the file's last.
    """
    widths = files.select("file_id", F.size("header").alias("_width"))
    spans = records.join(widths, "file_id").groupBy("file_id").agg(
        F.max("record_no").alias("_span"), F.count_if(F.size("cells") != F.col("_width")).alias("_ragged")
    )
    good = files.join(spans, "file_id", "left").where(F.coalesce("_ragged", F.lit(0)) == 0)
    span = F.coalesce("_span", F.lit(0))
    placed = running_totals(good, [F.col("received_at"), F.col("file_id")], {"number": F.lit(1), "file_offset": span + 1})
    return placed.withColumn("ordinal_end", F.col("file_offset") + span).drop("_span", "_ragged")


def parse_import_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Bound records of well-formed files (source, target, domain, status by header name)."""
    return bind_records(files, records).select("file_id", "record_no", "row_no", *IMPORT_COLUMNS)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def record_error(source: Column, domain: Column, target: Column, status: Column) -> Column:
    """Why an import record is rejected, else NULL; checks apply in this order."""
    return (
        F.when(_empty(source) | _empty(domain), F.lit(rules.MISSING_FIELDS))
        .when(~rules.known_domain(domain), F.lit(rules.INVALID_DOMAIN))
        .when((target != F.lit("")) & ~rules.format_ok(domain, target), F.concat(F.lit("Invalid format for "), domain))
        .when(~status.isin(rules.MAPPING_STATUSES), F.lit(rules.INVALID_STATUS))
    )


def stored_keys(m: DataFrame, landed: DataFrame, client_id: str) -> DataFrame:
    """Per landed business key, the tenant's live stored row with the lowest id (the one imports update)."""
    return (
        m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id))
        .join(landed.select("source", "domain").distinct(), ["source", "domain"], "left_semi")
        .groupBy("source", "domain")
        .agg(F.min_by(F.struct(*MAPPING_COLUMNS), F.col("id")).alias("stored"))
    )


def classify_records(files: DataFrame, records: DataFrame, m: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> DataFrame:
    """Every record of the well-formed files with its outcome; see ``classify_sequenced``."""
    return classify_sequenced(sequence_files(files, records), records, m, client_id)


def classify_sequenced(files: DataFrame, records: DataFrame, m: DataFrame, client_id: str) -> DataFrame:
    """Every record of files from ``sequence_files`` with its outcome: 'created', 'updated', 'duplicate' or 'error'.

    Adds ``error``, ``target_value`` (the target with '' as NULL), the
    ``prior`` state a valid record meets, the key's ``stored`` row and the
    record's ``ordinal``.  The lag runs over ordinals, so a key that occurs
    once in each of many small files is split like one repeated in a large
    file.
    """
    raw = _bound(files, records, "file_offset")
    target = F.coalesce(F.col("target"), F.lit(""))
    status = F.coalesce(F.col("status"), F.lit(rules.DEFAULT_STATUS))
    bound = raw.select(
        *[c for c in raw.columns if c not in ("target", "status", "file_offset")],
        target.alias("target"),
        status.alias("status"),
        record_error(F.col("source"), F.col("domain"), target, status).alias("error"),
        F.nullif(target, F.lit("")).alias("target_value"),
        (F.col("file_offset") + F.col("record_no")).alias("ordinal"),
    )
    bound = bound.join(stored_keys(m, raw, client_id), ["source", "domain"], "left")
    valid = F.col("error").isNull()
    state = F.when(valid, F.struct(F.col("target_value").alias("target"), F.col("status").alias("status")))
    c = previous_value(bound, ["source", "domain"], [], "ordinal", state, "prev_state")
    stored_state = F.when(
        F.col("stored").isNotNull(),
        F.struct(F.nullif(F.col("stored.target"), F.lit("")).alias("target"), F.col("stored.status").alias("status")),
    )
    prior = F.when(valid, F.coalesce("prev_state", stored_state))
    same = prior.getField("target").eqNullSafe(F.col("target_value")) & prior.getField("status").eqNullSafe(F.col("status"))
    outcome = (
        F.when(~valid, F.lit("error"))
        .when(prior.isNull(), F.lit("created"))
        .when(same, F.lit("duplicate"))
        .otherwise(F.lit("updated"))
    )
    return c.select(*[x for x in c.columns if x != "prev_state"], prior.alias("prior"), outcome.alias("outcome"))


def reject_message(kind: Column, row_no: Column, error: Column, source: Column, domain: Column) -> Column:
    """The message an import reports for an error or duplicate record."""
    return (
        F.when(
            (kind == "error") & (error == rules.MISSING_FIELDS),
            F.concat(F.lit("Row "), row_no.cast("string"), F.lit(": "), error),
        )
        .when(kind == "error", F.concat(F.lit("Row "), row_no.cast("string"), F.lit(": "), error, F.lit(" (source: "), source, F.lit(")")))
        .when(kind == "duplicate", F.concat(source, F.lit(" ("), domain, F.lit(")")))
    )


def import_rejects(classified: DataFrame) -> DataFrame:
    """Every rejected or duplicate record with its message; no sampling."""
    rows = classified.where(F.col("outcome").isin("error", "duplicate"))
    return rows.select(
        "file_id",
        "record_no",
        F.col("outcome").alias("kind"),
        reject_message(F.col("outcome"), F.col("row_no"), F.col("error"), F.col("source"), F.col("domain")).alias("message"),
    )


def file_counters(classified: DataFrame) -> DataFrame:
    """Per file: records and records of each outcome (partial aggregation per task)."""
    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("outcome") == "created").alias("imported_rows"),
        F.count_if(F.col("outcome") == "updated").alias("updated_rows"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate_rows"),
        F.count_if(F.col("outcome") == "error").alias("error_rows"),
    )


def message_samples(classified: DataFrame, n: int) -> DataFrame:
    """Per file, the first ``n`` error and duplicate messages in record order, and whether there are more.

    The first ``n + 1`` per file and kind come from chunk counts and a
    ranking inside the chunks that hold them, so a file with millions of
    rejects never gathers them in one place; at most ``n + 1`` messages per
    kind are collected.
    """
    rej = import_rejects(classified)
    firsts = first_n(rej, ["file_id", "kind"], "record_no", n + 1, name="_rank")
    return firsts.groupBy("file_id").agg(
        *[
            F.transform(
                F.array_sort(F.collect_list(F.when((F.col("kind") == k) & (F.col("_rank") <= n), F.struct("record_no", "message")))),
                lambda s: s.getField("message"),
            ).alias(col)
            for k, col in (("error", "errors"), ("duplicate", "duplicates"))
        ],
        F.count_if((F.col("kind") == "error") & (F.col("_rank") > n)).alias("_more_errors"),
        F.count_if((F.col("kind") == "duplicate") & (F.col("_rank") > n)).alias("_more_duplicates"),
    )


def import_dry_run(classified: DataFrame) -> DataFrame:
    """Records per file, bound domain value and outcome; nothing is written."""
    return classified.groupBy("file_id", "domain", "outcome").agg(F.count(F.lit(1)).alias("records"))


@dataclass
class ImportPlan:
    """A classified import: the imported files with their batch ids and the classified records.

    ``classified`` is materialised once, since every output reads it.
    """

    files: DataFrame
    classified: DataFrame
    mappings: DataFrame
    tables: Tables | None = None


def high_water(df: DataFrame, *cols: str) -> int:
    """The largest value of the given id columns (0 for an empty table); one scalar reaches the driver."""
    row = df.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in cols]).first()
    return int(max(row[c] for c in cols))


def plan_import(
    files: DataFrame,
    records: DataFrame,
    m: DataFrame,
    batch_base: int,
    client_id: str = rules.DEFAULT_CLIENT,
) -> ImportPlan:
    """Classify every landed record and number the imported files as batches above ``batch_base``.

    Every id the import allocates (mappings, links, audit rows) derives from
    the records' ordinals, with gaps but without another numbering pass.
    The numbered files, one row each, are materialised, since several steps
    join them.
    """
    imported = sequence_files(files, records).withColumns(
        {
            "batch_id": F.col("number") + F.lit(batch_base + 1),
            "data_source": data_source_name(F.col("file_name"), F.col("received_at")),
        }
    )
    imported = cut_lineage(imported)
    classified = classify_sequenced(imported, records, m, client_id)
    classified = classified.join(imported.select("file_id", "batch_id", "data_source", "file_size"), "file_id")
    return ImportPlan(files=imported.drop("file_offset", "number"), classified=cut_lineage(classified), mappings=m)


def ordinal_bounds(plan: ImportPlan) -> tuple[int, int]:
    """The largest batch id and the largest record ordinal of an import (0 when nothing is imported)."""
    row = plan.files.agg(F.max("batch_id").alias("b"), F.max("ordinal_end").alias("o")).first()
    return int(row["b"] or 0), int(row["o"] or 0)


def preview_import(files: DataFrame, records: DataFrame, m: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> ImportPlan:
    """Classify the landed records without allocating batch ids, for replies and previews.

    The classification is materialised once, since the reply reads it twice
    (counters and message samples).
    """
    good = sequence_files(files, records)
    return ImportPlan(files=good, classified=cut_lineage(classify_sequenced(good, records, m, client_id)), mappings=m)


def import_batches(plan: ImportPlan) -> DataFrame:
    """One result row per imported file: the batch it records, with counters and first messages.

    ``error_rows`` is the error records less the duplicate ones, as stored
    batches count it, so it can be negative.
    """
    counts = file_counters(plan.classified)
    samples = message_samples(plan.classified, STORED_MESSAGES)
    out = plan.files.join(counts, "file_id", "left").join(samples, "file_id", "left")
    return out.select(
        "file_id",
        "batch_id",
        F.col("file_name").alias("filename"),
        "file_size",
        "data_source",
        _zero("total_rows").alias("total_rows"),
        _zero("imported_rows").alias("imported_rows"),
        _zero("updated_rows").alias("updated_rows"),
        (_zero("error_rows") + _zero("duplicate_rows")).alias("skipped_rows"),
        _zero("duplicate_rows").alias("duplicate_rows"),
        (_zero("error_rows") - _zero("duplicate_rows")).alias("error_rows"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        F.coalesce("duplicates", F.array().cast("array<string>")).alias("duplicates"),
        "session_id",
        "ip_address",
        F.lit("completed").alias("status"),
        F.col("received_at").alias("created_at"),
    )


def import_report(plan: ImportPlan) -> DataFrame:
    """The per-file reply: counters, the first ten messages of each kind and has-more flags."""
    counts = plan.files.select("file_id").join(file_counters(plan.classified), "file_id", "left")
    samples = message_samples(plan.classified, REPLY_MESSAGES)
    out = counts.join(samples, "file_id", "left")
    return out.select(
        "file_id",
        _zero("total_rows").alias("total"),
        _zero("imported_rows").alias("imported"),
        _zero("updated_rows").alias("updated"),
        (_zero("error_rows") + _zero("duplicate_rows")).alias("skipped"),
        _zero("duplicate_rows").alias("duplicates"),
        _zero("error_rows").alias("errors"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("error_sample"),
        F.coalesce("duplicates", F.array().cast("array<string>")).alias("duplicate_sample"),
        F.coalesce(F.col("_more_errors") > 0, F.lit(False)).alias("more_errors"),
        F.coalesce(F.col("_more_duplicates") > 0, F.lit(False)).alias("more_duplicates"),
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in _ORDER])


def key_summary(plan: ImportPlan, mapping_base: int) -> DataFrame:
    """Per business key touched by a valid record: its first record, last state, last write and mapping id.

    Aggregates only, so a key repeated across a large share of the records
    is reduced map-side.  Keys created by the import get new ids above
    ``mapping_base`` from the ordinal of their first record.
    """
    valid = plan.classified.where(F.col("outcome") != "error")
    writes = F.col("outcome").isin("created", "updated")
    file_facts = F.struct("file_id", "batch_id", "data_source", "received_at", "session_id")
    keys = valid.groupBy("source", "domain").agg(
        F.min_by(F.struct("outcome", "received_at", "session_id", "file_id", "record_no", "ordinal"), _order()).alias("first"),
        F.max_by(F.struct(F.col("target_value").alias("target"), "status"), _order()).alias("last_state"),
        F.max_by(file_facts, F.when(writes, _order())).alias("last_write"),
        F.count_if(F.col("outcome") == "updated").alias("updates"),
        F.first("stored", ignorenulls=True).alias("stored"),
    )
    created = keys.where(F.col("first.outcome") == "created")
    created = created.withColumn("mapping_id", F.col("first.ordinal") + F.lit(mapping_base))
    existing = keys.where(F.col("first.outcome") != "created").withColumn("mapping_id", F.col("stored.id"))
    return created.unionByName(existing)


def next_mappings(plan: ImportPlan, keys: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> DataFrame:
    """The mappings table after the import: new rows for created keys, updated stored rows, the rest unchanged."""
    lw = F.col("last_write")
    new_rows = keys.where(F.col("first.outcome") == "created").select(
        F.col("mapping_id").alias("id"),
        F.lit(client_id).alias("client_id"),
        "source",
        F.col("last_state.target").alias("target"),
        "domain",
        F.col("last_state.status").alias("status"),
        lw.data_source.alias("data_source"),
        F.col("first.received_at").alias("created_at"),
        lw.received_at.alias("updated_at"),
        F.col("first.session_id").alias("created_by"),
        lw.session_id.alias("updated_by"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.lit(None).cast("string").alias("deleted_by"),
        lw.batch_id.alias("import_batch_id"),
    )
    changes = keys.where((F.col("first.outcome") != "created") & (F.col("updates") > 0)).select(
        F.col("mapping_id").alias("id"),
        F.struct(
            F.col("last_state.target").alias("target"),
            F.col("last_state.status").alias("status"),
            lw.data_source.alias("data_source"),
            lw.received_at.alias("updated_at"),
            lw.session_id.alias("updated_by"),
            lw.batch_id.alias("import_batch_id"),
        ).alias("_upd"),
    )
    base = plan.mappings.join(changes, "id", "left")
    overridden = ["target", "status", "data_source", "updated_at", "updated_by", "import_batch_id"]
    updated = base.select(
        *[
            F.when(F.col("_upd").isNotNull(), F.col(f"_upd.{c}")).otherwise(F.col(c)).alias(c) if c in overridden else F.col(c)
            for c in MAPPING_COLUMNS
        ]
    )
    return updated.unionByName(new_rows.select(*MAPPING_COLUMNS))


def import_lineage(plan: ImportPlan, keys: DataFrame) -> DataFrame:
    """What each file did to each key it links: created, updated or skipped.

    The file's last valid record of the key decides; a file with only
    bad-target records of a key links it as skipped when the key already had
    a live row at that point (stored, or created by an earlier record).
    """
    c = plan.classified
    by_valid = (
        c.where(F.col("outcome") != "error")
        .groupBy("file_id", "batch_id", "source", "domain")
        .agg(F.max_by(F.struct("outcome", "ordinal"), F.col("record_no")).alias("last"))
        .select(
            "file_id", "batch_id", "source", "domain",
            F.when(F.col("last.outcome") == "duplicate", F.lit("skipped")).otherwise(F.col("last.outcome")).alias("action"),
            F.col("last.ordinal").alias("ordinal"),
        )
    )
    bad_target = (
        c.where(F.col("error").startswith("Invalid format for "))
        .groupBy("file_id", "batch_id", "source", "domain")
        .agg(F.max(_order()).alias("_last_bad"), F.min("stored.id").alias("_stored_id"), F.max("ordinal").alias("ordinal"))
        .join(by_valid.select("file_id", "source", "domain"), ["file_id", "source", "domain"], "left_anti")
    )
    key_first = keys.select("source", "domain", F.col("first").alias("_first"))
    bad_links = bad_target.join(key_first, ["source", "domain"], "left")
    first_order = F.struct(
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.file_id").alias("file_id"),
        F.col("_first.record_no").alias("record_no"),
    )
    live_then = F.col("_stored_id").isNotNull() | (F.col("_first").isNotNull() & (first_order < F.col("_last_bad")))
    skipped = bad_links.where(live_then).select(
        "file_id", "batch_id", "source", "domain", F.lit("skipped").alias("action"), "ordinal"
    )
    links = by_valid.unionByName(skipped)
    ids = keys.select("source", "domain", "mapping_id")
    stored_ids = bad_target.groupBy("source", "domain").agg(F.min("_stored_id").alias("_sid"))
    return (
        links.join(ids, ["source", "domain"], "left")
        .join(stored_ids, ["source", "domain"], "left")
        .select(
            "file_id", "batch_id", "source", "domain", F.coalesce("mapping_id", "_sid").alias("mapping_id"), "action", "ordinal"
        )
    )


def import_audit(plan: ImportPlan, keys: DataFrame, audit_base: int, client_id: str = rules.DEFAULT_CLIENT) -> DataFrame:
    """One audit row per writing record: INSERT for created, UPDATE for updated, with both images."""
    w = plan.classified.where(F.col("outcome").isin("created", "updated"))
    facts = F.struct("data_source", "received_at", "session_id", "batch_id")
    w = previous_value(w, ["source", "domain"], ["received_at", "file_id"], "record_no", facts, "prev_write")
    w = w.join(keys.select("source", "domain", "mapping_id", F.col("first").alias("_first")), ["source", "domain"])
    created_base = F.struct(
        F.col("mapping_id").alias("id"),
        F.lit(client_id).alias("client_id"),
        F.col("source"),
        F.lit(None).cast("string").alias("target"),
        F.col("domain"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("data_source"),
        F.col("_first.received_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.col("_first.session_id").alias("created_by"),
        F.lit(None).cast("string").alias("updated_by"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.lit(None).cast("string").alias("deleted_by"),
        F.lit(None).cast("bigint").alias("import_batch_id"),
    )
    w = w.withColumn("_base", F.coalesce(F.col("stored"), created_base))
    pw = F.col("prev_write")
    old = image(
        "_base",
        target=F.when(pw.isNotNull(), F.col("prior.target")).otherwise(F.col("_base.target")),
        status=F.col("prior.status"),
        data_source=F.coalesce(pw.data_source, F.col("_base.data_source")),
        updated_at=F.when(pw.isNotNull(), pw.received_at).otherwise(F.col("_base.updated_at")),
        updated_by=F.when(pw.isNotNull(), pw.session_id).otherwise(F.col("_base.updated_by")),
        import_batch_id=F.when(pw.isNotNull(), pw.batch_id).otherwise(F.col("_base.import_batch_id")),
    )
    new = image(
        "_base",
        target=F.col("target_value"),
        status=F.col("status"),
        data_source=F.col("data_source"),
        updated_at=F.col("received_at"),
        updated_by=F.col("session_id"),
        import_batch_id=F.col("batch_id"),
    )
    changes = w.select(
        F.when(F.col("outcome") == "created", F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action"),
        F.when(F.col("outcome") == "updated", old).alias("old_values"),
        new.alias("new_values"),
        "session_id",
        "ip_address",
        F.concat(F.lit("CSV import from "), F.col("file_name")).alias("change_reason"),
        F.col("batch_id").alias("import_batch_id"),
        F.col("received_at").alias("created_at"),
        "ordinal",
    )
    return audit_rows(changes, audit_base, ordinal="ordinal")


def batch_rows(batches: DataFrame) -> DataFrame:
    """Rows for ``import_batches`` from the import results, with details and stored counters."""
    return batches.select(
        F.col("batch_id").alias("id"),
        "filename",
        "file_size",
        "total_rows",
        "imported_rows",
        "skipped_rows",
        "duplicate_rows",
        "error_rows",
        F.struct(
            F.col("filename"), F.col("data_source"), F.col("errors"), F.col("duplicates"), F.col("created_at").alias("timestamp")
        ).alias("import_details"),
        "session_id",
        "ip_address",
        "status",
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
        F.lit(None).cast("string").alias("deleted_by"),
        "created_at",
        F.col("created_at").alias("completed_at"),
    ).select(*BATCH_COLUMNS)


class ImportResult:
    """Everything an import produces, planned over one materialised classification.

    Batch rows, the reply and the rejects are planned at once; the key
    summary behind the next tables, lineage and audit rows is built on first
    use, so a caller asking only for batch rows does not pay for it.
    """

    def __init__(self, tables: Tables, plan: ImportPlan, client_id: str, marks: dict[str, int] | None = None):
        self._tables = tables
        self.plan = plan
        self._client_id = client_id
        self._marks = dict(marks or {})
        self.batches = import_batches(plan)
        self.report = import_report(plan)
        self.rejects = import_rejects(plan.classified)

    def _mark(self, name: str) -> int:
        """A stored high-water mark, computed from the tables unless the caller supplied it."""
        if name not in self._marks:
            t = self._tables
            if name == "link":
                self._marks[name] = high_water(t.import_batch_mappings, "id")
            else:  # one scan of the audit log gives both of the others
                last = t.audit_log.agg(F.max("id").alias("audit"), F.max("record_id").alias("record")).first()
                self._marks.setdefault("audit", last["audit"] or 0)
                self._marks.setdefault("mapping", max(high_water(t.mappings, "id"), last["record"] or 0))
        return self._marks[name]

    @cached_property
    def keys(self) -> DataFrame:
        return cut_lineage(key_summary(self.plan, self._mark("mapping")))

    @cached_property
    def lineage(self) -> DataFrame:
        return import_lineage(self.plan, self.keys).drop("ordinal")

    @cached_property
    def audit(self) -> DataFrame:
        return import_audit(self.plan, self.keys, self._mark("audit"), self._client_id)

    @cached_property
    def new_links(self) -> DataFrame:
        """Link rows this import adds to ``import_batch_mappings``."""
        return import_lineage(self.plan, self.keys).select(
            (F.col("ordinal") + F.lit(self._mark("link"))).alias("id"),
            F.col("batch_id").alias("import_batch_id"),
            "mapping_id",
            "action",
        )

    @cached_property
    def new_batches(self) -> DataFrame:
        """Batch rows this import adds to ``import_batches``."""
        return batch_rows(self.batches)

    @cached_property
    def next_mappings(self) -> DataFrame:
        return next_mappings(self.plan, self.keys, self._client_id)

    def next_marks(self) -> dict[str, int]:
        """High-water marks after this import, for a caller that chains imports without rescanning tables.

        Every id the import allocates is a base plus a record ordinal, so the
        largest ordinal bounds them all; this reads only the per-file table.
        """
        last_batch, last_ordinal = ordinal_bounds(self.plan)
        return {
            "batch": max(self._marks.get("batch", 0), last_batch),
            "mapping": self._mark("mapping") + last_ordinal,
            "audit": self._mark("audit") + last_ordinal,
            "link": self._mark("link") + last_ordinal,
        }

    @cached_property
    def tables(self) -> Tables:
        t = self._tables
        return t.replace(
            mappings=self.next_mappings,
            import_batches=t.import_batches.unionByName(self.new_batches),
            import_batch_mappings=t.import_batch_mappings.unionByName(self.new_links),
            audit_log=t.audit_log.unionByName(self.audit),
        )


def import_mappings(
    tables: Tables,
    files: DataFrame,
    records: DataFrame,
    client_id: str = rules.DEFAULT_CLIENT,
    marks: dict[str, int] | None = None,
) -> ImportResult:
    """Import every landed file, one batch per file in arrival order.

    Ids continue above the stored high-water marks: batches above the
    largest batch id, mappings above the largest mapping or audited record
    id (undo can re-insert audited ids), links and audit rows above theirs.
    Only those scalars reach the driver.  A caller chaining imports can pass
    the marks (keys ``batch``, ``mapping``, ``audit``, ``link``) instead of
    having the tables scanned.
    """
    marks = dict(marks or {})
    if "batch" not in marks:
        marks["batch"] = high_water(tables.import_batches, "id")
    plan = plan_import(files, records, tables.mappings, marks["batch"], client_id)
    return ImportResult(tables, plan, client_id, marks)


# DuckDB statements of the record outcomes and what derives from them, over the
# tables as views named after them; used to test the jobs.  The previous valid
# record of a key is a window over all earlier records skipping rejected ones.
_BIND = "CASE WHEN coalesce(list_position(f.header, '{c}'), 0) > 0 THEN trim(r.cells[list_position(f.header, '{c}')], ' ' || chr(9)) END"

CLASSIFIED_RECORDS_SQL = f"""
WITH ragged AS (
  SELECT DISTINCT r.file_id FROM import_records r JOIN import_files f ON f.file_id = r.file_id
  WHERE len(r.cells) <> len(f.header)
), bound AS (
  SELECT r.file_id, r.record_no, r.record_no + 1 AS row_no, f.received_at,
         {_BIND.format(c='source')} AS source, {_BIND.format(c='domain')} AS domain,
         coalesce({_BIND.format(c='target')}, '') AS target, coalesce({_BIND.format(c='status')}, 'active') AS status
  FROM import_records r JOIN import_files f ON f.file_id = r.file_id
  WHERE r.file_id NOT IN (SELECT file_id FROM ragged)
), checked AS (
  SELECT *, CASE
    WHEN coalesce(source, '') = '' OR coalesce(domain, '') = '' THEN 'Missing required fields (source or domain)'
    WHEN domain NOT IN ('account', 'entity', 'product', 'department', 'location') THEN 'Invalid domain'
    WHEN target <> '' AND NOT regexp_full_match(target, CASE domain WHEN 'account' THEN 'ACC' WHEN 'entity' THEN 'ENT'
         WHEN 'product' THEN 'PROD' WHEN 'department' THEN 'DEPT' ELSE 'LOC' END || '[0-9]{{3}}') THEN 'Invalid format for ' || domain
    WHEN status NOT IN ('active', 'inactive') THEN 'Invalid status' END AS error
  FROM bound
), stored AS (
  SELECT source, domain, {{'target': nullif(target, ''), 'status': status}} AS st FROM (
    SELECT *, row_number() OVER (PARTITION BY source, domain ORDER BY id) AS rn
    FROM mappings WHERE deleted_at IS NULL AND client_id = 'default') WHERE rn = 1
), lagged AS (
  SELECT c.*, last_value(CASE WHEN error IS NULL THEN {{'target': nullif(target, ''), 'status': status}} END IGNORE NULLS)
           OVER (PARTITION BY source, domain ORDER BY received_at, file_id, record_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM checked c
), classified AS (
  SELECT l.*, coalesce(prev, s.st) AS prior FROM lagged l LEFT JOIN stored s ON s.source = l.source AND s.domain = l.domain
)
SELECT file_id, record_no, row_no, source, domain, target, status,
  CASE WHEN error IS NOT NULL THEN 'error' WHEN prior IS NULL THEN 'created'
       WHEN prior.target IS NOT DISTINCT FROM nullif(target, '') AND prior.status IS NOT DISTINCT FROM status THEN 'duplicate'
       ELSE 'updated' END AS outcome,
  error
FROM classified
"""

CLASSIFY_IMPORT_SQL = CLASSIFIED_RECORDS_SQL

IMPORT_DRY_RUN_SQL = f"SELECT file_id, domain, outcome, count(*) AS records FROM ({CLASSIFIED_RECORDS_SQL}) GROUP BY ALL"

IMPORT_REJECTS_SQL = f"""
SELECT file_id, record_no, outcome AS kind,
  CASE WHEN outcome = 'duplicate' THEN source || ' (' || domain || ')'
       WHEN error = 'Missing required fields (source or domain)' THEN 'Row ' || row_no || ': ' || error
       ELSE 'Row ' || row_no || ': ' || error || ' (source: ' || source || ')' END AS message
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE outcome IN ('error', 'duplicate')
"""

FAILED_IMPORTS_SQL = """
SELECT f.file_id, f.file_name, f.session_id, f.received_at, len(f.header) AS header_cells, count(*) AS records,
  count(*) FILTER (len(r.cells) <> len(f.header)) AS ragged_records,
  min(r.record_no) FILTER (len(r.cells) <> len(f.header)) + 1 AS first_row_no,
  arg_min(len(r.cells), r.record_no) FILTER (len(r.cells) <> len(f.header)) AS first_cells
FROM import_files f JOIN import_records r USING (file_id)
GROUP BY ALL HAVING count(*) FILTER (len(r.cells) <> len(f.header)) > 0
"""
