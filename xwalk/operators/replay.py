"""All logged mapping edits replayed together, in log order.

An edit's outcome depends on what earlier edits of any kind left behind: a
deleted row takes no new target, a renamed source escapes its deletion, a
freed key can be created again.  The replay separates what decides outcomes
from what does not.

* *Lives.*  Creations, deletions, restores, undos and moves between data
  sources decide whether a row is there and where it belongs.  They are few
  per row, and a sorted stream of them per row gives its state after each.
  Requests on a whole data source or batch take part in the lives of the rows
  that could be in it at the time.
* *Keys.*  A creation needs a free business key.  The lives tell when stored
  rows hold a key, and one pass per key settles which creations succeed.
* *Targets.*  Edits of targets are the bulk of the log, often of one row.
  They change nobody's outcome, so each only looks up the last state before it.

Row images for the audit log come from the last values set before each change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from xwalk.functions import rules
from xwalk.functions.rules import target_error
from xwalk.functions.text import decode_path_segment, decode_query_value
from xwalk.operators import edits
from xwalk.operators.capture import image
from xwalk.operators.imports import high_water
from xwalk.operators.ordering import previous_value, rank_within
from xwalk.operators.requests import path_only, query_param
from xwalk.session import cut_lineage
from xwalk.sources.schemas import MAPPING_COLUMNS, MAPPINGS
from xwalk.sources.tables import Tables

#: Fields that every edit of a row may set without changing its life.
LOOSE = ["target", "updated_at", "updated_by"]
#: A row's state but for those fields; null while the row is not there.
LIFE = StructType([f for f in MAPPINGS.fields if f.name not in LOOSE])
REQUEST = ["ts", "request_id", "session_id", "ip"]
_EVENT = f"id long, ts timestamp_ntz, request_id long, session_id string, ip string, kind string, name string, reason string, row {MAPPINGS.simpleString()}"

Row = dict[str, Any]


def _next_life(life: Row | None, event: Row, client_id: str) -> Row | None:
    """The state of a row after an event; the same object if the event does not apply."""
    kind, row = event["kind"], event["row"]
    if life is None:
        return {f: row[f] for f in LIFE.names} if kind in ("create", "undo") else None
    live, own = life["deleted_at"] is None, life["client_id"] == client_id
    gone = {"deleted_at": event["ts"], "deleted_by": event["session_id"], "status": "inactive"}
    if kind == "soft_delete" and live and own:
        return life | gone
    if kind == "delete_source" and live and life["data_source"] == event["name"]:
        return life | gone
    if kind == "rollback_batch" and live:
        return life | gone if life["import_batch_id"] == int(event["name"]) else life
    if kind == "restore" and not live and own:
        return life | {"deleted_at": None, "deleted_by": None, "status": "active"}
    if kind == "merge_sources" and live and life["data_source"] == event["name"]:
        return life | {"data_source": row["data_source"]}
    if kind == "revert":
        return life | {f: row[f] for f in ("source", "domain", "status", "data_source")}
    if (kind == "hard_delete" and own) or kind == "clear":
        return None
    if kind == "purge_batch" and life["import_batch_id"] == int(event["name"]):
        return None
    return life


def _streamed(df: DataFrame, key: list[str], order: list[Column], schema: StructType, start: Callable[[], Callable[[Row], Row | None]]) -> DataFrame:
    """Run a small state machine over the rows of each key in order; ``start`` makes one, which maps a row to an output or None.

    Rows pass one by one, so a key with many of them needs no memory.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, step = None, start()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                now = tuple(row[k] for k in key)
                if now != held:
                    held, step = now, start()
                found = step(row)
                if found is not None:
                    out.append(found)
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return df.repartition(*key).sortWithinPartitions(*key, *order).mapInArrow(run, schema)


def _event(requests: DataFrame, kind: str, row_id: Column, name: Column | None = None, reason: Column | None = None, **row: Column) -> DataFrame:
    """Events of one kind: whose row, by which request, and the name or values that it takes."""
    none = F.lit(None)
    values = image("row") if "row" in row else F.struct(*[(row.get(f.name, none)).cast(f.dataType).alias(f.name) for f in MAPPINGS.fields])
    if "row" in row:
        requests = requests.withColumn("row", row["row"])
    return requests.select(
        row_id.cast("long").alias("id"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        "request_id",
        "session_id",
        "ip",
        F.lit(kind).alias("kind"),
        (none if name is None else name).cast("string").alias("name"),
        (none if reason is None else reason).cast("string").alias("reason"),
        values.alias("row"),
    )


def _reachable(names: DataFrame, moves: DataFrame) -> DataFrame:
    """``start, name``: every name that rows of a source may come to have by merges (``name``, ``to_name``).

    Each round doubles the length of the chains followed.
    """
    moves = moves.where("name != to_name").select("name", "to_name").distinct()
    paths = cut_lineage(moves)
    while True:
        longer = paths.select(F.col("name"), F.col("to_name").alias("via")).join(paths.select(F.col("name").alias("via"), "to_name"), "via")
        grown = cut_lineage(paths.union(longer.select("name", "to_name")).where("name != to_name").distinct())
        if grown.count() == paths.count():
            break
        paths = grown
    own = names.select(F.col("name").alias("start"), "name")
    return own.union(names.select(F.col("name").alias("start")).join(paths.select(F.col("name").alias("start"), F.col("to_name").alias("name")), "start"))


def _next_clear(births: DataFrame, clears: DataFrame) -> DataFrame:
    """For each birth of a row (``id``, ``ts``, ``request_id``) the first request after it that clears all mappings."""
    none = F.lit(None)
    request = F.struct(*REQUEST)
    both = births.select("id", "ts", "request_id", none.cast(clears.select(request.alias("c")).schema["c"].dataType).alias("clear")).unionByName(
        clears.select(none.cast("long").alias("id"), F.col("ts").cast("timestamp_ntz").alias("ts"), "request_id", request.alias("clear"))
    )
    placed = rank_within(both.withColumn("all", F.lit(0)), [F.col("ts"), F.col("request_id"), F.col("id")], name="seq")
    placed = previous_value(placed.withColumn("back", -F.col("seq")), ["all"], [], "back", F.col("clear"), "next")
    return placed.where(F.col("id").isNotNull() & F.col("next").isNotNull()).select("id", "next.*")


class _Log:
    """The requests of each kind, with what they say; those that name nothing that exists are told apart by their outcome."""

    def __init__(self, tables: Tables, requests: DataFrame, client_id: str):
        logged = edits.logged
        body = F.col("body")
        path = F.col("path")
        mapping = r"\A/api/mappings/[0-9]+\z"
        reason = edits._reason_or(decode_query_value(query_param(path, "changeReason")), F.lit("User deletion"))
        deletes = logged(requests, "DELETE", mapping).withColumn("why", reason)
        permanent = F.coalesce(query_param(path, "permanent"), F.lit("")) == "true"
        self.soft, self.hard = deletes.where(~permanent), deletes.where(permanent)
        self.restores = logged(requests, "POST", r"\A/api/mappings/[0-9]+/restore\z")
        self.updates = logged(requests, "PUT", mapping)
        self.bulk = logged(requests, "PUT", r"\A/api/mappings/bulk\z", whole_path=True)
        self.clears = logged(requests, "DELETE", r"\A/api/sources/sample\z")

        segment = F.regexp_extract(path_only(path), r"\A/api/sources/([^/]*)\z", 1)
        named = logged(requests, "DELETE", r"\A/api/sources/[^/]*\z").where(segment != "sample").withColumn("name", decode_path_segment(segment))
        self.source_deletes = named.withColumn("valid", F.col("name").startswith("import_"))
        final = F.when(~edits._empty(body.new_source_name), body.new_source_name).otherwise(body.target_source)
        merged = (F.coalesce(F.size(body.sources_to_merge), F.lit(0)) >= 2) & ~edits._empty(final)
        self.merges = logged(requests, "POST", r"\A/api/sources/merge\z").withColumns(
            {"to_name": final, "valid": F.coalesce(merged, F.lit(False)), "why": F.concat(F.lit("Merge sources: "), F.array_join(body.sources_to_merge, ", "))}
        )

        entries = edits._rollback_requests(requests, tables.audit_log).withColumn(
            "why", F.concat(F.lit("Rollback to audit #"), F.col("path_id").cast("string"))
        )
        known = F.coalesce(F.col("_table") == "mappings", F.lit(False))
        self.undos = entries.where(known & (F.col("_action") == "DELETE"))
        self.reverts = entries.where(~(known & (F.col("_action") == "DELETE"))).withColumn(
            "valid", F.when(F.col("_entry").isNotNull(), known & (F.col("_action") == "UPDATE"))
        )

        batches = tables.import_batches.select(F.col("id").alias("path_id"), F.col("deleted_at").isNull().alias("_live")).withColumn("_known", F.lit(True))
        why = F.concat(F.lit("Rollback import batch "), F.col("path_id").cast("string"))
        drops = logged(requests, "DELETE", r"\A/api/import/batch/[0-9]+\z").join(batches, "path_id", "left").withColumn("why", why)
        forever = query_param(path, "permanent").isNotNull()
        self.purges = edits.first_eligible(drops.where(forever), ["path_id"], F.col("_known").isNotNull(), "_hit")
        ended = self.purges.where("_hit").select("path_id", F.col("order").alias("_ended"))
        open_still = F.coalesce(F.col("_live"), F.lit(False)) & (F.col("_ended").isNull() | (F.col("order") < F.col("_ended")))
        self.rollbacks = edits.first_eligible(drops.where(~forever).join(ended, "path_id", "left"), ["path_id"], open_still, "_hit")

        create = edits.logged(requests, "POST", r"\A/api/mappings\z", whole_path=True).withColumns(
            {
                "source": body.source,
                "domain": body.domain,
                "status": F.coalesce(body.status, F.lit(rules.DEFAULT_STATUS)),
                "data_source": F.coalesce(body.data_source, F.lit(rules.DEFAULT_DATA_SOURCE)),
            }
        )
        self.creates = create.withColumn("valid", ~edits.invalid_create())


def _life_events(tables: Tables, log: _Log, client_id: str) -> DataFrame:
    """Everything that may start, end or move a row's life, as events of that row; creations have new ids."""
    by_id = F.col("path_id")
    old = F.col("_old")
    kept = {f: old[f] for f in ("source", "target", "domain", "created_at", "created_by")}
    defaults = {"client_id": rules.DEFAULT_CLIENT, "status": rules.DEFAULT_STATUS, "data_source": rules.DEFAULT_DATA_SOURCE}
    kept |= {f: edits._reason_or(old[f], F.lit(v)) for f, v in defaults.items()}
    kept |= {"id": F.col("_record"), "updated_at": F.col("ts"), "updated_by": F.col("session_id")}
    own = cut_lineage(
        reduce(
            DataFrame.unionByName,
            [
                _event(log.undos, "undo", F.col("_record"), reason=F.col("why"), **kept),
                _event(log.reverts.where("valid"), "revert", F.col("_record"), reason=F.col("why"), row=old),
                _event(log.soft, "soft_delete", by_id, reason=F.col("why")),
                _event(log.hard, "hard_delete", by_id, reason=F.col("why")),
                _event(log.restores, "restore", by_id, reason=F.lit("Restore deleted mapping")),
            ],
        )
    )
    named = own.select("id").union(log.updates.select("path_id")).union(log.bulk.select(F.explode("body.ids")))
    base = max(high_water(tables.mappings, "id"), high_water(tables.audit_log, "record_id"), named.agg(F.max("id")).first()[0] or 0)
    numbered = rank_within(log.creates.where("valid"), [F.col("ts"), F.col("request_id")], name="_n")
    made = {
        "id": F.col("_n") + base, "client_id": F.lit(client_id), "source": F.col("source"), "target": F.nullif(F.col("body.target"), F.lit("")),
        "domain": F.col("domain"), "status": F.col("status"), "data_source": F.col("data_source"),
        "created_at": F.col("ts"), "updated_at": F.col("ts"), "created_by": F.col("session_id"), "updated_by": F.col("session_id"),
    }
    creates = cut_lineage(_event(numbered, "create", F.col("_n") + base, reason=F.col("body.change_reason"), **made))
    stored = tables.mappings.select("id", "data_source", "import_batch_id")
    given = creates.unionByName(own.where(F.col("kind").isin("undo", "revert")))

    listed = log.merges.where("valid").select("*", F.explode(F.array_distinct("body.sources_to_merge")).alias("name"))
    whole = _event(listed, "merge_sources", F.lit(None), F.col("name"), F.col("why"), data_source=F.col("to_name")).unionByName(
        _event(log.source_deletes.where("valid"), "delete_source", F.lit(None), F.col("name"), F.concat(F.lit("Delete data source: "), F.col("name")))
    )
    sources = stored.select("id", "data_source").union(given.select("id", "row.data_source")).where("data_source IS NOT NULL").distinct()
    names = sources.select(F.col("data_source").alias("name")).distinct()
    moves = whole.where("kind = 'merge_sources'").select("name", F.col("row.data_source").alias("to_name"))
    started = _reachable(names, moves).join(whole.drop("id"), "name").withColumnRenamed("start", "data_source")
    by_source = started.join(sources, "data_source").drop("data_source").dropDuplicates(["id", "request_id", "name"])

    hits = _event(log.rollbacks.where("_hit"), "rollback_batch", F.lit(None), by_id, F.col("why")).unionByName(
        _event(log.purges.where("_hit"), "purge_batch", F.lit(None), by_id, F.col("why"))
    )
    by_batch = hits.drop("id").join(stored.select("id", F.col("import_batch_id").cast("string").alias("name")), "name")

    births = stored.select("id", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("request_id")).unionByName(
        given.where("kind != 'revert'").select("id", "ts", "request_id")
    )
    if log.clears.isEmpty():
        births = births.limit(0)
    cleared = _event(_next_clear(births, log.clears).withColumnRenamed("id", "of"), "clear", F.col("of"), reason=F.lit("Clear all data"))
    columns = creates.columns
    return reduce(DataFrame.unionByName, [creates, own, by_source.select(columns), by_batch.select(columns), cleared.distinct()])


def _lives(tables: Tables, events: DataFrame, client_id: str) -> DataFrame:
    """The events that apply, in each row's order, with its state before and after; stored rows have one without a request."""
    stored = tables.mappings.join(events.select("id").distinct(), "id", "left_semi")
    none = F.lit(None)
    first = stored.withColumns({"ts": none, "request_id": none, "session_id": none, "ip": none}).select("id", "ts", "request_id", "session_id", "ip", image().alias("row"))
    rows = _event(first, "stored", F.col("id"), row=F.col("row"))
    schema = StructType.fromDDL(_EVENT).add("before", LIFE).add("after", LIFE)

    def start() -> Callable[[Row], Row | None]:
        life: Row | None = None
        served = None

        def step(event: Row) -> Row | None:
            nonlocal life, served
            before = life
            if served is not None and event["request_id"] == served:
                return None  # a merge may list the name that it gives
            life = {f: event["row"][f] for f in LIFE.names} if event["kind"] == "stored" else _next_life(before, event, client_id)
            if life is before:
                return None
            served = event["request_id"]
            return event | {"before": before, "after": life}

        return step

    order = [F.asc_nulls_first("ts"), F.asc_nulls_first("request_id"), F.col("name")]
    return _streamed(rows.unionByName(events), ["id"], order, schema, start)


def _refused_creates(tables: Tables, lives: DataFrame, client_id: str) -> DataFrame:
    """``id`` of the rows that must not be created, as their business key is taken at that moment.

    Per key, stored rows that come and go are counted, and of the rows
    created at most one lives at a time.
    """
    order = F.struct("ts", "request_id")
    made = lives.where("kind = 'create'").select("id", F.col("after.source").alias("source"), F.col("after.domain").alias("domain"), "ts", "request_id")
    ends = lives.where("before.deleted_at IS NULL AND before IS NOT NULL AND (after IS NULL OR after.deleted_at IS NOT NULL)")
    ends = ends.groupBy("id").agg(F.min(order).alias("end"))
    created = made.join(ends, "id", "left").select("source", "domain", "ts", "request_id", "id", F.lit(0).alias("step"), "end")
    keys = made.select("source", "domain").distinct()

    def turns(state: str, step: int) -> DataFrame:
        life = F.col(state)
        there = life.isNotNull() & life.deleted_at.isNull() & (life.client_id == client_id)
        return others.where(there).select(
            life.source.alias("source"), life.domain.alias("domain"), "ts", "request_id", "id", F.lit(step).alias("step"), F.lit(None).cast("struct<ts: timestamp_ntz, request_id: bigint>").alias("end")
        )

    others = lives.join(made.select("id"), "id", "left_anti")
    quiet = tables.mappings.join(lives.select("id").distinct(), "id", "left_anti").where((F.col("client_id") == client_id) & F.col("deleted_at").isNull())
    quiet = quiet.select("source", "domain", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("long").alias("request_id"), "id", F.lit(1).alias("step"), F.lit(None).cast("struct<ts: timestamp_ntz, request_id: bigint>").alias("end"))
    taken = turns("after", 1).unionByName(turns("before", -1)).unionByName(quiet).join(keys, ["source", "domain"], "left_semi")

    def start() -> Callable[[Row], Row | None]:
        holders, until = 0, None

        def step(row: Row) -> Row | None:
            nonlocal holders, until
            holders += row["step"]
            if row["step"]:
                return None
            now = (row["ts"], row["request_id"])
            if holders or (until is not None and now < until):
                return {"id": row["id"]}
            until = (row["end"]["ts"], row["end"]["request_id"]) if row["end"] else (type(row["ts"]).max, 0)
            return None

        return step

    return _streamed(
        created.unionByName(taken), ["source", "domain"], [F.asc_nulls_first("ts"), F.asc_nulls_first("request_id")], StructType.fromDDL("id long"), start
    )


def _target_edits(log: _Log, lives: DataFrame, tables: Tables, client_id: str) -> tuple[DataFrame, DataFrame]:
    """Target edits of single rows and of lists of rows, each with the row's state at that moment and its ``verdict``."""
    n = F.coalesce(F.size("body.ids"), F.lit(0)).cast("string")
    single = log.updates.select(*REQUEST, F.col("path_id").alias("id"), F.lit("update").alias("kind"), F.col("body.target").alias("target"), edits._reason_or(F.col("body.change_reason"), F.lit(None)).alias("reason"))
    many = log.bulk.select(
        *REQUEST, F.explode(F.array_distinct("body.ids")).alias("id"), F.lit("bulk_update").alias("kind"), F.col("body.target").alias("target"),
        edits._reason_or(F.col("body.change_reason"), F.concat(F.lit("Bulk update of "), n, F.lit(" mappings"))).alias("reason"),
    )
    asked = single.unionByName(many).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    state = F.struct(F.col("after").alias("life"))
    marks = lives.where("kind != 'stored'").select("id", "ts", "request_id", state.alias("state"))
    both = asked.withColumn("state", F.lit(None).cast(marks.schema["state"].dataType)).unionByName(marks, allowMissingColumns=True)
    placed = previous_value(rank_within(both, [F.col("ts"), F.col("request_id"), F.col("id")], name="seq"), ["id"], [], "seq", F.col("state"), "last")
    stored = tables.mappings.select("id", F.struct(*LIFE.names).alias("_life"))
    placed = placed.where("kind IS NOT NULL").join(stored, "id", "left")
    life = F.when(F.col("last").isNotNull(), F.col("last.life")).otherwise(F.col("_life"))
    placed = placed.withColumn("life", life).drop("state", "last", "_life", "seq")
    here = F.coalesce(F.col("life").isNotNull() & F.col("life.deleted_at").isNull() & (F.col("life.client_id") == client_id), F.lit(False))
    wrong = target_error(F.col("life.domain"), F.col("target")).isNotNull()
    checked = cut_lineage(placed.withColumn("verdict", F.when(~here, F.lit("not_found")).when(wrong, F.lit("invalid")).otherwise(F.lit("updated"))))
    bad = checked.where("kind = 'bulk_update' AND verdict = 'invalid'").select("request_id").distinct()
    return checked, checked.where("verdict = 'updated'").join(bad, "request_id", "left_anti")


def _changes(lives: DataFrame, edited: DataFrame, tables: Tables) -> DataFrame:
    """All changes in log order with full row images before and after (null where the row is not there)."""
    sets_target = F.col("kind").isin("create", "undo", "revert")
    stamps = sets_target | F.col("kind").isin("soft_delete", "restore", "merge_sources")
    mine = lives.where("kind != 'stored'").select(
        "id", *REQUEST, "kind", "reason", "before", "after",
        F.when(sets_target, F.struct(F.col("row.target").alias("value"))).alias("aim"),
        F.when(stamps, F.struct(F.col("ts").alias("at"), F.col("session_id").alias("by"))).alias("stamp"),
    )
    theirs = edited.select(
        "id", *REQUEST, "kind", "reason", F.col("life").alias("before"), F.col("life").alias("after"),
        F.struct(F.col("target").alias("value")).alias("aim"), F.struct(F.col("ts").alias("at"), F.col("session_id").alias("by")).alias("stamp"),
    )
    seq = rank_within(mine.unionByName(theirs), [F.col("ts"), F.col("request_id"), F.col("id")], name="seq")
    seq = previous_value(seq, ["id"], [], "seq", F.col("aim"), "last_aim")
    seq = previous_value(seq, ["id"], [], "seq", F.col("stamp"), "last_stamp")
    stored = tables.mappings.select("id", F.struct(F.col("target").alias("value")).alias("_aim"), F.struct(F.col("updated_at").alias("at"), F.col("updated_by").alias("by")).alias("_stamp"))
    seq = seq.join(stored, "id", "left")
    aim, stamp = F.coalesce("last_aim", "_aim"), F.coalesce("last_stamp", "_stamp")

    def full(life: str, aim: Column, stamp: Column) -> Column:
        loose = {"target": aim.value, "updated_at": stamp.at, "updated_by": stamp.by}
        return F.when(F.col(life).isNotNull(), F.struct(*[loose.get(f, F.col(f"{life}.{f}")).cast(MAPPINGS[f].dataType).alias(f) for f in MAPPING_COLUMNS]))

    return seq.select(
        "id", *REQUEST, "kind", "reason", "seq",
        full("before", aim, stamp).alias("old_values"),
        full("after", F.coalesce("aim", aim), F.coalesce("stamp", stamp)).alias("new_values"),
    )


def _outcomes(log: _Log, done: DataFrame, refused: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per request: what became of it and how many rows it changed."""
    counts = done.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    wrong = checked.where("verdict = 'invalid'").select("request_id").distinct().withColumn("wrong", F.lit(True))
    no, yes = F.lit(False), F.lit(True)

    def kind(requests: DataFrame, name: str, valid: Column = yes, found: Column = no, missing: str = "not_found") -> DataFrame:
        """``valid`` requests with ``found`` succeed even if they change no row."""
        return requests.select("request_id", F.lit(name).alias("kind"), valid.alias("valid"), found.alias("found"), F.lit(missing).alias("missing"))

    ids = F.coalesce(F.size("body.ids") > 0, no)
    valid, hit = F.col("valid"), F.col("_hit")
    asked = reduce(
        DataFrame.unionByName,
        [
            kind(log.creates, "create", valid, missing="conflict"),
            kind(log.updates, "update"),
            kind(log.bulk, "bulk_update", ids, yes),
            kind(log.soft, "soft_delete"),
            kind(log.hard, "hard_delete"),
            kind(log.restores, "restore"),
            kind(log.undos, "undo", missing="conflict"),
            kind(log.reverts, "revert", F.coalesce(valid, yes)),
            kind(log.source_deletes, "delete_source", F.coalesce(valid, no), yes),
            kind(log.merges, "merge_sources", valid, yes),
            kind(log.rollbacks, "rollback_batch", found=hit),
            kind(log.purges, "purge_batch", found=hit),
            kind(log.clears, "clear", found=yes),
        ],
    )
    rows = F.coalesce("rows", F.lit(0))
    outcome = (
        F.when(~F.col("valid") | F.coalesce("wrong", no), "invalid").when((rows > 0) | F.col("found"), "applied").otherwise(F.col("missing"))
    )
    joined = asked.join(counts, "request_id", "left").join(wrong, "request_id", "left")
    return joined.select("request_id", "kind", outcome.alias("outcome"), rows.cast("long").alias("rows"))


def apply_mapping_edits(tables: Tables, requests: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> edits.Edit:
    """Replay the logged edits of all kinds in the order they came, each seeing what the earlier ones left.

    The result has one row per request: ``request_id, kind, outcome, rows``.
    The outcome is ``applied``, ``invalid``, ``not_found`` or ``conflict``, and
    ``rows`` counts the mappings changed.  Imports are not part of it, as the
    log does not hold their files, nor are clean-ups of the audit log.
    Rollbacks refer to the stored audit rows.
    """
    log = _Log(tables, requests, client_id)
    events = cut_lineage(_life_events(tables, log, client_id))
    lives = cut_lineage(_lives(tables, events, client_id))
    refused = cut_lineage(_refused_creates(tables, lives, client_id))
    lives = lives.join(refused, "id", "left_anti")
    checked, edited = _target_edits(log, lives, tables, client_id)
    done = cut_lineage(_changes(lives, edited, tables))

    def build() -> tuple[Tables, DataFrame]:
        last = done.groupBy("id").agg(F.max_by(F.struct("new_values"), "seq").alias("last"))
        changed = last.where("last.new_values IS NOT NULL").select("last.new_values.*")
        mappings = tables.mappings.join(last, "id", "left_anti").select(*MAPPING_COLUMNS).unionByName(changed.select(*MAPPING_COLUMNS))
        removed = done.where("new_values IS NULL").select(F.col("id").alias("mapping_id")).distinct()
        purged = log.purges.where("_hit").select(F.col("path_id").alias("id"))
        links = tables.import_batch_mappings.join(removed, "mapping_id", "left_anti")
        links = links.join(purged.withColumnRenamed("id", "import_batch_id"), "import_batch_id", "left_anti")
        marks = log.rollbacks.where("_hit").select(F.col("path_id").alias("id"), F.col("ts").cast("timestamp_ntz").alias("_at"), F.col("session_id").alias("_by"))
        marked = F.col("_at").isNotNull()
        batches = tables.import_batches.join(purged, "id", "left_anti").join(marks, "id", "left").withColumns(
            {
                "status": F.when(marked, F.lit("rolled_back")).otherwise(F.col("status")),
                "deleted_at": F.coalesce("_at", "deleted_at"),
                "deleted_by": F.when(marked, F.col("_by")).otherwise(F.col("deleted_by")),
            }
        )
        action = F.when(F.col("old_values").isNull(), "INSERT").when(F.col("new_values").isNull(), "DELETE").otherwise("UPDATE")
        rows = done.select(
            action.alias("action"), "old_values", "new_values", "session_id", F.col("ip").alias("ip_address"), F.col("reason").alias("change_reason"),
            F.lit(None).cast("long").alias("import_batch_id"), F.col("ts").alias("created_at"), F.col("request_id").alias("_rid"),
        )
        audit = edits.number_audit(rows, tables)
        nxt = tables.replace(
            mappings=edits.without_batches(mappings, purged),
            import_batches=batches.select(*tables.import_batches.columns),
            import_batch_mappings=links.select(*tables.import_batch_mappings.columns),
            audit_log=edits.without_batches(tables.audit_log, purged).unionByName(audit),
        )
        return nxt, audit

    return edits.Edit(_outcomes(log, done, refused, checked), build, rewrites_audit=True)
