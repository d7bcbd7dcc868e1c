"""Streaming jobs: imports as files land, sessions from the request stream, daily audit counts and a replica.

All four read folders of Parquet files as streams (files land there over
time), process each micro-batch with ``foreachBatch`` and keep their own
state in versioned outputs (see ``versions``).  The Structured Streaming
checkpoint records which files each micro-batch took, so a restart resumes
where the last committed micro-batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from xwalk.functions.clients import client_agent, client_ip
from xwalk.operators import imports
from xwalk.operators.sessions import SESSION_IDLE_DAYS
from xwalk.session import cut_lineage
from xwalk.sources import schemas
from xwalk.operators.ordering import clear_references, join_null_safe
from xwalk.sources.tables import Tables, load_table
from xwalk.streaming import versions
from xwalk.functions.times import wall_time


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _read(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ---------------------------------------------------------------- imports


_APPENDED = ("audit_log", "import_batch_mappings", "import_batches")


#: A landed file's manifest: what is known of the file, and how many records it has.
MANIFESTS = StructType([*schemas.IMPORT_FILES.fields, StructField("records", LongType())])


def _epoch_folders(spark: SparkSession, out_root: str, before: int | None = None) -> list[str]:
    """Epochs that imported files; others only took in what still waits."""
    return versions.holding(spark, out_root, "imports", before)


def _appended(spark: SparkSession, store_root: str, folders: list[str], name: str) -> DataFrame:
    """A table as the store holds it plus the rows every committed epoch added."""
    base = load_table(spark, store_root, name)
    added = [f"{f}/{name}_added.parquet" for f in folders]
    if not added:
        return base
    return base.unionByName(spark.read.schema(schemas.ALL_TABLES[name]).parquet(*added))


def import_state(spark: SparkSession, out_root: str, store_root: str, before: int | None = None) -> Tables:
    """The crosswalk tables after the committed epochs of an import stream (below ``before`` when given).

    Mappings come from the newest epoch (imports update rows); the audit
    log, links and batches are the store's rows plus each epoch's additions,
    so no epoch rewrites those growing tables.
    """
    folders = _epoch_folders(spark, out_root, before)
    mappings_root = folders[-1] if folders else store_root
    return Tables(
        mappings=load_table(spark, mappings_root, "mappings"),
        targets=load_table(spark, store_root, "targets"),
        user_sessions=load_table(spark, store_root, "user_sessions"),
        **{name: _appended(spark, store_root, folders, name) for name in _APPENDED},
    )


def split_ready(files: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Manifests whose files can be imported now, and those that wait.

    A file waits until all of its records are there, and as imports build on
    one another, so do the files that were received after it.
    """
    there = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("_there"))
    counted = files.join(there, "file_id", "left").withColumn("_short", F.coalesce("_there", F.lit(0)) < F.coalesce("records", F.lit(0)))
    place = F.struct("received_at", "file_id")
    first = counted.where("_short").agg(F.min(place).alias("first")).first()["first"]
    counted = counted.select(*files.columns)
    if first is None:
        return counted, counted.limit(0)
    before = place < F.struct(wall_time(first["received_at"]).alias("received_at"), F.lit(first["file_id"]).alias("file_id"))
    return counted.where(before), counted.where(~before)


def stream_import(
    spark: SparkSession,
    files_inbox: str,
    records_inbox: str,
    store_root: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Import landed CSV files, each as its own batch, once their manifest and all of their records have come.

    Both inboxes are streams: ``files_inbox`` receives manifests (``MANIFESTS``),
    ``records_inbox`` rows of ``import_records``, in any order and any number of
    parts.  What cannot be imported yet is kept with the micro-batch's epoch
    and taken up by the next one.  An epoch with complete files imports them in
    arrival order against the state the earlier ones left; it writes the next
    mappings table, the audit rows, links and batch rows added, the per-file
    results and the id high-water marks, which save the next import a scan of
    the growing tables.  A manifest or record that comes twice counts once.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if versions.is_done(spark, out_root, epoch):
            return
        waiting = versions.latest_with(spark, out_root, "waiting_files", epoch)
        folders = _epoch_folders(spark, out_root, epoch)
        files, records = (batch.where(F.col(c).isNotNull()).select(f"{c}.*") for c in ("manifest", "record"))
        if waiting:
            files = files.unionByName(spark.read.schema(MANIFESTS).parquet(f"{waiting}/waiting_files.parquet"))
            records = records.unionByName(spark.read.schema(schemas.IMPORT_RECORDS).parquet(f"{waiting}/waiting_records.parquet"))
        if folders:
            done = spark.read.parquet(*[f"{f}/taken.parquet" for f in folders])
            files, records = files.join(done, "file_id", "left_anti"), records.join(done, "file_id", "left_anti")
        files = cut_lineage(files.dropDuplicates(["file_id"]))
        records = cut_lineage(records.dropDuplicates(["file_id", "record_no"]))
        ready, rest = split_ready(files, records)
        taken = cut_lineage(ready.select("file_id"))
        folder = versions.new_attempt(out_root, epoch)
        frames = {"waiting_files": rest, "waiting_records": records.join(taken, "file_id", "left_anti")}
        if not taken.isEmpty():
            marks = spark.read.parquet(f"{folders[-1]}/marks.parquet").first().asDict() if folders else None
            own = cut_lineage(records.join(taken, "file_id", "left_semi"))
            result = imports.import_mappings(import_state(spark, out_root, store_root, epoch), ready.drop("records"), own, marks=marks)
            batches = versions.store(folder, "imports", result.batches)
            frames |= {
                "mappings": result.next_mappings,
                "audit_log_added": result.audit,
                "import_batch_mappings_added": result.new_links,
                "import_batches_added": imports.batch_rows(batches),
                "taken": taken,
                "marks": spark.createDataFrame([result.next_marks()], "batch long, mapping long, audit long, link long"),
            }
        versions.write_epoch(spark, out_root, epoch, frames, folder)

    manifests = _read(spark, files_inbox, MANIFESTS, max_files_per_trigger).select(F.struct("*").alias("manifest"))
    parts = _read(spark, records_inbox, schemas.IMPORT_RECORDS, max_files_per_trigger).select(F.struct("*").alias("record"))
    return _start(manifests.unionByName(parts, allowMissingColumns=True), handle, checkpoint, trigger or {"availableNow": True})


def imported_files(spark: SparkSession, out_root: str) -> DataFrame:
    """Per-file results of every import the stream has committed."""
    folders = _epoch_folders(spark, out_root)
    if not folders:
        raise FileNotFoundError(f"no committed import under {out_root}")
    return spark.read.parquet(*[f"{f}/imports.parquet" for f in folders])


# ---------------------------------------------------------------- sessions


_DAY_SCHEMA = "session_id string, day date, first_ts timestamp_ntz, last_ts timestamp_ntz, first_key struct<ts:timestamp_ntz,rid:bigint>, first_client struct<ip:string,agent:string>"


def request_activity(requests: DataFrame) -> DataFrame:
    """Day summaries of requests: first and last time and the first request's client, per session and day."""
    client = F.struct(
        client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr")).alias("ip"),
        client_agent(F.col("user_agent")).alias("agent"),
    )
    points = requests.select("session_id", "ts", F.col("request_id").alias("rid"), client.alias("client"))
    return _days(points)


def _days(points: DataFrame) -> DataFrame:
    key = F.struct(F.col("ts"), F.col("rid"))
    return points.groupBy("session_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(key).alias("first_key"),
        F.min_by("client", key).alias("first_client"),
    )


def merge_days(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two sets of day summaries; idempotent, so repeated rows change nothing."""
    both = a.unionByName(b)
    return both.groupBy("session_id", "day").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_key").alias("first_key"),
        F.min_by("first_client", F.col("first_key")).alias("first_client"),
    )


def sessions_from_days(
    days: DataFrame, stored: DataFrame, newest_request: dt.datetime | None, idle_days: int = SESSION_IDLE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Current sessions from the requests' day summaries and the stored sessions, and the sessions that have expired.

    A stored session is active from ``created_at`` to ``last_activity``; with
    one of them null, at the other, and with both null, just before its first
    request.  More than ``idle_days`` without activity end a session.  The
    last stretch counts: if it holds the stored session, that one's start and
    client stay; else they are those of the stretch's first request.  A
    session whose last activity is more than ``idle_days`` before the newest
    request has expired; one without any time never does.  The window runs
    over one row per active day of a session, which stays small however many
    requests a session sends.  Both results select from one materialised table.
    """
    session = Window.partitionBy("session_id")
    requested = days.select(
        "session_id", "first_ts", "last_ts", F.struct(F.col("first_ts").alias("at"), F.col("first_client.ip"), F.col("first_client.agent")).alias("request")
    )
    kept = stored.select(
        "session_id",
        F.least("created_at", "last_activity").alias("first_ts"),
        F.greatest("created_at", "last_activity").alias("last_ts"),
        F.struct(F.col("created_at").alias("at"), F.col("ip_address").alias("ip"), F.col("user_agent").alias("agent")).alias("stored"),
        F.col("last_activity").alias("stored_last"),
    )
    spans = requested.unionByName(kept, allowMissingColumns=True).withColumn("first_ts", F.coalesce("first_ts", F.min("first_ts").over(session)))
    spans = spans.withColumn("last_ts", F.coalesce("last_ts", "first_ts"))
    order = session.orderBy("first_ts", F.col("stored").isNull())
    before = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.coalesce(F.col("first_ts") > before + F.make_dt_interval(F.lit(idle_days)), F.lit(False)).cast("int")
    stretches = (
        spans.withColumn("_break", breaks)
        .withColumn("stretch", F.sum("_break").over(order))
        .groupBy("session_id", "stretch")
        .agg(
            F.max("stored").alias("stored"),
            F.min_by("request", F.when(F.col("request").isNotNull(), F.col("first_ts"))).alias("request"),
            F.max(F.when(F.col("request").isNotNull(), F.col("last_ts"))).alias("last_request"),
            F.max("stored_last").alias("stored_last"),
        )
    )
    sessions = stretches.groupBy("session_id").agg(
        F.max_by(F.coalesce("stored", "request"), "stretch").alias("start"),
        F.greatest(F.max("last_request"), F.max("stored_last")).alias("last_activity"),
    )
    sessions = sessions.select(
        "session_id",
        F.col("start.ip").alias("ip_address"),
        F.col("start.agent").alias("user_agent"),
        F.col("start.at").alias("created_at"),
        "last_activity",
    )
    sessions = cut_lineage(sessions)
    if newest_request is None:
        return sessions, sessions.limit(0)
    expired = F.coalesce(F.col("last_activity") < wall_time(newest_request - dt.timedelta(days=idle_days)), F.lit(False))
    return sessions.where(~expired), sessions.where(expired)


def stream_sessions(
    spark: SparkSession,
    requests_inbox: str,
    store_root: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    idle_days: int = SESSION_IDLE_DAYS,
) -> StreamingQuery:
    """Keep the session table current from the request stream and expire idle sessions.

    The state is one summary row per session and active day, so late and
    repeated requests merge exactly, plus the newest request time seen, which
    sets the expiry cutoff; each micro-batch writes the state, the
    session table and the expired session ids.  When new sessions have
    expired, it also writes the audit log and batches with references to
    expired sessions nulled; ``references_root`` finds the newest such copy.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if versions.is_done(spark, out_root, epoch):
            return
        prev = versions.latest(spark, out_root, before=epoch)
        if prev:
            days = spark.read.schema(_DAY_SCHEMA).parquet(f"{prev}/activity.parquet")
            was_expired = spark.read.parquet(f"{prev}/expired.parquet").select("session_id")
            newest = spark.read.parquet(f"{prev}/newest.parquet").first()["newest"]
        else:
            days = spark.createDataFrame([], _DAY_SCHEMA)
            was_expired, newest = None, None
        # Each step reads the stored result of the one before, so the requests are read once.
        recent = cut_lineage(request_activity(batch.where(F.col("ts").isNotNull())))
        batch_newest = recent.agg(F.max("last_ts")).first()[0]
        newest = max([t for t in (newest, batch_newest) if t is not None], default=None)
        folder = versions.new_attempt(out_root, epoch)
        days = versions.store(folder, "activity", merge_days(days, recent))
        sessions, expired = sessions_from_days(days, load_table(spark, store_root, "user_sessions"), newest, idle_days)
        newest_row = spark.createDataFrame([(newest,)], "newest timestamp_ntz")
        frames = {"user_sessions": sessions, "expired": expired, "newest": newest_row}
        newly = expired.select("session_id") if was_expired is None else expired.select("session_id").exceptAll(was_expired)
        if not newly.isEmpty():
            # References are rewritten only when the expired set grew; readers take the
            # newest epoch that holds these tables (see references_root).
            source = versions.latest_with(spark, out_root, "audit_log", before=epoch) or store_root
            for name in ("audit_log", "import_batches"):
                frames[name] = clear_references(load_table(spark, source, name), "session_id", expired.select("session_id"))
        versions.write_epoch(spark, out_root, epoch, frames, folder)

    stream = _read(spark, requests_inbox, schemas.REQUEST_LOG, max_files_per_trigger)
    return _start(stream, handle, checkpoint, trigger or {"availableNow": True})


# ---------------------------------------------------------------- audit


#: Daily totals, each with the epoch that holds the day's counts by session; without one, that is the epoch of the totals.
_DAILY_SCHEMA = "date date, changes bigint, sessions bigint, epoch bigint"


def stream_audit_daily(
    spark: SparkSession,
    audit_inbox: str,
    out_root: str,
    checkpoint: str,
    delay: str = "1 day",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily changes and distinct sessions over the growing audit log.

    The stream counts rows per one-day window and session with a watermark of
    ``delay``: a row later than that behind the newest time already seen may
    be dropped; all others count.  Streaming state is one small count per
    (day, session), spread over partitions by that key, and evicted once the
    watermark passes the day, so a busy day never becomes one large state
    row.  Each micro-batch writes the (day, session) counts of the days it
    touched and the daily totals.  A day's total names the epoch that holds its
    counts, so a micro-batch reads and writes no counts of other days, however
    long the log is.  One without new counts writes nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        epochs = versions.complete_epochs(spark, out_root)
        if epoch in epochs:
            return
        key = ["w", "date", "session_id"]
        # Every reading of the batch runs the stream's state again, so it is read once.
        updated = cut_lineage(batch.select(F.col("window.start").alias("w"), "date", "session_id", "changes"))
        last = max((e for e in epochs if e < epoch), default=None)
        if last is not None and updated.isEmpty():
            return
        days = updated.select("date").distinct()
        pairs, others = updated, None
        if last is not None:
            known = spark.read.schema(_DAILY_SCHEMA).parquet(f"{epochs[last]}/daily.parquet").fillna({"epoch": last})
            others = known.join(days, "date", "left_anti")
            places = known.join(days, "date", "left_semi").select("date", "epoch")
            holders = [f"{epochs[r.epoch]}/pairs.parquet" for r in places.select("epoch").distinct().collect()]
            if holders:
                stored = spark.read.option("basePath", out_root).parquet(*holders).join(places, ["date", "epoch"], "left_semi")
                pairs = join_null_safe(stored.select(*updated.columns), updated.select(*key), key, "left_anti").unionByName(updated)
        folder = versions.new_attempt(out_root, epoch)
        totals = versions.store(folder, "pairs", pairs).groupBy("date").agg(
            F.sum("changes").cast("bigint").alias("changes"),
            F.count_distinct("session_id").cast("bigint").alias("sessions"),
            F.lit(epoch).cast("bigint").alias("epoch"),
        )
        daily = totals if others is None else others.unionByName(totals)
        versions.write_epoch(spark, out_root, epoch, {"daily": daily}, folder)

    # The window on the zoned event time bounds state; the day label comes from
    # the stored wall time, so it is right in any session time zone.
    rows = _read(spark, audit_inbox, schemas.AUDIT_LOG, max_files_per_trigger).where(F.col("created_at").isNotNull())
    rows = rows.withColumn("_event", F.col("created_at").cast("timestamp"))
    agg = (
        rows.withWatermark("_event", delay)
        .groupBy(F.window("_event", "1 day"), F.to_date("created_at").alias("date"), "session_id")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return agg.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()


_REPLICA_FIELDS = ["client_id", "source", "target", "domain", "status", "data_source", "deleted_at", "import_batch_id"]


def replica_changes(audit: DataFrame) -> DataFrame:
    """The latest change per mapping in a set of audit rows (highest id wins), deletions kept as tombstones."""
    rows = audit.where(F.col("table_name") == "mappings")
    return rows.groupBy("record_id").agg(
        F.max_by(F.struct(F.col("id").alias("last_audit_id"), (F.col("action") == "DELETE").alias("deleted"), "new_values"), F.col("id")).alias("_c")
    ).select(
        "record_id",
        F.col("_c.last_audit_id").alias("last_audit_id"),
        F.col("_c.deleted").alias("is_delete"),
        *[F.col(f"_c.new_values.{c}").alias(c) for c in _REPLICA_FIELDS],
    )


def stream_audit_replica(
    spark: SparkSession,
    audit_inbox: str,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain a replica of the mappings table from the audit log read as a change stream.

    Each micro-batch writes only the latest change per mapping among its own
    rows (deletions kept as tombstones), so its cost follows the batch, not
    the replica.  The replica is the change with the highest audit id per
    mapping across all committed epochs, so only id order matters and a
    replayed micro-batch changes nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if versions.is_done(spark, out_root, epoch):
            return
        versions.write_epoch(spark, out_root, epoch, {"changes": replica_changes(batch)})

    stream = _read(spark, audit_inbox, schemas.AUDIT_LOG, max_files_per_trigger)
    return _start(stream, handle, checkpoint, trigger or {"availableNow": True})


def read_replica(spark: SparkSession, out_root: str) -> DataFrame:
    """The replica's live rows: per mapping, the committed change with the highest audit id, unless a deletion.

    An aggregate with map-side partial ``max_by``, so a mapping changed in
    many epochs costs one partial row per task.
    """
    folders = versions.holding(spark, out_root, "changes")
    changes = spark.read.parquet(*[f"{f}/changes.parquet" for f in folders])
    latest = changes.groupBy("record_id").agg(
        F.max_by(F.struct(*[c for c in changes.columns if c != "record_id"]), F.col("last_audit_id")).alias("_c")
    ).select("record_id", "_c.*")
    return latest.where(~F.col("is_delete")).select("record_id", "last_audit_id", *_REPLICA_FIELDS)


def read_daily(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{versions.latest(spark, out_root)}/daily.parquet").select("date", "changes", "sessions")


def references_root(spark: SparkSession, out_root: str, store_root: str) -> str:
    """Root holding the newest audit log and batches of a session stream (the store's if none was rewritten)."""
    return versions.latest_with(spark, out_root, "audit_log") or store_root


def read_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{versions.latest(spark, out_root)}/user_sessions.parquet")


def read_tables(spark: SparkSession, out_root: str, store_root: str) -> Tables:
    """The crosswalk tables after every committed epoch of an import stream."""
    return import_state(spark, out_root, store_root)
