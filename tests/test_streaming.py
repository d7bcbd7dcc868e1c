"""Streams equal their batch twins, also when stopped and restarted from the checkpoint midway."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from xwalk.functions.clients import client_agent, client_ip
from xwalk.operators import imports
from xwalk.sources import schemas
from xwalk.sources.tables import load_table, load_tables
from xwalk.streaming import jobs


def land(df, order_col, inbox, first, last, chunks=4):
    """Append chunks ``first``..``last - 1`` of ``df`` (split by ``order_col``) to ``inbox``, in order."""
    keyed = df.withColumn("_k", F.col(order_col).cast("timestamp").cast("double") if order_col in ("received_at", "ts") else F.col(order_col).cast("double"))
    bounds = keyed.approxQuantile("_k", [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None, *bounds, None]
    for i in range(first, last):
        part = keyed
        if edges[i] is not None:
            part = part.where(F.col("_k") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_k") <= edges[i + 1])
        part.drop("_k").coalesce(1).write.mode("append").parquet(inbox)


def count_reads(spark, monkeypatch, column):
    """A counter of the landed rows with ``column``, raised each time that a stream reads one."""
    reads, read = spark.sparkContext.accumulator(0), jobs._read

    @F.udf("long")
    def seen(value):
        reads.add(1)
        return value

    def counted(*args):
        stream = read(*args)
        return stream.withColumn(column, seen(column)) if column in stream.columns else stream

    monkeypatch.setattr(jobs, "_read", counted)
    return reads


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def _run_in_two_parts(spark, df, order_col, start_stream):
    base = tempfile.mkdtemp(prefix="xwalk-stream-")
    inbox, out, ckpt = f"{base}/inbox", f"{base}/out", f"{base}/ckpt"
    land(df, order_col, inbox, 0, 2)
    start_stream(inbox, out, ckpt).awaitTermination()
    land(df, order_col, inbox, 2, 4)
    start_stream(inbox, out, ckpt).awaitTermination()
    return out


def test_replica_equals_latest_change(spark, root):
    audit = load_table(spark, root, "audit_log")
    out = _run_in_two_parts(
        spark, audit, "id", lambda i, o, c: jobs.stream_audit_replica(spark, i, o, c, max_files_per_trigger=1)
    )
    got = {r.record_id: (r.last_audit_id, r.target, r.status) for r in jobs.read_replica(spark, out).collect()}
    want = {}
    for r in audit.where("table_name = 'mappings'").orderBy("id").collect():
        want[r.record_id] = None if r.action == "DELETE" else (r.id, r.new_values.target, r.new_values.status)
    assert got == {k: v for k, v in want.items() if v is not None}


def test_daily_equals_batch_counts(spark, root):
    audit = load_table(spark, root, "audit_log")
    out = _run_in_two_parts(
        spark, audit, "id", lambda i, o, c: jobs.stream_audit_daily(spark, i, o, c, max_files_per_trigger=1)
    )
    got = {r.date: (r.changes, r.sessions) for r in jobs.read_daily(spark, out).collect()}
    want = {
        r.date: (r.changes, r.sessions)
        for r in audit.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("session_id").alias("sessions"))
        .collect()
    }
    assert got == want


def test_daily_reads_and_writes_touched_days_only(spark):
    """Made-up changes: a day that goes on in the next run, changes without a session or a time, and results without epochs."""
    base = tempfile.mkdtemp(prefix="xwalk-stream-")
    runs = [
        [(1, "a"), (1, "a"), (2, "a"), (2, None), (None, "a")],
        [(2, "a"), (2, "b"), (3, None)],
        [(3, "c"), (2, "d"), (4, "c")],
    ]
    out, sent = f"{base}/out", []
    for n, run in enumerate(runs):
        rows = spark.createDataFrame(
            [(k, d and dt.datetime(2024, 1, d, 12), s) for k, (d, s) in enumerate(run)], "id long, created_at timestamp_ntz, session_id string"
        )
        rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.AUDIT_LOG.fields if f.name not in rows.columns]
        rows.select("*", *rest).select(schemas.AUDIT_LOG.names).write.mode("append").parquet(f"{base}/inbox")
        jobs.stream_audit_daily(spark, f"{base}/inbox", out, f"{base}/checkpoint").awaitTermination()
        sent += [x for x in run if x[0]]
        got = {r.date.day: (r.changes, r.sessions) for r in jobs.read_daily(spark, out).collect()}
        assert got == {d: (sum(x == d for x, _ in sent), len({s for x, s in sent if x == d and s})) for d, _ in sent}
        last = jobs.versions.latest(spark, out)
        pairs = spark.read.parquet(f"{last}/pairs.parquet")
        assert {r.date.day for r in pairs.select("date").collect()} == {d for d, _ in run if d}
        assert len(jobs.versions.complete_epochs(spark, out)) == n + 1, "no epoch without new counts"
        if n == 0:  # go on from totals that do not name their epoch
            out = f"{base}/earlier"
            jobs.versions.write_epoch(spark, out, 0, {"pairs": pairs, "daily": spark.read.parquet(f"{last}/daily.parquet").drop("epoch")})


def _session_model(stored, requests, idle=dt.timedelta(days=30)):
    """Sessions as a sequential tracker keeps them; expiry is measured from the newest request in the log."""
    newest = max(r["ts"] for r in requests)
    kept = {s["session_id"]: s for s in stored}
    sent = {}
    for r in sorted(requests, key=lambda r: (r["ts"], r["request_id"])):
        sent.setdefault(r["session_id"], []).append(r)
    out = {}
    for sid in kept.keys() | sent.keys():
        own, log = kept.get(sid), sent.get(sid, [])
        spans = [(r["ts"], 1, r["ts"], r) for r in log]
        if own:
            times = [t for t in (own["created_at"], own["last_activity"]) if t is not None] or [r["ts"] for r in log[:1]]
            if not times:
                out[sid] = (own["ip_address"], own["user_agent"], None, None)
                continue
            spans.append((min(times), 0, max(times), None))
        spans.sort(key=lambda x: x[:2])
        stretch, end = [], None
        for first, _, last, r in spans:
            if end is not None and first - end > idle:
                stretch = []
            stretch.append(r)
            end = last if end is None else max(end, last)
        last = max([r["ts"] for r in log] + ([own["last_activity"]] if own and own["last_activity"] else []), default=None)
        if last is not None and last < newest - idle:
            continue
        if None in stretch:
            out[sid] = (own["ip_address"], own["user_agent"], own["created_at"], last)
        else:
            out[sid] = (stretch[0]["ip"], stretch[0]["agent"], stretch[0]["ts"], last)
    return out


def test_session_starts_around_gaps_and_missing_times(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    stored = [
        ("after gap", "s", "s", day(60), day(90)),
        ("before start", "s", "s", day(80), day(90)),
        ("gap since", "s", "s", day(0), day(10)),
        ("no times", "s", "s", None, None),
        ("nothing known", "s", "s", None, None),
        ("one time", "s", "s", None, day(85)),
    ]
    sent = [("after gap", 5), ("before start", 70), ("gap since", 75), ("gap since", 76), ("no times", 88), ("new", 95), ("one time", 95)]
    log = [{"session_id": s, "ts": day(n), "request_id": k, "ip": f"r{k}", "agent": "a"} for k, (s, n) in enumerate(sent)]
    days = jobs._days(
        spark.createDataFrame(
            [(r["session_id"], r["ts"], r["request_id"], (r["ip"], r["agent"])) for r in log],
            "session_id string, ts timestamp_ntz, rid long, client struct<ip: string, agent: string>",
        )
    )
    table = spark.createDataFrame(stored, "session_id string, ip_address string, user_agent string, created_at timestamp_ntz, last_activity timestamp_ntz")
    current, expired = jobs.sessions_from_days(days, table, day(95))
    got = {r.session_id: (r.ip_address, r.user_agent, r.created_at, r.last_activity) for r in current.collect()}
    assert got == _session_model([dict(zip(table.columns, s)) for s in stored], log)
    assert got["gap since"][0] == "r2" and got["before start"][2] == day(80) and expired.count() == 0


def test_sessions_equal_model(spark, root):
    requests = load_table(spark, root, "request_log")
    out = _run_in_two_parts(
        spark, requests, "request_id",
        lambda i, o, c: jobs.stream_sessions(spark, i, root, o, c, max_files_per_trigger=1),
    )
    got = {r.session_id: (r.ip_address, r.user_agent, r.created_at, r.last_activity) for r in jobs.read_sessions(spark, out).collect()}
    stored = [r.asDict() for r in load_table(spark, root, "user_sessions").collect()]
    reqs = [
        r.asDict()
        for r in requests.dropDuplicates(["request_id"]).select(
            "session_id", "ts", "request_id",
            client_ip(F.col("x_forwarded_for"), F.col("x_real_ip"), F.col("remote_addr")).alias("ip"),
            client_agent(F.col("user_agent")).alias("agent"),
        ).collect()
    ]
    assert got == _session_model(stored, reqs)


def test_import_stream_waits_for_late_records(spark, root):
    """Records come before, with and after their manifests, some twice; each step is a restart from the checkpoint."""
    base = tempfile.mkdtemp(prefix="xwalk-stream-")
    all_records = load_table(spark, root, "import_records")
    files = load_table(spark, root, "import_files")
    manifests = files.join(all_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records")), "file_id", "left")
    middle = manifests.approxQuantile("file_id", [0.5], 0.0)[0]
    held = all_records.where(F.col("file_id") == middle).agg(F.max("record_no")).first()[0]
    missing = (F.col("file_id") == middle) & (F.col("record_no") == held)
    steps = [
        (manifests.where(F.col("file_id") <= middle), all_records.where("file_id % 2 = 0").where(~missing)),
        (manifests.where(F.col("file_id") >= middle), all_records.where("file_id % 2 = 1 OR file_id < 5").where(~missing)),
        (manifests.limit(0), all_records.where(missing)),
    ]
    imported = []
    for new_files, new_records in steps:
        new_files.write.mode("append").parquet(f"{base}/manifests")
        new_records.write.mode("append").parquet(f"{base}/records")
        jobs.stream_import(spark, f"{base}/manifests", f"{base}/records", root, f"{base}/out", f"{base}/checkpoint").awaitTermination()
        imported.append(len(jobs.versions.holding(spark, f"{base}/out", "imports")))
    assert imported == [0, 1, 2], "files wait for their own records and for those of earlier files"
    out = f"{base}/out"
    cols = ["file_id", "data_source", "total_rows", "imported_rows", "updated_rows", "skipped_rows", "duplicate_rows", "error_rows", "errors"]
    got = sorted(tuple(r) for r in jobs.imported_files(spark, out).select(*cols).collect())
    batch = imports.import_mappings(load_tables(spark, root), files, all_records)
    assert got == sorted(tuple(r) for r in batch.batches.select(*cols).collect())
    final = jobs.read_tables(spark, out, root)
    state = ["source", "domain", "target", "status", "data_source", "created_at", "updated_at", "updated_by"]
    assert final.mappings.select(state).exceptAll(batch.tables.mappings.select(state)).isEmpty()
    for name in ("mappings", "audit_log", "import_batch_mappings", "import_batches"):
        table = getattr(final, name)
        assert table.count() == table.select("id").distinct().count() == getattr(batch.tables, name).count()


def test_session_stream_clears_expired_references(spark, root):
    requests = load_table(spark, root, "request_log")
    out = _run_in_two_parts(
        spark, requests, "request_id",
        lambda i, o, c: jobs.stream_sessions(spark, i, root, o, c, max_files_per_trigger=1),
    )
    expired = {r.session_id for r in spark.read.parquet(f"{jobs.versions.latest(spark, out)}/expired.parquet").collect()}
    ref_root = jobs.references_root(spark, out, root)
    audit = load_table(spark, ref_root, "audit_log")
    assert expired and audit.where(F.col("session_id").isin(list(expired))).count() == 0
    assert audit.count() == load_table(spark, root, "audit_log").count()


def test_session_stream_reads_each_request_once(spark, root, monkeypatch):
    reads = count_reads(spark, monkeypatch, "request_id")
    base = tempfile.mkdtemp(prefix="xwalk-stream-")
    requests = load_table(spark, root, "request_log")
    requests.write.parquet(f"{base}/inbox")
    jobs.stream_sessions(spark, f"{base}/inbox", root, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert reads.value == requests.count()


def test_import_stream_passes_over_landed_records_twice(spark, root, monkeypatch):
    """Once for the manifests among them, once for the records."""
    reads = count_reads(spark, monkeypatch, "record_no")
    base = tempfile.mkdtemp(prefix="xwalk-stream-")
    records = load_table(spark, root, "import_records")
    counts = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    load_table(spark, root, "import_files").join(counts, "file_id", "left").write.parquet(f"{base}/manifests")
    records.write.parquet(f"{base}/records")
    jobs.stream_import(spark, f"{base}/manifests", f"{base}/records", root, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert reads.value == 2 * records.count()
