"""Snapshots, retention, expiry and batch marking keep every row they should and change only what they must."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from xwalk.operators import edits, maintenance, sessions
from xwalk.sources import schemas
from xwalk.sources.tables import SchemaMismatch, is_complete_snapshot, load_table, load_tables, save_tables

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(data_dir(), "sf0.01"))


def test_save_tables_round_trip_and_refusals(spark, tables):
    root = tempfile.mkdtemp(prefix="xwalk-snap-") + "/next"
    counts = {r.table_name: r.rows_written for r in save_tables(tables, root).collect()}
    assert counts == {n: df.count() for n, df in tables.as_dict().items()}
    assert is_complete_snapshot(spark, root)
    again = load_tables(spark, root)
    assert again.audit_log.exceptAll(tables.audit_log).count() == 0
    assert tables.audit_log.exceptAll(again.audit_log).count() == 0
    with pytest.raises(FileExistsError):
        save_tables(tables, root)
    bad = tempfile.mkdtemp(prefix="xwalk-bad-")
    tables.mappings.withColumn("id", F.col("id").cast("string")).write.parquet(f"{bad}/mappings.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "mappings")
    tables.mappings.drop("source").write.parquet(f"{bad}/targets.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, bad, "targets")


def test_purge_audit_bounds(spark, tables):
    with pytest.raises(ValueError):
        maintenance.purge_audit(tables, NOW, 29)
    run = maintenance.purge_audit(tables, NOW, 180)
    r = run.report.first()
    cutoff = NOW - dt.timedelta(days=180)
    assert r.cutoff == cutoff
    assert r.deleted + r.kept == tables.audit_log.count()
    assert run.tables.audit_log.where(F.col("created_at") < F.lit(cutoff)).count() == 0
    assert run.tables.audit_log.count() == r.kept


def test_expiry_clears_references(spark, tables):
    e = sessions.expire_sessions(tables.user_sessions, tables.audit_log, tables.import_batches, NOW)
    gone = {r.session_id for r in e.report.collect()}
    assert gone and not gone & {r.session_id for r in e.user_sessions.collect()}
    assert e.audit_log.where(F.col("session_id").isin(list(gone))).count() == 0
    assert e.audit_log.count() == tables.audit_log.count()
    nulls_before = tables.audit_log.where("session_id is null").count()
    moved = sum(r.audit_rows for r in e.report.collect())
    assert e.audit_log.where("session_id is null").count() == nulls_before + moved


@pytest.fixture()
def plain_shuffles(spark):
    """Joins that shuffle both sides, into partitions that stay as they are."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("clear", ["batches", "sessions"])
def test_clearing_references_spreads_null_and_frequent_ones(spark, plain_shuffles, clear):
    """Half of the rows refer to nothing and most others to one parent; no task may get either half."""
    of = F.when(F.col("id") % 2 == 0, None).when(F.col("id") < 100, 2).otherwise(1)
    rows = spark.range(8000).withColumn("import_batch_id", of.cast("long")).withColumn("session_id", of.cast("string"))
    if clear == "batches":
        column, cleared = "import_batch_id", edits.without_batches(rows, spark.createDataFrame([(2,), (3,)], "id long"))
    else:
        known = spark.createDataFrame([("1", dt.datetime(2025, 1, 1)), ("2", dt.datetime(2024, 1, 1))], "session_id string, last_activity timestamp_ntz")
        column, cleared = "session_id", sessions.expire_sessions(known, rows, rows, dt.datetime(2025, 1, 2)).audit_log
    placed = cleared.withColumn("task", F.spark_partition_id()).collect()
    assert {r.id for r in placed if r[column] is not None} == set(range(101, 8000, 2))
    assert len(placed) == 8000 and max(sum(r.task == t for r in placed) for t in range(8)) < 3000


def test_rollback_marks_batch_and_restore_source(spark, tables):
    live_batch = tables.import_batches.where("deleted_at is null").orderBy("id").first().id
    req = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2), "s-ops", "DELETE", f"/api/import/batch/{live_batch}", None, None, None, None, None)],
        schemas.REQUEST_LOG,
    )
    e = edits.rollback_batches(tables, req)
    b = e.tables.import_batches.where(F.col("id") == live_batch).first()
    assert (b.status, b.deleted_by) == ("rolled_back", "s-ops")
    rows = e.result.first().rows
    assert e.audit.count() == rows
    assert e.tables.mappings.where(f"deleted_by = 's-ops' and import_batch_id = {live_batch}").count() == rows
    name = tables.mappings.where("deleted_at is not null and data_source is not null").first().data_source
    restored = edits.restore_source(tables, name, NOW, "restore-job")
    want = tables.mappings.where((F.col("data_source") == name) & F.col("deleted_at").isNotNull()).count()
    assert restored.result.count() == want == restored.audit.count()
    assert restored.tables.mappings.where((F.col("data_source") == name) & F.col("deleted_at").isNotNull()).count() == 0
    assert edits.restore_source(tables, "all", NOW, "restore-job").result.count() == 0
