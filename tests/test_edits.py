"""Logged edits agree with row-at-a-time replays, and their audit rows are consistent."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import edit_model as em
from tests.conftest import data_dir
from xwalk.operators import edits
from xwalk.session import cut_lineage
from xwalk.sources.tables import load_table, load_tables


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, spark):
    root = os.path.join(data_dir(), request.param)
    tables = load_tables(spark, root)
    requests = load_table(spark, root, "request_log")
    raw = {
        "requests": _rows(requests),
        "mappings": _rows(tables.mappings),
        "audit": _rows(tables.audit_log),
        "batches": _rows(tables.import_batches),
        "links": _rows(tables.import_batch_mappings),
    }
    return tables, requests, raw


def _live_ids(df):
    return {r.id for r in df.where(F.col("deleted_at").isNull()).select("id").collect()}


def _check_audit(edit, tables):
    audit = edit.audit
    n = audit.count()
    assert audit.select("id").distinct().count() == n
    if n:
        low = audit.agg(F.min("id")).first()[0]
        high = tables.audit_log.agg(F.max("id")).first()[0] or 0
        assert low > high


def test_create(store):
    tables, requests, raw = store
    e = edits.create_mappings(tables, requests)
    got = {r.request_id: r.outcome for r in e.result.collect()}
    assert got == em.model_create(raw["requests"], raw["mappings"])
    created = sum(1 for v in got.values() if v == "created")
    assert e.tables.mappings.count() == len(raw["mappings"]) + created
    assert e.audit.where(F.col("action") == "INSERT").count() == created
    _check_audit(e, tables)


def test_update_targets(store):
    tables, requests, raw = store
    e = edits.update_targets(tables, requests)
    want, rows = em.model_update_targets(raw["requests"], raw["mappings"])
    got = {r.request_id: (r.outcome, r.new_target) for r in e.result.collect()}
    assert got == want
    final = {r.id: r.target for r in e.tables.mappings.collect()}
    assert final == {i: r["target"] for i, r in rows.items()}
    updated = sum(1 for v in want.values() if v[0] == "updated")
    assert e.audit.count() == updated
    _check_audit(e, tables)


def test_bulk_update(store):
    tables, requests, raw = store
    e = edits.bulk_update(tables, requests)
    want, rows = em.model_bulk(raw["requests"], raw["mappings"])
    got = {r.request_id: (r.outcome, r.rows, r.reason) for r in e.result.collect()}
    assert got == want
    final = {r.id: r.target for r in e.tables.mappings.collect()}
    assert final == {i: r["target"] for i, r in rows.items()}
    _check_audit(e, tables)


def test_soft_delete_and_restore(store):
    tables, requests, raw = store
    e = edits.soft_delete(tables, requests)
    want, rows = em.model_soft_delete(raw["requests"], raw["mappings"])
    assert {r.request_id: r.outcome for r in e.result.collect()} == want
    assert _live_ids(e.tables.mappings) == {i for i, r in rows.items() if r["deleted_at"] is None}
    _check_audit(e, tables)
    e = edits.restore_mappings(tables, requests)
    want, rows = em.model_restore(raw["requests"], raw["mappings"])
    assert {r.request_id: r.outcome for r in e.result.collect()} == want
    assert _live_ids(e.tables.mappings) == {i for i, r in rows.items() if r["deleted_at"] is None}
    _check_audit(e, tables)


def test_hard_delete(store):
    tables, requests, raw = store
    e = edits.hard_delete(tables, requests)
    want, rows = em.model_hard_delete(raw["requests"], raw["mappings"], raw["links"])
    assert {r.request_id: (r.outcome, r.links) for r in e.result.collect()} == want
    assert {r.id for r in e.tables.mappings.select("id").collect()} == set(rows)
    assert e.audit.where(F.col("action") == "DELETE").count() == sum(1 for v in want.values() if v[0] == "deleted")
    _check_audit(e, tables)


def test_delete_source(store):
    tables, requests, raw = store
    e = edits.delete_source(tables, requests)
    want, rows = em.model_delete_source(raw["requests"], raw["mappings"])
    assert {r.request_id: (r.name, r.outcome, r.rows) for r in e.result.collect()} == want
    assert _live_ids(e.tables.mappings) == {i for i, r in rows.items() if r["deleted_at"] is None}
    _check_audit(e, tables)


def test_merge_sources(store):
    tables, requests, raw = store
    e = edits.merge_sources(tables, requests)
    want = em.model_merge(raw["requests"], raw["mappings"])
    assert {r.id: (r.data_source, r.relabels) for r in e.result.collect()} == want
    assert e.audit.count() == sum(n for _, n in want.values())
    _check_audit(e, tables)


def test_revert_and_undo(store):
    tables, requests, raw = store
    e = edits.revert_updates(tables, requests)
    want, rows = em.model_revert(raw["requests"], raw["audit"], raw["mappings"])
    assert {r.request_id: r.outcome for r in e.result.collect()} == want
    final = {r.id: (r.source, r.target, r.domain, r.status, r.data_source) for r in e.tables.mappings.collect()}
    assert final == {i: (r["source"], r["target"], r["domain"], r["status"], r["data_source"]) for i, r in rows.items()}
    _check_audit(e, tables)
    e = edits.undo_deletes(tables, requests)
    assert {r.request_id: r.outcome for r in e.result.collect()} == em.model_undo(raw["requests"], raw["audit"], raw["mappings"])
    _check_audit(e, tables)


def test_batches(store):
    tables, requests, raw = store
    e = edits.rollback_batches(tables, requests)
    want, rows = em.model_rollback_batches(raw["requests"], raw["batches"], raw["mappings"])
    assert {r.request_id: (r.outcome, r.rows) for r in e.result.collect()} == want
    assert _live_ids(e.tables.mappings) == {i for i, r in rows.items() if r["deleted_at"] is None}
    _check_audit(e, tables)
    e = edits.purge_batches(tables, requests)
    want, rows = em.model_purge_batches(raw["requests"], raw["batches"], raw["mappings"], raw["links"])
    assert {r.request_id: (r.outcome, r.rows, r.links) for r in e.result.collect()} == want
    assert {r.id for r in e.tables.mappings.select("id").collect()} == set(rows)
    _check_audit(e, tables)


def test_check_bulk_target(store):
    tables, requests, raw = store
    got = {tuple(r) for r in edits.check_bulk_target(requests, tables.mappings).collect()}
    assert got == em.model_check_bulk(raw["requests"], raw["mappings"])


def test_a_long_chain_of_merges(spark, monkeypatch):
    """A thousand made-up merges, each of which renames what the one before has named."""
    merges = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k), "POST", "/api/sources/merge", ([f"n{k}", "x"], f"n{k + 1}")) for k in range(1000)]
    schema = "request_id long, ts timestamp_ntz, method string, path string, body struct<sources_to_merge: array<string>, new_source_name: string>"
    log = spark.createDataFrame(merges, schema).withColumns({c: F.lit(None).cast("string") for c in ("session_id", "x_forwarded_for", "x_real_ip", "remote_addr")})
    log = log.withColumn("body", F.struct("body.*", F.lit(None).cast("string").alias("target_source")))
    rounds = []
    monkeypatch.setattr(edits, "cut_lineage", lambda df: rounds.append(1) or cut_lineage(df))
    steps, ends = edits.merge_steps(log, spark.createDataFrame([("n0",), ("n990",), ("x",), ("y",)], "d0 string"))
    assert {r.d0: (r.cur, r.relabels) for r in ends.collect()} == {"n0": ("n1000", 1000), "n990": ("n1000", 10), "x": ("n1000", 1000)}
    assert steps.where("d0 = 'n0' AND from_name = concat('n', request_id)").count() == 1000
    assert len(rounds) < 30
