"""Change capture round-trips, JSON output keeps nulls, and the smaller edit options behave."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from xwalk.operators import checks, edits
from xwalk.operators.capture import CHANGED_FIELD_ORDER, capture_changes, snapshot_changes
from xwalk.plans import activity
from xwalk.plans import edits as plans
from xwalk.sources import schemas
from xwalk.sources.json_io import export_json
from xwalk.sources.tables import load_table, load_tables

CTX_TIME = dt.datetime(2025, 2, 1)


def _context():
    return {
        "session_id": F.lit("s-test"),
        "ip_address": F.lit("192.0.2.1"),
        "change_reason": F.lit("diff"),
        "import_batch_id": F.lit(None).cast("bigint"),
        "created_at": F.lit(CTX_TIME).cast("timestamp_ntz"),
    }


def test_changed_field_order_is_by_length_then_bytes():
    assert CHANGED_FIELD_ORDER[:6] == ["id", "domain", "source", "status", "target", "client_id"]
    assert CHANGED_FIELD_ORDER[-2:] == ["data_source", "import_batch_id"]


def test_capture_then_replay_gives_after(spark):
    root = os.path.join(data_dir(), "sf0.01")
    before = load_table(spark, root, "mappings")
    after = (
        before.where(F.col("id") % 7 != 0)
        .withColumn("target", F.when(F.col("id") % 5 == 0, F.lit("ACC999")).otherwise(F.col("target")))
        .unionByName(before.where(F.col("id") < 3).withColumn("id", F.col("id") + 10_000_000))
    )
    audit = capture_changes(before, after, _context(), base_id=1000)
    rows = {r.id: r for r in before.collect()}
    for a in audit.orderBy("id").collect():
        if a.action == "INSERT":
            rows[a.record_id] = a.new_values
        elif a.action == "DELETE":
            del rows[a.record_id]
        else:
            assert a.changed_fields and set(a.changed_fields) <= set(CHANGED_FIELD_ORDER)
            rows[a.record_id] = a.new_values
    want = {r.id: tuple(r) for r in after.collect()}
    assert {k: tuple(v) for k, v in rows.items()} == want
    assert audit.where("action = 'UPDATE'").where(F.size("changed_fields") == 0).count() == 0


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_snapshot_changes_see_moved_nulls_and_only_what_differs(spark, buckets):
    # Made-up mappings: the second has its editor moved to the column beside it.
    def row(i, by=None, edited=None):
        return (i, "default", f"Cash {i}", None, "account", "active", None, None, None, by, edited, None, None, None)

    before = spark.createDataFrame([row(1), row(2, by="s1"), row(3), row(4)], schemas.MAPPINGS)
    after = spark.createDataFrame([row(1), row(2, edited="s1"), row(4), row(5)], schemas.MAPPINGS)
    got = {(r.id, r.action, tuple(r.changed_fields or ())) for r in snapshot_changes(before, after, buckets).collect()}
    assert got == {(2, "UPDATE", ("created_by", "updated_by")), (3, "DELETE", ()), (5, "INSERT", ())}
    assert snapshot_changes(before, before, buckets).isEmpty()
    assert snapshot_changes(before.limit(0), after, buckets).where("action = 'INSERT'").count() == 4


def test_snapshots_of_two_jobs_differ_by_their_edits(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    plans.soft_delete(spark, root, f"{scratch}/deleted")
    activity.expire_sessions(spark, root, f"{scratch}/same")
    found = activity.compare_snapshots(spark, f"{scratch}/same", f"{scratch}/deleted")
    want = edits.soft_delete(load_tables(spark, root), load_table(spark, root, "request_log")).audit.select("record_id").distinct()
    assert found.count() == want.count() > 0
    assert found.where("action != 'UPDATE' OR NOT array_contains(changed_fields, 'deleted_at')").isEmpty()


def test_json_keeps_nulls_and_microseconds(spark):
    df = spark.createDataFrame([(1, None, dt.datetime(2024, 1, 2, 3, 4, 5, 123456))], "id long, target string, at timestamp_ntz")
    path = export_json(df, tempfile.mkdtemp(prefix="xwalk-json-") + "/out")
    parts = [p for p in os.listdir(path) if p.endswith(".json")]
    lines = [json.loads(line) for p in parts for line in open(os.path.join(path, p))]
    assert lines == [{"id": 1, "target": None, "at": "2024-01-02T03:04:05.123456"}]


def test_find_duplicates_options(spark):
    # Made-up stored rows and create requests for the test.
    m = spark.createDataFrame(
        [
            (1, "default", "Cash", None, "account", "active", "manual", None, None, None, None, None, None, None),
            (2, "default", "Bank", None, "account", "active", "manual", None, None, None, None, dt.datetime(2024, 1, 1), "s", None),
        ],
        schemas.MAPPINGS,
    )
    def body(s, ids=None):
        return (s, None, "account", None, None, None, ids, None, None, None, None)

    req = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 2, 1), "s", "POST", "/api/mappings", None, None, None, None, body("Cash")),
            (2, dt.datetime(2024, 2, 1), "s", "POST", "/api/mappings", None, None, None, None, body("Bank")),
            (3, dt.datetime(2024, 2, 1), "s", "POST", "/api/mappings", None, None, None, None, body("Cash", [1])),
        ],
        schemas.REQUEST_LOG,
    )
    plain = {r.request_id for r in checks.find_duplicates(req, m).collect()}
    assert plain == {1, 3}
    deleted_too = {r.request_id for r in checks.find_duplicates(req, m, include_deleted=True).collect()}
    assert deleted_too == {1, 2, 3}
    not_self = {r.request_id for r in checks.find_duplicates(req, m, exclude_self=True).collect()}
    assert not_self == {1}


def test_clear_mappings(spark):
    root = os.path.join(data_dir(), "sf0.01")
    tables = load_tables(spark, root)
    req = spark.createDataFrame(
        [
            (7, dt.datetime(2025, 1, 2), "s1", "DELETE", "/api/sources/sample", None, None, "203.0.113.9", None, None),
            (8, dt.datetime(2025, 1, 3), "s1", "DELETE", "/api/sources/sample", None, None, "203.0.113.9", None, None),
        ],
        schemas.REQUEST_LOG,
    )
    e = edits.clear_mappings(tables, req)
    n = tables.mappings.count()
    assert sorted(tuple(r) for r in e.result.collect()) == [
        (7, "cleared", n, tables.import_batch_mappings.count()),
        (8, "empty", 0, 0),
    ]
    assert e.tables.mappings.count() == 0 and e.tables.import_batch_mappings.count() == 0
    assert e.audit.where("action = 'DELETE' and change_reason = 'Clear all data'").count() == n
    assert e.tables.import_batches.count() == tables.import_batches.count()
