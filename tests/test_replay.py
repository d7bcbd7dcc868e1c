"""The combined replay of all edits equals a row-at-a-time replay: outcomes, tables and full audit images."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.conftest import data_dir
from tests.replay_model import Store
from xwalk.operators.capture import CHANGED_FIELD_ORDER
from xwalk.operators.replay import apply_mapping_edits
from xwalk.sources import schemas
from xwalk.sources.tables import Tables, load_table, load_tables


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _by_id(rows):
    return {r["id"]: r for r in rows}


def _compare(tables, requests):
    model = Store(*(_rows(t) for t in (tables.mappings, tables.audit_log, tables.import_batches, tables.import_batch_mappings)))
    model.replay(_rows(requests))
    done = apply_mapping_edits(tables, requests)
    assert {r.request_id: (r.kind, r.outcome, r.rows) for r in done.result.collect()} == model.outcomes
    assert _by_id(_rows(done.tables.mappings)) == model.rows
    assert _by_id(_rows(done.tables.import_batches)) == model.batches
    assert _by_id(_rows(done.tables.import_batch_mappings)) == model.links
    audit = sorted(_rows(done.audit), key=lambda a: a["id"])
    want = []
    for _, i, reason, old, new in model.changes:
        changed = [c for c in CHANGED_FIELD_ORDER if old[c] != new[c]] if old and new else None
        want.append((i, reason, old, new, changed))
    got = [(a["record_id"], a["change_reason"], a["old_values"], a["new_values"], a["changed_fields"]) for a in audit]
    assert sorted(got, key=repr) == sorted((w for w in want if w[4] != []), key=repr)
    stamps = [a["created_at"] for a in audit]
    assert stamps == sorted(stamps)
    assert done.tables.audit_log.count() == tables.audit_log.count() + len(audit)
    return model


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_replay_of_the_stored_log(spark, name):
    root = os.path.join(data_dir(), name)
    _compare(load_tables(spark, root), load_table(spark, root, "request_log"))


def _made_up_store(spark, seed: int):
    """A few mappings and a log of edits that keep meeting each other; all of it is made up for the test."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    names = ["import_a", "import_b", "import_c", "manual", "d e"]
    values = {"account": "ACC001", "entity": "ENT002"}

    def row(i):
        domain = rng.choice(list(values))
        gone = rng.random() < 0.3
        return {
            "id": i, "client_id": rng.choice(["default", "default", "other", None]), "source": rng.choice("xyz"), "target": rng.choice([None, "", values[domain]]),
            "domain": domain, "status": "active", "data_source": rng.choice([*names, None]), "created_at": start, "updated_at": start, "created_by": "s0",
            "updated_by": None, "deleted_at": start if gone else None, "deleted_by": "s0" if gone else None, "import_batch_id": rng.choice([None, 1, 2, 3]),
        }

    mappings = [row(i) for i in range(1, 13)]
    audit = [
        {"id": k, "table_name": "mappings" if k % 7 else "targets", "record_id": rng.randint(1, 16), "action": action, "created_at": start,
         "old_values": None if action == "INSERT" else row(rng.randint(1, 16)), "new_values": None if action == "DELETE" else row(1)}
        for k in range(1, 21) for action in [rng.choice(["INSERT", "UPDATE", "DELETE", "DELETE"])]
    ]
    batches = [{"id": b, "status": "completed", "deleted_at": start if b == 3 else None} for b in (1, 2, 3)]
    links = [{"id": k, "import_batch_id": rng.randint(1, 3), "mapping_id": rng.randint(1, 12), "action": "created"} for k in range(20)]
    log = []
    for k in range(90):
        i, body = rng.randint(1, 16), {}
        target = rng.choice(["ACC003", "ENT004", "", None, "bad"])
        kind = rng.choice("UUUBBCCCDDHRRRVVVSMMPKX" if k % 30 else "Z")
        path, method = f"/api/mappings/{i}", "PUT"
        if kind == "U":
            body = {"target": target}
        elif kind == "B":
            path, body = "/api/mappings/bulk", {"target": target, "ids": rng.choice([None, [], [rng.randint(1, 16) for _ in range(4)]])}
        elif kind == "C":
            method, path = "POST", "/api/mappings"
            body = {"source": rng.choice("xyzuv"), "domain": rng.choice([*values, "none"]), "target": rng.choice([None, ""]), "data_source": rng.choice([None, *names])}
        elif kind in "DH":
            method, path = "DELETE", path + rng.choice(["?", "?changeReason=a+b%21&"]) + ("permanent=true" if kind == "H" else "")
        elif kind == "R":
            method, path = "POST", path + "/restore"
        elif kind == "V":
            method, path = "POST", f"/api/audit/rollback/{rng.randint(1, 22)}"
        elif kind == "S":
            method, path = "DELETE", "/api/sources/" + rng.choice(names[:4] + ["d%20e"])
        elif kind == "M":
            method, path = "POST", "/api/sources/merge"
            body = {"sources_to_merge": rng.sample(names, rng.randint(1, 3)), "new_source_name": rng.choice(["", *names, "new"]), "target_source": rng.choice([None, "import_b"])}
        elif kind in "PK":
            method, path = "DELETE", f"/api/import/batch/{rng.randint(1, 4)}" + ("?permanent=false" if kind == "P" else "")
        elif kind == "Z" and k:
            method, path = "DELETE", "/api/sources/sample"
        log.append(
            {"request_id": 1000 - k if k % 2 else k, "ts": start + dt.timedelta(minutes=k // 3), "session_id": f"s{k % 4}", "method": method, "path": path,
             "remote_addr": "10.0.0.1", "body": {f: body.get(f) for f in schemas.REQUEST_BODY.fieldNames()} if body else None}
        )
    made = {"mappings": mappings, "audit_log": audit, "import_batches": batches, "import_batch_mappings": links, "request_log": [*log, log[3]]}

    def frame(name):
        schema = schemas.ALL_TABLES[name]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in made.get(name, [])], schema)

    return Tables(**{name: frame(name) for name in schemas.STORED_TABLES}), frame("request_log")


def test_replay_of_edits_that_meet(spark):
    changed = set()
    for seed in range(4):
        model = _compare(*_made_up_store(spark, seed))
        changed |= {kind for kind, _, rows in model.outcomes.values() if rows}
    assert len(changed) >= 12
