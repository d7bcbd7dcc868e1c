"""A page of each list is the matching slice of the whole list, near the top and far down."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from xwalk.operators import audit_reports, batches, listing, ordering
from xwalk.sources.tables import load_tables


@pytest.mark.parametrize("near", [10_000, 0])
def test_pages_are_slices(spark, monkeypatch, near):
    monkeypatch.setattr(ordering, "NEAR_ROWS", near)
    t = load_tables(spark, os.path.join(data_dir(), "odd"))
    year = {"start": dt.datetime(2024, 1, 1), "end": dt.datetime(2025, 1, 1)}
    lists = [
        lambda **page: audit_reports.query_audit(t.audit_log, t.user_sessions, action="UPDATE", **page),
        lambda **page: audit_reports.audit_timeline(t.audit_log, t.user_sessions, **year, **page),
        lambda **page: batches.import_history(t.import_batches, t.import_batch_mappings, **page),
    ]
    for rows in lists:
        whole = {r.position: r for r in rows().collect()}
        assert {r.position: r for r in rows(limit=4, offset=6).collect()} == {k: whole[k] for k in range(7, 11)}
        assert rows(limit=4, offset=len(whole)).count() == 0
    gone = listing.list_deleted(t.mappings, domain="account", search="a")
    whole = {r.position: r for r in gone.collect()}
    assert whole and all(r.domain == "account" and "a" in (r.source + (r.target or "")).lower() for r in whole.values())
    page = listing.list_deleted(t.mappings, domain="account", search="a", page=2, limit=3)
    assert {r.position: r for r in page.collect()} == {k: whole[k] for k in range(4, 7)}
