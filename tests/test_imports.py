"""The set-based import agrees with a row-at-a-time importer on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.import_model import run_model
from xwalk.operators import imports
from xwalk.sources.tables import load_table, load_tables


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os

    from tests.conftest import data_dir

    root = os.path.join(data_dir(), request.param)
    files = load_table(spark, root, "import_files")
    records = load_table(spark, root, "import_records")
    tables = load_tables(spark, root)
    model = run_model(_rows(files), _rows(records.dropDuplicates(["file_id", "record_no"])), _rows(tables.mappings))
    return spark, root, files, records, tables, model


def test_outcomes_match_sequential_model(case):
    spark, root, files, records, tables, model = case
    c = imports.classify_records(files, records, tables.mappings)
    got = {(r.file_id, r.record_no): (r.outcome, r.error) for r in c.select("file_id", "record_no", "outcome", "error").collect()}
    assert got == model["outcomes"]


def test_import_tables_match_model(case):
    spark, root, files, records, tables, model = case
    result = imports.import_mappings(tables, files, records)
    nxt = result.tables.mappings.where(F.col("deleted_at").isNull() & (F.col("client_id") == "default"))
    state = {}
    for r in nxt.orderBy("id").collect():
        state.setdefault((r.source, r.domain), ((r.target or None), r.status))
    for key, value in model["state"].items():
        assert state[key] == value, key
    rows = {}
    for r in nxt.orderBy("id").collect():
        rows.setdefault((r.source, r.domain), r)
    sources = {r.data_source: r.batch_id for r in result.batches.collect()}
    names = {r.file_id: r.data_source for r in imports.tag_provenance(files).collect()}
    for key, p in model["provenance"].items():
        row = rows[key]
        assert (row.updated_at, row.updated_by, row.data_source) == (p["updated_at"], p["updated_by"], names[p["file_id"]]), key
        assert row.import_batch_id == sources[row.data_source]
        if p["new"]:
            assert (row.created_at, row.created_by, row.client_id, row.deleted_at) == (p["created_at"], p["created_by"], "default", None)
    links = {(r.file_id, (r.source, r.domain)): r.action for r in result.lineage.collect()}
    assert links == model["links"]
    for r in result.batches.collect():
        cnt = model["counters"][r.file_id]
        assert (r.total_rows, r.imported_rows, r.updated_rows, r.duplicate_rows, r.error_rows) == (
            cnt["total"], cnt["created"], cnt["updated"], cnt["duplicate"], cnt["error"] - cnt["duplicate"]
        )
        assert r.total_rows == r.imported_rows + r.updated_rows + r.skipped_rows
        assert len(r.errors) == min(cnt["error"], 100)
    assert set(r.file_id for r in result.batches.collect()) == set(model["counters"])
    audit = result.audit
    n_writes = sum(c["created"] + c["updated"] for c in model["counters"].values())
    assert audit.count() == n_writes
    assert audit.select("id").distinct().count() == n_writes
    ids = result.tables.mappings.groupBy("id").count().where("count > 1").count()
    assert ids == 0
