"""What the changing jobs leave in their snapshots, read back and compared with the operators' tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from xwalk.operators import edits as operators
from xwalk.plans import activity, edits, imports
from xwalk.sources.snapshots import load_snapshot
from xwalk.sources.tables import load_table, load_tables


def _same(one, two) -> bool:
    two = two.select(one.columns)
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


@pytest.mark.parametrize("name", ["create_mappings", "soft_delete", "hard_delete", "merge_sources", "purge_batches"])
def test_edits_leave_their_tables(spark, sf001, scratch, name):
    outcomes = getattr(edits, name)(spark, sf001, f"{scratch}/out")
    after = load_snapshot(spark, f"{scratch}/out")
    want = getattr(operators, name)(load_tables(spark, sf001), load_table(spark, sf001, "request_log"))
    assert _same(outcomes, want.result)
    for table, frame in want.tables.as_dict().items():
        assert _same(getattr(after, table), frame), table
    ids = after.audit_log.agg(F.count("id"), F.count_distinct("id")).first()
    assert ids[0] == ids[1]


def test_purged_batches_leave_no_references(spark, sf01, scratch):
    gone = edits.purge_batches(spark, sf01, f"{scratch}/out").where("outcome = 'purged'").select(F.col("batch_id").alias("import_batch_id"))
    after = load_snapshot(spark, f"{scratch}/out")
    for frame in (after.audit_log, after.mappings, after.import_batch_mappings):
        assert frame.join(gone, "import_batch_id", "left_semi").isEmpty()


def test_import_leaves_batches_links_and_rejects(spark, sf001, scratch):
    batches = imports.import_mappings(spark, sf001, f"{scratch}/out")
    before, after = load_tables(spark, sf001), load_snapshot(spark, f"{scratch}/out")
    assert after.import_batches.count() == before.import_batches.count() + batches.count()
    written = batches.agg(F.sum(F.col("imported_rows") + F.col("updated_rows"))).first()[0]
    assert after.audit_log.count() == before.audit_log.count() + written
    changed = after.audit_log.join(before.audit_log.select("id"), "id", "left_anti").where("action = 'UPDATE'")
    assert changed.where("old_values.target is distinct from new_values.target and not array_contains(changed_fields, 'target')").isEmpty()
    assert load_table(spark, f"{scratch}/out", "mappings").count() == after.mappings.count()
    assert spark.read.parquet(f"{scratch}/out/rejects.parquet").count() == imports.import_rejects(spark, sf001).count()


def test_maintenance_leaves_its_tables(spark, sf01, scratch):
    report = activity.purge_audit(spark, sf01, f"{scratch}/purged").first()
    assert load_snapshot(spark, f"{scratch}/purged").audit_log.count() == report.kept
    activity.cascade_deletes(spark, sf01, f"{scratch}/repaired")
    again = activity.cascade_deletes(spark, f"{sf01}", f"{scratch}/again")
    assert _same(load_snapshot(spark, f"{scratch}/again").mappings, load_snapshot(spark, f"{scratch}/repaired").mappings) and again.count() == 6
