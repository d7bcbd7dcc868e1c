"""Jobs that replay logged write requests against the stored crosswalk.

Each applies its requests: it writes the tables it changed and the audit rows
it added as a snapshot under ``out_root``, by default a new folder in the
shared checkpoint storage, and returns the per-request outcomes.
``load_snapshot`` reads the resulting store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from xwalk.operators import edits, replay
from xwalk.sources.snapshots import new_root, save_changes
from xwalk.sources.tables import Tables, load_table, load_tables


def _apply(spark: SparkSession, root: str, out_root: str | None, name: str, edit: Callable[[Tables], edits.Edit]) -> DataFrame:
    """Run an edit over the store at ``root``, write what it changed, and return its outcomes."""
    tables = load_tables(spark, root)
    done = edit(tables)
    added = {} if done.rewrites_audit else {"audit_log": done.audit}
    save_changes(tables, done.tables, root, out_root or new_root(spark, name), added)
    return done.result


def _replay(spark: SparkSession, root: str, out_root: str | None, operator: Callable[[Tables, DataFrame], edits.Edit]) -> DataFrame:
    requests = load_table(spark, root, "request_log")
    return _apply(spark, root, out_root, operator.__name__, lambda tables: operator(tables, requests))


def create_mappings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged create requests: created, conflict with a live key, or invalid."""
    return _replay(spark, root, out_root, edits.create_mappings)


def update_targets(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged single-mapping target edits."""
    return _replay(spark, root, out_root, edits.update_targets)


def check_bulk_target(spark: SparkSession, root: str) -> DataFrame:
    """For each logged bulk edit, its target checked against every domain among the selected live rows."""
    return edits.check_bulk_target(load_table(spark, root, "request_log"), load_table(spark, root, "mappings"))


def bulk_update(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged bulk target edits, applied all-or-nothing, with rows changed and the reason."""
    return _replay(spark, root, out_root, edits.bulk_update)


def soft_delete(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged deletions that keep a tombstone."""
    return _replay(spark, root, out_root, edits.soft_delete)


def hard_delete(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged permanent deletions, with the import links removed."""
    return _replay(spark, root, out_root, edits.hard_delete)


def restore_mappings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged restores of soft-deleted mappings."""
    return _replay(spark, root, out_root, edits.restore_mappings)


def delete_source(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged deletions of imported data sources, with rows soft-deleted."""
    return _replay(spark, root, out_root, edits.delete_source)


def restore_source(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Restore the data source 'Legacy imports' as the session 'restore-job' at the start of 2025."""
    return _apply(
        spark, root, out_root, "restore_source",
        lambda tables: edits.restore_source(tables, "Legacy imports", dt.datetime(2025, 1, 1), "restore-job"),
    )


def merge_sources(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Mappings relabelled by logged data-source merges, with their final data source and relabel count."""
    return _replay(spark, root, out_root, edits.merge_sources)


def revert_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged rollbacks of audited updates, with the values copied back."""
    return _replay(spark, root, out_root, edits.revert_updates)


def undo_deletes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged rollbacks of audited hard deletes, with the re-inserted row's values."""
    return _replay(spark, root, out_root, edits.undo_deletes)


def rollback_batches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged import rollbacks, with the rows each soft-deleted."""
    return _replay(spark, root, out_root, edits.rollback_batches)


def purge_batches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of logged permanent batch deletions, with rows and links removed."""
    return _replay(spark, root, out_root, edits.purge_batches)


def clear_mappings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply logged clears of all data: the first removes every mapping (audited) and its links."""
    return _replay(spark, root, out_root, edits.clear_mappings)


def apply_mapping_edits(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Outcomes of all logged mapping edits, replayed together in the order they came."""
    return _replay(spark, root, out_root, replay.apply_mapping_edits)
