"""Jobs that import the landed CSV records into the crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from xwalk.operators import imports, lookup
from xwalk.sources.snapshots import new_root, save_changes
from xwalk.sources.tables import load_table, load_tables, table_path


def _landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, root, "import_files"), load_table(spark, root, "import_records")


def tag_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The data source name each landed file's mappings will carry."""
    files, _ = _landed(spark, root)
    return imports.tag_provenance(files)


def parse_import_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV records of well-formed files with cells bound to the import columns by header name."""
    return imports.parse_import_records(*_landed(spark, root))


def failed_imports(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that are refused whole because a record does not fit the header, with the first fault's place."""
    return imports.failed_imports(*_landed(spark, root))


def translate_records(spark: SparkSession, root: str) -> DataFrame:
    """Each landed record's source with its current standard code and the code's catalog name."""
    mappings, targets = load_table(spark, root, "mappings"), load_table(spark, root, "targets")
    return lookup.translate_records(*_landed(spark, root), mappings, targets)


def unmapped_values(spark: SparkSession, root: str) -> DataFrame:
    """Source values in landed files that have no standard code yet, with how often they occur and why."""
    return lookup.unmapped_values(*_landed(spark, root), load_table(spark, root, "mappings"))


def classify_import(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every landed record against the stored mappings, tenant 'default'."""
    files, records = _landed(spark, root)
    c = imports.classify_records(files, records, load_table(spark, root, "mappings"))
    return c.select("file_id", "record_no", "row_no", "source", "domain", "target", "status", "outcome", "error")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    files, records = _landed(spark, root)
    return imports.classify_records(files, records, load_table(spark, root, "mappings"))


def import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected or duplicate landed record with the message the import reports."""
    return imports.import_rejects(_classified(spark, root))


def import_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: counters, the first ten messages of each kind and has-more flags."""
    files, records = _landed(spark, root)
    return imports.import_report(imports.preview_import(files, records, load_table(spark, root, "mappings")))


def import_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """What the landed files would do, counted by file, domain and outcome, without writing anything."""
    return imports.import_dry_run(_classified(spark, root))


def _run(spark: SparkSession, root: str) -> imports.ImportResult:
    files, records = _landed(spark, root)
    return imports.import_mappings(load_tables(spark, root), files, records)


def import_mappings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Import every landed file; one row per batch created.

    Writes the next mappings, the added batches, links and audit rows, and
    all rejected records (table ``rejects``) as a snapshot under
    ``out_root``, by default a new folder in the shared checkpoint storage.
    """
    tables = load_tables(spark, root)
    files, records = _landed(spark, root)
    done = imports.import_mappings(tables, files, records)
    out_root = out_root or new_root(spark, "import_mappings")
    done.rejects.write.parquet(table_path(out_root, "rejects"))
    added = {"import_batches": done.new_batches, "import_batch_mappings": done.new_links, "audit_log": done.audit}
    save_changes(tables, done.tables, root, out_root, added)
    return done.batches


def upsert_mappings(spark: SparkSession, root: str) -> DataFrame:
    """The mappings table after every landed file is imported."""
    return _run(spark, root).tables.mappings


def import_lineage(spark: SparkSession, root: str) -> DataFrame:
    """What each imported file did to each business key it touched: created, updated or skipped."""
    return _run(spark, root).lineage.select("file_id", "source", "domain", "mapping_id", "action")
