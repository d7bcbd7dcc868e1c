"""Jobs over the mapping table and the target catalog: listings, searches, labels and checks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from xwalk.operators import checks, data_sources, listing, lookup
from xwalk.session import ensure_checkpoint_dir
from xwalk.sources import csv
from xwalk.sources import tables as tables_io
from xwalk.sources.tables import load_table, load_tables

DEFAULT_CLIENT = "default"


def _m(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "mappings")


def active_mappings(spark: SparkSession, root: str) -> DataFrame:
    """All live mappings with every column."""
    return listing.active_mappings(_m(spark, root))


def list_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Page 2 (100 rows) of the default tenant's active account mappings matching 'bank'."""
    return listing.list_mappings(
        _m(spark, root), client_id=DEFAULT_CLIENT, domain="account", data_source="all",
        status="active", search="bank", page=2, limit=100,
    )


def search_mappings_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Wildcard search for 'ca_h' over the default tenant's live mappings."""
    return listing.search_mappings_pattern(_m(spark, root), "ca_h", DEFAULT_CLIENT)


def search_mappings_literal(spark: SparkSession, root: str) -> DataFrame:
    """Literal, case-insensitive search for 'Bank' among live account mappings."""
    return listing.search_mappings_literal(_m(spark, root), "Bank", "account", DEFAULT_CLIENT)


def list_deleted(spark: SparkSession, root: str) -> DataFrame:
    """The default tenant's soft-deleted mappings, newest deletion first."""
    return listing.list_deleted(_m(spark, root), DEFAULT_CLIENT)


def list_targets(spark: SparkSession, root: str) -> DataFrame:
    """The account codes of the catalog."""
    return listing.list_targets(load_table(spark, root, "targets"), "account")


def source_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Live mappings per data source with their first and last creation times."""
    return data_sources.source_statistics(_m(spark, root))


def source_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per-source statistics with display labels, led by an all-sources total that exists even for an empty table."""
    return data_sources.source_overview(_m(spark, root))


def label_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct data source with its human display label."""
    return data_sources.label_sources(_m(spark, root))


def list_import_sources(spark: SparkSession, root: str) -> DataFrame:
    """Data sources created by imports, newest first, with counts and display labels."""
    return data_sources.list_import_sources(_m(spark, root))


def validate_targets(spark: SparkSession, root: str) -> DataFrame:
    """Mappings whose target code breaks its domain's format rule, with the error and a format hint."""
    return checks.validate_targets(_m(spark, root))


def validate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Create requests whose source or domain is missing, blank or too long."""
    return checks.validate_sources(load_table(spark, root, "request_log"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every not-null, allowed-value and length violation in the stored tables."""
    return checks.check_constraints(load_tables(spark, root).as_dict())


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one live mapping, with their ids and the one imports update."""
    return checks.check_unique_keys(_m(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """References to batches, mappings and sessions that do not exist."""
    return checks.check_references(load_tables(spark, root).as_dict())


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Mapping rows with the stored defaults filled in and empty targets stored as NULL."""
    return checks.apply_defaults(_m(spark, root))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Create requests whose business key already has a live mapping in the default tenant."""
    return checks.find_duplicates(load_table(spark, root, "request_log"), _m(spark, root), DEFAULT_CLIENT)


def unknown_targets(spark: SparkSession, root: str) -> DataFrame:
    """Live mappings per tenant, domain and target whose code is missing from that tenant's catalog."""
    return checks.unknown_targets(_m(spark, root), load_table(spark, root, "targets"))


def mapping_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How complete the crosswalk is per tenant and domain: live, active, mapped and catalogued rows."""
    return checks.mapping_coverage(_m(spark, root), load_table(spark, root, "targets"))


def approx_distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct source values per tenant and domain among live mappings (HLL sketches)."""
    return checks.approx_distinct_sources(_m(spark, root))


EXPORT_NOW = dt.datetime(2025, 1, 1)


def export_mappings_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the default tenant's live mappings to a dated CSV file and read it back, numbered by line.

    The file goes under ``out_dir`` (by default a new folder under the
    session's checkpoint folder, which is shared storage on a cluster).
    """
    folder = out_dir or f"{ensure_checkpoint_dir(spark)}/export-{uuid.uuid4().hex}"
    rows = csv.export_rows(_m(spark, root), DEFAULT_CLIENT)
    path = csv.write_export(rows, folder, csv.export_name(EXPORT_NOW))
    return csv.read_export(spark, path)


def save_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load the six stored tables with their schemas and write them as a new complete snapshot."""
    target = out_root or f"{ensure_checkpoint_dir(spark)}/snapshot-{uuid.uuid4().hex}"
    return tables_io.save_tables(load_tables(spark, root), target)


def near_duplicate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Live source spellings that differ only by case or white space within a tenant and domain."""
    return checks.near_duplicate_sources(_m(spark, root))


def suggest_targets(spark: SparkSession, root: str) -> DataFrame:
    """Up to three catalog codes for every live mapping without a target, by likeness of source and name."""
    return lookup.suggest_targets(_m(spark, root), load_table(spark, root, "targets"))
