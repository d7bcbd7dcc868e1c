"""Reports without a SQL statement: labels, approximate counts, relabel groups, provenance names."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from xwalk.operators import imports
from xwalk.plans import activity, catalog
from xwalk.sources.tables import load_table

LABELS = [
    ("sample", "Sample Data"),
    ("manual", "Manual Entry"),
    ("api", "API Import"),
    ("import_q1_map_v2_20240115_143005", "Q1 Map V2 (Jan 15, 2:30 PM)"),
    ("import_20240115_143005", "Import from Jan 15, 2024"),
    ("import_20240115_999999", "Import from Jan 15, 2024"),
    ("import_old_feed", "old feed"),
    ("import_x_20240230_101010", "x 20240230 101010"),
    ("import_x_20240115_250000", "x 20240115 250000"),
    ("import_gl-map_20240115_000000", "Gl-Map (Jan 15, 12:00 AM)"),
    ("import_über_konten_20241130_235959", "üBer Konten (Nov 30, 11:59 PM)"),
    ("import__bersicht_20240430_203724", " Bersicht (Apr 30, 8:37 PM)"),
    ("Q3 consolidated", "Q3 consolidated"),
    (None, None),
]


def test_provenance_names(spark):
    # Made-up landed file names for the test.
    rows = [
        (1, "q1 map.v2.csv", dt.datetime(2024, 1, 15, 14, 30, 5, 999999), "import_q1_map_v2_20240115_143005"),
        (2, "report", dt.datetime(2024, 1, 15, 14, 30, 5), "import_report_20240115_143005"),
        (3, ".csv", dt.datetime(2024, 1, 15, 14, 30, 5), "import__20240115_143005"),
        (4, "Übersicht 😀.CSV", dt.datetime(2024, 1, 15, 14, 30, 5), "import__bersicht____20240115_143005"),
    ]
    files = spark.createDataFrame([(i, n, t) for i, n, t, _ in rows], "file_id long, file_name string, received_at timestamp_ntz")
    got = {r.file_id: r.data_source for r in imports.tag_provenance(files).collect()}
    assert got == {i: want for i, _, _, want in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, scale):
    root = os.path.join(data_dir(), scale)
    m = load_table(spark, root, "mappings").where("deleted_at is null")
    exact = {(r.client_id, r.domain): r.n for r in m.groupBy("client_id", "domain").agg(F.count_distinct("source").alias("n")).collect()}
    for r in catalog.approx_distinct_sources(spark, root).collect():
        e = exact[(r.client_id, r.domain)]
        assert r.sources_approx == e if e < 100 else abs(r.sources_approx - e) <= 0.02 * e
    a = load_table(spark, root, "audit_log").where("created_at is not null")
    exact = {r.d: r.n for r in a.groupBy(F.to_date("created_at").alias("d")).agg(F.count_distinct("session_id").alias("n")).collect()}
    for r in activity.approx_daily_sessions(spark, root).collect():
        e = exact[r.date]
        assert r.sessions_approx == e if e < 100 else abs(r.sessions_approx - e) <= 0.05 * e


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_groups_equal_union_find(spark, scale):
    root = os.path.join(data_dir(), scale)
    a = load_table(spark, root, "audit_log").where("action = 'UPDATE' and array_contains(changed_fields, 'data_source')")
    pairs = a.select(F.col("old_values.data_source").alias("o"), F.col("new_values.data_source").alias("n")).collect()
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, n in pairs:
        if o is not None and n is not None and o != n:
            ro, rn = find(o), find(n)
            if ro != rn:
                parent[max(ro, rn)] = min(ro, rn)
    groups: dict[str, list[str]] = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.data_source: (r.group_id, r.group_size) for r in activity.source_merge_groups(spark, root).collect()}
    assert got == want
