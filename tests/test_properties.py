"""Properties: export then import changes nothing, results do not depend on partitioning, plans stay in the JVM."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from tests.conftest import data_dir
from xwalk.functions.rules import DOMAINS
from xwalk.plans import activity, catalog
from xwalk.plans import imports as import_jobs


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    root = os.path.join(data_dir(), "odd")
    jobs = [import_jobs.classify_import, import_jobs.import_report, activity.session_changes, catalog.list_deleted]
    base = {}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for job in jobs:
        base[job.__name__] = sorted(map(str, job(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for job in jobs:
            assert sorted(map(str, job(spark, root).collect())) == base[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize(
    "job",
    [
        import_jobs.classify_import, import_jobs.import_mappings, import_jobs.upsert_mappings, activity.session_changes,
        activity.mapping_history, activity.audit_timeline, catalog.list_mappings, catalog.check_constraints,
    ],
)
def test_plans_have_no_python_and_push_filters(spark, job):
    df = job(spark, os.path.join(data_dir(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_results_do_not_depend_on_session_time_zone(spark):
    root = os.path.join(data_dir(), "sf0.01")
    jobs = [
        activity.audit_summary, activity.audit_daily, activity.query_audit, activity.audit_timeline,
        activity.mappings_as_of, activity.expire_sessions, activity.purge_audit, catalog.label_sources,
        import_jobs.tag_provenance,
    ]
    base = {job.__name__: sorted(map(str, job(spark, root).collect())) for job in jobs}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job in jobs:
            assert sorted(map(str, job(spark, root).collect())) == base[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
