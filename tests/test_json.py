"""The JSON export holds every audit row without loss."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from xwalk.plans import activity
from xwalk.sources.json_io import JSON_OPTIONS
from xwalk.sources.tables import load_table


def test_json_reads_back_as_the_audit_log(spark, tmp_path):
    for scale in ("sf0.001", "odd"):
        root, folder = os.path.join(data_dir(), scale), str(tmp_path / scale)
        audit = load_table(spark, root, "audit_log")
        rows = activity.export_json(spark, root, folder)
        back = rows.select(F.from_json("json", audit.schema, JSON_OPTIONS).alias("row")).select("row.*")
        written = spark.read.schema(audit.schema).options(**JSON_OPTIONS).json(folder)
        for got in (back, written):
            assert got.exceptAll(audit).isEmpty() and audit.exceptAll(got).isEmpty()
