"""Every job with a DuckDB statement returns the same rows as that statement, on real and odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from tests.conftest import data_dir
from xwalk.plans import activity, catalog, edits, imports
from xwalk.plans.oracles import ORACLE_SQL
from xwalk.sources.schemas import ALL_TABLES

JOBS = {}
for module in (activity, catalog, edits, imports):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, name, scale):
    root = os.path.join(data_dir(), scale)
    df = JOBS[name](spark, root)
    cols, want = _duck(root, ORACLE_SQL[name])
    assert cols == df.columns
    got = Counter(_norm(tuple(r)) for r in df.collect())
    want = Counter(_norm(tuple(r)) for r in want)
    assert got == want
