"""Column helpers on odd inputs: blank tests, target checks, patterns, client resolution, routes."""

from __future__ import annotations

from pyspark.sql import functions as F

from xwalk.functions.clients import client_agent, client_ip
from xwalk.functions.rules import is_blank, target_error
from xwalk.functions.text import like_pattern
from xwalk.operators.requests import parse_route, query_param


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_blank_and_target_rules(spark):
    values = [None, "", "\t", "  ", "﻿", "ACC001", " ACC001", "ACC001\n", "acc001", "ACC01", "ACC0001", "ACC١٢٣"]
    blank = _one(spark, [(v,) for v in values], "t string", is_blank(F.col("t")))
    assert blank == [True, True, True, True, True, False, False, False, False, False, False, False]
    errors = _one(spark, [(v,) for v in values], "t string", target_error(F.lit("account"), F.col("t")))
    assert errors == [None] * 5 + [None] + ["Invalid format for account"] * 6
    assert _one(spark, [("X1",)], "t string", target_error(F.lit("planet"), F.col("t"))) == ["Invalid domain"]
    assert _one(spark, [("PROD123",)], "t string", target_error(F.lit("product"), F.col("t"))) == [None]


def test_like_pattern_keeps_wildcards_and_drops_stray_backslashes():
    assert like_pattern("ca_h") == "%ca_h%"
    assert like_pattern(r"a\b") == "%ab%"
    assert like_pattern(r"50\%") == r"%50\%%"
    assert like_pattern("end\\") == "%end%"


def test_client_ip_rules(spark):
    rows = [
        (" 192.0.2.5 , 10.0.0.1", "198.51.100.1", "203.0.113.1"),
        (",10.0.0.1", "198.51.100.1", "203.0.113.1"),
        ("", "198.51.100.1", "203.0.113.1"),
        (None, "", "203.0.113.1"),
        (None, None, None),
    ]
    got = _one(spark, rows, "xff string, xri string, ra string", client_ip(F.col("xff"), F.col("xri"), F.col("ra")))
    assert got == ["192.0.2.5", "", "198.51.100.1", "203.0.113.1", "unknown"]
    assert _one(spark, [(None,), ("",), ("curl/8",)], "ua string", client_agent(F.col("ua"))) == ["unknown", "unknown", "curl/8"]


def test_routes_and_query_parameters(spark):
    rows = [
        ("PUT", "/api/mappings/123"),
        ("POST", "/api/mappings/7/restore"),
        ("DELETE", "/api/mappings/9?permanent=true&changeReason=dup+entry%21"),
        ("DELETE", "/api/sources/Legacy%20imports"),
        ("POST", "/api/sources/merge"),
        ("PUT", "/api/mappings/bulk"),
        ("DELETE", "/api/import/batch/4?permanent"),
    ]
    df = spark.createDataFrame(rows, "method string, path string")
    route, path_id, name = parse_route(F.col("method"), F.col("path"))
    got = [
        tuple(r)
        for r in df.select(route, path_id, name, query_param(F.col("path"), "permanent"), query_param(F.col("path"), "changeReason")).collect()
    ]
    assert got == [
        ("PUT /api/mappings/:id", 123, None, None, None),
        ("POST /api/mappings/:id/restore", 7, None, None, None),
        ("DELETE /api/mappings/:id", 9, None, "true", "dup+entry%21"),
        ("DELETE /api/sources/:name", None, "Legacy imports", None, None),
        ("POST /api/sources/merge", None, None, None, None),
        ("PUT /api/mappings/bulk", None, None, None, None),
        ("DELETE /api/import/batch/:id", 4, None, "", None),
    ]
