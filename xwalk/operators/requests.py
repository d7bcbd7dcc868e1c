"""The raw API request log: deduplication and route parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.functions.text import decode_path_segment, decode_query_value


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; the log shipper repeats some rows as exact copies."""
    return requests.dropDuplicates(["request_id"])


def path_only(path: Column) -> Column:
    return F.split_part(path, F.lit("?"), F.lit(1))


def query_param(path: Column, name: str) -> Column:
    """Raw value of the first query parameter ``name`` ('' when present without a value), else NULL."""
    q = F.when(F.instr(path, "?") > 0, F.regexp_extract(path, r"(?s)\?(.*)\z", 1))
    pairs = F.split(q, "&")
    hit = F.filter(pairs, lambda p: (p == F.lit(name)) | p.startswith(name + "="))
    first = F.get(hit, 0)
    return F.when(first.isNotNull(), F.coalesce(F.substring(first, len(name) + 2, 1 << 30), F.lit("")))


def _segment_after(p: Column, prefix: str) -> Column:
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))


_ID_PREFIXES = ["/api/mappings/", "/api/audit/rollback/", "/api/import/batch/"]
_NAMED_KEEP = ["merge", "sample", "import-history"]


def parse_route(method: Column, path: Column) -> tuple[Column, Column, Column]:
    """Route template, integer path id and decoded source name of a request."""
    p = path_only(path)
    route = F.concat(method, F.lit(" "), p)
    path_id = F.lit(None).cast("bigint")
    name = F.lit(None).cast("string")
    route_expr = None
    for prefix in _ID_PREFIXES:
        rest = _segment_after(p, prefix)
        seg = F.split_part(rest, F.lit("/"), F.lit(1))
        tail = F.substring(rest, F.length(seg) + 1, 1 << 30)
        is_id = rest.isNotNull() & seg.rlike(r"\A[0-9]+\z")
        templ = F.concat(method, F.lit(" " + prefix + ":id"), tail)
        route_expr = F.when(is_id, templ) if route_expr is None else route_expr.when(is_id, templ)
        path_id = F.when(is_id, seg.try_cast("bigint")).otherwise(path_id)
    rest = _segment_after(p, "/api/sources/")
    seg = F.split_part(rest, F.lit("/"), F.lit(1))
    tail = F.substring(rest, F.length(seg) + 1, 1 << 30)
    is_name = rest.isNotNull() & (F.length(seg) > 0) & ~seg.isin(_NAMED_KEEP)
    route_expr = route_expr.when(is_name, F.concat(method, F.lit(" /api/sources/:name"), tail)).otherwise(route)
    name = F.when(is_name, decode_path_segment(seg)).otherwise(name)
    return route_expr, path_id, name


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicated requests with their route template, path id, source name and query arguments."""
    r = distinct_requests(requests)
    route, path_id, name = parse_route(F.col("method"), F.col("path"))
    return r.select(
        "request_id",
        "ts",
        "session_id",
        route.alias("route"),
        path_id.alias("path_id"),
        name.alias("name"),
        query_param(F.col("path"), "permanent").alias("permanent"),
        decode_query_value(query_param(F.col("path"), "changeReason")).alias("change_reason"),
    )
