"""Using the crosswalk on data: translation of landed source values, and proposals for values without a target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xwalk.functions import rules
from xwalk.functions.rules import WHITE_SPACE_CLASS, format_ok, is_blank
from xwalk.functions.text import trim_white_space
from xwalk.operators.imports import bind_records


def translate_records(
    files: DataFrame, records: DataFrame, m: DataFrame, targets: DataFrame, client_id: str = rules.DEFAULT_CLIENT
) -> DataFrame:
    """Each landed record with the standard code that the crosswalk holds for its source now, and the code's name.

    Source and domain must match exactly; of several live mappings or
    catalog entries the one with the lowest id counts.  What the crosswalk
    lacks is NULL, and nothing is imported.
    """
    raw = bind_records(files, records).select("file_id", "record_no", "source", "domain")
    live = m.where(F.col("deleted_at").isNull() & (F.col("client_id") == client_id) & (F.col("source") != "") & (F.col("domain") != ""))
    code = F.when(~is_blank(F.col("target")), F.col("target"))
    stored = live.groupBy("source", "domain").agg(F.min(F.struct("id", "status", code.alias("code"))).alias("stored"))
    names = targets.where(F.col("client_id") == client_id).groupBy("domain", "code").agg(F.min(F.struct("id", "name")).alias("entry"))
    found = raw.join(stored, ["source", "domain"], "left").withColumn("code", F.col("stored.code"))
    return found.join(names, ["domain", "code"], "left").select(
        "file_id", "record_no", "source", "domain", F.col("stored.id").alias("mapping_id"), "stored.status", "code", "entry.name"
    )


def unmapped_values(files: DataFrame, records: DataFrame, m: DataFrame, client_id: str = rules.DEFAULT_CLIENT) -> DataFrame:
    """Source values in landed files that have no standard code, with how often they occur and why.

    The reason is ``no target`` where a live mapping has the value but no
    code, ``deleted`` where only deleted ones have it, and else ``missing``.
    Landed values are counted before they meet the crosswalk, so a frequent
    one is a single row there.
    """
    raw = bind_records(files, records).where((F.col("source") != "") & (F.col("domain") != ""))
    per_file = raw.groupBy("source", "domain", "file_id").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("at"))
    values = per_file.groupBy("source", "domain").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.min("at").alias("first_received"), F.max("at").alias("last_received")
    )
    live = F.col("deleted_at").isNull()
    coded = ~is_blank(F.col("target"))
    stored = m.where(F.col("client_id") == client_id).groupBy("source", "domain").agg(
        F.min_by(coded, F.when(live, F.col("id"))).alias("coded"), F.max(live).alias("live")
    )
    reason = F.when(F.col("live"), "no target").when(~F.col("live"), "deleted").otherwise("missing")
    return values.join(stored, ["source", "domain"], "left").where(~F.coalesce(F.col("live") & F.col("coded"), F.lit(False))).select(
        "source", "domain", reason.alias("reason"), "records", "files", "first_received", "last_received"
    )


def comparable(c: Column) -> Column:
    """Lower case, trimmed, each run of white space as one space."""
    return F.lower(F.regexp_replace(trim_white_space(c), WHITE_SPACE_CLASS + "+", " "))


def letter_triples(c: Column) -> Column:
    """The distinct three-character substrings of a text; a shorter text is its own only one, an empty text has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(c) - 2, F.lit(1)))
    return F.when(c != "", F.array_distinct(F.transform(starts, lambda i: F.substring(c, i, F.lit(3)))))


def suggest_targets(m: DataFrame, targets: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` catalog codes for each live mapping without a target, by how alike its source and their names are.

    The score is the share of three-character substrings that both texts
    have in common.  Each distinct text is compared once, and only with names
    that share a substring with it.
    """
    place = ["client_id", "domain"]
    open_rows = m.where(F.col("deleted_at").isNull() & is_blank(F.col("target")))
    open_rows = open_rows.select(F.col("id").alias("mapping_id"), *place, comparable(F.col("source")).alias("text"))
    texts = open_rows.select(*place, "text").distinct().withColumn("triples", letter_triples(F.col("text")))
    texts = texts.select(*place, "text", F.size("triples").alias("text_size"), F.explode("triples").alias("triple"))

    usable = targets.where(~is_blank(F.col("code")) & format_ok(F.col("domain"), F.col("code")))
    names = usable.select(*place, F.col("id").alias("target_id"), "code", "name", letter_triples(comparable(F.col("name"))).alias("triples"))
    names = names.select(*place, "target_id", "code", "name", F.size("triples").alias("name_size"), F.explode("triples").alias("triple"))

    pair = [*place, "text", "text_size", "target_id", "code", "name", "name_size"]
    shared = texts.join(names, [*place, "triple"]).groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    scored = shared.withColumn("score", F.col("n") / (F.col("text_size") + F.col("name_size") - F.col("n")))
    order = Window.partitionBy(*place, "text").orderBy(F.col("score").desc(), "code", "target_id")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return open_rows.join(best, [*place, "text"]).select(
        "mapping_id", F.col("rank").cast("long").alias("rank"), "target_id", "code", "name", "score"
    )


TRANSLATE_RECORDS_SQL = f"""
WITH good AS (
  SELECT * FROM import_files f WHERE NOT EXISTS (
    SELECT 1 FROM import_records r WHERE r.file_id = f.file_id AND len(r.cells) <> len(f.header))),
raw AS (
  SELECT file_id, record_no,
    CASE WHEN list_contains(header, 'source') THEN trim(cells[list_position(header, 'source')], ' ' || chr(9)) END AS source,
    CASE WHEN list_contains(header, 'domain') THEN trim(cells[list_position(header, 'domain')], ' ' || chr(9)) END AS domain
  FROM import_records JOIN good USING (file_id)),
live AS (
  SELECT * FROM mappings WHERE deleted_at IS NULL AND client_id = 'default' AND source <> '' AND domain <> ''
  QUALIFY row_number() OVER (PARTITION BY source, domain ORDER BY id) = 1),
names AS (
  SELECT * FROM targets WHERE client_id = 'default' QUALIFY row_number() OVER (PARTITION BY domain, code ORDER BY id) = 1)
SELECT r.file_id, r.record_no, r.source, r.domain, l.id AS mapping_id, l.status,
  CASE WHEN NOT regexp_full_match(l.target, '{WHITE_SPACE_CLASS}*') THEN l.target END AS code,
  CASE WHEN NOT regexp_full_match(l.target, '{WHITE_SPACE_CLASS}*') THEN n.name END AS name
FROM raw r LEFT JOIN live l ON l.source = r.source AND l.domain = r.domain
LEFT JOIN names n ON n.domain = r.domain AND n.code = l.target
"""

SUGGEST_TARGETS_SQL = f"""
WITH rules(domain, prefix) AS (VALUES {", ".join(f"('{d}', '{p}')" for d, p in rules.DOMAIN_PREFIXES.items())}),
texts AS (
  SELECT id AS mapping_id, client_id, domain, lower(trim(regexp_replace(source, '{WHITE_SPACE_CLASS}+', ' ', 'g'))) AS t
  FROM mappings WHERE deleted_at IS NULL AND (target IS NULL OR regexp_full_match(target, '{WHITE_SPACE_CLASS}*'))),
names AS (
  SELECT id, client_id, domain, code, name, lower(trim(regexp_replace(name, '{WHITE_SPACE_CLASS}+', ' ', 'g'))) AS t
  FROM targets JOIN rules USING (domain) WHERE regexp_full_match(code, prefix || '[0-9][0-9][0-9]')),
a AS (SELECT *, list_distinct([t[i:i + 2] FOR i IN range(1, greatest(length(t) - 1, 2))]) AS g FROM texts WHERE t <> ''),
b AS (SELECT *, list_distinct([t[i:i + 2] FOR i IN range(1, greatest(length(t) - 1, 2))]) AS g FROM names WHERE t <> ''),
scored AS (
  SELECT a.mapping_id, b.id AS target_id, b.code, b.name, len(list_intersect(a.g, b.g)) AS n, len(a.g) + len(b.g) AS total
  FROM a JOIN b USING (client_id, domain)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mapping_id ORDER BY n::DOUBLE / (total - n) DESC, code, target_id) AS rank
  FROM scored WHERE n > 0)
SELECT mapping_id, rank, target_id, code, name, n::DOUBLE / (total - n) AS score FROM ranked WHERE rank <= 3
"""

UNMAPPED_VALUES_SQL = f"""
WITH t AS ({TRANSLATE_RECORDS_SQL})
SELECT t.source, t.domain,
  CASE WHEN EXISTS (FROM mappings m WHERE m.source = t.source AND m.domain = t.domain AND client_id = 'default' AND deleted_at IS NULL) THEN 'no target'
       WHEN EXISTS (FROM mappings m WHERE m.source = t.source AND m.domain = t.domain AND client_id = 'default') THEN 'deleted' ELSE 'missing' END AS reason,
  count(*) AS records, count(DISTINCT file_id) AS files, min(received_at) AS first_received, max(received_at) AS last_received
FROM t JOIN import_files USING (file_id) WHERE code IS NULL AND t.source <> '' AND t.domain <> '' GROUP BY ALL
"""
