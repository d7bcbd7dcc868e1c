"""Change capture: audit rows from before and after images of mapping rows.

The store records every row change with both full images and the list of
fields that differ.  Here that is a Column computation over image pairs, so
any job that knows the before and after state of its rows (an import, an
edit, a diff of two snapshots) produces its audit rows in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.operators.ordering import rank_within
from xwalk.session import cut_lineage
from xwalk.sources.schemas import AUDIT_COLUMNS, MAPPING_COLUMNS, MAPPINGS

# Field names of a mapping image in the order the audit lists changed fields:
# by name length, then bytewise (the key order of a stored JSON object).
CHANGED_FIELD_ORDER: list[str] = sorted(MAPPING_COLUMNS, key=lambda n: (len(n), n.encode()))

#: Buckets of ids by which two snapshots are compared; as many rows are broadcast at most.
CHECKSUM_BUCKETS = 1 << 16


def image(prefix: str | None = None, **overrides: Column) -> Column:
    """A mapping row image built from columns (``prefix.name``) with some fields replaced."""
    fields = []
    for f in MAPPINGS.fields:
        value = overrides.get(f.name)
        if value is None:
            value = F.col(f"{prefix}.{f.name}" if prefix else f.name)
        fields.append(value.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def changed_fields(old: Column, new: Column) -> Column:
    """Names of image fields whose values differ (NULL-safe), in audit order."""
    return F.array_compact(
        F.array(*[F.when(~old.getField(n).eqNullSafe(new.getField(n)), F.lit(n)) for n in CHANGED_FIELD_ORDER])
    )


def audit_rows(
    changes: DataFrame,
    base_id: Column | int,
    order: list[Column] | None = None,
    ordinal: str | None = None,
) -> DataFrame:
    """Number change rows into audit rows.

    ``changes`` carries ``action``, ``old_values``, ``new_values``,
    ``session_id``, ``ip_address``, ``change_reason``, ``import_batch_id``
    and ``created_at``.  Ids continue above ``base_id``: either from an
    existing unique, change-ordered ``ordinal`` column, or numbered in
    ``order``; either way they rise in change order.  UPDATE rows whose
    images do not differ are dropped, as a no-op write records nothing.
    """
    rows = changes.withColumn(
        "changed_fields",
        F.when(F.col("action") == "UPDATE", changed_fields(F.col("old_values"), F.col("new_values"))),
    ).where((F.col("action") != "UPDATE") | (F.size("changed_fields") > 0))
    rows = rows.withColumn("record_id", F.coalesce(F.col("new_values.id"), F.col("old_values.id")))
    rows = rows.withColumn("table_name", F.lit("mappings"))
    if ordinal is not None:
        numbered = rows.withColumn("_n", F.col(ordinal))
    else:
        numbered = rank_within(rows, order, name="_n")
    return numbered.withColumn("id", (F.col("_n") + base_id).cast("bigint")).select(*AUDIT_COLUMNS)


def _differing_buckets(before: DataFrame, after: DataFrame, buckets: int) -> DataFrame:
    """The hash buckets of ids in which the rows of two snapshots differ, by row count and checksum.

    At most ``buckets`` rows.  A hash skips nulls, so it takes in which fields
    are null as well.
    """
    fields = [F.col(n) for n in MAPPING_COLUMNS]
    mark = F.xxhash64(*fields, *[f.isNull() for f in fields]).cast("decimal(20,0)")

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(_bucket(buckets).alias("bucket"), F.lit(sign).alias("n"), (mark * sign).alias("mark"))

    sums = signed(before, -1).union(signed(after, 1)).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("mark").alias("mark"))
    return cut_lineage(sums.where("n != 0 OR mark != 0").select("bucket"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(buckets))


def snapshot_changes(before: DataFrame, after: DataFrame, buckets: int = CHECKSUM_BUCKETS) -> DataFrame:
    """``id, action, changed_fields, old_values, new_values`` of each mapping that two snapshots hold differently.

    Rows only in ``after`` are INSERTs, rows only in ``before`` DELETEs, and
    rows in both with a differing field UPDATEs; applied to ``before`` they
    give ``after``.  Checksums per bucket of ids are compared first, and only
    buckets that differ are shuffled and joined, so a few changes in a large
    store cost two scans.  An id stands once in each snapshot.
    """
    differing = F.broadcast(_differing_buckets(before, after, buckets))

    def images(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn("bucket", _bucket(buckets)).join(differing, "bucket", "left_semi").select("id", image().alias(name))

    old, new = F.col("old_values"), F.col("new_values")
    action = F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    pairs = images(before, "old_values").join(images(after, "new_values"), "id", "full_outer").withColumn("action", action)
    fields = F.when(F.col("action") == "UPDATE", changed_fields(old, new))
    changed = pairs.withColumn("changed_fields", fields).where((F.col("action") != "UPDATE") | (F.size("changed_fields") > 0))
    return changed.select("id", "action", "changed_fields", "old_values", "new_values")


def capture_changes(before: DataFrame, after: DataFrame, context: dict[str, Column], base_id: int) -> DataFrame:
    """Audit rows that turn snapshot ``before`` into ``after``, in order of the mapping's id.

    ``context`` gives session_id, ip_address, change_reason, import_batch_id
    and created_at.
    """
    told = [context[c].alias(c) for c in ("session_id", "ip_address", "change_reason", "import_batch_id", "created_at")]
    changes = snapshot_changes(before, after).select("action", "old_values", "new_values", *told)
    return audit_rows(changes, base_id, [F.coalesce(F.col("new_values.id"), F.col("old_values.id"))])


#: DuckDB statement of how the stored mappings differ from the last images in the audit log; used to test the job.
AUDIT_DRIFT_SQL = f"""
WITH logged AS (
  SELECT {", ".join("record_id AS id" if n == "id" else f"new_values.{n} AS {n}" for n in MAPPING_COLUMNS)}
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC NULLS LAST, id DESC) AS place
        FROM audit_log WHERE table_name = 'mappings')
  WHERE place = 1 AND action <> 'DELETE' AND new_values IS NOT NULL),
pairs AS (
  SELECT coalesce(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
         CASE WHEN o.id = n.id THEN list_filter([{", ".join(f"CASE WHEN o.{n} IS DISTINCT FROM n.{n} THEN '{n}' END" for n in CHANGED_FIELD_ORDER)}],
                                                lambda x: x IS NOT NULL) END AS changed_fields,
         CASE WHEN o.id IS NOT NULL THEN {{{", ".join(f"'{n}': o.{n}" for n in MAPPING_COLUMNS)}}} END AS old_values,
         CASE WHEN n.id IS NOT NULL THEN {{{", ".join(f"'{n}': n.{n}" for n in MAPPING_COLUMNS)}}} END AS new_values
  FROM logged o FULL OUTER JOIN mappings n ON o.id = n.id)
SELECT * FROM pairs WHERE action <> 'UPDATE' OR len(changed_fields) > 0
"""
