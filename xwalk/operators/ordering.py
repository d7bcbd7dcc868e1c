"""Order-dependent building blocks that stay distributed under skew.

A plain ``Window.partitionBy(group)`` puts each group into one task, and a
window without a partition puts the whole table there.  With one session,
source or key holding a large share of all rows, both break at scale.  The
helpers below split such work:

* ``rank_within`` numbers rows in order, globally or within groups, from a
  range-partitioned sort plus per-partition offsets.  A hot group spans many
  range partitions, and the offset table has at most one row per partition
  and group.
* ``previous_value`` is a lag within a group, computed per bounded chunk and
  then across chunk summaries.
* ``join_parents`` joins rows with what they refer to, where many references
  are null or name the same parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xwalk.session import cut_lineage


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns that may be NULL, keeping the left side's key columns."""
    lcols = left.columns
    rkeep = [c for c in right.columns if c not in on]
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r.`{c}`")) for c in on])
    return lhs.join(rhs, cond, how).select(
        *[F.col(f"_l.`{c}`").alias(c) for c in lcols], *[F.col(f"_r.`{c}`").alias(c) for c in rkeep]
    )


#: Tasks that the rows referring to one parent are spread over.
PARENT_SPREAD = 16


def join_parents(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Left join of rows that have an ``id`` with the few rows that their column ``on`` refers to.

    A plain join brings all rows without a reference to one task, and all
    that refer to one parent to another.  Here the first are dealt by their
    id, and each parent is repeated for the parts that its rows are dealt to.
    """
    parts = F.when(F.col(on).isNull(), F.lit(1 << 20)).otherwise(F.lit(PARENT_SPREAD))
    dealt = children.withColumn("_part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    repeated = parents.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARENT_SPREAD - 1))))
    return dealt.join(repeated, [on, "_part"], "left").drop("_part")


def clear_references(rows: DataFrame, on: str, gone: DataFrame) -> DataFrame:
    """The rows with their reference ``on`` set to NULL where ``gone``, a table of that column alone, lists it."""
    joined = join_parents(rows, gone.select(on, F.lit(True).alias("_gone")), on)
    cleared = F.when(F.col("_gone").isNull(), F.col(on)).alias(on)
    return joined.select(*[cleared if c == on else F.col(c) for c in rows.columns])


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within(
    df: DataFrame,
    order: list[Column],
    group: list[str] | None = None,
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within ``group``.

    ``order`` must be a total order within a group (end it with a unique
    column), so the result is deterministic.  With no group the place is
    global.  ``start`` shifts the numbering, which also serves to allocate
    new ids above a high-water mark.
    """
    group = list(group or [])
    gcols = [F.col(c) for c in group]
    ordered = df.repartitionByRange(_partitions(df), *gcols, *order).sortWithinPartitions(*gcols, *order)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    )
    summary = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = join_null_safe(tagged, summary.drop("_n"), ["_pid", *group])
    return numbered.withColumn(
        name, (F.col("_before") + F.col("_mono") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_pid", "_mono", "_before", "_first")


def first_n(df: DataFrame, group: list[str], seq: str, n: int, name: str = "_rank", chunk_size: int = 1024) -> DataFrame:
    """Keep the first ``n`` rows of each group in order of the integer column ``seq``, ranked in ``name``.

    Rows are counted per chunk of ``chunk_size`` consecutive ``seq`` values
    (an aggregate), a window over the chunk counts of each group finds the
    chunks that hold the first ``n``, and only rows of those chunks are
    ranked, within their chunk.  No window ever holds more than one chunk or
    one row per chunk, however large a group is.
    """
    d = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk_size)))
    counts = d.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).where(F.col("_before") < n)
    d = d.join(counts.select(*group, "_chunk", "_before"), [*group, "_chunk"])
    inner = Window.partitionBy(*group, "_chunk").orderBy(seq)
    d = d.withColumn(name, F.row_number().over(inner) + F.col("_before"))
    return d.where(F.col(name) <= n).drop("_chunk", "_before")


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add, for each ``name: value``, the sum of ``value`` over all rows before this one in ``order``.

    A range-partitioned sort, per-partition totals (at most one row per
    partition, so broadcast is safe), then a running sum inside each
    partition.  ``order`` must be total.
    """
    ordered = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ordered.withColumns({f"_v_{k}": v for k, v in values.items()})
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    totals = tagged.groupBy("_pid").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    prior = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0)).alias(f"_o_{k}") for k in values])
    inside = Window.partitionBy("_pid").orderBy("_mono").rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.join(F.broadcast(offsets), "_pid")
    for k in values:
        out = out.withColumn(k, (F.col(f"_o_{k}") + F.coalesce(F.sum(f"_v_{k}").over(inside), F.lit(0))).cast("bigint"))
    return out.drop("_pid", "_mono", *[f"_v_{k}" for k in values], *[f"_o_{k}" for k in values])


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position", offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + k`` of a global order, numbered.

    Planned as a per-partition top-(offset + k) followed by a merge of at most
    (offset + k) rows per partition, so the work outside the scan is bounded
    by the page, not by the table.
    """
    head = df.orderBy(*order).limit(offset + k)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(name) > offset)


#: Pages that end within so many rows are picked without a full sort.
NEAR_ROWS = 10_000


def take_page(df: DataFrame, order: list[Column], limit: int | None = None, offset: int = 0) -> DataFrame:
    """``limit`` rows of a total order from ``offset`` on, with their ``position`` from 1; all rows without a limit.

    Near pages are top-k selections.  For a page far down the list, where
    those would bring all earlier rows to one task, the rows are sorted in
    ranges.
    """
    if limit is not None and offset + limit <= NEAR_ROWS:
        return top_k(df, order, limit, offset=offset)
    numbered = rank_within(df, order)
    if limit is None:
        return numbered.where(F.col("position") > offset)
    return numbered.where(F.col("position").between(offset + 1, offset + limit))


def previous_value(
    df: DataFrame,
    key: list[str],
    order_prefix: list[str],
    seq: str,
    value: Column,
    name: str,
    chunk_size: int = 4096,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among earlier rows of the same ``key``.

    Rows are ordered by ``order_prefix`` then the integer column ``seq``; the
    order must be total within a key.  Rows whose ``value`` is NULL take part
    but are skipped as sources, so a NULL result means "no earlier row with a
    value" (wrap values in a struct so a NULL field is not mistaken for
    that).  The lag runs in two levels: within chunks of ``chunk_size``
    consecutive ``seq`` values, and across the last values of the chunks, so
    no window partition holds more than one chunk's rows or one row per
    chunk of a key.
    """
    chunk = "_chunk"
    part = [*key, *order_prefix, chunk]
    inner = Window.partitionBy(*part).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    d = df.select(
        "*", F.floor(F.col(seq) / F.lit(chunk_size)).alias(chunk), value.alias("_val")
    ).withColumn("_prev_in", F.last("_val", ignorenulls=True).over(inner))
    across = Window.partitionBy(*key).orderBy(*order_prefix, chunk).rowsBetween(Window.unboundedPreceding, -1)
    last = (
        d.groupBy(*part)
        .agg(F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col(seq))).alias("_last"))
        .select(*part, F.last("_last", ignorenulls=True).over(across).alias("_prev_chunk"))
    )
    d = join_null_safe(d, last, part)
    keep = [c for c in df.columns]
    return d.select(*keep, F.coalesce("_prev_in", "_prev_chunk").alias(name))
