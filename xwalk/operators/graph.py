"""Connected components of an edge list, in a number of joins that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.session import cut_lineage


def _turned(edges: DataFrame, one: tuple[str, str], two: tuple[str, str]) -> DataFrame:
    """Two rows (``a``, ``b``) for each row, each of two of its columns; the rows are read once."""
    ends = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (one, two)]
    return edges.select(F.explode(F.array(*ends)).alias("edge")).select("edge.a", "edge.b")


def _star(edges: DataFrame) -> DataFrame:
    """One round: hang the larger neighbours of each node, then its smaller ones, on its least neighbour."""
    both = _turned(edges, ("a", "b"), ("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    return _turned(large.join(low, "a"), ("a", "m"), ("b", "m")).where(F.col("a") != F.col("b")).distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Whether each node hangs on one other at most, and on none if others hang on it."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.agg(F.count_if(F.expr("up > 1 OR up = 1 AND least = 0"))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (columns ``a`` and ``b``); the component is its least node.

    Alternates large-star and small-star rounds until every node hangs on the
    least node of its component.  Only a count per round reaches the driver.
    To add edges to components that are known, pass those as edges too.
    """
    pairs = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(_star(cut_lineage(pairs.distinct())))
    while not _is_flat(edges):
        edges = cut_lineage(_star(edges))
    return _turned(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")
