"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the space again and again at the median of a random
projection.  A query's leaves of all trees stand in one queue, the nearest
first, and the query reads a fixed share of it.  What these leaves hold is
ranked by the exact inner product.

Every vector is indexed; only the trees' planes come from a sample.  The rows
are dealt over tasks, each of which sorts its own into the leaves, and every
query visits all of them.  So a row is sent once, however many trees there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xwalk.session import cut_lineage

TREES = 4
#: Vectors that the planes are fitted on, at most, and how many of them a leaf holds.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 64
#: Share of all leaves of all trees that a query reads.
SEARCH_SHARE = 0.35
#: Candidate scores that a task holds before it drops all but the best of each query.
HELD_SCORES = 1 << 18
#: Numbers in the vectors that one task searches in, at most, and how few rows make a task of their own.
PART_NUMBERS, LEAST_ROWS = 1 << 23, 1 << 10
#: Queries that a task answers at a time.
QUERY_ROWS = 1 << 12


@dataclass(frozen=True)
class Forest:
    """Planes (trees by nodes by dimensions) and thresholds (trees by nodes); node ``k`` has children ``2k+1`` and ``2k+2``.

    Vectors are divided by ``scale``, the largest norm, and get one more
    dimension that fills them up to length 1; so the largest inner product
    is the smallest distance.
    """

    planes: np.ndarray
    thresholds: np.ndarray
    depth: int
    scale: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack((scaled, rest))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each indexed vector in each tree."""
        lifted, out = self.lift(vectors), []
        for planes, thresholds in zip(self.planes, self.thresholds):
            node = np.zeros(len(lifted), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((lifted * planes[node]).sum(axis=1) > thresholds[node])
            out.append(node - (1 << self.depth) + 1)
        return np.stack(out)

    def nearest_leaves(self, queries: np.ndarray, share: float) -> np.ndarray:
        """The first ``share`` of each query's queue: leaves of all trees by squared distance beyond the planes crossed."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        lifted = np.column_stack((unit, np.zeros(len(unit))))
        far = []
        for planes, thresholds in zip(self.planes, self.thresholds):
            side = lifted @ planes.T - thresholds
            crossed = np.zeros((len(unit), 1))
            for level in range(self.depth):
                own = side[:, (1 << level) - 1 : (2 << level) - 1]
                below = crossed + np.maximum(own, 0) ** 2, crossed + np.maximum(-own, 0) ** 2
                crossed = np.stack(below, axis=2).reshape(len(unit), -1)
            far.append(crossed)
        queue = np.concatenate(far, axis=1)
        return np.argsort(queue, axis=1, kind="stable")[:, : int(np.ceil(queue.shape[1] * share))]


def fit_forest(sample: np.ndarray, scale: float, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 11) -> Forest:
    """Trees of equal depth over the sample, each node split at its median along a random direction."""
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(len(sample), 1) / leaf_rows))) if len(sample) else 0
    nodes = (1 << depth) - 1
    planes = rng.standard_normal((trees, max(nodes, 1), sample.shape[1] + 1))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    forest = Forest(planes, np.zeros((trees, max(nodes, 1))), depth, scale)
    lifted = forest.lift(sample)
    for tree in range(trees):
        node = np.zeros(len(lifted), np.int64)
        for level in range(depth):
            at = (lifted * planes[tree][node]).sum(axis=1)
            for k in range((1 << level) - 1, (2 << level) - 1):
                own = at[node == k]
                forest.thresholds[tree, k] = np.median(own) if own.size else 0
            node = 2 * node + 1 + (at > forest.thresholds[tree][node])
    return forest


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(query: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best distinct candidates of each query; equal scores go to the smaller id."""
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    fresh = np.ones(query.size, bool)
    fresh[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])
    query, other, score = query[fresh], other[fresh], score[fresh]
    begins = np.searchsorted(query, query)
    top = np.arange(query.size) - begins < k
    return query[top], other[top], score[top]


def _search(forest: Forest, share: float, k: int, ids: np.ndarray, vectors: np.ndarray) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
    """A search in some of the rows: it takes ids and vectors of queries and gives ``query, id, near`` of the best in the leaves they read."""
    leaf = forest.leaves(vectors) + (np.arange(len(forest.planes)) << forest.depth)[:, None]
    order = np.argsort(leaf.reshape(-1), kind="stable")
    cuts = np.searchsorted(leaf.reshape(-1)[order], np.arange((len(forest.planes) << forest.depth) + 1))
    rows, small = order % max(len(ids), 1), vectors.astype(np.float32)
    longest = np.sqrt((vectors**2).sum(axis=1).max(initial=0))

    def search(query_ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, ...]:
        wanted = np.zeros((len(cuts) - 1, len(query_ids)), bool)
        wanted[forest.nearest_leaves(asked, share), np.arange(len(query_ids))[:, None]] = True
        asked_small = asked.astype(np.float32)
        # What single precision may be off by, so that it drops none of the best.
        slack = 2e-5 * longest * np.sqrt((asked**2).sum(axis=1))
        bound = np.full(len(query_ids), -np.inf)
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        held = 0
        for at in np.flatnonzero(cuts[1:] > cuts[:-1]):
            own, query = rows[cuts[at] : cuts[at + 1]], np.flatnonzero(wanted[at])
            near = asked_small[query] @ small[own].T
            new = np.flatnonzero(np.isneginf(bound[query]))
            if new.size and own.size > k:  # one of them may be the query itself
                bound[query[new]] = np.partition(near[new], own.size - k - 1, axis=1)[:, own.size - k - 1] - slack[query[new]]
            row, column = np.divmod(np.flatnonzero(near >= bound[query].astype(np.float32)[:, None]), own.size)
            row, column = query[row], own[column]
            apart = query_ids[row] != ids[column]
            row, column = row[apart], column[apart]
            for some in range(0, len(row), HELD_SCORES):
                part = slice(some, some + HELD_SCORES)
                exact = np.einsum("ij,ij->i", asked[row[part]], vectors[column[part]])
                kept.append((row[part], ids[column[part]], np.round(exact, 12)))
                held += len(exact)
                if held > HELD_SCORES:
                    kept = [_best(*(np.concatenate(c) for c in zip(*kept)), k)]
                    found, begins, count = np.unique(kept[0][0], return_index=True, return_counts=True)
                    full = count == k
                    bound[found[full]] = kept[0][2][(begins + count - 1)[full]] - slack[found[full]]
                    held = 0
        row, other, near = _best(*(np.concatenate(c) for c in zip(*kept)), k)
        return query_ids[row], other, near

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    search_share: float = SEARCH_SHARE,
) -> DataFrame:
    """``query_id, rank, key, score``: for each query row its ``k`` nearest other rows of ``vectors``.

    Nearness is the largest inner product, in double precision; ties go to
    the smaller id.  Vectors that are null or zero, that hold null or
    non-finite numbers, or whose length differs from most take no part.
    Rows that share an id count as one.
    """
    x, spark = F.col(vector), vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
        return df.where(finite & F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("id")).agg(F.min(x).alias("vector"))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    indexed = cut_lineage(usable(vectors))
    facts = indexed.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("scale"), F.mode(F.size("vector")).alias("size")).first()
    indexed = indexed.where(F.size("vector") == (facts["size"] or 0))
    share = int(min(1.0, sample_rows / max(facts["n"], 1)) * (1 << 30))
    sample = indexed.where(F.pmod(F.xxhash64("id", F.lit("forest")), F.lit(1 << 30)) < share).orderBy("id").select("vector").toArrow()
    points = _matrix(sample.column(0).combine_chunks()) if sample.num_rows else np.zeros((0, facts["size"] or 1))
    forest = fit_forest(points, facts["scale"] or 1.0)
    asked = cut_lineage(usable(queries).where(F.size("vector") == (facts["size"] or 0)))

    cores = spark.sparkContext.defaultParallelism
    parts = max(-(-facts["n"] * (facts["size"] or 0) // PART_NUMBERS), min(cores, facts["n"] // LEAST_ROWS), 1)
    dealt = indexed.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "vector")
    everywhere = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "id", "vector")
    shared = spark.sparkContext.broadcast(forest)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by part, those to search in before the queries."""
        now, own, search = None, [], None
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False))) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == stop:
                    continue
                piece = batch.slice(start, stop - start)
                part, asks = piece.column(0)[0].as_py(), piece.column(1)[0].as_py()
                if part != now:
                    now, own, search = part, [], None
                ids, points = piece.column(2).to_numpy(), _matrix(piece.column(3))
                if not asks:
                    own.append((ids, points))
                elif own or search:
                    if search is None:
                        search = _search(shared.value, search_share, k, *(np.concatenate(c) for c in zip(*own)))
                        own = []
                    for some in range(0, len(ids), QUERY_ROWS):
                        found = search(ids[some : some + QUERY_ROWS], points[some : some + QUERY_ROWS])
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query", "id", "near"])

    together = dealt.unionByName(everywhere).repartitionById(parts, F.col("part")).sortWithinPartitions("part", "asks")
    found = together.mapInArrow(find, "query long, id long, near double")
    first = Window.partitionBy("query").orderBy(F.desc("near"), "id")
    best = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k)
    pairs = best.join(indexed, "id").join(asked.select(F.col("id").alias("query"), F.col("vector").alias("asked")), "query")
    products = F.zip_with("asked", "vector", lambda a, b: a.cast("double") * b.cast("double"))
    scored = pairs.select("query", "id", F.aggregate(products, F.lit(0.0), lambda s, p: s + p).alias("score"))
    last = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scored.select(F.col("query").alias("query_id"), F.row_number().over(last).alias("rank"), F.col("id").alias(key), "score")
