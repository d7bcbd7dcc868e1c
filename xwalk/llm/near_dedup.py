"""Near-duplicate detection with SetSketch registers.

A text is the set of its word shingles.  A sketch holds, for each of its
registers, the least of exponentially distributed values drawn from the
shingles, truncated to an exponential scale, so that two sketches agree in a
register about as often as the sets overlap, and sketches of parts merge by
taking the larger register.  Texts that agree in a whole band of registers
are candidates; a joint likelihood of the registers discards most of the
false ones, and full sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.llm.blocks import bound_batches, mix, sparing, word_hashes
from xwalk.operators.graph import connected_components
from xwalk.session import brief_shuffles, cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio between neighbouring register values; so close to 1 that equal registers mean equal minima.
BASE = 1.001
#: Candidates whose estimated similarity is lower than the wanted one by more than this are discarded; 6 standard errors.
MARGIN = 0.18
#: Shingles sketched at a time.
SKETCH_SHINGLES = 1 << 19


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(shingles, bounds, rows)`` for groups of texts: hashes of the distinct shingles of each whole text.

    A text of fewer words than a shingle has its whole word sequence as one.
    """
    for hashes, bounds, rows in word_hashes(texts):
        sizes = np.diff(bounds)
        count = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
        owner = np.repeat(np.arange(sizes.size), count)
        first = np.cumsum(count) - count
        start = np.arange(int(count.sum())) - np.repeat(first - bounds[:-1], count)
        stop = np.repeat(bounds[1:], count)
        value = np.zeros(start.size, np.uint64)
        for k in range(words):
            inside = start + k < stop
            value[inside] = (value[inside] + hashes[start[inside] + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value = mix(value)
        bits = np.uint64(max(1, int(sizes.size).bit_length()))
        order = np.argsort(owner.astype(np.uint64) << (np.uint64(64) - bits) | value >> bits)
        value, owner = value[order], owner[order]
        fresh = np.ones(value.size, bool)
        fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        value, owner = value[fresh], owner[fresh]
        yield value, np.searchsorted(owner, np.arange(sizes.size + 1)), rows


def sketch(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers (texts by ``REGISTERS``) of sets of distinct shingle hashes; 0 throughout for an empty set.

    Each shingle emits values at random times, each for a random register, so
    that every register sees exponential waiting times.  Values later than a
    set's horizon cannot matter once all its registers are taken; the few
    sets with an open register go on with twice the horizon.
    """
    sizes = np.diff(bounds)
    least = np.full((sizes.size, REGISTERS), np.inf)
    horizon = (np.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    todo = np.flatnonzero(sizes)
    while todo.size:
        chosen = np.zeros(sizes.size, bool)
        chosen[todo] = True
        owner = np.repeat(np.arange(sizes.size), sizes)
        own = chosen[owner]
        h, owner = shingles[own], owner[own]
        at, end = np.zeros(h.size), horizon[owner]
        step = 0
        flat = least.reshape(-1)
        while h.size:
            step += 1
            drawn = mix(h + np.uint64(step * 0xD1B54A32D192ED03 % (1 << 64)))
            at = at - np.log(((drawn >> np.uint64(11)) + 0.5) * 2.0**-53) / REGISTERS
            on = at <= end
            h, owner, at, end, drawn = h[on], owner[on], at[on], end[on], drawn[on]
            register = (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(flat, owner * REGISTERS + register, at)
        horizon *= 2
        todo = todo[np.isinf(least[todo]).any(axis=1)]
    with np.errstate(divide="ignore"):
        scaled = np.floor(1 - np.log(least) / np.log(BASE)) + 20_000
    return np.where(np.isinf(least), 0, np.clip(scaled, 1, 65_535)).astype("<u2")


def _signatures(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """Per row: key, number of shingles, a 128-bit digest of the shingle set, and its sketch."""
    kind = docs.schema[key].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            n = batch.num_rows
            size, low, high = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            registers = np.zeros((n, REGISTERS), "<u2")
            held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

            def finish() -> None:
                values = np.concatenate([v for v, _, _ in held])
                sizes = np.concatenate([np.diff(b) for _, b, _ in held])
                rows = np.concatenate([r for _, _, r in held])
                registers[rows] = sketch(values, np.concatenate(([0], np.cumsum(sizes))))
                held.clear()

            for values, bounds, rows in shingle_sets(batch.column(1), words):
                full = np.diff(bounds) > 0
                size[rows] = np.diff(bounds)
                if full.any():
                    low[rows[full]] = np.add.reduceat(values, bounds[:-1][full])
                    high[rows[full]] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), bounds[:-1][full])
                held.append((values, bounds, rows))
                if sum(v.size for v, _, _ in held) >= SKETCH_SHINGLES:
                    finish()
            if held:
                finish()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(size),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                names=["key", "size", "low", "high", "registers"],
            )

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        sign, f"key {kind}, size long, low long, high long, registers binary"
    )


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Shingle sets of ``docs`` (columns ``key`` and ``text``) as arrays."""
    kind = docs.schema["key"].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            for values, bounds, rows in shingle_sets(batch.column(1), words):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], names=["key", "shingles"])

    return docs.select("key", "text").mapInArrow(collect, f"key {kind}, shingles array<long>")


def _likely_similarity(one: pa.Array, two: pa.Array, one_size: pa.Array, two_size: pa.Array) -> pa.Array:
    """Maximum-likelihood similarity of pairs of sketches, given the sizes of both sets.

    Of the union's elements, a share equal to the similarity lies in both
    sets and leaves registers equal; the shares in one set only decide which
    register is larger.
    """
    a = np.frombuffer(b"".join(one.to_pylist()), "<u2").reshape(-1, REGISTERS)
    b = np.frombuffer(b"".join(two.to_pylist()), "<u2").reshape(-1, REGISTERS)
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = one_size.to_numpy().astype(float), two_size.to_numpy().astype(float)
    best, at = np.full(len(a), -np.inf), np.zeros(len(a))
    for s in np.linspace(0.005, 0.995, 100):
        union = (u + v) / (1 + s)
        only_u, only_v = u / union - s, v / union - s
        likely = (
            (REGISTERS - more - less) * np.log(s)
            + more * np.log(np.maximum(only_u, 1e-9))
            + less * np.log(np.maximum(only_v, 1e-9))
        )
        better = likely > best
        best, at = np.where(better, likely, best), np.where(better, s, at)
    return pa.array(at)


_likely_similarity.__annotations__ = dict.fromkeys(["one", "two", "one_size", "two_size", "return"], pa.Array)


def _estimated(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) whose registers make the wanted similarity plausible."""

    def side(n: str) -> DataFrame:
        return classes.select(F.col("id").alias(n), F.col("size").alias(f"{n}_size"), F.col("registers").alias(f"{n}_registers"))

    estimate = F.arrow_udf(_likely_similarity, "double")("a_registers", "b_registers", "a_size", "b_size")
    fits = F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * F.lit(similarity - 1e-9)
    met = pairs.join(side("a"), "a").join(side("b"), "b").where(fits).withColumn("estimate", estimate)
    return met.where(F.col("estimate") >= similarity - MARGIN).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full sets reach the similarity."""
    joined = pairs.select("a", "b").join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("a_set")), "a")
    joined = joined.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("b_set")), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    percent = round(similarity * 100)
    return joined.where(common * 100 >= union * percent).select("a", "b")


def _centred(classes: DataFrame) -> DataFrame:
    """``band, id, size, centre, centre_size`` for each class and each band that it shares with another.

    A class is the better known, the more others it meets over all its bands;
    among copies with scattered changes that is the one closest to their
    common origin.  Each band's centre is the best known class that its
    members meet in any band, so the bands of a family agree on one centre.
    """
    piece = F.expr(f"substring(registers, place * {2 * BAND_REGISTERS} + 1, {2 * BAND_REGISTERS})")
    places = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("place")
    rows = classes.select("id", "size", "registers", places).select("id", "size", F.xxhash64("place", piece).alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = cut_lineage(rows.join(shared, "band"))
    known = groups.groupBy("id").agg(F.struct(F.sum("n").alias("met"), F.col("id"), F.any_value("size").alias("size")).alias("known"))
    best = groups.join(known, "id").groupBy("band").agg(F.max("known").alias("known"))
    met = groups.join(best, "band").groupBy("id").agg(F.max("known").alias("known"))
    centres = groups.join(met, "id").groupBy("band").agg(F.max("known").alias("known"))
    centres = centres.select("band", F.col("known.id").alias("centre"), F.col("known.size").alias("centre_size"))
    return cut_lineage(groups.select("band", "id", "size").join(centres, "band"))


def _recentred(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``groups`` with the medoid of the members as centre.

    A member's shingle set is the centre's with some changes.  The sum of its
    distances to all members differs from the centre's by the members less
    twice the number that share the change, summed over its changes; so the
    medoid follows from counts of changes.  Texts mostly unlike the centre
    have no vote.
    """
    members = groups.where(F.col("id") != F.col("centre")).select("centre", "id", "size").distinct()
    members = members.join(sets.select(F.col("key").alias("id"), "shingles"), "id")
    members = members.join(sets.select(F.col("key").alias("centre"), F.col("shingles").alias("inside")), "centre")
    changes = F.concat(F.array_except("shingles", "inside"), F.array_except("inside", "shingles"))
    near = members.select("centre", "id", "size", changes.alias("changes")).where(F.size("changes") * 2 <= F.col("size"))
    change = cut_lineage(near.select("centre", "id", "size", F.size("changes").alias("distance"), F.explode("changes").alias("change")))
    shared = change.groupBy("centre", "change").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sums = change.join(shared, ["centre", "change"]).groupBy("centre", "id", "size", "distance").agg(F.sum("n").alias("n"), F.count("n").alias("k"))
    voters = change.groupBy("centre", "id").agg(F.lit(1).alias("one")).groupBy("centre").agg(F.count("one").alias("voters"))
    cost = F.col("voters") * F.col("distance") - 2 * (F.col("n") + F.col("distance") - F.col("k"))
    better = sums.join(voters, "centre").withColumn("cost", cost).where("cost < 0")
    medoids = better.groupBy("centre").agg(F.min(F.struct("cost", "size", "id")).alias("medoid"))
    moved = groups.join(medoids, "centre", "left")
    centre, size = F.coalesce("medoid.id", "centre"), F.coalesce("medoid.size", "centre_size")
    return cut_lineage(moved.select("band", "id", "size", centre.alias("centre"), size.alias("centre_size")))


def _spokes(groups: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) of classes with the centres of their bands."""
    pairs = groups.where(F.col("id") != F.col("centre")).select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    return _confirmed(_estimated(pairs, classes, similarity), sets, similarity)


def _placed(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """``groups`` with the component of each member as ``part``, and whether it is ``lone``: not in its centre's."""
    own = parts.select(F.col("node").alias("id"), F.col("component").alias("part"))
    central = parts.select(F.col("node").alias("centre"), F.col("component").alias("centre_part"))
    placed = groups.join(own, "id", "left").join(central, "centre", "left").withColumn("part", F.coalesce("part", "id"))
    return placed.withColumn("lone", F.col("part") != F.coalesce("centre_part", "centre")).drop("centre_part", "centre_size")


def _apart(groups: DataFrame, parts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of different components that may be similar although a centre does not connect them.

    Two texts either share a shingle outside their centre or have all that
    they share inside it.  In the second case they share at most what the
    lesser of them has in common with the centre, and that bounds their
    similarity.  In the first, the texts meet in one of those outside
    shingles; each text needs only its rarest ones, so many that one of those
    shared must be among them.
    """
    percent = round(similarity * 100)
    placed = cut_lineage(_placed(groups, parts))

    open_centres = placed.where("lone").select("centre").distinct()
    members = placed.drop("band").distinct().join(open_centres, "centre", "left_semi")
    members = members.join(sets.select(F.col("key").alias("id"), "shingles"), "id")
    members = members.join(sets.select(F.col("key").alias("centre"), F.col("shingles").alias("inside")), "centre")
    members = cut_lineage(members.withColumn("outside", F.array_except("shingles", "inside")).drop("shingles", "inside"))
    inside = F.col("size") - F.size("outside")

    def met(rows: DataFrame, on: list[str], fits: Column) -> DataFrame:
        same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in on]
        once = ~F.col("y.lone") | (F.col("x.id") < F.col("y.id"))
        joined = rows.where("lone").alias("x").join(rows.alias("y"), [*same, F.col("x.part") != F.col("y.part"), once, fits])
        return joined.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    able = members.withColumn("inside", inside).drop("outside").where(F.col("inside") * 100 >= F.col("size") * percent)
    common = F.least("x.inside", "y.inside")
    within = met(
        placed.select("band", "centre", "id").join(able, ["centre", "id"]),
        ["band"],
        common * 100 >= (F.col("x.size") + F.col("y.size") - common) * percent,
    )

    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100) - inside)
    marks = members.withColumn("needed", needed).withColumn("shingle", F.explode("outside")).drop("outside")
    between = marks.groupBy("centre", "shingle").agg(
        F.count(F.lit(1)).alias("n"), F.max("lone").alias("any_lone"), F.min("part").alias("first"), F.max("part").alias("last")
    )
    between = between.where("any_lone AND first < last").select("centre", "shingle", "n")
    ranked = marks.join(between, ["centre", "shingle"]).groupBy("centre", "id", "size", "part", "lone", "needed")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    enough = F.slice("rarest.shingle", F.lit(1), F.greatest(F.lit(0), F.size("rarest") - F.col("needed") + 1).cast("int"))
    marks = cut_lineage(ranked.select("centre", "id", "size", "part", "lone", F.explode(enough).alias("shingle")))
    near_size = F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent
    return within.union(met(marks, ["centre", "shingle"], near_size)).distinct()


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``parts`` (``node, component``) after adding ``links``."""
    return connected_components(parts.toDF("a", "b").union(links))


def _components(docs: DataFrame, text: str, key: str, words: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The signatures of all rows, and ``node, component`` of those linked with another."""
    signed = cut_lineage(_signatures(docs, text, key, words))
    full = signed.where((F.col("size") > 0) & F.col("key").isNotNull())
    digest = ["low", "high", "size"]
    classes = cut_lineage(full.groupBy(*digest).agg(F.min("key").alias("id"), F.any_value("registers").alias("registers")))

    groups = _centred(classes)
    members = groups.select(F.col("id").alias("key")).distinct()
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(members, "key", "left_semi")
    sets = cut_lineage(_sets(texts, words).groupBy("key").agg(F.any_value("shingles").alias("shingles")))

    groups = _recentred(groups, sets)
    shared = full.join(classes.select(*digest, "id"), digest).select(F.col("key").alias("a"), F.col("id").alias("b"))
    parts = cut_lineage(connected_components(_spokes(groups, classes, sets, similarity).union(shared)))

    lone = _placed(groups, parts).where("lone").select("id").distinct()
    again = _recentred(_centred(cut_lineage(classes.join(lone, "id", "left_semi"))), sets)
    parts = cut_lineage(_merged(parts, _spokes(again, classes, sets, similarity)))

    rest = _apart(groups, parts, sets, similarity)
    return signed, _merged(parts, _confirmed(_estimated(rest, classes, similarity), sets, similarity))


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """``key, n_shingles, component_id`` per row: the least key reachable over links of enough similarity.

    Texts of equal shingle sets form a class, and one member stands for it.
    Classes that agree in a band are compared with a common centre.  Those not
    linked with it are so once more among themselves, as copies of a part of
    it may be many.  What is still apart after that is compared where it shares
    shingles that the centre lacks.  So groups of many copies cost about one
    comparison per copy, and no link is lost that the bands show: a pair at the similarity bound is missed with a
    probability below one in ten thousand.

    A text without words is linked with nothing, nor is a null key.  Rows
    that share a key count as linked.
    """
    bound_batches(docs.sparkSession)
    with brief_shuffles(docs.sparkSession):
        signed, parts = _components(docs, text, key, words, similarity)
    return signed.join(parts.withColumnRenamed("node", "key"), "key", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")
    )


def kept(component: Column, key: Column) -> Column:
    """True for the one document of a group that stays; true where the key is null."""
    return F.coalesce(component == key, F.lit(True))
