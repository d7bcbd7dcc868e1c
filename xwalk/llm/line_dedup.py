"""Removal of repeated runs of lines, found by a suffix array over line ids.

Every line gets an id, so the corpus is a set of id sequences.  Prefix
doubling sorts their suffixes: the rank of a suffix by its first 2n lines
follows from its own rank by n lines and that of the suffix n lines later.
Suffixes that tie share a prefix, so ties are the intervals of the suffix
array with a common prefix of that length.  A run of any length is covered
by two overlapping prefixes of a power of two, whose ranks name its interval.
In each interval the first copy stays and later ones are deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xwalk.operators.ordering import running_totals
from xwalk.session import brief_shuffles, cut_lineage

#: Words of a run that make it worth deleting; shorter lines recur by chance.
MIN_WORDS = 50

_DOC = ["doc", "digest"]


def _words(line: Column) -> Column:
    """Words parted by single spaces; 1 for a blank line, so that a run has at most as many lines as words."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by (``first``, ``second``) and keep those that tie with another.

    Equal pairs are counted before they are sorted, and the sort is split by
    range, so a line that very many documents share costs one row.
    """
    ties = suffixes.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranks = running_totals(ties, [F.col("first"), F.col("second")], {"rank": F.col("n")}).select("first", "second", "rank")
    return cut_lineage(suffixes.join(ranks, ["first", "second"]).select(*_DOC, "at", "rank"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that start or end at each line: ``at`` and ``length``.

    Which lines such a run takes depends on its own text only, so every copy
    of it is listed as well, and a longer repeated run is the union of those
    inside it.
    """
    doc = Window.partitionBy(*_DOC)
    placed = lines.withColumn("end", F.sum("words").over(doc.orderBy("at"))).withColumn("start", F.col("end") - F.col("words"))
    ahead = F.count(F.lit(1)).over(doc.orderBy("start").rangeBetween(0, min_words - 1))
    back = F.count(F.lit(1)).over(doc.orderBy("end").rangeBetween(1 - min_words, 0))
    measured = placed.select(*_DOC, "at", "start", "end", ahead.alias("ahead"), back.alias("back"), F.max("end").over(doc).alias("total"))
    forward = F.when(F.col("total") - F.col("start") >= min_words, F.struct("at", F.col("ahead").alias("length")))
    backward = F.when(F.col("end") >= min_words, F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("length")))
    both = F.array_distinct(F.array_compact(F.array(forward, backward)))
    return measured.select(*_DOC, F.explode(both).alias("run")).select(*_DOC, "run.*").distinct()


def _named(runs: DataFrame, ranks: DataFrame) -> DataFrame:
    """``runs`` with the ranks of the two prefixes that cover each: ``rank`` at its start and ``tail_rank`` up to its end.

    Both have the largest power of two of lines that fits, the ``size`` in ``ranks``.
    """
    sized = runs.withColumn("size", F.expr("shiftleft(1L, length(bin(length)) - 1)"))
    sized = sized.withColumn("tail", F.col("at") + F.col("length") - F.col("size"))
    tails = ranks.select(*_DOC, "size", F.col("at").alias("tail"), F.col("rank").alias("tail_rank"))
    heads = ranks.select(*_DOC, "size", "at", "rank")
    joined = sized.join(heads, [*_DOC, "size", "at"]).join(tails, [*_DOC, "size", "tail"])
    return joined.select(*_DOC, "at", "length", "rank", "tail_rank")


def repeated_runs(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs of ``lines`` (``doc, digest, at, line, words``): ``doc, digest, at, length``.

    Copies are ordered by document, then by place.  A copy that overlaps the
    first one in the same document is part of it and is not listed.
    """
    lines = cut_lineage(lines)
    suffixes = _ranked(lines.select(*_DOC, "at", F.col("line").alias("first"), F.lit(0).cast("bigint").alias("second")))
    # A run can only recur if its first line does.
    runs = cut_lineage(_runs(lines, min_words).join(suffixes.select(*_DOC, "at"), [*_DOC, "at"], "left_semi"))
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, size = [], 1
    while size <= longest:
        ranks.append(suffixes.select(*_DOC, F.lit(size).cast("bigint").alias("size"), "at", "rank"))
        size *= 2
        if size <= longest:
            later = suffixes.select(*_DOC, (F.col("at") - size // 2).alias("at"), F.col("rank").alias("second"))
            suffixes = _ranked(suffixes.withColumnRenamed("rank", "first").join(later, [*_DOC, "at"]))
    if not ranks:
        return runs
    intervals = cut_lineage(_named(runs, reduce(DataFrame.union, ranks)))
    name = ["length", "rank", "tail_rank"]
    firsts = intervals.groupBy(*name).agg(F.min(F.struct(*_DOC, "at")).alias("one"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = F.col("doc").eqNullSafe(F.col("one.doc")) & (F.col("digest") == F.col("one.digest"))
    later = ~same | (F.col("at") >= F.col("one.at") + F.col("length"))
    return intervals.join(firsts, name).where(later).select(*_DOC, "at", "length")


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = MIN_WORDS, removed: str = "removed_lines"
) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and the number of lines each row lost in ``removed``.

    The first copy of a run, by ``key``, stays; so every line that occurs
    remains somewhere.  A text that loses all its lines becomes empty.  Null
    and empty texts, and rows with a null key, stay as they are.  Rows equal
    in key and text are one document, and all of them keep what it keeps.
    """
    digest = F.xxhash64(F.col(text))
    split = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), digest.alias("digest"), F.posexplode(F.split(text, "\n")).alias("at", "body")
    )
    words = _words(F.col("body")).cast("bigint")
    lines = split.select(*_DOC, F.col("at").cast("bigint").alias("at"), F.xxhash64("body").alias("line"), words.alias("words"))
    with brief_shuffles(docs.sparkSession):
        found = repeated_runs(lines, min_words)
    gone = (
        found.select(*_DOC, F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("at"))
        .groupBy(*_DOC)
        .agg(F.collect_set(F.col("at").cast("int")).alias("_gone"))
        .select(F.col("doc").alias("_doc"), F.col("digest").alias("_digest"), "_gone")
    )
    parts = F.split(text, "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_gone"))
    rest = F.array_join(F.transform(places, lambda i: F.get(parts, i)), "\n")
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col("_doc")) & (digest == F.col("_digest")), "left")
    kept = [F.when(F.col("_gone").isNotNull(), rest).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*kept, F.coalesce(F.size("_gone"), F.lit(0)).alias(removed))
