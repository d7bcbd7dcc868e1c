"""Grouping of words with their misspellings, found over a reduced alphabet.

Each letter stands for one of a few symbols, so words become reduced words.
Two words that differ in one letter have reduced words that are equal or
differ in one symbol.  So every word lists all reduced words within one edit
of its own, which with few symbols are not many, and meets the words that
have one of them.  The original words then tell which of those are near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.llm.bitset import collect_bitset, may_hold
from xwalk.llm.blocks import bound_batches, code_points, mix, sparing, text_blocks
from xwalk.session import cut_lineage

#: Symbols that letters are reduced to; more of them suit a larger vocabulary.
SYMBOLS = 8
#: Letters and occurrences of the words compared.
MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent as a word its form must be.
MORE_FREQUENT = 2
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sums(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(symbols, place, bounds, rows)``: the symbol of each letter, from 1 on, and its place in its word."""
    for data, bounds, rows in text_blocks(texts, whole_words=True):
        points, bounds = code_points(data, bounds)
        symbols = mix(points.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
        yield symbols, np.arange(points.size) - np.repeat(bounds[:-1], np.diff(bounds)), bounds, rows


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))


def reduced_words(words: pa.Array) -> np.ndarray:
    """A hash of each word's reduced word: the sum of its symbols, each times a power for its place."""
    out = np.zeros(len(words), np.uint64)
    for symbols, place, bounds, rows in _sums(words):
        sums = _running(symbols * _powers(_BASE, int(place.max(initial=0)) + 1)[place])
        out[rows] = sums[bounds[1:]] - sums[bounds[:-1]]
    return mix(out)


def neighbourhoods(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, rows)``: of each word, its own reduced word and all that are one edit from it, some repeatedly.

    An edit moves the sum of the letters after it by one power, so each costs
    the same however long the word is.
    """
    for symbols, place, bounds, rows in _sums(words):
        size = np.diff(bounds)
        power = _powers(_BASE, int(size.max(initial=0)) + 2)
        sums = _running(symbols * power[place])
        owner = np.repeat(np.arange(size.size), size)
        total = sums[bounds[1:]] - sums[bounds[:-1]]
        before = sums[:-1] - sums[bounds[:-1]][owner]
        here = symbols * power[place]
        after = total[owner] - before - here
        yield mix(total), rows
        yield mix(before + after * np.uint64(_INVERSE)), rows[owner]
        for symbol in range(1, SYMBOLS + 1):
            yield mix(before + np.uint64(symbol) * power[place] + after), rows[owner]
            yield mix(before + np.uint64(symbol) * power[place] + (here + after) * np.uint64(_BASE)), rows[owner]
            yield mix(total + np.uint64(symbol) * power[size]), rows


def _reduce(words: pa.Array) -> pa.Array:
    return pa.array(reduced_words(words).view(np.int64))


_reduce.__annotations__ = dict.fromkeys(["words", "return"], pa.Array)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near`` for all ordered pairs of the distinct words of ``vocabulary`` that one letter sets apart."""
    bound_batches(vocabulary.sparkSession)
    reduced = cut_lineage(vocabulary.select("word", F.arrow_udf(_reduce, "long")("word").alias("reduced")))
    field = vocabulary.sparkSession.sparkContext.broadcast(collect_bitset(reduced, "reduced"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            words = batch.column(0)
            for hashes, rows in neighbourhoods(words):
                met = may_hold(field.value, hashes)
                yield pa.RecordBatch.from_arrays(
                    [words.take(pa.array(rows[met])), pa.array(hashes[met].view(np.int64))], names=["word", "reduced"]
                )

    wanted = reduced.select("word").mapInArrow(expand, "word string, reduced long").distinct()
    pairs = wanted.join(reduced.select("reduced", F.col("word").alias("near")), "reduced")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each word; every round doubles the step."""
    steps = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(steps.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, word: str = "word", letters: int = MIN_LETTERS, least: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of ``words``, which has one row per occurrence.

    Only words of at least ``letters`` letters with ``least`` or more
    occurrences (``n``) count; nulls do not.  Near words differ in one letter,
    put in, left out or replaced; ``n_near`` counts them.  ``form`` is the most
    frequent near word, of several the first in code-point order, if it is at
    least twice as frequent as the word itself, else null; ``form_n`` is its
    count.  ``root`` is where the forms lead in the end, or the word itself.
    """
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    vocabulary = cut_lineage(counted.where((F.length("word") >= letters) & (F.col("n") >= least)))
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    most = -F.col("best.col1")
    frequent = most >= F.col("n") * MORE_FREQUENT
    found = cut_lineage(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, most).alias("form_n"),
        )
    )
    return found.join(_roots(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
