"""Phrases of two to four words that stand together more often than their parts would suggest.

Phrases are counted by stripes, one word longer with each pass over the
texts.  A stripe is a counter of next words, kept per prefix: a task adds up
the stripes of its own texts, equal prefixes meet in one task, and their
stripes are merged word by word.  A phrase can be frequent only if its first
and its last words are, so a pass looks at those alone; a bit field of fixed
size tells them.  The merged stripes give the count of each extension, the
total of each prefix, and the most frequent extension that holds a phrase.

Everything is counted per language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xwalk.llm.bitset import collect_bitset, may_hold
from xwalk.llm.blocks import bound_batches, hash_spans, mix, release_memory, sparing, text_blocks, whole_texts
from xwalk.session import cut_lineage

#: Words of the longest phrases.
PHRASE_WORDS = 4
#: Occurrences that a phrase needs.
MIN_COUNT = 30
#: Phrases reported per language.
TOP = 2000
#: Percentage of a phrase's occurrences that a longer phrase must cover to stand for it.
SUBSUMED_PERCENT = 80
#: Largest score: that of a phrase whose parts never occur apart.
SCALE = 1_000_000
UNKNOWN = "und"
#: Next words that a task gathers before it adds them up and sends them on.
STRIPE_WORDS = 1 << 21
#: The stripes of prefixes that begin more than one in so many words are dealt to several tasks.
COMMON = 1000
PARTS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)

_GAP, _WORD, _STOP = 0, 1, 2
_CLASS = np.full(256, _WORD, np.uint8)
_CLASS[[0x20, 0x09]] = _GAP
_CLASS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes and of stops, and the token at which each text begins."""
    kind = _CLASS[data]
    fresh = np.zeros(data.size + 1, bool)
    fresh[bounds] = True
    fresh[1:-1] |= kind[1:] != kind[:-1]
    edges = np.flatnonzero(fresh[: data.size])
    ends = np.append(edges[1:], data.size)
    full = kind[edges] != _GAP
    starts = edges[full]
    return starts, ends[full], np.searchsorted(starts, bounds)


def _language_hashes(langs: pa.Array) -> np.ndarray:
    """A hash per row of its language."""
    coded = langs.dictionary_encode()
    names = coded.dictionary.cast(pa.string())
    known = np.zeros(len(names), np.uint64)
    for data, bounds, rows in text_blocks(names):
        known[rows] += hash_spans(data, bounds[:-1], bounds[1:])
    return known[coded.indices.to_numpy()]


def _word_ids(words: pa.Array, langs: pa.Array) -> pa.Array:
    """The id of each word in its language."""
    ids = mix(_language_hashes(langs))
    for data, bounds, rows in text_blocks(words, whole_words=True):
        ids[rows] ^= hash_spans(data, bounds[:-1], bounds[1:]) | np.uint64(1)
    return pa.array(mix(ids).view(np.int64))


def _phrase_ids(prefixes: pa.Array, words: pa.Array) -> pa.Array:
    """The id of each prefix extended by a word."""
    return pa.array(_extend(prefixes.to_numpy().view(np.uint64), words.to_numpy().view(np.uint64)).view(np.int64))


_word_ids.__annotations__ = dict.fromkeys(["words", "langs", "return"], pa.Array)
_phrase_ids.__annotations__ = dict.fromkeys(["prefixes", "words", "return"], pa.Array)


def _extend(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(prefixes * _STEP + words)


def _count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, f`` for every word of ``docs`` (columns ``lang`` and ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            langs = batch.column(0)
            hashes = _language_hashes(langs)
            for data, bounds, rows in text_blocks(batch.column(1), whole_words=True):
                starts, ends, at = _tokens(data, bounds)
                owner = np.repeat(rows, np.diff(at))
                word = _CLASS[data[starts]] == _WORD
                starts, ends, owner = starts[word], ends[word], owner[word]
                keys = hash_spans(data, starts, ends, fold=True) ^ mix(hashes[owner])
                _, first, counts = np.unique(keys, return_index=True, return_counts=True)
                starts, sizes = starts[first], (ends - starts)[first]
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                letters = _LOWER[data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]]
                words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(owner[first])), words, pa.array(counts)], names=["lang", "phrase", "f"])

    counted = docs.mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _merged(prefix: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same counts with one entry per prefix and next word, in their order."""
    order = np.lexsort((word, prefix))
    prefix, word = prefix[order], word[order]
    begins = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1])))
    return prefix[begins], word[begins], np.add.reduceat(count[order], begins)


def _stripes(docs: DataFrame, words: int, known: np.ndarray, common: np.ndarray) -> DataFrame:
    """``prefix, part, words, counts``: stripes of the prefixes of ``words - 1`` words, as each task adds them up.

    ``known`` is the bit field of the frequent phrases one word shorter.  The
    stripe of a prefix in ``common`` comes in parts, by a hash of the next word.
    """
    field, many = docs.sparkSession.sparkContext.broadcast(known), np.sort(common)

    def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, at = _tokens(data, bounds)
        return np.where(_CLASS[data[starts]] == _WORD, hash_spans(data, starts, ends, fold=True) | np.uint64(1), np.uint64(0)), at

    def pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prefix and next word at each place of the texts where both may belong to a frequent phrase."""
        hashes = mix(_language_hashes(batch.column(0)))
        for tokens, bounds, rows in whole_texts(batch.column(1), encode):
            if tokens.size < words:
                continue
            ids = mix(tokens ^ np.repeat(hashes[rows], np.diff(bounds)))
            joined = (tokens[:-1] != 0) & (tokens[1:] != 0)
            joined[bounds[(bounds > 0) & (bounds < tokens.size)] - 1] = False
            prefix, whole = ids, joined
            for n in range(2, words):
                prefix = _extend(prefix[:-1], ids[n - 1 :])
                whole = whole[:-1] & joined[n - 1 :]
            at = np.flatnonzero(whole)
            at = at[may_hold(field.value, prefix[at])]
            at = at[may_hold(field.value, prefix[at + 1])]
            yield prefix[at], ids[at + words - 1]

    def rows_of(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        prefix, word, count = _merged(*(np.concatenate(c) for c in zip(*held)))
        part = np.where(np.isin(prefix, many), mix(word) % np.uint64(PARTS), np.uint64(0)).astype(np.int32)
        if many.size:
            order = np.lexsort((part, prefix))
            prefix, word, count, part = prefix[order], word[order], count[order], part[order]
        begins = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))
        bounds = pa.array(np.append(begins, prefix.size), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(prefix[begins].view(np.int64)),
                pa.array(part[begins]),
                pa.ListArray.from_arrays(bounds, pa.array(word.view(np.int64))),
                pa.ListArray.from_arrays(bounds, pa.array(count)),
            ],
            names=["prefix", "part", "words", "counts"],
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for prefix, word in pairs(batch):
                if prefix.size:
                    held.append((prefix, word, np.ones(prefix.size, np.int64)))
                    size += prefix.size
                if size >= STRIPE_WORDS:
                    yield rows_of(held)
                    held, size = [], 0
            release_memory()
        if held:
            yield rows_of(held)

    return docs.mapInArrow(gather, "prefix long, part int, words array<long>, counts array<long>")


def _frequent(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All words per language with their counts, and the frequent phrases: ``id, lang, phrase, words, f``."""
    counted = cut_lineage(_count_words(docs))
    word_id = F.arrow_udf(_word_ids, "long")
    singles = cut_lineage(
        counted.where(F.col("f") >= least).select(word_id("phrase", "lang").alias("id"), "lang", "phrase", F.lit(1).alias("words"), "f")
    )
    next_words = singles.select(F.col("id").alias("word"), F.col("phrase").alias("last"))
    total = counted.agg(F.sum("f")).first()[0] or 0
    levels = [singles]
    for words in range(2, PHRASE_WORDS + 1):
        shorter = levels[-1]
        common = shorter.where(F.col("f") * COMMON > total).select("id").toArrow().column("id").to_numpy().view(np.uint64)
        stripes = _stripes(docs, words, collect_bitset(shorter, "id"), common).repartition("prefix", "part")
        entries = stripes.select("prefix", "part", F.inline(F.arrays_zip("words", "counts")).alias("word", "f"))
        merged = entries.groupBy("prefix", "part", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        begun = shorter.select(F.col("id").alias("prefix"), "lang", F.col("phrase").alias("begin"))
        named = merged.join(begun, "prefix").join(next_words, "word")
        phrase_id = F.arrow_udf(_phrase_ids, "long")
        levels.append(
            cut_lineage(
                named.select(phrase_id("prefix", "word").alias("id"), "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), F.lit(words).alias("words"), "f")
            )
        )
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return counted, found


def _piece(start: Column | int, size: Column | int) -> Column:
    """``size`` words of the phrase from the 1-based ``start`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the score of the cut into two parts at which they hold together least."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _piece(F.lit(1), F.col("k")), "right": _piece(F.col("k") + 1, F.col("words") - F.col("k"))})
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr(f"(cast({2 * SCALE} as decimal(8,0)) * cast(f as decimal(19,0))) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score.cast("long"))
    return scored.groupBy("lang", "phrase", "words", "f").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def _covered(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of those that a longer phrase holds in at least ``percent`` of their occurrences."""
    longer = phrases.where("words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    longer = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    inner = longer.select("lang", _piece(F.col("start"), F.col("size")).alias("phrase"), F.col("f").alias("most"))
    most = inner.groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    wide = F.expr(f"cast(most as decimal(19,0)) * 100 >= cast(f as decimal(19,0)) * {percent}")
    return phrases.join(most, ["lang", "phrase"]).where(wide).select("lang", "phrase")


def top_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = MIN_COUNT, top: int = TOP, percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language that hold together best.

    Texts are split at ``. , ; : ! ?`` and line ends, and words at spaces and
    tabs; A-Z count as a-z.  Phrases of two to four words that occur ``a``
    times, ``least`` or more, are cut in two where their score is lowest: twice
    ``a`` over the sum of the occurrences ``l`` and ``r`` of both parts, in
    millionths.  A phrase goes if a longer one holds it in ``percent`` of its
    occurrences.  ``n`` counts the language's words.  Ties go to the more
    frequent phrase, then to the first in byte order.  A null language is
    ``und``; null and empty texts have no words.  64-bit hashes stand for
    words and phrases while they are counted.
    """
    bound_batches(docs.sparkSession)
    read = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    words, counts = _frequent(read, least)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", "f")
    scored = _weakest_cut(phrases, counts).join(_covered(phrases, percent), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
