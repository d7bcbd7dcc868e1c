"""Benchmark decontamination by template canonicalisation.

Numbers, units and names in a text give way to typed placeholders, so a
benchmark question whose values were changed keeps its template.  Windows of
template words are joined by hash with those of the benchmark.  A name of the
item must then stand for one name of the document: windows that change it
otherwise than most do not count.  Equal numbers or units may mean different
things, so each of their places may change on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xwalk.llm.blocks import SPACE, bound_batches, hash_spans, mix, runs, sparing, whole_texts

WINDOW_WORDS = 5
SIMILARITY = 0.8
#: Bits of the filter that tells windows of the benchmark from most others; its size is fixed.
FILTER_BITS = 1 << 26

#: Words taken as units where they follow a number.
UNITS = (
    "%", "kg", "g", "mg", "lb", "lbs", "oz", "km", "m", "cm", "mm", "mi", "mile", "miles", "ft", "foot", "feet", "inch", "inches",
    "l", "ml", "liter", "liters", "litre", "litres", "s", "sec", "second", "seconds", "min", "minute", "minutes", "h", "hour", "hours",
    "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents",
    "percent", "degree", "degrees", "meter", "meters", "metre", "metres", "gram", "grams", "kilogram", "kilograms", "pound", "pounds",
)

_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_WORD = _DIGIT | _UPPER
_WORD[97:123] = True
_WORD[0x80:] = True
_WORD[ord("%")] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:\n\r"]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = runs(~SPACE[data], np.array([0, data.size]))
    return np.sort(hash_spans(data, starts, ends, fold=True))


_UNIT_HASHES = _unit_hashes()


def template_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (template hash, value hash, word hash) per word, and the text bounds among them; words have value 0.

    A number starts with a digit, a unit follows a number, and a name has a
    capital A-Z and then a small letter, inside a sentence.  All else is
    compared without regard to case, for A-Z and the capitals of Latin-1.
    Names have odd values, numbers and units even ones.
    """
    inside = _WORD[data]
    capital = np.zeros(data.size, bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    folded = np.where(capital, data + np.uint8(0x20), data)
    if data.size > 2:
        joint = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
        inside[1:-1] |= joint & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    starts, ends, word_bounds = runs(inside, bounds)
    value = hash_spans(folded, starts, ends, fold=True)
    number = _DIGIT[data[starts]]
    opens = np.zeros(starts.size, bool)
    opens[word_bounds[:-1][word_bounds[:-1] < starts.size]] = True
    after = np.concatenate(([False], number[:-1]))[: starts.size] & ~opens
    unit = after & ~number & np.isin(value, _UNIT_HASHES)
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    previous = np.concatenate(([0], ends[:-1]))[: starts.size]
    opens |= stops[starts] > stops[np.minimum(previous, starts)]
    second = data[np.minimum(starts + 1, data.size - 1)]
    name = _UPPER[data[starts]] & (ends > starts + 1) & ~_UPPER[second] & ~_DIGIT[second] & ~opens
    template = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
    marked = value & ~np.uint64(1) | name
    return np.column_stack((template, np.where(number | unit | name, marked, np.uint64(0)), value)), word_bounds


#: Each pair of names of an alignment with the number of windows that have it.
_COUNTED = "transform(array_distinct(names), p -> struct(p.theirs, p.ours, size(filter(names, q -> q = p)) AS n))"
#: Changed names that more often stand as another one.
_ODD = """filter(counted, p -> p.theirs != p.ours AND exists(counted, q -> q.theirs = p.theirs
    AND (q.n > p.n OR (q.n = p.n AND q.ours != p.ours AND (q.ours = q.theirs OR q.ours > p.ours)))))"""
#: Places of the windows without such pairs.
_EVEN_PLACES = """transform(filter(windows, w -> NOT exists(w.names, p -> exists(odd, q ->
    q.theirs = p.theirs AND q.ours = p.ours))), w -> w.place)"""


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words."""
    window = np.zeros(starts.size, np.uint64)
    for k in range(length):
        window = (window + words[starts + k] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mix(window)


def _windows(
    docs: DataFrame, text: str, key: str, words: int, lengths: list[int] | None = None, bitmap: np.ndarray | None = None
) -> DataFrame:
    """Template windows of each whole text: ``row, key, at, length, window, slots`` with the values behind placeholders.

    Windows have ``words`` words, and a text of fewer has its whole sequence
    as one.  With a bitmap, those of all ``lengths`` whose bit is set.  A short
    window, or one of placeholders alone, has too few words to tell its
    template from others, so its hash is that of the words as they stand.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in sparing(batches):
            for values, bounds, rows in whole_texts(batch.column(2), template_words):
                template, value, word = (np.ascontiguousarray(c) for c in values.reshape(-1, 3).T)
                plain = np.concatenate(([0], np.cumsum(template > _NAME)))
                sizes = np.diff(bounds)
                for length in lengths or range(1, words + 1):
                    fits = sizes >= length if lengths or length == words else sizes == length
                    count = np.where(fits, sizes - length + 1, 0)
                    if not count.any():
                        continue
                    owner = np.repeat(np.arange(sizes.size), count)
                    place = np.arange(owner.size) - np.repeat(np.cumsum(count) - count, count)
                    at = place + bounds[:-1][owner]
                    exact = (plain[at + length] == plain[at]) | (length < words)
                    window = np.empty(at.size, np.uint64)
                    window[exact] = _hash_windows(word, at[exact], length)
                    window[~exact] = _hash_windows(template, at[~exact], length)
                    if wanted is not None:
                        bit = window % np.uint64(FILTER_BITS)
                        hit = np.flatnonzero(wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
                        owner, place, at, window = owner[hit], place[hit], at[hit], window[hit]
                    slot = value[at[:, None] + np.arange(length)]
                    used = slot != 0
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(used.sum(axis=1)))), pa.int32()), pa.array(slot[used].view(np.int64))
                    )
                    source = pa.array(rows[owner])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(source),
                            batch.column(1).take(source),
                            pa.array(place),
                            pa.array(np.full(place.size, length)),
                            pa.array(window.view(np.int64)),
                            lists,
                        ],
                        names=["row", "key", "at", "length", "window", "slots"],
                    )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"row long, key {kind}, at long, length long, window long, slots array<long>")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """One bit per window hash; at most ``FILTER_BITS`` bits reach the driver, however large the benchmark."""
    bit = F.pmod(F.conv(F.hex("window"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("long")
    cells = windows.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    found = cells.toPandas()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item: str = "item_id",
    item_text: str = "text",
    words: int = WINDOW_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """``key, item, share`` for each document and benchmark item of which it holds at least ``similarity``.

    ``share`` is the part of the item's template windows that the document
    has with consistent names.  An item of fewer than ``words`` words is
    looked for as it stands, but for case, everywhere in the documents.  Null
    and empty texts hold nothing, and null or empty items are in no document.
    Repeated rows count once.
    """
    items = _windows(benchmark, item_text, item, words).select(
        F.col("key").alias("item"), F.col("at").alias("item_at"), "length", "window", F.col("slots").alias("item_slots")
    )
    items = items.dropDuplicates(["item", "item_at", "window"])
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    items = items.drop("length")
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("windows"))
    found = _windows(docs, text, key, words, lengths, _bitmap(items)).join(items, "window")
    pairs = F.arrays_zip(F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))
    names = F.filter(pairs, lambda p: p["theirs"] % 2 != 0)
    runs_found = (
        found.groupBy("row", "key", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_list(F.struct(F.col("item_at").alias("place"), names.alias("names"))).alias("windows"))
        .withColumn("names", F.flatten("windows.names"))
        .withColumn("counted", F.expr(_COUNTED))
        .withColumn("odd", F.expr(_ODD))
        .withColumn("places", F.when(F.size("odd") == 0, F.col("windows.place")).otherwise(F.expr(_EVEN_PLACES)))
    )
    held = runs_found.groupBy("row", "key", "item").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
    shares = held.join(sizes, "item").select("key", "item", (F.col("places") / F.col("windows")).alias("share"))
    return (
        shares.where(F.col("share") >= similarity)
        .groupBy("key", "item")
        .agg(F.max("share").alias("share"))
        .select(F.col("key").alias(key), F.col("item").alias(item), "share")
    )
