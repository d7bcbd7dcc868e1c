"""Removal of passages that repeat across documents, found by level-wise doubling.

A window is a run of consecutive words of one document.  Most windows of the
wanted length occur once, so short windows are counted first, and only those
that repeat are extended to twice their length, level by level, until the
wanted length is reached or none is left.  On the first level a document
gives only the windows that are the least, by hash, within a window of the
next level; equal windows of that level then agree on it.

Texts are dealt to blocks of a few megabytes.  A block names each of its
windows once, so even a passage that every document holds is counted from one
row per block.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xwalk.llm.blocks import hash_spans, mix, release_memory, whole_texts, word_spans

#: Words of a window whose repetition counts.
PASSAGE_WORDS = 13
#: Windows of at most so many words are not split any further.
SHORTEST = 8
#: Bytes of text that one block holds, about.
TEXT_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def window_lengths(words: int) -> list[int]:
    """Window length of each level; none is more than twice the one before."""
    lengths = [words]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _extended(windows: np.ndarray, by: int) -> np.ndarray:
    """Hashes of windows that are ``by`` words longer: each from the window there and the one ``by`` words on."""
    return mix(windows[: max(0, windows.size - by)] * _STEP + windows[by:])


class _Block:
    """The words of a block's texts, as hashes in one row, with the document that each belongs to."""

    def __init__(self, texts: pa.Array) -> None:
        def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            starts, ends, word_bounds = word_spans(data, bounds)
            return hash_spans(data, starts, ends), word_bounds

        parts = [(values, np.diff(bounds), rows) for values, bounds, rows in whole_texts(texts, encode)]
        self.words = np.concatenate([np.zeros(0, np.uint64), *[v for v, _, _ in parts]])
        self.size = np.zeros(len(texts), np.int64)
        for _, sizes, rows in parts:
            self.size[rows] = sizes
        order = np.concatenate([np.zeros(0, np.int64), *[rows for _, _, rows in parts]])
        self.doc = np.repeat(order, self.size[order])
        self.start = np.zeros(len(texts), np.int64)
        self.start[order] = np.cumsum(self.size[order]) - self.size[order]
        ends = self.start + self.size
        self.left = ends[self.doc] - np.arange(self.doc.size)
        self._hashes = {1: self.words}

    def windows(self, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each place; of no use where the text has fewer left."""
        if length not in self._hashes:
            half = (length + 1) // 2
            self._hashes[length] = _extended(self.windows(half), length - half)
        return self._hashes[length]

    def places(self, length: int) -> np.ndarray:
        """Places from which a document has a whole window."""
        return np.flatnonzero(self.left >= length)

    def anchors(self, short: int, length: int) -> np.ndarray:
        """For each whole window of ``length`` words, the least hash of the ``short`` windows in it."""
        at, hashes = self.places(length), self.windows(short)
        least = hashes[at]
        for k in range(1, length - short + 1):
            np.minimum(least, hashes[at + k], out=least)
        return least


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array ``known``."""
    if not known.size:
        return np.zeros(values.size, bool)
    return known[np.minimum(np.searchsorted(known, values), known.size - 1)] == values


def _candidates(block: _Block, lengths: list[int], level: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of the windows of a level that may repeat, given those repeated on the level before."""
    length = lengths[level]
    if level == 0 and len(lengths) > 1:
        return block.anchors(length, lengths[1]), block.doc[block.places(lengths[1])]
    at = block.places(length)
    if level == 1:
        at = at[_among(block.anchors(lengths[0], length), known)]
    elif level > 1:
        short = lengths[level - 1]
        at = at[_among(block.windows(short)[at], known)]
        at = at[_among(block.windows(short)[at + length - short], known)]
    return block.windows(length)[at], block.doc[at]


def _rows(
    block: _Block, keys: pa.Array, number: int, lengths: list[int], level: int, known: np.ndarray
) -> pa.Table:
    """One row per window of a block that may repeat: its hash and the least and greatest key of its documents."""
    rank = np.zeros(len(keys), np.int64)
    order = pc.array_sort_indices(keys).to_numpy()
    rank[order] = np.arange(len(keys))
    hashes, docs = _candidates(block, lengths, level, known)
    keyed = keys.is_valid().to_numpy(zero_copy_only=False)[docs]
    hashes, places = hashes[keyed], rank[docs[keyed]]
    by_hash = np.argsort(hashes)
    hashes, places = hashes[by_hash], places[by_hash]
    begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: hashes.size])
    low, high = (f.reduceat(places, begins) if begins.size else places for f in (np.minimum, np.maximum))
    first, last = keys.take(pa.array(order[low])), keys.take(pa.array(order[high]))
    blocks = pa.array(np.full(begins.size, number, np.int32))
    window = pa.array(hashes[begins].view(np.int64))
    if level < len(lengths) - 1:
        return pa.table({"window": window, "block": blocks, "several": pc.not_equal(first, last)})
    return pa.table({"window": window, "block": blocks, "first": first, "last": last})


def _texts(table: pa.Table) -> tuple[pa.Array, pa.Array]:
    def whole(name: str) -> pa.Array:
        column = table.column(name).combine_chunks()
        return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)

    return whole("key"), whole("text")


def _hashes(table: pa.Table) -> np.ndarray:
    return np.sort(table.column("window").to_numpy().view(np.uint64))


def _repeated(texts: DataFrame, lengths: list[int], level: int) -> DataFrame:
    """``window, block, first`` of the windows of a level that some document of the block repeats.

    On the last level a window repeats if a document with a lesser key holds
    it too; ``first`` is the least key, or null if it lies in another block
    and so counts for all documents of this one.
    """
    last = level == len(lengths) - 1
    kind = texts.schema["key"].dataType.simpleString()
    schema = "window long, block int, " + (f"first {kind}, last {kind}" if last else "several boolean")

    def scan(key: tuple[pa.Scalar, ...], table: pa.Table, known: np.ndarray) -> pa.Table:
        keys, values = _texts(table)
        found = _rows(_Block(values), keys, key[0].as_py(), lengths, level, known)
        release_memory()
        return found

    if level == 0:
        found = texts.groupBy("block").applyInArrow(lambda key, table: scan(key, table, np.zeros(0, np.uint64)), schema)
    else:
        shorter = _repeated(texts, lengths, level - 1).groupBy("block")
        found = texts.groupBy("block").cogroup(shorter).applyInArrow(
            lambda key, table, known: scan(key, table, _hashes(known)), schema
        )
    same = Window.partitionBy("window")
    if not last:
        everywhere = F.max(F.when(F.col("several"), 2).otherwise(1)).over(same) + F.count(F.lit(1)).over(same)
        return found.withColumn("blocks", everywhere).where("blocks > 2").select("window", "block")
    earliest = found.withColumn("earliest", F.min("first").over(same)).where(F.col("last") > F.col("earliest"))
    return earliest.select("window", "block", F.when(F.col("earliest") == F.col("first"), F.col("first")).alias("first"))


def _cleaner(words: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The step that takes the repeated windows of a block out of its texts."""

    def clean(table: pa.Table, found: pa.Table) -> pa.Table:
        keys, texts = _texts(table)
        block = _Block(texts)
        at = block.places(words)
        at = at[keys.is_valid().to_numpy(zero_copy_only=False)[block.doc[at]]]
        hashes = block.windows(words)[at] if at.size else np.zeros(0, np.uint64)
        known = found.column("window").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known = known[order]
        met = _among(hashes, known)
        at, hashes = at[met], hashes[met]
        first = found.column("first").combine_chunks().take(pa.array(order[np.searchsorted(known, hashes)]))
        own = keys.take(pa.array(block.doc[at]))
        later = pc.fill_null(pc.greater(own, first), True)
        at = at[np.asarray(later.to_numpy(zero_copy_only=False), bool)]
        depth = np.bincount(at, minlength=block.words.size + 1) - np.bincount(at + words, minlength=block.words.size + 1)
        keep = np.cumsum(depth)[: block.words.size] == 0
        removed = np.bincount(block.doc[~keep], minlength=len(texts))
        kept = []
        for text, start, size in zip(texts.cast(pa.binary()), block.start.tolist(), block.size.tolist()):
            own_words = (text.as_py() or b"").split()
            kept.append(b" ".join(compress(own_words, keep[start : start + size].tolist())))
        release_memory()
        return pa.table([keys, pa.array(block.size), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], schema=schema)

    return clean


def drop_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_words, n_removed, text`` per row, without the passages that a document with a lesser key has too.

    A word goes if it lies in a window of ``words`` words that also occurs in
    a document with a lesser key; windows are judged on the input.  Words are
    parted by ASCII white space, and ``text`` has those left, joined by one
    space.  A null or empty text has no words.  A row without a key is no
    source and loses nothing, and rows that share a key are no source for one
    another.  A 64-bit hash stands for a window.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, round(size / TEXT_BYTES))
    texts = docs.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(blocks)).cast("int").alias("block"),
    ).repartition("block")
    lengths = window_lengths(words)
    found = _repeated(texts, lengths, len(lengths) - 1)
    empty = texts.select("key").limit(0).toArrow().schema.field("key")
    schema = pa.schema([empty, ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    kind = docs.schema[key].dataType.simpleString()
    return (
        texts.groupBy("block")
        .cogroup(found.groupBy("block"))
        .applyInArrow(_cleaner(words, schema), f"key {kind}, n_words long, n_removed long, text string")
        .withColumnRenamed("key", key)
    )
