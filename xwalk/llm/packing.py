"""Packing of tokenized documents into training sequences of a fixed length: best-two-fit.

A sequence is filled greedily with the longest pieces that still fit.  Where
a gap stays, its smallest piece makes way for two unpacked pieces that
together fill the widened gap more tightly.  Blocks of documents are packed
independently, each large enough that its one partly filled last sequence
does not matter.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from xwalk.llm.blocks import bound_batches, code_points, hash_spans, sparing, text_blocks

SEQUENCE_TOKENS = 1024
#: Text, in bytes, whose tokens one packing task holds.
PACK_BYTES = 16 << 20

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def _kind(code: int) -> int:
    c = chr(code)
    group = unicodedata.category(c)[0]
    if group in "LN":
        return _LETTER if group == "L" else _NUMBER
    return _SPACE if c.isspace() and not 0x1C <= code <= 0x1F else _OTHER


@cache
def _kinds() -> np.ndarray:
    """Kind of each character of the basic plane."""
    return np.array([_kind(i) for i in range(1 << 16)], np.uint8)


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the pieces that byte-level BPE merges within begin, and the text bounds among them.

    The pieces are runs of letters, digits, or other marks, each with one
    space before it; white space otherwise; and the English endings ``'s``,
    ``'t``, ``'re``, ``'ve``, ``'m``, ``'ll`` and ``'d``.
    """
    points, at = code_points(data, bounds)
    n = points.size
    kind = _kinds()[points & 0xFFFF]
    for far in np.flatnonzero(points > 0xFFFF):
        kind[far] = _kind(int(points[far]))
    first = np.zeros(n + 4, bool)
    first[at] = True
    begins = first[:n].copy()
    before = np.concatenate(([_OTHER], kind[:-1]))
    after_blank = np.concatenate(([False], points[:-1] == 0x20)) & ~begins
    last = np.concatenate((begins[1:], [True]))
    following = np.concatenate((kind[1:], [_SPACE]))
    blank = kind == _SPACE
    starts = np.where(blank, (before != _SPACE) | (~last & (following != _SPACE)), (before != kind) & ~after_blank) | begins
    quote = np.flatnonzero((points == 0x27) & starts & ~last)
    if quote.size:
        starts = np.append(starts, np.zeros(4, bool))
        padded = np.append(points, np.zeros(4, np.uint32))
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        pair = one << np.uint32(8) | two
        long = np.isin(pair, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[quote + 2] & (two < 0x80)
        starts[quote[short | long] + 1] = False
        starts[quote[long] + 2] = False
        starts[quote[short] + 2] = True
        starts[quote[long] + 3] = True
        starts = starts[:n]
    chosen = np.flatnonzero(starts)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    return lead[chosen], np.searchsorted(chosen, at)


class PieceCache:
    """Token ids of word pieces seen so far, in a table of fixed size; the tokenizer encodes only what is missing."""

    SLOTS = 1 << 20
    POOL = 1 << 22
    #: Words that the tokenizer gets as one text.
    JOINED = 500

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.place = np.zeros(self.SLOTS, np.int64)
        self.size = np.zeros(self.SLOTS, np.int32)
        self.pool = np.zeros(self.POOL, np.uint32)
        self.used = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of word pieces, and where among them each piece begins and how many it has.

        Pieces of a space and letters are encoded many at a time, as the
        tokenizer parts them again at the spaces; that takes half the time.
        """
        plain = np.fromiter((w[0] == " " and w[1:].isalpha() for w in words), bool, len(words))
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        joined = [words[k] for k in np.flatnonzero(plain)]
        runs = [joined[k : k + self.JOINED] for k in range(0, len(joined), self.JOINED)]
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for found in self.tokenizer.encode_batch(["".join(r) for r in runs], add_special_tokens=False):
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64)))
        for found in self.tokenizer.encode_batch_fast([words[k] for k in np.flatnonzero(~plain)], add_special_tokens=False):
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.array([len(found.ids)]))
        size = np.concatenate(sizes)
        start, own = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[order], own[order] = np.cumsum(size) - size, size
        return np.concatenate(ids), start, own

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, and the text bounds among them."""
        if b"<|endoftext|>" in data.tobytes():
            texts = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])]
            lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in lists for i in x], np.uint32), np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int64)
        starts, piece_bounds = split_words(data, bounds)
        ends = np.append(starts[1:], data.size)
        keys = hash_spans(data, starts, ends)
        slots = (keys & np.uint64(self.SLOTS - 1)).astype(np.int64)
        place, size = self.place[slots], self.size[slots].astype(np.int64)
        missing = np.flatnonzero((self.keys[slots] != keys) | (size == 0))
        pool = self.pool
        if missing.size:
            new, first, owner = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            ids, new_start, new_size = self._encode_words(words)
            keep = self.used + ids.size <= self.POOL
            if keep:
                self.pool[self.used : self.used + ids.size] = ids
                new_place = self.used + new_start
                self.used += ids.size
                new_slots = slots[at]
                self.keys[new_slots], self.place[new_slots], self.size[new_slots] = new, new_place, new_size
            else:
                pool = np.concatenate((self.pool, ids))
                new_place = self.POOL + new_start
                self._clear()
            place[missing], size[missing] = new_place[owner], new_size[owner]
        ends_at = np.cumsum(size)
        ids = pool[np.repeat(place - (ends_at - size), size) + np.arange(int(ends_at[-1]) if size.size else 0)]
        return ids, np.concatenate(([0], ends_at))[piece_bounds]


@cache
def _encoder(tokenizer_file: str) -> PieceCache:
    return PieceCache(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_token: int, text: str = "text", key: str = "doc_id", tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each whole text, close it with ``end_token`` and cut it where it exceeds a sequence.

    Returns ``key, piece, start, length, ids, copy`` with ids as little-endian
    unsigned 32-bit numbers.  Of a text that is cut, every piece but the
    first fills a sequence.  A null text is an empty one.  ``copy`` numbers
    the documents of a partition that are equal in key and text, so it does
    not depend on the order of the rows.
    ``tokenizer_file`` is a byte-level BPE vocabulary that every executor can
    open.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        end = np.array([end_token], "<u4")
        seen: Counter[int] = Counter()
        for batch in sparing(batches):
            ids: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for data, bounds, rows in text_blocks(batch.column(1), whole_words=True):
                got, at = encoder.encode(data, bounds)
                for row, a, b in zip(rows, at[:-1], at[1:]):
                    ids[row].append(got[a:b])
            keys = batch.column(0).to_pylist()
            held: list[tuple[int, int, int, int, bytes, int]] = []
            size = 0
            for row, parts in enumerate(ids):
                whole = np.concatenate([*parts, end]).astype("<u4", copy=False)
                n = whole.size
                same = hash((repr(keys[row]), whole.tobytes()))
                seen[same] += 1
                head = n if n <= tokens else n % tokens or tokens
                for piece, start in enumerate([0, *range(head, n, tokens)]):
                    stop = head if piece == 0 else start + tokens
                    held.append((row, piece, start, stop - start, whole[start:stop].tobytes(), seen[same]))
                size += n
                if size > 1 << 22 or row == len(ids) - 1:
                    rows, pieces, starts, lengths, values, copies = zip(*held)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows)),
                            pa.array(pieces, pa.int32()),
                            pa.array(starts, pa.int64()),
                            pa.array(lengths, pa.int64()),
                            pa.array(values, pa.binary()),
                            pa.array(copies, pa.int64()),
                        ],
                        names=["key", "piece", "start", "length", "ids", "copy"],
                    )
                    held, size = [], 0

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids binary, copy long"
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece; every length is from 1 to ``capacity``.

    Pieces of one length are alike, so the unpacked ones are kept as a stack
    per length, and a bit set of the lengths on hand finds the longest that
    fits.
    """
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    for k in np.argsort(lengths, kind="stable")[::-1].tolist():
        stacks[int(lengths[k])].append(k)
    on_hand = sum(1 << n for n, s in enumerate(stacks) if s)

    def longest(room: int) -> int:
        return (on_hand & ((1 << (room + 1)) - 1)).bit_length() - 1

    def take(n: int) -> int:
        nonlocal on_hand
        k = stacks[n].pop()
        if not stacks[n]:
            on_hand ^= 1 << n
        return k

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while on_hand:
        held: list[tuple[int, int]] = []
        gap = capacity
        while gap and (n := longest(gap)) > 0:
            held.append((n, take(n)))
            gap -= n
        if gap and on_hand:
            small, k = held[-1]
            room, best, pair = gap + small, small, None
            one = longest(room - 1)
            while one > 0 and 2 * one > best and best < room:
                other = longest(min(room - one, one))
                if other == one and len(stacks[one]) < 2:
                    other = longest(one - 1)
                if other > 0 and one + other > best:
                    best, pair = one + other, (one, other)
                one = longest(one - 1)
            if pair:
                held[-1] = (pair[0], take(pair[0]))
                held.append((pair[1], take(pair[1])))
                stacks[small].append(k)
                on_hand |= 1 << small
        at = 0
        for n, k in held:
            sequence[k], offset[k] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_token: int, text: str = "text", key: str = "doc_id", tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize all documents and place their pieces in sequences of at most ``tokens`` ids.

    Returns the columns of ``token_pieces`` but ``copy``, with ``sequence_id``
    and ``offset``, the piece's place there; a sequence has no gaps.  Rows that
    repeat a key are documents of their own, and spread over all blocks even
    if their texts are equal too.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, round(size / PACK_BYTES))

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(table.column("length").to_numpy(), tokens)
        block = table.column("block")[0].as_py()
        return (
            table.drop_columns("block")
            .append_column("sequence_id", pa.array(sequence + (block << 32)))
            .append_column("offset", pa.array(offset))
        )

    pieces = token_pieces(docs, tokenizer_file, end_token, text, key, tokens)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    spread = F.xxhash64("key", "piece", "ids", "copy", F.spark_partition_id())
    return (
        pieces.withColumn("block", F.pmod(spread, F.lit(blocks)))
        .drop("copy")
        .groupBy("block")
        .applyInArrow(place, schema)
        .withColumnRenamed("key", key)
    )
