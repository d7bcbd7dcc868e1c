"""Whole texts as flat numpy arrays, read straight from Arrow string columns in blocks of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows of text that Spark sends to a Python task at a time, at most.
BATCH_ROWS = 2000

#: Bytes of text that one block holds at most, but for unbroken text; temporary arrays take some tens of times as much.
BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_WIDE_SPACES = tuple(chr(i).encode() for i in range(0x80, 0x3001) if chr(i).isspace())


def _odd_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_POWER = _odd_powers(_BASE, BLOCK_BYTES + 2)
_INVERSE = _odd_powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 2)


def _powers(table: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` powers of the base of ``table``, also where a block is longer than the table."""
    if n <= table.size:
        return table[:n]
    return np.multiply.outer(_odd_powers(int(table[BLOCK_BYTES]), n // BLOCK_BYTES + 1), table[:BLOCK_BYTES]).ravel()[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS``, so that a task holds few texts; a smaller size stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def release_memory() -> None:
    """Give memory that was freed back to the system; a Python worker that Spark keeps would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def sparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches, with ``release_memory`` after the work on each."""
    for batch in batches:
        yield batch
        release_memory()


def _gap(data: np.ndarray, start: int, stop: int, last: bool) -> int | None:
    """Place of the first or last single white space between two other characters; None if there is none."""
    near = SPACE[data[start:stop]]
    places = np.flatnonzero(~near[:-2] & near[1:-1] & ~near[2:]) + start + 1
    for at in places[::-1] if last else places:
        before, after = data[max(at - 3, 0) : at].tobytes(), data[at + 1 : at + 4].tobytes()
        if not before.endswith(_WIDE_SPACES) and not after.startswith(_WIDE_SPACES):
            return int(at)
    return None


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES, whole_words: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(data, bounds, rows)``: UTF-8 bytes of consecutive texts, where each begins, and its row.

    A text longer than ``limit`` comes in several blocks, cut before a single
    white space between two other characters.  Where ``limit`` bytes hold no
    such place, the block is cut between characters, or with ``whole_words``
    goes on to the next such place.  Null and empty texts have no bytes.
    """
    n = len(texts)
    if not n or texts.buffers()[2] is None:
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        if end > row:
            yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], np.arange(row, end)
            row = end
            continue
        start, stop = int(offsets[row]), int(offsets[row + 1])
        while start < stop:
            cut = min(start + limit, stop)
            if cut < stop:
                at = _gap(data, start, cut, last=True)
                while at is None and whole_words and cut < stop:
                    low, cut = cut - 2, min(cut + limit, stop)
                    at = _gap(data, low, cut, last=False)
                if at is not None:
                    cut = at
                while cut < stop and data[cut] & 0xC0 == 0x80:
                    cut -= 1
            yield data[start:cut], np.array([0, cut - start]), np.array([row])
            start = cut
        row += 1


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 bytes; returns the code points and the text bounds among them."""
    lead = (data & 0xC0) != 0x80
    points = data.astype(np.uint32)
    many = np.flatnonzero(data >= 0xC0)
    if not many.size:
        return points, bounds
    first = points[many]
    tail = [np.where(many + k < data.size, points[np.minimum(many + k, data.size - 1)] & 0x3F, 0) for k in (1, 2, 3)]
    points[many] = np.select(
        [first < 0xE0, first < 0xF0],
        [(first & 0x1F) << 6 | tail[0], (first & 0x0F) << 12 | tail[0] << 6 | tail[1]],
        (first & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2],
    )
    before = np.concatenate(([0], np.cumsum(lead)))
    return points[lead], before[bounds]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes within each text, and the run index at which each text begins."""
    fresh = np.zeros(inside.size + 1, bool)
    fresh[bounds] = True
    fresh[1:] |= np.append(~inside[:-1], True) if inside.size else False
    starts = np.flatnonzero(inside & fresh[:-1])
    ends = np.flatnonzero(inside & (np.append(~inside[1:], True) | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``runs`` of the words, which ASCII white space parts."""
    return runs(~SPACE[data], bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold`` takes A-Z as a-z."""
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((_BYTE_FOLDED if fold else _BYTE)[data] * _powers(_POWER, data.size), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, data.size)[starts])


def whole_texts(
    texts: pa.Array, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(values, bounds, rows)`` for groups of whole texts, however long.

    ``encode`` turns the bytes and bounds of a block into values and bounds;
    what it gives for the parts of a long text is joined.
    """
    held: list[np.ndarray] = []
    held_row = -1
    for data, bounds, rows in text_blocks(texts, whole_words=True):
        values, value_bounds = encode(data, bounds)
        if held and rows[0] != held_row:
            joined = np.concatenate(held)
            yield joined, np.array([0, len(joined)]), np.array([held_row])
            held = []
        if len(rows) == 1:
            held.append(values)
            held_row = rows[0]
        else:
            yield values, value_bounds, rows
    if held:
        joined = np.concatenate(held)
        yield joined, np.array([0, len(joined)]), np.array([held_row])


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``whole_texts`` with one hash per word, A-Z taken as a-z."""

    def encode(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, word_bounds = word_spans(data, bounds)
        return hash_spans(data, starts, ends, fold=True), word_bounds

    return whole_texts(texts, encode)


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive bounds; 0 for an empty range."""
    out = np.zeros(len(bounds) - 1, np.float64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if full.size:
        out[full] = np.add.reduceat(values, bounds[:-1][full], dtype=np.float64)
    return out
