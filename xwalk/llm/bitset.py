"""A set of 64-bit hashes as a bit field of fixed size, which tells for sure only what is not in the set.

It serves to skip work: whatever it lets through by chance must be checked
later.  Its size stays the same however large the set grows, so it can be
broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the field, as a power of two; the field takes 8 MB.
FIELD_BITS = 26


def collect_bitset(rows: DataFrame, column: str) -> np.ndarray:
    """The bit field of the values of a long column: the upper bits of a value name its bit."""
    place = F.shiftrightunsigned(F.col(column), 64 - FIELD_BITS)
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    words = rows.select(place.alias("place")).select(F.floor(F.col("place") / 64).alias("word"), bit.alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    field = np.zeros(1 << (FIELD_BITS - 6), np.uint64)
    field[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return field


def may_hold(field: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where an unsigned value is not in the set."""
    place = values >> np.uint64(64 - FIELD_BITS)
    return (field[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
