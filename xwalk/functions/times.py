"""Wall-clock timestamp literals.

Stored times are ``timestamp_ntz`` (UTC wall time).  A Python datetime passed
to ``F.lit`` becomes a zoned timestamp first, which would shift by the
session's time zone when cast; building the literal from its text keeps the
wall time exact in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall time (microseconds kept)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
