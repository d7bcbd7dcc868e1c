"""JSON output of results, nested row images included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nulls are written, not dropped, and timestamps keep microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def export_json(df: DataFrame, path: str) -> str:
    """Write a result as JSON lines, one object per row, keeping nulls and full timestamp precision."""
    df.write.options(**JSON_OPTIONS).json(path)
    return path


def json_rows(df: DataFrame, key: str) -> DataFrame:
    """``key`` and ``json`` for each row: all its columns as one JSON object, in the form ``export_json`` writes."""
    return df.select(key, F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("json"))
