"""Text helpers: trimming, percent-decoding, LIKE patterns and file-name cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from xwalk.functions.rules import WHITE_SPACE_CLASS


def trim_spaces_tabs(c: Column) -> Column:
    """Strip leading and trailing spaces and tabs only, as the CSV reader does."""
    return F.btrim(c, F.lit(" \t"))


def trim_white_space(c: Column) -> Column:
    """Strip leading and trailing white space of every kind (JavaScript's trim)."""
    return F.regexp_replace(c, r"\A" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + r"+\z", "")


def decode_path_segment(c: Column) -> Column:
    """Percent-decode a URL path segment; '+' stays '+'.  Malformed escapes give NULL."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def decode_query_value(c: Column) -> Column:
    """Decode a query-string value: '+' is a space, then percent escapes.  Malformed escapes give NULL."""
    return F.try_url_decode(c)


def like_pattern(term: str) -> str:
    """Wrap a search term as '%term%', keeping '%' and '_' as wildcards.

    A backslash escapes the next wildcard or backslash; before any other
    character it is dropped, as the character itself is meant.
    """
    cleaned = re.sub(r"\\(?![%_\\])", "", term)
    if cleaned.endswith("\\") and not cleaned.endswith("\\\\"):
        cleaned = cleaned[:-1]
    return "%" + cleaned + "%"


def clean_name(c: Column) -> Column:
    """Replace each character outside A-Z, a-z, 0-9, '_' and '-' by '_'.

    Counted in UTF-16 units, so a character outside the Basic Multilingual
    Plane becomes two underscores.
    """
    single = F.regexp_replace(c, r"[^A-Za-z0-9_\-\x{10000}-\x{10FFFF}]", "_")
    return F.regexp_replace(single, r"[\x{10000}-\x{10FFFF}]", "__")


def file_stem(c: Column) -> Column:
    """File name without a final '.' followed by one or more characters other than '.' and '/'."""
    return F.regexp_replace(c, r"\.[^./]+\z", "")
