"""Domain rules of the crosswalk and the checks built on them.

Each domain accepts target codes made of its prefix and exactly three ASCII
digits.  The checks are Column expressions, so they run inside whole-stage
code generation on whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefix of each domain, in the order the domains are usually listed.
DOMAIN_PREFIXES: dict[str, str] = {
    "account": "ACC",
    "entity": "ENT",
    "product": "PROD",
    "department": "DEPT",
    "location": "LOC",
}
DOMAINS: list[str] = list(DOMAIN_PREFIXES)

# Allowed values of the enumerated columns.
MAPPING_STATUSES = ["active", "inactive"]
AUDIT_ACTIONS = ["INSERT", "UPDATE", "DELETE"]
LINK_ACTIONS = ["created", "updated", "skipped"]
BATCH_STATUSES = ["pending", "processing", "completed", "failed", "rolled_back"]

# Defaults the store fills in for absent values.
DEFAULT_CLIENT = "default"
DEFAULT_STATUS = "active"
DEFAULT_DATA_SOURCE = "manual"

# Java's "$" also matches before a final newline, so the patterns anchor with \A and \z.
DOMAIN_PATTERNS: dict[str, str] = {d: r"\A" + p + r"[0-9]{3}\z" for d, p in DOMAIN_PREFIXES.items()}

MISSING_FIELDS = "Missing required fields (source or domain)"
INVALID_DOMAIN = "Invalid domain"
INVALID_STATUS = "Invalid status"


def _by_domain(domain: Column, values: dict[str, Column]) -> Column:
    expr = None
    for d, v in values.items():
        expr = F.when(domain == F.lit(d), v) if expr is None else expr.when(domain == F.lit(d), v)
    return expr


# White space as JavaScript's trim() knows it: ASCII space and controls, no-break
# spaces, the Unicode space separators, line and paragraph separators and the BOM.
WHITE_SPACE_CLASS = r"[\s\x{0B}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
BLANK_PATTERN = r"\A" + WHITE_SPACE_CLASS + r"*\z"


def is_blank(c: Column) -> Column:
    """NULL, empty, or white space only (tabs and no-break spaces included)."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def known_domain(domain: Column) -> Column:
    return domain.isin(DOMAINS)


def format_ok(domain: Column, target: Column) -> Column:
    """True when target is exactly the domain's prefix plus three digits; NULL for an unknown domain."""
    return _by_domain(domain, {d: target.rlike(p) for d, p in DOMAIN_PATTERNS.items()})


def target_error(domain: Column, target: Column) -> Column:
    """The target check: NULL when valid, else 'Invalid domain' or 'Invalid format for <domain>'.

    A blank target is valid in any domain.  The value is not trimmed first.
    """
    return (
        F.when(is_blank(target), F.lit(None).cast("string"))
        .when(~known_domain(domain) | domain.isNull(), F.lit(INVALID_DOMAIN))
        .when(~format_ok(domain, target), F.concat(F.lit("Invalid format for "), domain))
    )


def format_hint(domain: Column) -> Column:
    """Human hint for a domain's code format, derived from its prefix, e.g. 'PROD###'."""
    return _by_domain(domain, {d: F.lit(p + "###") for d, p in DOMAIN_PREFIXES.items()})
