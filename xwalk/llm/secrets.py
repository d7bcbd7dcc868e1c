"""Secret scans with corpus-wide ownership frequency.

Patterns find candidate credentials in every text.  The hash of each value is
counted over the whole corpus by distinct repositories and owners: a value
that more owners share than is usual for its kind is a copied example, one
that few hold looks live.
Values that look live are then also reported where they stand bare, without
the words around them that a pattern needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.session import cut_lineage

#: A value that more owners than this hold is a copied example, whatever is usual for its kind.
LIVE_OWNERS = 3


@dataclass(frozen=True)
class Pattern:
    """A kind of credential: its expression, the group that holds the value, and the value's least length."""

    kind: str
    expression: str
    group: int
    shortest: int
    hint: str


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        "[:=]",
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 18, "AKIA"),
    Pattern("hex", r"[0-9a-f]{16,}", 0, 16, "[0-9a-f]{16}"),
)

#: A bare word of 12 or more characters with both a digit and a letter: where a known value may stand alone.
BARE = Pattern(
    "reused",
    r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}",
    0,
    12,
    "[0-9]",
)

_FOUND = "array<struct<start: int, place: int, end: int, kind: string, value: string>>"


def _matches(text: Column, pattern: Pattern, place: int) -> Column:
    """Matches of a pattern with their code-point spans, from the lengths of the texts between and within them."""
    expression = F.lit(pattern.expression)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern.expression, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, expression, F.lit(pattern.group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["whole"])
        one = F.array(
            F.struct(
                start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(pattern.kind).alias("kind"), part["value"].alias("value")
            )
        )
        fits = F.length(part["value"]) >= pattern.shortest
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found"))
    found = F.aggregate(parts, start, step, lambda s: s["found"])
    return F.when(text.rlike(pattern.hint) & text.rlike(pattern.expression), found).otherwise(F.array().cast(_FOUND))


def _overlaps_base(span: Column, spans: Column) -> Column:
    return F.exists(spans, lambda o: (o["kind"] != BARE.kind) & (o["start"] < span["end"]) & (span["start"] < o["end"]))


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    repository: str = "doc_id",
    owner: str = "source",
    live_owners: int = LIVE_OWNERS,
) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``secrets``, its spans by start and then by kind.

    Each span has ``start``, ``end`` (code points, end exclusive), ``kind``,
    ``value_hash``, the number of ``repositories`` and ``owners`` that hold
    the value, and ``live``: it has one owner, or no more than the values of
    its kind have on average and than ``live_owners``.  Null and empty texts
    have no spans.  A null repository or owner counts as one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = [*PATTERNS, BARE]
    scanned = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(*[_matches(body, p, k) for k, p in enumerate(kinds)]).alias("found"),
    )
    scanned = cut_lineage(scanned)
    spans = scanned.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    spans = spans.select("row", "repository", "owner", "span.*", F.sha2(F.col("span.value"), 256).alias("value_hash")).drop("value")

    base = F.col("kind") != BARE.kind
    by_holder = spans.groupBy("value_hash", "owner", "repository").agg(F.min(F.when(base, F.col("place"))).alias("of"))
    by_owner = by_holder.groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"), F.min("of").alias("of"))
    spread = (
        by_owner.groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.min("of").alias("of"))
        .where("of IS NOT NULL")
    )
    spread = cut_lineage(spread)
    usual = spread.groupBy("of").agg(F.greatest(F.avg("owners"), F.lit(1.0)).alias("usual"))
    few = (F.col("owners") <= F.col("usual")) & (F.col("owners") <= live_owners)
    spread = spread.join(usual, "of").select("value_hash", "repositories", "owners", few.alias("live"))
    judged = spans.join(spread, "value_hash").where(base | F.col("live"))
    fields = ["start", "place", "end", "kind", "value_hash", "repositories", "owners", "live"]
    listed = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("secrets"))
    return scanned.join(listed, "row", "left").select(
        F.col("key").alias(key),
        F.filter(
            F.coalesce("secrets", F.array().cast(listed.schema["secrets"].dataType)),
            lambda s: (s["kind"] != BARE.kind) | ~_overlaps_base(s, F.col("secrets")),
        ).alias("secrets"),
    )
