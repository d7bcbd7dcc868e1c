"""URL filter: written host rules, and association rules mined from the urls that these decide.

FP-growth finds combinations of url tokens that go with a verdict among the
decided urls; tokens that always stand together count as one there, or their
combinations would be countless.  Rules of enough support and confidence judge the other urls;
an inverted index lists each rule under its rarest token, so a url meets
only rules that share this token with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.session import cut_lineage

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _folded(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return _folded(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """Name of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: len(r.name), reverse=True)
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    return F.coalesce(*[F.when(f, F.lit(r.name)) for f, r in zip(fits, ordered)], F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens of a url: host labels, path segments with digits as ``#``, and names of query fields."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    parts = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, "[0-9]+", "#")))
    fields = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    fields = F.transform(F.coalesce(fields, F.array().cast("array<string>")), lambda t: F.concat(F.lit("query:"), t))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts, fields), lambda t: ~t.endswith(":"))))


def token_groups(decided: DataFrame, tokens: str = "tokens", min_support: float = MIN_SUPPORT) -> DataFrame:
    """``token, item``: the frequent tokens, those that stand in exactly the same rows under one item, the least of them.

    Rows are told apart by a checksum of the hashes of all rows that hold a
    token.  There are at most as many tokens as a row has on average, divided
    by the support.
    """
    rows = decided.select(F.col(tokens).alias("tokens"), F.xxhash64(F.monotonically_increasing_id()).cast("decimal(20,0)").alias("row"))
    held = rows.select("row", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("row").alias("n"), F.sum("row").alias("mark"))
    frequent = held.where(F.col("n") >= decided.count() * min_support)
    same = frequent.groupBy("n", "mark").agg(F.min("token").alias("item"))
    return cut_lineage(frequent.join(same, ["n", "mark"]).select("token", "item"))


def grouped_tokens(urls: DataFrame, groups: DataFrame, tokens: str = "tokens") -> DataFrame:
    """For each distinct token list, its ``items``: a map from the items of its frequent tokens to the number of these."""
    met = urls.select(F.col(tokens).alias("tokens")).distinct().select("tokens", F.explode("tokens").alias("token")).join(groups, "token")
    counted = met.groupBy("tokens", "item").agg(F.count("token").alias("n"))
    return counted.groupBy("tokens").agg(F.map_from_entries(F.collect_list(F.struct("item", "n"))).alias("items"))


def mine_rules(
    decided: DataFrame, tokens: str = "tokens", verdict: str = "verdict", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Association rules ``antecedent -> verdict`` with their confidence and support, none for an empty input.

    Their number is bounded by the support and the tokens of a url, not by
    the number of urls.
    """
    label = F.concat(F.lit("verdict:"), F.col(verdict))
    baskets = decided.select(F.array_append(F.col(tokens), label).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return found.where(F.element_at("consequent", 1).startswith("verdict:")).select(
        "antecedent", F.substring_index(F.element_at("consequent", 1), ":", -1).alias("verdict"), "confidence", "support"
    )


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule's ``mined`` verdict for each token list of ``grouped_tokens`` that any rule fits.

    A rule's item stands for any of its tokens, as each of them alone would
    have given the same rule.  The most confident rule wins, then the better
    supported, then the one that more tokens meet; a tie between verdicts
    blocks.
    """
    listed = rules.withColumn("rule", F.monotonically_increasing_id()).select("*", F.explode("antecedent").alias("token"))
    usual = listed.groupBy("token").agg(F.max("support").alias("common"))
    index = (
        listed.join(usual, "token")
        .groupBy("antecedent", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("common", "token")).alias("token"))
    )
    met = sets.select("tokens", "items", F.explode(F.map_keys("items")).alias("token")).join(index, "token")
    fitting = met.where(F.size(F.array_except("antecedent", F.map_keys("items"))) == 0)
    shared = F.aggregate("antecedent", F.lit(0).cast("long"), lambda n, item: n + F.element_at("items", item))
    rank = F.struct("confidence", "support", shared, "verdict")
    return fitting.groupBy("tokens").agg(F.max_by("verdict", rank).alias("mined"))


def judge_urls(
    pages: DataFrame,
    rules: list[HostRule],
    url: str = "url",
    key: str = "page_id",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    A url that no written rule fits gets the verdict of the best mined rule,
    or ``allow`` where none fits; so does a null url.
    """
    parsed = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(url).alias("_url"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for r in rules:
        decided = F.when(F.col("rule") == r.name, F.lit(r.verdict)).otherwise(decided)
    parsed = parsed.select(key, "host", "path", "rule", decided.alias("decided"), url_tokens(F.col("host"), F.col("path"), F.col("_url")).alias("tokens"))
    parsed = cut_lineage(parsed)
    known = parsed.where(F.col("decided").isNotNull())
    open_urls = parsed.where(F.col("decided").isNull())
    groups = token_groups(known, min_support=min_support)
    items = known.join(grouped_tokens(known, groups), "tokens", "left").select("decided", F.map_keys("items").alias("items"))
    items = items.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    mined = mine_rules(items, "items", "decided", min_support, min_confidence)
    found = match_rules(grouped_tokens(open_urls, groups), mined)
    judged = open_urls.join(found, "tokens", "left")
    return (
        parsed.where(F.col("decided").isNotNull())
        .select(key, "host", "path", "rule", F.col("decided").alias("verdict"))
        .unionByName(judged.select(key, "host", "path", "rule", F.coalesce("mined", F.lit(ALLOW)).alias("verdict")))
    )
