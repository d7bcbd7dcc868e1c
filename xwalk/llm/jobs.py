"""Runnable jobs over a folder of corpus tables, each ``job(spark, root)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xwalk.llm import (
    collocations,
    decontaminate,
    language,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    passages,
    quality,
    secrets,
    sharding,
    url_filter,
)

#: Shards that the corpus is spread over.
SHARDS = 8
#: Vocabulary file, in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER = "byte_bpe_50k.json"
END_TOKEN = 2
#: Hosts whose pages are always or never taken.
HOST_RULES = [
    url_filter.HostRule("allow", "com", "/"),
    url_filter.HostRule("block", "example.com", "/en/"),
    url_filter.HostRule("allow", "www.example.com", "/en/"),
    url_filter.HostRule("block", "net", "/es/"),
    url_filter.HostRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """Path of the vocabulary file, which every executor must be able to open."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 8 shards, with its slot there and its shard if there were 9."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", sharding.balanced_tree(SHARDS))
    grown = sharding.assign_shards(placed, "doc_id", sharding.balanced_tree(SHARDS + 1), prefix="grown_")
    return sharding.number_slots(grown, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard", "region", "rack"
    )


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out of the training."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", (_fold("doc_id", 4) == 2).alias("held_out"))
    model = language.train_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.predict_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; the labels of a third of them are held out of the training."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (_fold("doc_id", 3) == 1).alias("held_out"))
    labels = _table(spark, root, "labels").select("doc_id", "quality").where(_fold("doc_id", 3) != 1)
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", "held_out", quality.score_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece with a checksum of its ids."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_file(), END_TOKEN)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its url: written host rules first, mined token rules for the rest."""
    return url_filter.judge_urls(_table(spark, root, "pages"), HOST_RULES)


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _span_label(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with counts by kind and a digest of the pattern matches."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"] != secrets.BARE.kind)
    counts = {f"n_{p.kind}": F.size(F.filter(spans, _of_kind(p.kind))).cast("long") for p in secrets.PATTERNS}
    return found.select(
        "doc_id",
        *[c.alias(name) for name, c in counts.items()],
        F.sha2(F.concat_ws(",", F.transform(base, _span_label)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform(spans, _span_label)).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that share at least 80 % of their word pairs; the least id of each group is kept."""
    found = near_dedup.near_duplicates(_table(spark, root, "documents"), words=2)
    return found.withColumn("kept", near_dedup.kept(F.col("component_id"), F.col("doc_id")))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also with changed numbers, units or names."""
    return decontaminate.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of line runs of 50 or more words that repeat in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def search_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document before and after passages of 13 words that an earlier document has are taken out."""
    cleaned = passages.drop_repeated_passages(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.top_collocations(_table(spark, root, "documents"))
