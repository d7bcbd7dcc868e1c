"""Corpus preparation: from raw documents to packed training sequences, in stages over written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xwalk.llm import decontaminate, jobs, language, line_dedup, near_dedup, packing
from xwalk.session import ensure_checkpoint_dir

#: A document whose likeliest language has a lower probability than this is rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Column that tells the rows of a run apart; a document may have no id or share it.
ROW = "row_id"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a known language, each with a row id; texts without letters go.

    If no document has a language, there is none to know, and all with letters stay.
    """
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.predict_language(docs, model))
    clear = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)
    return found.where(clear).select(*docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long line runs; those of which nothing is left go."""
    cleaned = line_dedup.drop_repeated_lines(docs, key=ROW, removed="_removed")
    left = cleaned.where((F.col("_removed") == 0) | (F.trim("text") != ""))
    sized = F.when(F.col("_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", sized).select(*docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs, key=ROW)
    dropped = groups.where(~near_dedup.kept(F.col("component_id"), F.col(ROW))).select(ROW)
    return docs.join(dropped, ROW, "left_anti")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontaminate.find_contamination(docs, benchmark, key=ROW).select(ROW).distinct()
    return docs.join(leaks, ROW, "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    named = docs.select(F.struct("doc_id", ROW).alias("document"), "text")
    placed = packing.pack_documents(named, jobs.tokenizer_file(), jobs.END_TOKEN, key="document")
    return placed.select("document.*", *placed.columns[1:])


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_duplicates", unique_documents),
    ("benchmark", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
