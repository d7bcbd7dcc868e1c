"""Quality classifier: supervised subword embeddings.

A text is the mean of learned vectors: one per hashed word, one per hashed
character triple, and one shared vector for each word that repeats the word
before it.  A softmax layer over the mean tells good texts from bad.  Both
layers are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.llm.blocks import bound_batches, code_points, hash_spans, sparing, sum_by_text, text_blocks, word_spans
from xwalk.session import cut_lineage

BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 8
LEARNING_RATE = 0.5
#: Vectors of zeros that every text has besides its own, so a few words alone decide little.
PADDING = 64
#: Labelled texts to learn from, at most; texts are picked by a hash of their id.
TRAINING_ROWS = 6_000
#: Memory that their features may take on the driver; long texts have many.
TRAINING_BYTES = 1 << 28


@dataclass(frozen=True)
class QualityModel:
    """Weights of the two layers: ``vectors`` (buckets by dimensions), ``output`` (dimensions by 2) and ``bias`` (2)."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of words, of character triples and of repeated words, each with the text bounds among them."""
    starts, ends, word_bounds = word_spans(data, bounds)
    hashes = hash_spans(data, starts, ends, fold=True)
    again = np.concatenate(([False], hashes[1:] == hashes[:-1]))[: hashes.size]
    again[word_bounds[:-1][word_bounds[:-1] < hashes.size]] = False
    repeats = np.zeros(int(again.sum()), np.int64)
    words = (hash_spans(data, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    c, char_bounds = code_points(data, bounds)
    one = np.concatenate(([32], c[:-1])).astype(np.uint32)
    two = np.concatenate(([32], one[:-1])).astype(np.uint32)
    begins = char_bounds[:-1][char_bounds[:-1] < c.size]
    one[begins] = 32
    two[begins] = 32
    two[one <= 32] = 32
    h = c * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77) + two * np.uint32(0xC2B2AE3D)
    chars = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - BUCKET_BITS)
    return [(words, word_bounds), (chars, char_bounds), (repeats, np.concatenate(([0], np.cumsum(again)))[word_bounds])]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets and their shares per text: at most one entry per bucket, however long the text."""
    for batch in sparing(batches):
        for k in range(batch.num_rows):
            total = np.zeros(1 << BUCKET_BITS)
            for data, bounds, _ in text_blocks(batch.column(0).slice(k, 1)):
                for buckets, _ in _features(data, bounds):
                    total += np.bincount(buckets, minlength=total.size)
            full = np.flatnonzero(total)
            share = (total[full] / (total.sum() + PADDING)).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(k, 1), batch.column(2).slice(k, 1), pa.array([full.astype(np.int32).tobytes()]), pa.array([share.tobytes()])],
                names=["key", "label", "buckets", "shares"],
            )


def pick_labels(labels: DataFrame, label: str = "quality", key: str = "doc_id", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` of the rows labelled 0 or 1, picked evenly by a hash of their key."""
    rows = labels.where(F.col(label).isin(0, 1))
    share = int(min(1.0, max_rows / max(rows.count(), 1)) * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("quality")), F.lit(1 << 30)) < share)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    key: str = "doc_id",
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
    epochs: int = EPOCHS,
    seed: int = 7,
) -> QualityModel:
    """Fit the model on the texts of about ``max_rows`` labelled documents.

    The rarer label weighs as much as the other in total.  Tasks turn texts
    into bucket shares; the driver receives at most one entry per bucket for
    each picked text, and of long texts only so many that all entries take
    about ``max_bytes``.  With no labelled row the model scores every text 0.5.
    """
    bound_batches(docs.sparkSession)
    wanted = pick_labels(labels, label, key, max_rows).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    picked = docs.where(F.col(text).isNotNull()).join(F.broadcast(wanted), F.col(key) == F.col("_key"))
    texts = picked.select(F.col(text).alias("text"), F.col(key).cast("string").alias("key"), F.col("_label").cast("int").alias("label"))
    counted = cut_lineage(texts.mapInArrow(_counts, "key string, label int, buckets binary, shares binary"))
    size = 2 * (counted.agg(F.sum(F.octet_length("buckets"))).first()[0] or 0)
    fitting = int(min(1.0, max_bytes / max(size, 1)) * (1 << 30))
    got = counted.where(F.pmod(F.xxhash64("key", F.lit("memory")), F.lit(1 << 30)) < fitting).collect()
    got.sort(key=lambda r: (r["key"] or "", r["buckets"]))
    examples = [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in got]

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    per_label = np.bincount([y for y, _, _ in examples], minlength=2)
    weight = len(examples) / (2 * np.maximum(per_label, 1))
    for epoch in range(epochs):
        rate = LEARNING_RATE * (1 - epoch / epochs)
        for k in rng.permutation(len(examples)):
            y, buckets, shares = examples[k]
            mean = shares @ vectors[buckets]
            z = mean @ output + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[y] -= 1
            error *= min(float(weight[y]), 10.0)
            back = output @ error
            output -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            vectors[buckets] -= rate * len(buckets) ** 0.5 * np.outer(shares, back)
    return QualityModel(vectors, output, bias)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability, from 0 to 1, that each whole text of ``docs`` has label 1.

    As both layers are linear up to the softmax, the output weights are
    folded into one number per bucket, and a text takes the mean of its
    buckets' numbers.  Null and empty texts have no features and get the
    score of the bias alone.
    """
    bound_batches(docs.sparkSession)
    folded = (model.vectors @ (model.output[:, 1] - model.output[:, 0])).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((folded, float(model.bias[1] - model.bias[0])))

    def score(texts: pa.Array) -> pa.Array:
        table, base = shared.value
        sums, seen = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for data, bounds, rows in text_blocks(texts):
            for buckets, own in _features(data, bounds):
                sums[rows] += sum_by_text(table[buckets], own)
                seen[rows] += np.diff(own)
        return pa.array(1 / (1 + np.exp(-np.clip(sums / (seen + PADDING) + base, -50, 50))))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(F.col(text))
