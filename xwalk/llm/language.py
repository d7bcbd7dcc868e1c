"""Language identification: multinomial naive Bayes over hashed character n-grams.

Words are cut out at anything but a letter and folded to lower case; their
character pairs and triples, with a mark for the word's start, fall into a
fixed number of hash buckets.  Counts per language give a log-probability
matrix of buckets by languages, small enough to broadcast whatever the
corpus, and a text's score per language is the sum over all its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xwalk.llm.blocks import bound_batches, code_points, sparing, sum_by_text, text_blocks

BUCKET_BITS = 16
#: Labelled texts that the counts come from, at most; texts are picked by a hash of their id.
TRAINING_ROWS = 20_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, in the order of the columns of ``log_prob`` (buckets by languages, natural logarithms)."""

    languages: list[str]
    log_prob: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Lower-case code of each letter of the basic plane; 0 for all else."""
    codes = np.zeros(1 << 16, np.uint32)
    for i in range(1 << 16):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the pair and of the triple that end at each letter, and the text bounds among the letters."""
    points, bounds = code_points(data, bounds)
    c = _letters()[points & 0xFFFF]
    high = np.flatnonzero(points >= 1 << 16)
    if high.size:
        found, which = np.unique(points[high], return_inverse=True)
        c[high] = np.array([p if chr(p).isalpha() else 0 for p in found.tolist()], np.uint32)[which]
    begins = bounds[:-1][bounds[:-1] < c.size]
    one = np.concatenate(([0], c[:-1])).astype(np.uint32)
    one[begins] = 0
    two = np.concatenate(([0], one[:-1])).astype(np.uint32)
    two[begins] = 0
    two[one == 0] = 0
    letter = c != 0
    c, one, two = c[letter], one[letter], two[letter]
    pair = c * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77)
    triple = pair + (two + np.uint32(1)) * np.uint32(0xC2B2AE3D)
    shift = np.uint32(32 - BUCKET_BITS)
    pair = (pair ^ (pair >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> shift
    triple = (triple ^ (triple >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> shift
    before = np.concatenate(([0], np.cumsum(letter)))
    return pair, triple, before[bounds]


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Count n-grams per language over about ``max_rows`` of the labelled texts, spread evenly by key.

    Rows without text or language are left out.  Tasks send counts per
    language and bucket, so what reaches the driver is bounded by the matrix.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    total = rows.select(key).count()
    share = int(min(1.0, max_rows / max(total, 1)) * (1 << 30))
    picked = rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("language")), F.lit(1 << 30)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in sparing(batches):
            langs = np.array(batch.column(1).to_pylist(), object)
            for data, bounds, texts in text_blocks(batch.column(0)):
                pair, triple, bounds = _grams(data, bounds)
                owner = np.repeat(langs[texts], np.diff(bounds))
                for name in set(langs[texts]):
                    own = owner == name
                    got = np.bincount(np.concatenate((pair[own], triple[own])), minlength=1 << BUCKET_BITS)
                    sums[name] = sums.get(name, 0) + got
        for name, got in sums.items():
            full = np.flatnonzero(got)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * full.size, pa.string()), pa.array(full, pa.int32()), pa.array(got[full], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    counted = (
        picked.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    for k, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        counts[own["bucket"].to_numpy(), k] = own["n"].to_numpy()
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``(lang, score)`` for each whole text of ``docs``.

    ``score`` is the language's posterior probability under equal priors.
    A text that is null or has no letter gets ``und`` and 0, as does every
    text when the model has learned no language.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, table = shared.value.languages, shared.value.log_prob
        sums = np.zeros((len(texts), len(languages)))
        seen = np.zeros(len(texts), np.int64)
        columns = [np.ascontiguousarray(table[:, k]) for k in range(len(languages))]
        for data, bounds, rows in text_blocks(texts):
            pair, triple, bounds = _grams(data, bounds)
            seen[rows] += np.diff(bounds)
            for k, column in enumerate(columns):
                sums[rows, k] += sum_by_text(column[pair] + column[triple], bounds)
        if not languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        known = seen > 0
        names = np.where(known, np.array(languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(predict, "struct<lang string, score double>")(F.col(text))
