"""Repeated passages against a row-by-row model; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from xwalk.llm import passages


def _without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Row-by-row model; a null key sorts first, as -1."""
    texts = [(key, (text or "").split()) for key, text in rows]
    first = {}
    for key, words in texts:
        if key is not None:
            for i in range(len(words) - length + 1):
                window = tuple(words[i : i + length])
                first[window] = min(first.get(window, key), key)
    out = []
    for key, words in texts:
        gone = set()
        if key is not None:
            for i in range(len(words) - length + 1):
                if first[tuple(words[i : i + length])] < key:
                    gone |= set(range(i, i + length))
        out.append((-1 if key is None else key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def _rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    base = [f"w{i}" for i in rng.integers(0, 60, 400)]
    rows = []
    for k in range(60):
        words = [f"x{i}" for i in rng.integers(0, 12, rng.integers(0, 60))]
        for _ in range(3):
            start = rng.integers(0, 380)
            words += [*base[start : start + rng.integers(3, 40)], f"u{k}"]
        rows.append((k if k % 9 else None if k % 2 else 3, " ".join(words)))
    return [*rows, (100, None), (101, ""), (102, "\t\n"), (103, rows[5][1]), (104, rows[5][1]), (105, "very long " * 90_000), (106, "very long " * 50)]


def _collected(found) -> list[tuple]:
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect())


@pytest.mark.parametrize("length", [5, 13, 50])
def test_repeated_passages_match_a_row_by_row_model(spark, monkeypatch, length):
    monkeypatch.setattr(passages, "TEXT_BYTES", 100_000)
    docs = spark.createDataFrame(_rows(), "doc_id long, text string").repartition(5)
    assert _collected(passages.drop_repeated_passages(docs, length)) == _without_repeats(_rows(), length)


def test_no_window_is_more_than_twice_the_one_before():
    for words in range(1, 200):
        lengths = passages.window_lengths(words)
        assert lengths[-1] == words and all(a < b <= 2 * a for a, b in zip(lengths, lengths[1:]))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("b", "a b c d e f", 1, 2), ("a", "a b c d e f", 3, 4)], "doc_id string, text string, block int, key int")
    assert _collected(passages.drop_repeated_passages(docs, 3)) == [("a", 6, 0, "a b c d e f"), ("b", 6, 6, "")]
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
