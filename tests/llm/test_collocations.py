"""Collocations against a count of all phrases; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from xwalk.llm import collocations

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _best_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """Count every phrase of up to four words and compare all of them."""
    counts: dict[str, Counter] = {}
    total: Counter = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner: dict[tuple, int] = {}
        for phrase, a in frequent.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    inner[phrase[i : i + n]] = max(inner.get(phrase[i : i + n], 0), a)
        ranked = []
        for p, a in frequent.items():
            if 100 * inner.get(p, 0) < 80 * a:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("stripe", "common"), [(1 << 21, 1000), (500, 10)])
def test_collocations_match_a_count_of_all_phrases(spark, monkeypatch, stripe, common):
    monkeypatch.setattr(collocations, "STRIPE_WORDS", stripe)
    monkeypatch.setattr(collocations, "COMMON", common)
    rng = np.random.default_rng(1)
    words, gaps = ["The", "of", "à", "New", "york", "x-1", "big", "Apple", "İ", "ß"], [" ", ". ", "\n", " \t", "  ", " , "]
    rows = []
    for k in range(300):
        chosen = rng.choice(words, rng.integers(0, 40), p=[0.2, 0.2, 0.05, 0.1, 0.1, 0.1, 0.1, 0.05, 0.05, 0.05])
        rows.append(("".join(w + rng.choice(gaps, p=[0.7, 0.05, 0.05, 0.1, 0.05, 0.05]) for w in chosen), [None, "en", "fr"][k % 3]))
    rows += [(None, "en"), ("", "de"), ("new york " * 70_000 + ". " + "big apple" * 40_000, "en"), ("  ,, ", "en")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, f int, phrase int").repartition(4)
    assert sorted(map(tuple, collocations.top_collocations(docs, least=5, top=60).collect())) == _best_phrases(rows, 5, 60)
    assert collocations.top_collocations(docs.limit(0)).count() == 0
