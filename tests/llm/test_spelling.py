"""Spelling variants against a comparison of all words; all words are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from xwalk.llm import spelling


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(words: list[str | None]) -> list[tuple]:
    """Compare every word with every other."""
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and _one_letter_apart(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    out = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w, ""), root, counts[w], len(near[w]), counts[form[w]] if w in form else 0))
    return sorted(out)


def _collected(found) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def test_variants_match_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice(list("abé漢😀"), rng.integers(3, 8))) for _ in range(600)]
    words = [w for w in made for _ in range(rng.integers(1, 30))]
    words += [w for k, w in enumerate(["abcdefgh", "abcdefg", "abcdef", "abcde", "bbcde", "bbcce", "bbccc"]) for _ in range(3 << k)]
    words += ["a" * 3000] * 3 + ["a" * 3001] * 9 + [None] * 9 + [""] * 5
    rows = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, near int")
    got = _collected(spelling.spelling_variants(rows))
    assert got == _variants(words)
    assert ("abcdefgh", "abcdefg", "bbccc", 3, 1, 6) in got
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
