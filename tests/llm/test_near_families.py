"""Near-duplicate groups within a family of texts that one centre does not connect, against all pairs."""

from __future__ import annotations

import random

from xwalk.llm.near_dedup import near_duplicates


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return set(zip(words, words[1:]))


def test_family_groups_equal_all_pairs(spark):
    # Made-up word lists: each branch drops a part of the common text or adds words of its own, and its twigs vary that.
    draw = random.Random(5)
    trunk = [f"w{i}" for i in range(100)]
    texts = []
    for branch in range(12):
        cut = draw.randrange(0, 70)
        own = trunk[:cut] + trunk[cut + 25 :] if branch % 2 else trunk[:cut] + [f"b{branch}x{i}" for i in range(22)] + trunk[cut:]
        for twig in range(6):
            words = list(own)
            for _ in range(draw.randrange(0, 5)):
                words[draw.randrange(len(words))] = f"t{branch}y{twig}z{draw.randrange(99)}"
            texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(texts)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words=2).collect()}
    assert got == dict(enumerate(root))
