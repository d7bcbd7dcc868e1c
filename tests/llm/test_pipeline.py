"""The corpus pipeline on a small table; all texts are made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_documents_without_an_id_are_kept_apart(spark, scratch):
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5])]
    docs = spark.createDataFrame([(k, t, "en", len(t)) for k, t in rows], "doc_id long, text string, lang string, n_chars int")
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, texts[2])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).where("piece = 0").collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 0, 7, 7, 8]
    assert len({r.row_id for r in found}) == 5
