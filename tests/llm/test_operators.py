"""Corpus operators against brute-force versions on small tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from xwalk.llm import blocks, decontaminate, jobs, language, line_dedup, near_dedup, neighbours, packing, quality, secrets, sharding, url_filter

LONG = "many words of a very long text with numbers 12 and more. " * 12_000
SCHEMA = "doc_id long, text string, source string, row string, key string, shard string, value string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        (1, "One two three four five six seven."),
        (2, None),
        (3, ""),
        (4, LONG),
        (5, "one TWO three four five six seven."),
        (5, "one TWO three four five six seven."),
        (None, "One two three four five six seven."),
        (6, "\n\n  \n"),
        (7, "été 3,5 kg 漢字 😀"),
    ]
    return spark.createDataFrame([(k, t, None, "r", "k", "s", "v") for k, t in texts], SCHEMA)


def test_blocks_cut_long_texts_between_words():
    texts = pa.array(["", LONG, None, "a b", "x" * (blocks.BLOCK_BYTES + 9)])
    seen = [b"", b"", b"", b"", b""]
    for data, bounds, rows in blocks.text_blocks(texts):
        assert data.size <= blocks.BLOCK_BYTES
        for row, a, b in zip(rows, bounds[:-1], bounds[1:]):
            seen[row] += data[a:b].tobytes()
    assert seen == [(t or "").encode() for t in texts.to_pylist()]
    hashes = {int(r): h for values, bounds, rows in blocks.word_hashes(texts) for r, h in zip(rows, np.split(values, bounds[1:-1]))}
    assert len(hashes[1]) == len(LONG.split()) and len(set(hashes[1].tolist())) == len(set(LONG.split()))


def test_long_texts_keep_their_words_and_tokens():
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain, cache = Tokenizer.from_file(file), packing.PieceCache(file)
    n = blocks.BLOCK_BYTES
    for text in ("слово и дело, " * (n // 12), "漢字 \u3000かな " * (n // 9), "ab" * n + " " + "ж" * n + "\tend of it", "x\u00a0 y" * (n // 5) + " z"):
        parts = [(data, bounds) for data, bounds, _ in blocks.text_blocks(pa.array([text]), whole_words=True)]
        assert b"".join(data.tobytes() for data, _ in parts) == text.encode()
        got = [i for data, bounds in parts for i in cache.encode(data, bounds)[0].tolist()]
        assert got == plain.encode(text, add_special_tokens=False).ids
        words = re.findall(r"[^ \t-\r]+", text)
        ((hashes, _, _),) = blocks.word_hashes(pa.array([text]))
        ((short, _, _),) = blocks.word_hashes(pa.array([words[-1]]))
        assert len(hashes) == len(words) and hashes[-1] == short[0]


def _deduped(rows: list[tuple[int, str]], least: int) -> dict[int, str]:
    """Row-by-row model: a run of at least ``least`` words that an earlier place has as well is deleted."""
    texts = [(k, t.split("\n")) for k, t in sorted(rows)]
    runs = []
    for d, (_, lines) in enumerate(texts):
        sizes = [line.count(" ") + 1 for line in lines]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(sizes[a:b]) >= least and (sum(sizes[a : b - 1]) < least or sum(sizes[a + 1 : b]) < least):
                    runs.append((tuple(lines[a:b]), d, a))
    first = {}
    for run, d, a in runs:
        first[run] = min(first.get(run, (d, a)), (d, a))
    gone = {(d, a + k) for run, d, a in runs for k in range(len(run)) if d != first[run][0] or a >= first[run][1] + len(run)}
    return {k: "\n".join(x for i, x in enumerate(lines) if (d, i) not in gone) for d, (k, lines) in enumerate(texts)}


def test_line_runs_match_a_row_by_row_model(spark):
    rng = np.random.default_rng(3)
    lines = ["a", "b b", "c c c", "", "d d d d d d"]
    rows = [(k, "\n".join(rng.choice(lines, rng.integers(1, 12)))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, min_words=6).collect()}
    assert got == _deduped(rows, 6)


def test_shard_growth_moves_documents_into_the_new_shard_only(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(docs, "doc_id", sharding.balanced_tree(8))
    rows = sharding.number_slots(sharding.assign_shards(placed, "doc_id", sharding.balanced_tree(9), "new_"), "doc_id").collect()
    assert {r.new_shard for r in rows if r.new_shard != r.shard} == {8}
    for n in range(8):
        slots = sorted(r.slot for r in rows if r.shard == n)
        assert slots == list(range(len(slots))) and abs(len(slots) - 500) < 120


def test_shard_weights_change_only_their_subtree(spark):
    tree = sharding.balanced_tree(8)
    light = [sharding.Shard(s.number, s.region, s.rack, 0.5 if s.number == 0 else 1.0) for s in tree]
    docs = sharding.assign_shards(spark.range(4000).withColumnRenamed("id", "doc_id"), "doc_id", tree)
    moved = sharding.assign_shards(docs, "doc_id", light, "new_").where("shard != new_shard")
    assert moved.where("region != 'region-0'").count() == 0 and moved.count() > 0


def test_split_words_agrees_with_the_tokenizer(odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain = Tokenizer.from_file(file)
    texts = ["", "it's  he'll\n\n we're 'tis ''s x's's  I'd've\t\tx　　y 12³½ 𝔸b 😀", "'s", "!'s  ", "a\x1cb", "'", "x '", LONG[:3000], "a <|endoftext|> b"]
    cache = packing.PieceCache(file)
    for text in texts:
        got = [cache.encode(data, bounds)[0] for data, bounds, _ in blocks.text_blocks(pa.array([text]))]
        assert [i for part in got for i in part.tolist()] == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_a_gapless_round_trip(odd_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain = Tokenizer.from_file(file)
    rows = packing.pack_documents(odd_docs.where("doc_id != 5"), file, 2, tokens=64).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= 64
    for r in odd_docs.where("doc_id != 5").collect():
        own = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (own.length.iloc[1:] == 64).all()


def test_documents_without_a_key_spread_over_all_packing_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACK_BYTES", 1000)
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    docs = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("ten bytes.").alias("text"))
    placed = packing.pack_documents(docs, file, 2).groupBy(F.shiftright("sequence_id", 32)).count().toPandas()
    assert placed["count"].sum() == 1000 and len(placed) == 10 and placed["count"].max() < 200


def test_two_fit_fills_sequences_well():
    lengths = np.random.default_rng(5).integers(1, 1025, 5000)
    sequence, _ = packing.best_two_fit(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= np.ceil(lengths.sum() / 1024) * 1.01


def test_language_and_quality_on_held_out_texts(spark, sf01):
    for job, table, truth, guess in (
        (jobs.identify_languages, "documents", "lang", "lang_pred"),
        (jobs.score_quality, "labels", "quality", "predicted"),
    ):
        known = spark.read.parquet(f"{sf01}/{table}.parquet").select("doc_id", truth)
        held = job(spark, sf01).where("held_out").join(known, "doc_id")
        assert held.agg(F.avg((F.col(truth) == F.col(guess)).cast("double"))).first()[0] > 0.95


def test_classifiers_on_odd_rows(spark, odd_docs):
    model = language.train_language_model(odd_docs.withColumn("lang", F.lit("en")).where("doc_id in (1, 4)"))
    found = {r.doc_id: r.found for r in odd_docs.select("doc_id", language.predict_language(odd_docs, model).alias("found")).collect()}
    assert [found[k].lang for k in (1, 2, 3, 6)] == ["en", "und", "und", "und"]
    signs = spark.createDataFrame([("😀🚀 12",), ("𝔸 b",)], "text string")
    assert [r.found.lang for r in signs.select(language.predict_language(signs, model).alias("found")).collect()] == ["und", "en"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = odd_docs.select(quality.score_quality(odd_docs, quality.train_quality_model(odd_docs, labels)).alias("s")).collect()
    assert {r.s for r in scores} == {0.5}


def test_quality_learns_from_as_many_texts_as_fit(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"word{k % 2} " * 20 + str(k)) for k in range(200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    seen = []
    monkeypatch.setattr(quality.np, "bincount", lambda *a, real=np.bincount, **k: seen.append(len(a[0])) or real(*a, **k))
    for limit in (1 << 20, 1 << 12):
        model = quality.train_quality_model(docs, labels, max_bytes=limit)
        right = (quality.score_quality(docs, model) >= 0.5).cast("int") == F.col("doc_id") % 2
        assert docs.select(right.alias("right")).where("right").count() > 150
    assert seen[0] == 200 and 0 < seen[1] < 100


def test_empty_tables_give_empty_results(spark, odd_docs):
    none = odd_docs.limit(0)
    model = language.train_language_model(none.withColumn("lang", F.lit("en")))
    assert none.select(language.predict_language(none, model)).isEmpty()
    scorer = quality.train_quality_model(none, none.select("doc_id", F.lit(1).alias("quality")))
    assert none.select(quality.score_quality(none, scorer)).isEmpty()
    assert packing.pack_documents(none, jobs.tokenizer_file(), jobs.END_TOKEN).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).isEmpty()


def test_urls_by_written_and_mined_rules(spark):
    urls = [None, "", "no host", "HTTP://WWW.Example.com/en/1?x=//", "https://a.example.com/en/2", "https://a.com", "ftp://notexample.net/fr/#x"]
    urls += [f"https://h{k}.example.com/en/{k}" for k in range(30)] + ["https://h.example.org/en/7", "https://other.org/de/page"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, jobs.HOST_RULES).collect()}
    assert len(got) == len(urls)
    assert [(got[k].host, got[k].path, got[k].rule) for k in (0, 2, 3, 4, 5, 6)] == [
        ("", "", None),
        ("", "", None),
        ("www.example.com", "/en/1", "www.example.com/en/"),
        ("a.example.com", "/en/2", "example.com/en/"),
        ("a.com", "", None),
        ("notexample.net", "/fr/", "net/fr/"),
    ]
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == ("block", "allow")
    assert url_filter.judge_urls(pages.limit(0), jobs.HOST_RULES).count() == 0


def test_tokens_that_always_stand_together_are_one_item(spark):
    """Thirty fixed folders have a thousand million combinations, but say no more than one of them."""
    fixed = "/".join(f"part{chr(97 + k % 26)}{k // 26 * 'x'}" for k in range(30))
    urls = [f"https://a.example.com/en/{fixed}/{k}" for k in range(40)] + [f"https://b.com/de/{k}" for k in range(40)]
    urls += ["https://c.org/parta/new", "https://c.org/de/new", "https://c.org/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, jobs.HOST_RULES).collect()}
    assert [got[k] for k in (80, 81, 82)] == ["block", "allow", "allow"]


def test_rare_words_are_tokenized_together():
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    plain, cache, given = Tokenizer.from_file(file), packing.PieceCache(file), []

    class Counting:
        def __getattr__(self, name):
            def call(texts, **options):
                given.extend(texts)
                return getattr(plain, name)(texts, **options)

            return call

    cache.tokenizer = Counting()
    letters = "abcdefghijklmnopqrstuvwxyzéñж漢"
    text = " ".join(letters[k % 30] + letters[k // 30 % 30] + letters[k // 900 + 3] + "qz" for k in range(3000)) + " it's 12 of\tthem, \u0301x ª."
    ((data, bounds, _),) = blocks.text_blocks(pa.array([text]), whole_words=True)
    assert cache.encode(data, bounds)[0].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(given) < 30


def test_neighbours_reach_most_of_the_true_ones(spark):
    rng = np.random.default_rng(2)
    rows = [(k, (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist()) for k in range(1500)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, rows[7][1]), (2005, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).toPandas()
    x = np.array([np.array(v, np.float32) for _, v in [*rows, odd[4]]], np.float64)
    ids = np.array([*range(1500), 2004])
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(ids[np.lexsort((ids, -score))[:10]]) & set(found[found.query_id == q].vec_id))
    assert hits / 750 > 0.9
    assert not set(found.query_id) & {2000} and found.groupby("query_id").size().eq(10).all()


def test_neighbours_are_found_in_all_parts(spark, monkeypatch):
    """Each row is searched in by one task alone, so no task holds more than its part of a large table."""
    monkeypatch.setattr(neighbours, "PART_NUMBERS", 1600)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1200, 8)).astype(np.float32).astype(np.float64)
    x[600:] = x[:600]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5, search_share=1.0).toPandas()
    for q, rows in found.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        assert rows.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(1200), -score.round(12)))[:5].tolist()
    assert found.query_id.nunique() == 60


def test_changed_values_keep_the_template(spark, odd_docs):
    docs = spark.createDataFrame(
        [
            (1, "So we see that Tom has 12 apples and gives Ann 5 apples, then Tom keeps 7 apples for the next 3 days of school"),
            (2, "So we see that Tom has 12 apples and gives Ann 5 apples, then Bob keeps 7 apples for the next 3 days of school"),
            (3, "a clean text"),
        ],
        "doc_id long, text string",
    )
    items = [(9, "So we see that Sam has 30 apples and gives Eve 10 apples, then Sam keeps 20 apples for the next 4 weeks of school"), (8, None), (7, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark).collect()] == [(1, 9)]
    assert decontaminate.find_contamination(odd_docs, benchmark).count() == 0
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_equal_values_may_change_apart(spark):
    item = "We know that the basket of {} has {} apples and {} pears so how many pieces of fruit does {} have"
    texts = [("Tom", 7, 9, "Tom"), ("Sam", 5, 6, "Sam"), ("Tom", 7, 9, "Bob"), ("Sam", 5, 5, "Bob")]
    docs = spark.createDataFrame([(k, item.format(*t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item.format("Sam", 5, 5, "Sam"))], "item_id long, text string")
    got = {r.doc_id: r.share for r in decontaminate.find_contamination(docs, benchmark, similarity=0.5).collect()}
    assert got == {0: 1.0, 1: 1.0, 2: 16 / 18, 3: 16 / 18}


def test_short_items_are_found_inside_texts(spark):
    texts = ["They asked for the Capital of France, again", "capital of france", "the capital of a state", "call 12 15 18 21 24 27 now", "call 1 2 3 4 5 6 now", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "capital of france"), (2, "12 15 18 21 24 27"), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 1), (3, 2)}
    assert decontaminate.find_contamination(docs.limit(0), benchmark).isEmpty()


def test_secret_spans_and_ownership(spark):
    live, example = "Zx81kQ09aaLmN3", "EXAMPLEkey00000"
    texts = [(k, f"é token = '{example}' {'AKIA' + 'Q' * 14}", f"owner{k}") for k in range(5)]
    texts += [(10, f"Password: {live}", "o"), (11, f"see {live} there", "o"), (12, f"again {example}", "o"), (13, None, None), (14, "token: secret : abcdefghijklmn", "o")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert got[0] == [("assign", 2, 26, False), ("access", 28, 46, False)]
    assert got[10] == [("assign", 0, 10 + len(live), True)]
    assert got[11] == [("reused", 4, 4 + len(live), True)]
    assert got[12] == got[13] == got[14] == []


def test_values_with_more_owners_than_usual_are_copied(spark):
    """Made-up keys: most have one owner, one has two, which is more than usual."""
    texts = [(k, f"token={'k' * 11}{k:04}", f"owner{k}") for k in range(40)] + [(50 + k, "token=sharedsample123", f"owner{k}") for k in range(2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    live = {r.doc_id: [s.live for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert live == {k: [True] for k in range(40)} | {50: [False], 51: [False]}


def test_near_duplicates_match_all_pairs(spark, odd_docs):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 400, 120)
    rows = []
    for k in range(120):
        words = base.copy()
        words[rng.random(120) < rng.choice([0, 0.02, 0.05, 0.3])] = 400 + k
        rows.append((k, " ".join(f"W{w}" for w in words)))
    for k in range(120, 240):
        words = rng.permutation(base)[:100] if k % 40 == 0 else words
        changed = np.where(rng.random(words.size) < 0.05, rng.integers(0, 400, words.size), words)
        rows.append((k, " ".join(f"W{w}" for w in (changed if k % 3 else words[: 100 - k % 40]))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {k: set(zip(w, w[1:])) for k, t in rows for w in [t.split()]}
    part = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                if part[a] != part[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
                    changed = True
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert got == part
    odd = near_dedup.near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles > 0, r.component_id) for r in odd if r.doc_id not in (4, 7, None)) == [
        (1, True, 1), (2, False, 2), (3, False, 3), (5, True, 1), (5, True, 1), (6, False, 6)
    ]


def test_odd_rows_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert line_dedup.drop_repeated_lines(docs).count() == n
        assert secrets.find_secrets(docs).count() == n
        assert near_dedup.near_duplicates(docs).count() == n
        assert sharding.number_slots(sharding.assign_shards(docs.drop("shard"), "doc_id", sharding.balanced_tree(3)), "doc_id").count() == n


def test_checksums_of_the_shard_report(spark, sf01):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    for r in jobs.shard_documents(spark, sf01).collect():
        raw = text[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert re.fullmatch("key", r.law)
