"""Connected components against a row-at-a-time model, and the number of tasks they take."""

from __future__ import annotations

import random

from xwalk.operators.graph import connected_components


def _model(edges):
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for a, b in edges:
        if a != b and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_of_chains_stars_and_random_edges(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(250, i) for i in range(200, 300)]
    loose = [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    edges = [*chain, *star, *loose, (7, 7), (130, 120)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, rows)) == sorted(_model(edges).items())

    more = [(140, 300), (5, 6)]
    known = spark.createDataFrame(rows).toDF("a", "b").union(spark.createDataFrame(more, "a long, b long"))
    assert sorted(map(tuple, connected_components(known).collect())) == sorted(_model(edges + more).items())
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).collect() == []


def test_a_star_takes_one_round(spark):
    sc = spark.sparkContext
    edges = spark.range(1, 500, 1, 8).selectExpr("id AS a", "250L AS b")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sc.setJobGroup("components-of-a-star", "")
    try:
        assert connected_components(edges).count() == 499
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    tracker = sc.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("components-of-a-star") for s in tracker.getJobInfo(j).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks <= 8 * 16
