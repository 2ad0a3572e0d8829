"""Similarity, graph, sketch and model jobs checked against exact or brute-force answers."""

from __future__ import annotations

import itertools
import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmill.operators import graphs, sketches
from trendmill.operators.overlap import closest_sets
from trendmill.schemas import TRENDS

T0 = datetime(2026, 4, 1)


def built_trends(spark, n=300, seed=5):
    """Made-up trend rows: clusters of similar noun sets plus noise and odd rows."""
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(n):
        base = rng.randrange(8)
        core = vocab[base * 6: base * 6 + 6]
        extra = rng.sample(vocab, rng.randrange(0, 4))
        nouns = sorted(set(core[: rng.randrange(3, 7)] + extra))
        lang = "en" if i % 3 else "de"
        ts = T0 + timedelta(hours=rng.randrange(0, 24 * 10))
        rows.append((f"i{i:04d}", "f", lang, ts, [], nouns, [], [], f"d{i % 7}.example"))
    rows.append(("empty", "f", "en", T0, [], [], [], [], ""))
    rows.append(("dup-a", "f", "en", T0, [], ["x1", "x2", "x3", "x4", "x5"], [], [], ""))
    rows.append(("dup-b", "f", "en", T0, [], ["x1", "x2", "x3", "x4", "x5"], [], [], ""))
    return spark.createDataFrame(rows, TRENDS), rows


def test_near_duplicates_against_all_pairs(spark):
    df, rows = built_trends(spark)
    got = {(r.item_a, r.item_b): r.jaccard for r in graphs.near_duplicate_pairs(df).collect()}
    truth = {}
    for a, b in itertools.combinations(rows, 2):
        sa, sb = set(a[5]), set(b[5])
        if a[2] != b[2] or len(sa) < 5 or len(sb) < 5:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            truth[tuple(sorted((a[0], b[0])))] = j
    assert set(got) <= set(truth)
    assert len(got) >= 0.9 * len(truth)
    assert ("dup-a", "dup-b") in got
    for k, v in got.items():
        assert v == pytest.approx(truth[k])


def test_near_duplicates_among_common_nouns_are_all_found(spark):
    """Made-up items on either side of the length up to which sets are paired exactly."""
    rng = random.Random(7)
    rows = []
    for i in range(150):
        nouns = [f"w{j}" for j in range(24)][: rng.choice([5, 6, 9, 11, 16, 18, 19, 21])]
        nouns = set(nouns) - set(rng.sample(nouns, rng.randrange(3))) | set(rng.sample(["p", "q", "r"], rng.randrange(2)))
        rows.append((f"i{i:04d}", "f", "en", T0, [], sorted(nouns), [], [], ""))
    got = [tuple(r) for r in graphs.near_duplicate_pairs(spark.createDataFrame(rows, TRENDS)).collect()]
    want = {(a[0], b[0], len(set(a[5]) & set(b[5])) / len(set(a[5]) | set(b[5]))) for a, b in itertools.combinations(rows, 2)
            if min(len(a[5]), len(b[5])) >= 5 and len(set(a[5]) & set(b[5])) / len(set(a[5]) | set(b[5])) >= 0.8}
    short = {r[0] for r in rows if len(r[5]) <= 18}
    assert len(got) == len(set(got)) and set(got) <= want
    assert {p for p in want if {p[0], p[1]} <= short} <= set(got) and len(got) >= 0.99 * len(want)


def components_by_brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


def test_story_clusters_against_all_pairs(spark):
    df, rows = built_trends(spark)
    got = {r.item_id: (r.cluster_id, r.size) for r in graphs.story_clusters(df).collect()}
    nodes = [r for r in rows if len(set(r[5])) >= 4]
    edges = [(a[0], b[0]) for a, b in itertools.combinations(nodes, 2)
             if a[2] == b[2] and abs((a[3] - b[3]).total_seconds()) <= 48 * 3600
             and len(set(a[5]) & set(b[5])) >= 4]
    assert got == components_by_brute_force([r[0] for r in nodes], edges)


@pytest.mark.parametrize("vocabulary, length", [(14, (4, 6)), (60, (12, 18))])
def test_busy_stories_are_chained_rather_than_paired(spark, vocabulary, length):
    """Made-up items that share a few words all the time, and others of many words."""
    rng = random.Random(3)
    rows = [(f"i{i:04d}", "f", "en" if i % 4 else "de", T0 + timedelta(minutes=rng.randrange(0, 60 * 24 * 40)), [],
             rng.sample([f"w{j}" for j in range(vocabulary)], rng.randint(*length)), [], [], "") for i in range(700)]
    df = spark.createDataFrame(rows, TRENDS)
    edges = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2)
             if a[2] == b[2] and abs(a[3] - b[3]) <= timedelta(hours=48) and len(set(a[5]) & set(b[5])) >= 4]
    got = {r.item_id: (r.cluster_id, r.size) for r in graphs.story_clusters(df).collect()}
    assert got == components_by_brute_force([r[0] for r in rows], edges)


def test_links_of_a_story_grow_with_its_items(spark):
    rows = [(i, "en", T0 + timedelta(minutes=i), ["a", "b", "c", "d", "e"]) for i in range(500)]
    sets = spark.createDataFrame(rows, "row long, language string, pub_date timestamp, nouns array<string>")
    assert graphs.story_links(sets).count() == 499


def test_page_rank_against_power_iteration(spark):
    edges = [("en", "a", "b", 3), ("en", "b", "c", 1), ("en", "a", "c", 2), ("en", "c", "d", 5),
             ("de", "x", "y", 2)]
    got = {(r.language, r.stem): r.rank
           for r in graphs.page_rank(spark.createDataFrame(edges, "language string, a string, "
                                                                  "b string, w long")).collect()}
    names = ["a", "b", "c", "d"]
    w = np.zeros((4, 4))
    for _, a, b, x in edges[:4]:
        i, j = names.index(a), names.index(b)
        w[i, j] = w[j, i] = x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(4, 0.25)
    for _ in range(500):
        r = 0.15 / 4 + 0.85 * p.T @ r
    for i, n in enumerate(names):
        assert got[("en", n)] == pytest.approx(r[i], abs=1e-9)
    assert got[("de", "x")] == pytest.approx(0.5)
    assert sum(v for (lang, _), v in got.items() if lang == "en") == pytest.approx(1.0)


def test_closest_sets_are_found_across_blocks(spark):
    """Made-up sets; all hold element 0, some are equal, one shares nothing and one is empty."""
    rng = random.Random(11)
    sets = {f"s{i:02d}": {0, *rng.sample(range(1, 30), rng.randrange(8))} for i in range(60)} | {"apart": {99}, "bare": set()}
    rows = [(name, len(s), list(s)) for name, s in sets.items()]
    got = closest_sets(spark.createDataFrame(rows, "name string, size long, elements array<long>"), k=4, block=9).collect()
    want = set()
    for name, s in sets.items():
        others = sorted((-len(s & o) / len(s | o), other, len(s & o)) for other, o in sets.items() if other != name and s & o)
        want |= {(name, rank, other, n, -score) for rank, (score, other, n) in enumerate(others[:4], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_sketch_estimates_within_bounds(spark, sf001):
    trends = spark.read.schema(TRENDS).parquet(f"{sf001}/prior_trends.parquet")
    est = sketches.approx_sources_per_term(trends).collect()
    rows = (trends.select("language", "root_domain", F.explode(F.array_distinct("noun_stems"))
                          .alias("stem"))
            .groupBy("language", "stem")
            .agg(F.countDistinct(F.when(F.col("root_domain") != "", F.col("root_domain")))
                 .alias("n")).collect())
    exact = {(r.language, r.stem): r.n for r in rows}
    assert len(est) == len(exact)
    for r in est:
        n = exact[(r.language, r.stem)]
        if n < 10:
            assert r.n_sources_est == n
        else:
            assert abs(r.n_sources_est - n) <= 0.2 * n
    q = {r.quantile: r.items_per_feed
         for r in sketches.volume_quantiles(spark.createDataFrame(
             [(i,) for i in range(1, 1001)], "v long"), "v").collect()}
    assert abs(q[0.5] - 500) <= 10 and abs(q[0.9] - 900) <= 10 and abs(q[0.99] - 990) <= 10


def test_heavy_hitters_meet_the_guarantee(spark, sf001):
    trends = spark.read.schema(TRENDS).parquet(f"{sf001}/prior_trends.parquet")
    got = {(r.language, r.stem): r.n_items_est
           for r in sketches.heavy_hitter_terms(trends, "noun", 0.005, 0.001).collect()}
    n = {r.language: r.c for r in trends.groupBy("language").agg(F.count("*").alias("c")).collect()}
    f = {(r.language, r.stem): r.c for r in trends.select(
        "language", F.explode(F.array_distinct("noun_stems")).alias("stem"))
        .groupBy("language", "stem").agg(F.count("*").alias("c")).collect()}
    for key, c in f.items():
        if c >= 0.005 * n[key[0]]:
            assert key in got and c - 0.001 * n[key[0]] <= got[key] <= c
        if c < 0.004 * n[key[0]]:
            assert key not in got


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_against_union_find(spark):
    rng = random.Random(9)
    ids = [f"n{i:04d}" for i in range(400)]
    rng.shuffle(ids)
    path = list(zip(ids[:150], ids[1:150]))            # a long chain with shuffled ids
    star = [(ids[150], ids[j]) for j in range(151, 200)]  # one hub
    ring = list(zip(ids[200:260], ids[201:260] + [ids[200]]))
    noise = [tuple(rng.sample(ids[260:], 2)) for _ in range(80)]  # random small components
    edges = path + star + ring + noise + [(ids[0], ids[1])]  # a repeated edge
    df = spark.createDataFrame(edges, "item_a string, item_b string")
    got = {r.node: r.component for r in graphs.connected_components(df).collect()}
    assert got == _union_find_components(edges)


def test_a_hub_and_its_neighbours_become_one_in_two_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graphs, "small_lookup", lambda df, store=graphs.small_lookup: written.append(1) or store(df))
    edges = spark.range(1, 400).selectExpr("0L as item_a", "id as item_b")
    got = graphs.connected_components(edges).collect()
    assert len(got) == 400 and {r.component for r in got} == {0}
    assert len(written) <= 3 + 2 * 2  # two tables a round, three besides


def test_story_summary_against_python(spark):
    trends, rows = built_trends(spark)
    clusters = graphs.story_clusters(trends)
    got = {r.cluster_id: r for r in graphs.story_summary(trends, clusters, k=3).collect()}
    members = {}
    for r in clusters.collect():
        members.setdefault(r.cluster_id, []).append(r.item_id)
    by_id = {r[0]: r for r in rows}
    assert set(got) == set(members) and members
    for cid, items in members.items():
        rs = [by_id[i] for i in items]
        counts = {}
        for r in rs:
            for n in set(r[5]):
                counts[n] = counts.get(n, 0) + 1
        top = sorted(counts, key=lambda n: (-counts[n], n))[:3]
        g = got[cid]
        assert (g.size, g.first_pub_date, g.last_pub_date) == (
            len(items), min(r[3] for r in rs), max(r[3] for r in rs))
        assert g.n_feeds == len({r[1] for r in rs})
        assert g.n_publishers == len({r[8] for r in rs if r[8]})
        assert g.languages == sorted({r[2] for r in rs})
        assert g.top_nouns == ", ".join(top)


def test_story_summary_reads_each_trend_row_once(spark):
    trends, rows = built_trends(spark)
    clusters = graphs.story_clusters(trends)
    read = spark.sparkContext.accumulator(0)

    def counted(item_id):
        read.add(1)
        return item_id

    watched = trends.withColumn("item_id", F.udf(counted, "string").asNondeterministic()("item_id"))
    assert graphs.story_summary(watched, clusters).count() == clusters.select("cluster_id").distinct().count()
    assert read.value == len(rows)
