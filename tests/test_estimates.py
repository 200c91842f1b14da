"""Sketches, samples and clusters against brute force on rows built here."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ticketyard.operators import graphs
from ticketyard.operators.graphs import connected_components, one_substitution_clusters
from ticketyard.operators.sketches import bernoulli_keep, frequent_items


def test_frequent_items_error_bound(spark):
    rng = random.Random(7)
    # Made-up plates: one placeholder holds a third of the rows, a few fleets a few percent, a long tail.
    values = ["NOPLATE"] * 3000 + [f"FLEET{i}" for i in range(5) for _ in range(300)]
    values += [f"P{rng.randrange(4000)}" for _ in range(4500)] + [None] * 100
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "plate_id string").repartition(6)
    k = 50
    got = {r.item: r["count"] for r in frequent_items(df, "plate_id", k).collect()}
    n = got.pop(None)
    assert n == len(values)
    exact = Counter(v for v in values if v is not None)
    for item, c in exact.items():
        est = got.get(item, 0)
        assert c - n / (k + 1) <= est <= c
    assert got["NOPLATE"] >= 3000 - n / (k + 1)


def test_bernoulli_keep_rate_and_repeats(spark):
    df = spark.range(200_000).select(F.col("id"), (F.col("id") % 1000).alias("g"))
    kept = df.where(bernoulli_keep(0.01, 42, ["id"])).count()
    assert 1700 < kept < 2300
    same = df.where(bernoulli_keep(0.01, 42, ["g"])).select("g").distinct().count()
    assert df.where(bernoulli_keep(0.01, 42, ["g"])).count() == same * 200


def _brute_clusters(plates):
    parent = {p: p for p in plates}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(plates, 2):
        if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in plates:
        groups.setdefault(find(p), []).append(p)
    return {(p, min(g), len(g)) for g in groups.values() if len(g) > 1 for p in g}


def test_typo_clusters_match_brute_force(spark):
    # Made-up plates with chains (ABC1-ABC2-ABD2), a star group and loners.
    plates = ["ABC1", "ABC2", "ABD2", "XBD2", "ZZZ", "ZZY", "ZYY", "Q1", "Q2", "Q3", "LONER", "A", "B", "AB"]
    df = spark.createDataFrame([(p,) for p in plates], "plate string")
    got = {tuple(r) for r in one_substitution_clusters(df).collect()}
    assert got == _brute_clusters(plates)


def test_typo_clusters_of_many_groups(spark, monkeypatch):
    # Made-up plates: every length up to 6, letters outside ASCII, links in both halves, over several groups.
    monkeypatch.setattr(graphs, "GROUP_PLATES", 40)
    draw = random.Random(5)
    plates = sorted({"".join(draw.choice("AB1é\U0001d49c") for _ in range(draw.randint(1, 6))) for _ in range(250)})
    plates += ["".join(draw.choice("CDEFGHIJKLMN") for _ in range(4)) for _ in range(150)]
    df = spark.createDataFrame([(p,) for p in set(plates)], "plate string")
    assert {tuple(r) for r in one_substitution_clusters(df).collect()} == _brute_clusters(sorted(set(plates)))


def test_typo_clusters_link_a_plate_once(spark, monkeypatch):
    # Made-up plates that are all linked in both characters.
    links, components = [], graphs.connected_components
    monkeypatch.setattr(graphs, "connected_components", lambda v, e: links.append(e.count()) or components(v, e))
    df = spark.createDataFrame([(a + b,) for a in "ABCDEFGHIJ" for b in "ABCDEFGHIJ"], "plate string")
    assert {r.cluster_size for r in one_substitution_clusters(df).collect()} == {100}
    assert max(links) <= 100


def test_connected_components_long_chain(spark):
    n = 30
    v = spark.createDataFrame([(f"v{i:02d}",) for i in range(n)], "id string")
    e = spark.createDataFrame([(f"v{i + 1:02d}", f"v{i:02d}") for i in range(n - 1)], "src string, dst string")
    comps = {r.id: r.component for r in connected_components(v, e).collect()}
    assert set(comps.values()) == {"v00"}
