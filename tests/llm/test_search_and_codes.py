"""Lexical search and vector codes against plain computations of the same results. All texts and vectors are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ticketyard.llm import impact_search, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs: list[tuple], text: str | None, most: int) -> list[tuple[int, int]]:
    counts = [(d, Counter(found_terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    scores = []
    for d, c in counts:
        m = 10 + 90 * c.total() * n // length
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            for t in set(found_terms(text)) if t in c
        )
        scores += [(-score, d)] * (score > 0 and d is not None)
    return [(d, -s) for s, d in sorted(scores)[:most]]


def corpus() -> list[tuple]:
    rng = random.Random(3)
    words = ["Stone", "river", "über", "the", "THE", "x1", "light", "ÉTÉ", "a_b", "hill"]
    texts = [" ".join(rng.choices(words, weights=range(1, 11), k=rng.randint(1, 60))) for _ in range(400)]
    return [*enumerate([None, "", "!?", *texts, *texts[:40]]), (None, "stone river")]


@pytest.mark.parametrize("item_bytes", [1_000_000, 20])
def test_search_equals_scoring_every_document(spark, item_bytes):
    docs = corpus()
    items = [(1, "stone light"), (2, "The river, the HILL; a"), (3, None), (4, "nowhere"), (4, "été"), (5, "é"), (5, "x1 x1"), (1, "stone light")]
    table = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, n int, terms string").repartition(3)
    found = impact_search.ranked_documents(table, spark.createDataFrame(items, "item_id int, text string"), item_bytes=item_bytes)
    expected = {(i, k + 1, *hit) for i, text in set(items) for k, hit in enumerate(ranking(docs, text, 10))}
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()} == expected


def test_reading_stops_only_when_ties_are_settled():
    rng = np.random.default_rng(5)
    for _ in range(200):
        documents, lists, total = 700, [], np.zeros(700, np.int64)
        for _ in range(rng.integers(1, 6)):
            docs = np.sort(rng.choice(documents, rng.integers(1, documents), replace=False))
            scores = rng.integers(1, 4, len(docs)) * rng.integers(1, 50)
            order = np.argsort(-scores, kind="stable")
            lists.append((docs[order], scores[order]))
            total[docs] += scores
        best, scores = impact_search.settled_best(lists, documents, 10)
        expected = [d for d in np.lexsort((np.arange(documents), -total)) if total[d]][:10]
        assert best.tolist() == expected and scores.tolist() == total[expected].tolist()


def test_search_in_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "stone")], "doc_id long, text string")
    assert impact_search.ranked_documents(docs, some.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert impact_search.ranked_documents(some, items).isEmpty()


def test_nearest_entries_equal_all_distances():
    rng = np.random.default_rng(9)
    for width in (1, 3, 8):
        points, entries = (rng.integers(-9, 9, (n, width)) for n in (500, 40))
        distances = ((points[:, None] - entries) ** 2).sum(2)
        nearest, best = vector_codes.nearest_entries(points, entries)
        assert nearest.tolist() == distances.argmin(1).tolist() and best.tolist() == distances.min(1).tolist()


def test_codes_equal_plain_training(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 32)).astype(np.float32)
    vectors[100:150] = vectors[7]
    rows = [(k, v.tolist(), None if k % 5 == 0 else k % 3, "x") for k, v in enumerate(vectors)]
    odd = [(400, None, 1, "x"), (401, [None] * 32, 1, "x"), (402, [math.nan] * 32, 1, "x"), (403, [math.inf] * 32, None, "x"), (404, [1.0], 1, "x"), (405, [], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, error string").repartition(3)
    parts = np.floor(vectors.astype(float) * 256).astype(np.int64).reshape(300, 16, 2)
    books = parts[:64].swapaxes(0, 1).copy()
    nearest = lambda: ((parts[:, :, None] - books) ** 2).sum(3)
    for _ in range(2):
        entry = nearest().argmin(2)
        for p, e in np.ndindex(16, 64):
            if (own := entry[:, p] == e).any():
                books[p, e] = parts[own, p].sum(0) // own.sum()
    codes, errors = nearest().argmin(2).astype(np.uint8), nearest().min(2).sum(1)
    by_label = Counter()
    for row, error in zip(rows, errors.tolist(), strict=True):
        by_label[row[2]] += error
    found = vector_codes.compressed_vectors(table).collect()
    assert {(r.vec_id, r.code, r.error, r.label_error) for r in found} == {
        (r[0], c.tobytes().hex(), e, by_label[r[2]]) for r, c, e in zip(rows, codes, errors.tolist(), strict=True)
    }
    decoded = vector_codes.decoded_vector(found[0].code, books)
    assert np.square(np.floor(vectors[found[0].vec_id].astype(float) * 256) / 256 - decoded).sum() * 256**2 == found[0].error


def test_fewer_vectors_than_entries(spark):
    schema = "vec_id long, embedding array<float>, label int"
    found = vector_codes.compressed_vectors(spark.createDataFrame([(5, [0.5] * 17, 1), (6, [0.25] * 17, 1)], schema)).collect()
    assert {(r.vec_id, r.code, r.error) for r in found} == {(5, "00" * 16, 0), (6, "01" * 9 + "00" * 7, 0)}
    assert vector_codes.compressed_vectors(spark.createDataFrame([], schema)).isEmpty()
