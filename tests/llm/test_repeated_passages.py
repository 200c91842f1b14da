"""Removal of repeated passages against a byte-by-byte version. All texts here are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketyard.llm.repeated_passages import LENGTH, without_repeats
from ticketyard.llm.suffix_groups import suffix_order


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffixes_in_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_order(np.array(symbols, np.int64)).tolist() == expected


def remaining(rows: list[tuple]) -> dict:
    """Every string of LENGTH bytes is looked up among all that start earlier."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        repeated = np.zeros(len(data), bool)
        for k in range(len(data) - LENGTH + 1):
            string = data[k : k + LENGTH]
            if string in seen:
                repeated[k : k + LENGTH] = True
            seen.add(string)
        spans = int((np.diff(repeated.astype(int), prepend=0) == 1).sum())
        out[doc] = (len(data), int(repeated.sum()), spans, np.frombuffer(data, np.uint8)[~repeated].tobytes())
    return out


def corpus() -> list[tuple]:
    rng = random.Random(11)
    noise = lambda n: "".join(rng.choices("abcdefgh über", k=n))
    passage, short = noise(170), noise(LENGTH - 1)
    texts = [None, "", "short", "a" * 700, "ab" * 300, passage, noise(400), short + noise(50), noise(50) + short]
    texts += [noise(rng.randint(0, 60)) + passage[rng.randint(0, 40) :] + noise(rng.randint(0, 60)) for _ in range(30)]
    texts += [texts[6]] * 5 + [passage + noise(3) + passage, noise(LENGTH), texts[6][:LENGTH], "a" * LENGTH]
    # One text that is longer than the pieces in which texts are searched, with repeats across their edges.
    long = noise(300_000)
    texts += [long + long[262_000:262_300], long[262_050:262_250]]
    order = rng.sample(range(1000), len(texts))
    return [*zip(order, texts, strict=True)]


@pytest.mark.parametrize("limits", [{}, {"bucket_anchors": 500, "sorted_together": 7}])
def test_equals_looking_up_every_string(spark, limits):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, starts string, kept int").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, **limits).collect()}
    assert found == remaining(rows)


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "x" * 150), (None, "x" * 150), (3, None)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in found) == [(0, 0), (150, 0), (150, 0)]
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
