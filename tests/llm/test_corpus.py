"""Corpus operators against brute-force versions on small tables with odd rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from ticketyard.llm import (
    exact_dedup, language_zstd, mixing, personal_data, piece_tokens, quality_votes,
    secret_links, sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _n string, size string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["stone", "river", "the", "of", "light", "Garden", "über", "and", "paper", "hill", "a", "winter"]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 5, 40, 80, 120, 200, 400)]
    near = []
    for _ in range(25):
        changed = base[4].split()
        for _ in range(rng.randint(0, 5)):
            changed[rng.randrange(len(changed))] = rng.choice(["x1", "x2", "x3"])
        near.append(" ".join(changed))
    return [None, "", " \n\t", "one", base[5] * 200, base[2], base[2].upper(), *base, *near]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    out = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 1, "x", "y") for k, t in enumerate(texts())]
    return [*out, (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("bits", [63, 2])
def test_equal_texts_also_under_colliding_keys(docs, rows, bits):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[lowered(text)].append(doc)
    expected = {
        (d, max(ids, key=lambda x: -1 if x is None else x), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for d in ids
    }
    found = exact_dedup.exact_groups(docs, key_bits=bits).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
    assert exact_dedup.without_copies(docs.unionByName(docs)).count() == len(groups)


def test_owners_get_what_fits_however_many_tasks_send(spark, monkeypatch):
    own, capacity = exact_dedup._own, 50_000

    def measured(bucket):
        if bucket["key"].nunique() > 1 and (size := bucket["text"].map(len).sum()) > capacity:
            raise ValueError(f"{size} bytes in one bucket")
        return own(bucket)

    monkeypatch.setattr(exact_dedup, "_own", measured)
    table = [(k, f"{k % 10} " * 500) for k in range(400)]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(20)
    found = exact_dedup.exact_groups(docs, bucket_bytes=capacity).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(k, 390 + k % 10, 40) for k in range(400)}


def test_directory_splits_until_buckets_fit():
    buckets = exact_dedup.split_directory({0: 5, 1: 5, 7: 100}, 3, 8)
    assert sorted(buckets) == [(0, 1), (1, 1), (2, 2), (4, 2), (6, 1), (7, 1)]


def test_tokens_equal_the_library(docs, rows):
    found = piece_tokens.piece_ids(docs, piece_tokens.read_model(), check=True).collect()
    assert Counter(r.decoded for r in found) == Counter(t or "" for _, t, *_ in rows)
    codec = piece_tokens.PieceCodec(piece_tokens.read_model())
    rng = random.Random(1)
    odd = ["".join(rng.choices(" ab▁\n\tthe<>0é日🙂x", k=rng.randint(0, 90))) for _ in range(500)] + ["a" * 3000, " " * 70]
    for text, ids in zip(odd, codec.encode(odd), strict=True):
        assert ids.tolist() == codec.library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids).decode() == codec.library.decode(ids.tolist())


def test_digests_fail_where_the_library_differs(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a river"]})
    digests = piece_tokens._digests(piece_tokens.read_model())
    assert sum(b.num_rows for b in digests(iter([batch]))) == 1
    monkeypatch.setattr(piece_tokens.PieceCodec, "encode", lambda self, texts: [np.array([1, 2], "<u4") for _ in texts])
    with pytest.raises(ValueError, match="library"):
        list(digests(iter([batch])))


def test_shards_are_even_and_repeat(docs, rows):
    found = sharding.sharded(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, found)) == sorted(map(str, sharding.sharded(docs.repartition(5), shards=4).collect()))


def test_mix_meets_targets(docs, rows):
    source = {d: s for d, _, _, s, *_ in rows}
    found = mixing.mixed_words(docs).collect()
    taken, target = Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = Counter()
    for r in mixing.mixed_documents(docs).collect():
        mixed[r.doc_id] += len(WORD.findall(r.text))
    assert mixed == Counter({r.doc_id: r.taken for r in found if r.taken})


def test_quality_votes_reject_junk(spark):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(90)) for _ in range(60)]
    junk = [" ".join(w + "$$$" for w in p.split()) for p in prose[:8]] + ["same words again " * 40, "short", None]
    table = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    kept = {r.doc_id for r in quality_votes.judged_documents(table).where("kept").collect()}
    assert kept == set(range(60)) == {r.doc_id for r in quality_votes.good_documents(table).collect()}


def test_one_bad_vote_does_not_reject(spark):
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(4, 8))) for _ in range(90)) for _ in range(300)]
    tables = [" | ".join(p.split()) for p in prose[:20]]  # columns
    lists = [" ".join("* " + w if k % 6 == 0 else w for k, w in enumerate(p.split())) for p in prose[20:30]]
    junk = [" ".join(w + "$$$" for w in p.split()) for p in prose[30:50]]
    table = spark.createDataFrame(list(enumerate(prose + tables + lists + junk)), "doc_id long, text string")
    assert {r.doc_id for r in quality_votes.judged_documents(table).where("not kept").collect()} == set(range(330, 350))


def test_nothing_inside_a_strong_secret_is_reported_again():
    text = "user: bob token=" + "0123456789abcdef" * 2 + ".aB3dE5gH7jK9mN1pQ3sT5"  # made up
    strong = secret_links.strong_spans(text, text.lower().encode())
    assert [kind for *_, kind in strong] == ["assign", "hex"]
    weak = secret_links.weak_spans(text, text.lower().encode())
    assert "string" in {kind for *_, kind in weak}
    assert {kind for *_, kind in secret_links.linked_spans(text, strong, weak)} == {"login"}


def test_weak_secrets_need_a_complement(spark):
    part = "aB3dE5gH7jK9mN1pQ3sT5"
    table = [(1, f"x {part} y"), (2, f"user: bob\n{part}"), (3, f"user: bob\n\n{part}"), (4, 'token = "abcdefgh"'), (5, None)]
    spans = {r.doc_id: r.spans for r in secret_links.secret_spans(spark.createDataFrame(table, "doc_id long, text string")).collect()}
    assert spans == {1: "", 2: "login:0:9,string:10:31", 3: "", 4: "assign:0:17", 5: ""}


def test_strict_personal_data():
    text = "é a.b@c.example, 10.0.0.255 and 10.0.0.256, 4111 1111 1111 1111, +1 (555) 555-0100"
    assert [(text[s:e], kind) for s, e, kind in personal_data.strict_spans(text)] == [
        ("a.b@c.example", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 555-0100", "phone")]


@pytest.mark.parametrize("form", [
    "(555) 123-4567", "555-123-4567", "jane (at) example.com", "jane at example.com", "jane[at]example.com",
    "j.doe at mail dot example dot com", "jane@example dot com", "jane [at] example [dot] com",
])
def test_candidates_cover_whole_forms(form):
    for text in (form, f"Ask {form}, or wait.", f"10.0.0.1 {form}"):
        known = personal_data.strict_spans(text)
        assert form in [text[s:e] for s, e in personal_data.candidates(text, known)]


def test_frequent_national_numbers_are_likely():
    rng = random.Random(2)
    number = lambda form: re.sub("0", lambda _: rng.choice("123456789"), form)
    words = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(12))
    # All numbers and addresses are made up.
    forms = ["+1 (000) 555-0000", "(000) 555-0000", "jane at example.com", "on 0000-00-00", "bob@example.com", "000-555-0000"]
    trees, least = personal_data.trained([f"{words()} {number(forms[k % 6])} {words()}" for k in range(1200)])
    for form, right in (("(000) 555-0000", True), ("000-555-0000", True), ("jane at example.com", True), ("0000-00-00", False)):
        cases = [(f"{before} {number(form)} {words()}", len(before) + 1) for before in (words() for _ in range(50))]
        scores = trees.scores(np.array([personal_data.features(text, at, at + len(number(form))) for text, at in cases], float))
        assert (np.mean(scores >= least) > 0.9) if right else (np.mean(scores >= least) < 0.1), form


def test_languages_of_held_out_documents(spark, data_root):
    found = language_zstd.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = [r.lang == r.lang_pred for r in found.join(known, "doc_id").collect()]
    assert sum(right) >= 0.95 * len(right)


def test_one_row_of_equal_texts_stays_when_ids_repeat(spark):
    schema = "doc_id long, text string, _kept int, _text string"
    rows = [(1, "Stone"), (1, "stone"), (1, "river"), (2, "STONE"), (2, "hill"), (3, None), (3, ""), (None, "alone"), (4, "river"), (2, "hill")]
    docs = spark.createDataFrame([(*r, 7, "own") for r in rows], schema).repartition(3)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    found = sorted((lowered(r.text), r.doc_id, r._kept, r._text) for r in kept.collect())
    assert found == [("", 3, 7, "own"), ("alone", None, 7, "own"), ("hill", 2, 7, "own"), ("river", 4, 7, "own"), ("stone", 2, 7, "own")]
    single = docs.where("doc_id = 4 or text in ('STONE', 'Stone')")
    assert sorted(r.doc_id for r in exact_dedup.without_copies(single).collect()) == [2, 4]
