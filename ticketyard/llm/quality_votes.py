"""Document quality by weak supervision: many small rules vote, and their accuracies are estimated from the corpus.

Each rule looks at one property of the whole text and votes good (+1), bad (-1) or abstains (0). No rule must pass.
Expectation-maximisation over all documents estimates how often each rule votes either way on good and on bad text, and
a document's votes then give the probability that it is good. Two base conditions reject a document outright: fewer
than 50 words, or more than half of the words in three-word windows that occur twice or more.

Documents with equal votes are alike to the model, so it sees counts per combination of votes, at most 3 ** rules rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, small_batches, stored, text_bytes

LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Probability from which a document is kept.
KEEP_FROM = 0.5
#: A rule votes good up to the first value of its property and bad from the second; between them it abstains.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "symbol_runs_per_word": (0.02, 0.1),
    "exclamations_per_word": (0.05, 0.25),
    "capital_share": (0.15, 0.4),
    "digit_share": (0.05, 0.3),
    "repeated_line_share": (0.02, 0.3),
    "repeated_word_share": (0.1, 0.3),
    "odd_word_length": (1.5, 4.0),
}
#: No single vote counts for more than one of a rule that is right this often, however clear-cut the corpus makes it look.
MOST_ACCURATE = 0.9
_SYMBOLS = b"#*$%&|<>"
_SYMBOL_RUN = re.compile(rb"[#*$%&<>]{2,}")
_ROUNDS = 60


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def text_counts(text: bytes) -> tuple[list[int], list[float]]:
    """Words, characters in words, symbols, repeated lines and repeated words; then each rule's property.

    Bars separate the columns of tables, so they count as symbols but not as junk.
    """
    words = text.split()
    n = len(words)
    data = np.frombuffer(text, np.uint8)
    of = np.bincount(data, minlength=256)
    white = int(of[9:14].sum() + of[32])
    chars = len(data) - white - int(of[0x80:0xC0].sum())
    symbols = int(sum(of[b] for b in _SYMBOLS))
    lines, seen, repeated_lines = 0, set(), 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        known: dict[tuple, int] = {}
        inside = bytearray(n)
        for k, w in enumerate(windows):
            if (first := known.setdefault(w, k)) < k:
                inside[first : first + 3] = inside[k : k + 3] = b"\1\1\1"
        repeated_words = sum(inside)
    junk = symbols - int(of[ord("|")])
    runs = len(_SYMBOL_RUN.findall(text)) if junk else 0
    capitals, small = int(of[65:91].sum()), int(of[97:123].sum())
    properties = [
        _share(junk, n), _share(runs, n), _share(int(of[33]), n), _share(capitals, capitals + small), _share(int(of[48:58].sum()), chars),
        _share(repeated_lines, lines), _share(repeated_words, n), abs(_share(chars, n) - 6),
    ]
    return [n, chars, symbols, repeated_lines, repeated_words], properties


_LIMITS = np.array(list(RULES.values())).T


def _votes(properties: list[list[float]]) -> list[str]:
    """One letter per rule: + good, - bad, 0 abstains."""
    values = np.array(properties).reshape(-1, len(RULES))
    letters = np.where(values <= _LIMITS[0], b"+", np.where(values >= _LIMITS[1], b"-", b"0"))
    return [b"".join(row).decode() for row in letters]


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


_COUNTED = ", ".join(f"{c} long" for c in _COUNTS) + ", votes string"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of `doc`, a struct with a text, beside its counts and votes."""
    for batch in small_batches(batches):
        docs = batch.column("doc")
        found = [text_counts(t) for t in text_bytes(docs.field("text"))]
        counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(_COUNTS))
        votes = pa.array(_votes([p for _, p in found]), pa.string())
        yield pa.RecordBatch.from_arrays([docs, *map(pa.array, counts.T), votes], ["doc", *_COUNTS, "votes"])


def _with_votes(docs: DataFrame) -> DataFrame:
    rows = docs.withColumn("text", F.col("text").cast("string")).select(F.struct(*docs.columns).alias("doc"))
    return rows.mapInArrow(_counted, f"doc {rows.schema['doc'].dataType.simpleString()}, {_COUNTED}")


def vote_posteriors(votes: list[str], counts: list[int]) -> np.ndarray:
    """The probability of good text for each combination of votes, by expectation-maximisation.

    Starts from the view that text with more bad votes than a lone doubt is bad, and then alternates between the rules'
    vote shares on good and bad text and the probabilities that follow from them. What one vote can add to either side is
    bounded by `MOST_ACCURATE`, so that a rare bad vote among good ones does not decide alone.
    """
    if not votes:
        return np.empty(0)
    cast = np.array([[("+0-").index(v) for v in x] for x in votes])
    weight = np.array(counts, float)
    good = np.where((cast == 2).any(axis=1), 0.1, 0.95)
    rules = np.arange(cast.shape[1])
    bound = np.log(MOST_ACCURATE / (1 - MOST_ACCURATE))
    for _ in range(_ROUNDS):
        shares = np.full((2, len(rules), 3), 0.5)
        sizes = []
        for side, belief in zip(shares, (good, 1 - good), strict=True):
            for k in rules:
                np.add.at(side[k], cast[:, k], weight * belief)
            side /= side.sum(axis=1, keepdims=True)
            sizes.append((weight * belief).sum() + 1)
        for_good = np.clip(np.log(shares[0] / shares[1]), -bound, bound)
        odds = for_good[rules, cast].sum(axis=1) + np.log(sizes[0] / sizes[1])
        good = 1 / (1 + np.exp(-odds))
    return good


def _posteriors(rows: DataFrame) -> DataFrame:
    seen = rows.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()  # 3 ** rules rows at most
    good = vote_posteriors([r["votes"] for r in seen], [r["n"] for r in seen])
    pairs = [(r["votes"], float(p)) for r, p in zip(seen, good, strict=True)]
    return F.broadcast(rows.sparkSession.createDataFrame(pairs, "votes string, good double"))


_FAILED = f"n_words < {LEAST_WORDS} or n_repeat_words > {MOST_REPEATED} * n_words"


def judged_documents(docs: DataFrame) -> DataFrame:
    """`docs(doc_id, text)` -> per document its counts, `base_failed`, `kept`, the probability `good` and the `votes`.

    Null texts have no words and fail. Words are runs of characters other than space and tab to carriage return. Other
    columns are ignored.
    """
    counted = _with_votes(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = stored(counted.select("doc.doc_id", *_COUNTS, "votes", F.expr(_FAILED).alias("base_failed")), "votes")
    judged = rows.join(_posteriors(rows.where("not base_failed")), "votes", "left")
    kept = ~F.col("base_failed") & (F.coalesce("good", F.lit(0.0)) >= KEEP_FROM)
    good = F.when(~F.col("base_failed"), F.col("good"))
    return judged.select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"), good.alias("good"), "votes")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that are kept, with all their columns."""
    rows = stored(_with_votes(docs.select("text")).where(f"not ({_FAILED})").select("votes"), "votes")
    known = _posteriors(rows).where(F.col("good") >= KEEP_FROM)
    return _with_votes(docs).where(f"not ({_FAILED})").join(known, "votes", "left_semi").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, probability and verdict for every document."""
    return judged_documents(read_documents(spark, data_dir))
