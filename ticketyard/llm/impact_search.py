"""Ranked lexical search without random access: impact-sorted lists are read from the top until the ranking is settled.

A query term's list holds each document's impact, a whole number that rises with the term's frequency and falls with the
document's length. Lists are read in step, largest impacts first. What was read of a document is the lower bound of its
score; the next unread impact of every other list bounds what can be added. Reading goes on until the best documents, ties
at the last place and the final scores leave nothing open.

Statistics cover all documents. Each task indexes the documents it holds and settles its own best ones exactly, so that
only a few rows per item and task are left to merge.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketyard.llm.tables import give_back_memory, read_documents, small_batches, stored, text_bytes

BEST = 10
#: Items are answered in blocks of about this much text, whose terms every task gets.
ITEM_BYTES = 8_000_000
#: Postings that a task indexes at once.
INDEX_POSTINGS = 2_000_000
_FIRST_READ = 128
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters outside ASCII, with A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def _counted(numbers: dict[bytes, int]):
    """Per document its number of terms, and which of the numbered terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, held, times = [], [], []
            for text in text_bytes(batch.column("text")):
                found = terms(text)
                counts = Counter(found)
                sizes.append(len(found))
                held.append([numbers[t] for t in counts.keys() & numbers.keys()])
                times.append([counts[t] for t in counts.keys() & numbers.keys()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "times"],
            )

    return run


def settled_best(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, most: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """The `most` documents (numbered from 0) with the greatest sums above 0, and the sums; of equal ones the lesser numbers.

    `lists` holds (documents, scores) per term, greatest scores first.
    """
    lower, seen = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    at, to = 0, _FIRST_READ
    while True:
        for row, (docs, scores) in zip(seen, lists, strict=True):
            lower[docs[at:to]] += scores[at:to]
            row[docs[at:to]] = True
        unread = np.array([scores[to] if to < len(scores) else 0 for _, scores in lists], np.int64)
        found = np.flatnonzero(lower)
        if len(found) > most:
            last = np.partition(lower[found], -most)[-most]
        else:
            last = lower[found].min(initial=0) if len(found) == most else 0
        if not unread.any() or last > unread.sum():
            open_ = found[lower[found] + unread.sum() >= last]
            added = unread @ ~seen[:, open_]
            if not (added[lower[open_] + added >= last] > 0).any():
                best = found[lower[found] >= last]
                best = best[np.lexsort((best, -lower[best]))][:most]
                return best, lower[best]
        at, to = to, 2 * to


def _searched(items: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, length: int, most: int):
    """The best documents of each item among those of a task."""

    def best(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).sort_by("doc_id")
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        held, times = table["terms"].combine_chunks(), table["times"].combine_chunks()
        doc = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
        term, tf = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        relative = 100 - 90 + 90 * n * documents // length
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * relative[doc])
        order = np.lexsort((doc, -impact, term))
        doc, impact = doc[order], impact[order]
        starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
        rows = []
        for item, own in items:
            lists = [(doc[starts[t] : starts[t + 1]], weights[t] * impact[starts[t] : starts[t + 1]]) for t in own]
            docs, scores = settled_best([x for x in lists if len(x[0])], len(ids), most)
            rows.append((np.full(len(docs), item), ids[docs], scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            parts.append(batch)
            waiting += len(batch.column("terms").flatten())
            if waiting >= INDEX_POSTINGS:
                yield best(parts)
                parts, waiting = [], 0
                give_back_memory()
        if waiting:
            yield best(parts)

    return run


def _block_answers(docs: DataFrame, texts: list[bytes], most: int) -> DataFrame:
    """`item` (the position in `texts`), `rank`, `doc_id`, `score`."""
    numbers = {t: k for k, t in enumerate(sorted({t for text in texts for t in terms(text)}))}
    items = [(k, sorted({numbers[t] for t in terms(text)})) for k, text in enumerate(texts)]
    counted = stored(docs.mapInArrow(_counted(numbers), "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")
    documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
        weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    rows = counted.where("doc_id is not null and size(terms) > 0")
    found = rows.mapInArrow(_searched(items, weights, documents, length, most), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")).alias("rank")
    return found.select("item", rank, "doc_id", "score").where(F.col("rank") <= most)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = BEST, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """`docs(doc_id, text)`, `items(item_id, text)` -> `item_id`, `rank`, `doc_id`, `score`: each item's best documents.

    Only scores above 0 count, equal ones go by doc_id, and an item without such documents has no rows. Texts that are null
    or have no term are found by nothing. Items that repeat id and text are one item; those that share only the id are
    ranked each for itself. Documents without doc_id count in the statistics and are never returned. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // item_bytes + 1
    answers = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        names = docs.sparkSession.createDataFrame([(n, r["item_id"]) for n, r in enumerate(block)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _block_answers(docs, [r["text"].encode() for r in block], most)
        answers.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find training texts that hold test questions."""
    return ranked_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
