"""Mixing document sources to target weights by weighted sampling without replacement.

Each source has a target in words. A source smaller than its target is taken whole as often as it fits: complete epochs
come first. What then is missing is selected by Efraimidis-Spirakis sampling: a document's key is an exponential random
number divided by its quality weight, documents are taken in the order of their keys, and the last one is cut so that
the words meet the target.

No source is sorted whole. Keys fall into cells; the sizes of the cells tell in which one the budget ends, and only
that cell's documents are ordered. Random numbers come from doc_id and text, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, small_batches, stored, text_bytes

#: Relative weights of the sources in the order of their names, repeated.
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
CELLS = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122) | (np.arange(256) >= 128)


def _measure(doc: int | None, text: bytes, seed: int) -> tuple[int, float]:
    """A document's number of words and its random key."""
    if not text:
        return 0, 0.0
    data = np.frombuffer(text, np.uint8)
    white = _WHITE[data]
    # Prose is mostly small letters; tables, symbols and shouting weigh less.
    quality = 0.05 + (_SMALL[data].sum() / max(1, len(data) - white.sum())) ** 2
    chance = xxhash.xxh3_64_intdigest(f"{doc}:{xxhash.xxh3_64_intdigest(text)}".encode(), seed)
    words = int((~white[1:] & white[:-1]).sum() + (not white[0]))
    return words, float(-np.log((chance + 0.5) / 2**64) / quality)


def _measured(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_measure(d, t, seed) for d, t in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True)]
            columns = {"doc_id": batch.column("doc_id"), "source": batch.column("source")}
            columns |= {"size": pa.array([x for x, _ in found], pa.int64()), "key": pa.array([x for _, x in found], pa.float64())}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> dict[str | None, float]:
    """Shares the sum of all sizes among sources by weight; none gets more than `most` times its size.

    Sources are weighted in the order of their names by code point, null last. What a limited source leaves is shared
    again by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, rest, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = rest / sum(weight[s] for s in free)
        full = [s for s in order if s in free and share * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in free}
        for s in full:
            target[s] = float(most * sizes[s])
            rest -= target[s]
            free.remove(s)
    return target


def _typed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "source": F.col("source").cast("string"), "text": F.col("text").cast("string")})


def _selection(measured: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source: its size and target, complete epochs, and the key and words at which its last epoch ends."""
    sizes = {r["source"]: r["size"] for r in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    rows = []
    for place, (source, target) in enumerate(source_targets(sizes, weights).items()):
        epochs = round(target) // sizes[source] if sizes[source] else 0
        rows.append((place, source, sizes[source], target, epochs, round(target) - epochs * sizes[source]))
    names = "place int, _source string, source_size long, target double, epochs long, budget long"
    targets = measured.sparkSession.createDataFrame(rows, names)

    cell = F.floor(F.col("key") / (F.col("key") + 1) * CELLS).cast("int")
    keyed = measured.join(targets, F.col("source").eqNullSafe(F.col("_source"))).where("budget > 0")
    keyed = keyed.select("place", "budget", "size", "key", cell.alias("cell"))
    cells = keyed.groupBy("place", "cell").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    before = F.sum("words").over(Window.partitionBy("place").orderBy("cell")) - F.col("words")
    last = cells.withColumn("before", before).where("before < budget and budget <= before + words")
    inside = keyed.join(last.select("place", "cell", "before"), ["place", "cell"])
    earlier = F.sum("size").over(Window.partitionBy("place").orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("budget") - F.col("before") - F.coalesce(earlier, F.lit(0))
    ends = inside.withColumn("left", left).where("0 < left and left <= size")
    return targets.join(ends.select("place", F.col("key").alias("last_key"), F.col("left").alias("last_words")), "place", "left")


def mixed_words(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """`docs(doc_id, source, text)` -> `doc_id`, `size`, `source_size`, `target`, `taken`, one row per document.

    `taken` counts the words that the mix takes of a document, repeats included. Null texts have no words. Documents
    without a source form one source of their own. Rows equal in doc_id and text are taken alike. Other columns are
    ignored.
    """
    docs = _typed(docs.select("doc_id", "source", "text"))
    measured = stored(docs.mapInArrow(_measured(seed), "doc_id long, source string, size long, key double"), "mix")
    chosen = measured.join(_selection(measured, weights), F.col("source").eqNullSafe(F.col("_source")))
    part = F.when(F.col("key") < F.col("last_key"), F.col("size")).when(F.col("key") == F.col("last_key"), F.col("last_words"))
    taken = F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))
    return chosen.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _repeated(plan: dict[str | None, tuple], seed: int):
    """Repeats each document as often as its words are taken, the last copy cut after the words still missing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, texts = [], []
            columns = zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), text_bytes(batch.column("text")), strict=True)
            for k, (doc, source, text) in enumerate(columns):
                size, key = _measure(doc, text, seed)
                epochs, last_key, last_words = plan[source]
                whole = epochs + (last_key is not None and key < last_key) if size else 0
                rows += [k] * whole
                texts += [text.decode()] * whole
                if size and key == last_key:
                    word = next(islice(_WORD.finditer(text.decode()), last_words - 1, None))
                    rows.append(k)
                    texts.append(text.decode()[: word.end()])
            taken = batch.take(pa.array(rows, pa.int64()))
            yield taken.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return run


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix itself: rows of `docs` with all their columns, repeated or cut as `mixed_words` counts them.

    Documents without words are never taken. The plan that tasks get has one row per source.
    """
    docs = _typed(docs)
    measured = stored(docs.select("doc_id", "source", "text").mapInArrow(_measured(seed), "doc_id long, source string, size long, key double"), "mix")
    plan = {r["_source"]: (r["epochs"], r["last_key"], r["last_words"]) for r in _selection(measured, weights).collect()}
    return docs.mapInArrow(_repeated(plan, seed), docs.schema)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    return mixed_words(read_documents(spark, data_dir))
