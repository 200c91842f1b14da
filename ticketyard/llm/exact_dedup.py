"""Exact de-duplication of whole texts through an extendible-hash index in the shared folder.

Each text, with A-Z lower-cased, has a 64-bit key; the index holds one entry per row. A directory over the keys'
leading bits starts with one bucket and splits a bucket, doubling the directory when needed, until what arrives at no
bucket exceeds a capacity. Each bucket is a range of keys with one owner task. The owner chains the different
texts that meet under one key and compares bytes; a digest alone never decides.

Only texts whose key recurs travel, and each task sends one copy of a text with its count and largest doc_id. The
copies of different tasks are merged before they reach the owner, in a few groups of tasks, so a text that a third of all
rows repeat arrives a few times, however many tasks there are. A key that alone exceeds the capacity stays one bucket: it
cannot be split, and it holds few different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, small_batches, stored, text_bytes
from ticketyard.operators.repeats import for_every_task

BUCKET_BYTES = 16_000_000
#: The directory's greatest depth: it has at most 2 ** DEPTH entries.
DEPTH = 16
_SENT_BYTES = 16_000_000
#: Groups of tasks whose copies of a text are merged apart: an owner gets a text so many times at most.
SALTS = 4
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _keyed(key_bits: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.translate(_LOWER) for t in text_bytes(batch.column(1))]
            keys = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], np.uint64) >> np.uint64(64 - key_bits)
            keys = (keys << np.uint64(63 - key_bits)).astype(np.int64)
            columns = {"doc_id": batch.column(0), "key": keys}
            if with_text:
                columns["text"] = pa.array(texts, pa.binary())
            else:
                columns["text_sha256"] = [hashlib.sha256(t).hexdigest() for t in texts]
                columns["size"] = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def split_directory(cells: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int]]:
    """The buckets (first cell, number of cells) of a directory over 2 ** depth cells with known sizes.

    Starts as one bucket; a bucket above the capacity splits in halves until it fits or is a single cell.
    """
    sizes = np.zeros((1 << depth) + 1, np.int64)
    for cell, size in cells.items():
        sizes[cell + 1] = size
    total = np.cumsum(sizes)
    buckets, waiting = [], [(0, 1 << depth)]
    while waiting:
        at, n = waiting.pop()
        if n > 1 and total[at + n] - total[at] > capacity:
            waiting += [(at + n // 2, n // 2), (at, n // 2)]
        else:
            buckets.append((at, n))
    return buckets


def _combined(starts: np.ndarray, depth: int):
    """Within a task, one entry per different text: its count and largest doc_id."""

    def batch(salt: int, found: dict[tuple[int, bytes], list]) -> pa.RecordBatch:
        keys = np.array([k for k, _ in found], np.int64)
        return pa.RecordBatch.from_pydict({
            "bucket": np.searchsorted(starts, keys >> (63 - depth), "right").astype(np.int32),
            "salt": np.full(len(keys), salt, np.int32), "key": keys,
            "text": pa.array([t for _, t in found], pa.binary()),
            "last": pa.array([x[0] for x in found.values()], pa.int64()), "n": pa.array([x[1] for x in found.values()], pa.int64()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, salt = {}, 0, TaskContext.get().partitionId() % SALTS
        for b in small_batches(batches):
            for doc, key, text in zip(*(b.column(n).to_pylist() for n in ("doc_id", "key", "text")), strict=True):
                if (key, text) in found:
                    entry = found[key, text]
                    entry[0] = doc if entry[0] is None else entry[0] if doc is None else max(entry[0], doc)
                    entry[1] += 1
                else:
                    found[key, text] = [doc, 1]
                    size += len(text)
            if size > _SENT_BYTES:
                yield batch(salt, found)
                found, size = {}, 0
        if found:
            yield batch(salt, found)

    return run


def _own(bucket: pd.DataFrame) -> pd.DataFrame:
    """An owner's work: chains of different texts by key, each text compared byte by byte."""
    chains: dict[int, list[list]] = {}
    for key, text, last, n in zip(bucket["key"], bucket["text"], bucket["last"].astype("Int64"), bucket["n"], strict=True):
        for link in chains.setdefault(key, []):
            if link[0] == text:
                link[1] = last if link[1] is pd.NA else link[1] if last is pd.NA else max(link[1], last)
                link[2] += n
                break
        else:
            chains[key].append([text, last, n])
    rows = [(key, hashlib.sha256(t).hexdigest(), last, n) for key, chain in chains.items() for t, last, n in chain]
    return pd.DataFrame(rows, columns=["key", "text_sha256", "keep_id", "group_size"]).astype({"keep_id": "Int64"})


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 63) -> DataFrame:
    """`docs(doc_id, text)` -> one row per document: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the largest doc_id
    stays; a row without doc_id stays only where none of its group has one. Rows that repeat that doc_id with an equal
    text are all marked as kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    entries = stored(
        docs.mapInArrow(_keyed(key_bits, False), "doc_id long, key long, text_sha256 string, size long"), "hash-index"
    )
    different = entries.groupBy("key", "text_sha256").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    arriving = F.sum(F.col("size") * F.least("n", F.lit(SALTS))).alias("size")
    recurring = stored(different.groupBy("key").agg(F.sum("n").alias("n"), arriving).where("n > 1"), "hash-index")
    cells = recurring.groupBy(F.shiftright("key", 63 - DEPTH).alias("cell")).agg(F.sum("size").alias("size"))
    buckets = split_directory({r["cell"]: r["size"] for r in cells.collect()}, DEPTH, bucket_bytes)  # 2 ** DEPTH rows at most
    starts = np.array([at for at, _ in buckets])
    texts = docs.mapInArrow(_keyed(key_bits, True), "doc_id long, key long, text binary").join(recurring.select("key"), "key", "left_semi")
    copies = texts.select("doc_id", "key", "text").mapInArrow(
        _combined(starts, DEPTH), "bucket int, salt int, key long, text binary, last long, n long"
    )
    copies = copies.groupBy("bucket", "salt", "key", "text").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    groups = copies.groupBy("bucket").applyInPandas(_own, "key long, text_sha256 string, keep_id long, group_size long")
    joined = entries.join(groups, ["key", "text_sha256"], "left")
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group of equal texts, that with the largest doc_id, and all columns.

    A repeated doc_id changes nothing: rows count as equal by their texts alone, after lower-casing A-Z, and of rows that
    share text and doc_id any one stays. Null counts as empty. Other columns may have any name.
    """
    groups = stored(exact_groups(docs), "copies")
    dropped = stored(groups.where("not kept").select("doc_id", "text_sha256").distinct(), "copies")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        gone = for_every_task(dropped.select(F.col("doc_id").alias("gone")))  # few ids, so that no text is shuffled
        return docs.join(gone, docs["doc_id"].cast("long") == gone["gone"], "left_anti")
    # Ids repeat, so that rows are told apart by their texts too.
    again = groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").select("doc_id", "text_sha256")
    # Names that no column of the caller has.
    prefix = "_" * (1 + max(map(len, docs.columns)))
    own, digest = f"{prefix}id", f"{prefix}text"
    lowered = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _CAPITALS, _CAPITALS.lower())
    rows = docs.withColumns({own: F.col("doc_id").cast("long"), digest: F.sha2(lowered.cast("binary"), 256)})
    named = lambda found: found.select(F.col("doc_id").alias(f"{own}_"), F.col("text_sha256").alias(f"{digest}_"))
    same = F.col(own).eqNullSafe(F.col(f"{own}_")) & (F.col(digest) == F.col(f"{digest}_"))
    rows = rows.join(named(dropped), same, "left_anti")
    if again.isEmpty():
        return rows.drop(own, digest)
    single = rows.join(named(again), same, "left_anti")
    repeated = rows.join(named(again), same, "left_semi").dropDuplicates([own, digest])
    return single.unionByName(repeated).drop(own, digest)


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts that it belongs to and the row that stays of it."""
    return exact_groups(read_documents(spark, data_dir))
