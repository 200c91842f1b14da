"""Vectors as short codes: every part of a vector is replaced by the number of its nearest codebook entry.

Vectors are scaled to whole numbers and cut into equal consecutive parts, each part position with a codebook of its own.
The nearest entry is found by equal-average search. Entries are sorted by the sum of their components; a search starts at
the part's own sum and expands outwards. Two parts of d components whose sums differ by g are at least g * g / d apart, so
the search ends when that strictly exceeds the best distance, and no nearer or equally near entry is missed.

Training starts with the parts of the vectors with the least ids. Each round assigns all parts in the tasks, which send
only sums and counts per entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
_FAR = 1 << 31


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `points`, the nearest row of `entries` (of equally near ones the first) and its squared distance."""
    width = points.shape[1]
    by_sum = np.argsort(entries.sum(1), kind="stable")
    sums = np.concatenate([[-_FAR], entries.sum(1)[by_sum], [_FAR]])
    own = points.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    nearest, best = np.full(len(points), len(entries)), np.full(len(points), _FAR * _FAR // width)
    rows = np.arange(len(points))
    while True:
        down, up = own[rows] - sums[below[rows]], sums[above[rows]] - own[rows]
        gap = np.minimum(down, up)
        open_ = (gap < _FAR // 2) & (gap * gap <= best[rows] * width)
        rows, lower = rows[open_], (down <= up)[open_]
        if not len(rows):
            return nearest, best
        entry = by_sum[np.where(lower, below[rows], above[rows]) - 1]
        below[rows] -= lower
        above[rows] += ~lower
        distance = ((points[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
        nearest[rows[better]], best[rows[better]] = entry[better], distance[better]


def _assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's parts (vector, part, component), the entry of each and its squared distance."""
    parts = batch.column("parts").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(books), -1)
    found = [nearest_entries(parts[:, k], book) for k, book in enumerate(books)]
    return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _entry_sums(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts, entries, _ = _assigned(batch, books)
            for k in range(len(books)):
                np.add.at(sums[k], entries[:, k], parts[:, k])
                counts[k] += np.bincount(entries[:, k], minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    return run


def _codes(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entries, distances = _assigned(batch, books)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": [row.tobytes().hex() for row in entries.astype(np.uint8)], "error": distances.sum(1),
            })

    return run


def whole_number_parts(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """`vectors(vec_id, embedding, label)` -> the same ids and labels with `parts`, all scaled components in order.

    Left out are vectors that are null or empty, hold null, infinite or undefined components, or have another length than
    the first one by id. Components are rounded down; the last parts are filled up with zeros. Components are meant to
    stay below 2 ** 20 in size.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", x.alias("x")).where((F.size("x") > 0) & finite)
    kept = kept.select("vec_id", "label", F.transform("x", lambda v: F.floor(v * scale)).alias("parts"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "parts").select(F.size("parts")).first()
    length = first[0] if first else parts
    filled = F.concat("parts", F.array_repeat(F.lit(0).cast("long"), -length % parts))
    return kept.where(F.size("parts") == length).withColumn("parts", filled)


def trained_codebooks(kept: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of `kept`, from :func:`whole_number_parts`, with at most 256 entries each.

    An entry becomes the mean of its parts, rounded down; one without parts stays. With fewer vectors than entries, there
    is an entry for each vector; without any, none.
    """
    first = [r[0] for r in kept.orderBy(F.asc_nulls_last("vec_id"), "parts").limit(entries).select("parts").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 1).swapaxes(0, 1).copy()
    if not first:
        return books
    width = books.shape[2]
    for _ in range(rounds):
        sent = kept.select("parts").mapInArrow(_entry_sums(books), "part long, entry long, n long, sums array<long>")
        totals = sent.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums"))
        for r in totals.collect():  # one row per entry in use
            books[r["part"], r["entry"]] = np.array(r["sums"]) // r["n"]
    return books


def coded_vectors(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """`kept` -> `vec_id`, `label`, `code` (two hex digits per part) and `error`, the squared distance to what it decodes to."""
    label = kept.schema["label"].dataType.simpleString()
    return kept.mapInArrow(_codes(books), f"vec_id long, label {label}, code string, error long")


def decoded_vector(code: str, books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for book, k in zip(books, bytes.fromhex(code), strict=True)]) / scale


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """`vectors(vec_id, embedding, label)` -> `vec_id`, `code`, `error`, `label_error`, `codebooks_sha256` per vector kept.

    `label_error` sums the errors of vectors with the same label, null being one; other columns are ignored. See
    :func:`whole_number_parts` for what is left out.
    """
    kept = stored(whole_number_parts(vectors), "vectors")
    books = trained_codebooks(kept)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(coded_vectors(kept, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes, with what the compression loses."""
    return compressed_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
