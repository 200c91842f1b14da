"""A reproducible shuffle of documents into shards, whose places can be computed without a table.

Documents get row numbers 0 .. N-1 that depend on the rows alone. A Feistel network then permutes the numbers: it
works on a grid of a x b cells, the smallest near-square one with N cells or more, and walks on from any cell past the
last row until it lands on one (cycle walking), so that the result is again 0 .. N-1. The remainder by the number of
shards is the shard, the quotient the slot: shards differ by one row at most and their slots have no gaps.

Everything is a DataFrame expression; `permuted` gives a row number's place alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents
from ticketyard.operators.keys import dense_keys_counted

SHARDS = 16
ROUNDS = 4
#: Row numbers are counted within this many groups of rows by hash, then shifted by the sizes of the groups before.
NUMBERING_GROUPS = 4096


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of `number` in a fixed random order of 0 .. rows - 1."""
    a = math.isqrt(max(rows, 1) - 1) + 1
    b = -(-max(rows, 1) // a)
    outside = a * b - rows

    def once(x: Column) -> Column:
        left, right = F.pmod(x, F.lit(a)), F.call_function("div", x, F.lit(a))
        for k in range(ROUNDS):
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * k)), F.lit(a)), F.lit(a))
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * k + 1)), F.lit(b)), F.lit(b))
        return right * a + left

    first = once(number)
    if outside <= 0:
        return first
    # No walk is longer than the number of cells outside, and only numbers that land outside walk.
    steps = F.sequence(F.lit(1), F.lit(outside))
    walked = F.aggregate(steps, first, lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(first < rows, first).otherwise(walked)


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """`docs(doc_id, text)` -> `doc_id`, `size` (UTF-8 bytes + 1), `text_crc32`, `shard`, `slot`, one row per document.

    Null texts count as empty. The order of row numbers is fixed by doc_id, size and checksum, so a rerun over the same
    rows in any layout gives the same places; rows equal in all three are interchangeable. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered, rows = dense_keys_counted(narrow, ["doc_id", "size", "text_crc32"], "number", base=-1, buckets=NUMBERING_GROUPS)
    placed = numbered.withColumn("place", permuted(F.col("number"), rows, seed))
    return placed.select(
        "doc_id", "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.call_function("div", F.col("place"), F.lit(shards)).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffled training order of 16 shards with equal numbers of rows."""
    placed = sharded(read_documents(spark, data_dir))
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)
