"""Telling the rows that repeat from those that occur once, without shuffling whole rows.

Tickets have 43 fields and seldom repeat. Each row is reduced to a hash of the columns to compare, and only the hashes
are shuffled. Rows whose hash recurs are few; they alone are shuffled whole and compared field by field, so different rows
of one hash stay apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.session import shared_dir

# Hashes or short rows that go to every task (some 200 MB). More of them meet the tickets in a shuffle.
MAX_BROADCAST_ROWS = 4_000_000


def equals_together(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows, those that agree in `keys` in one partition, for grouping by `keys` or more columns.

    Without it, Spark combines the rows of each file part before the shuffle too. That pays only where many rows repeat.
    Streams keep their own distribution.
    """
    return rows if rows.isStreaming else rows.repartition(*keys)


def for_every_task(few: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`few` computed once and marked to go to every task, unless it has over `most` rows after all."""
    shared_dir(few.sparkSession)
    few = few.checkpoint()
    return F.broadcast(few) if few.count() <= most else few


def split_repeats(rows: DataFrame, keys: Sequence[str], most: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """`rows` in two parts: those that no other row equals in `keys` (NULL equal to NULL), and those that may have equals.

    All rows that are equal in `keys` are in the same part. `rows` are read three times, so they must not be random.
    """
    hashed = equals_together(rows.select(F.xxhash64(*keys).alias("_hash")), ["_hash"])
    recurring = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    recurring = for_every_task(recurring, most)
    tagged = rows.withColumn("_hash", F.xxhash64(*keys))
    return tuple(tagged.join(recurring, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def row_digest(keys: Sequence[str]) -> Column:
    """32 bytes that stand for a row's `keys`. Text and NULL stay apart: JSON leaves out the fields that are NULL."""
    return F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256))


def distinct_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` without repeats. Rows that are equal in `keys` must be equal in all columns.

    A stream remembers a digest of each row instead of its fields.
    """
    if rows.isStreaming:
        return rows.withColumn("_digest", row_digest(keys)).dropDuplicates(["_digest"]).drop("_digest")
    once, repeated = split_repeats(rows, keys)
    return once.unionByName(equals_together(repeated, keys).distinct())
