"""Dense surrogate keys without a single-partition window.

A global `row_number()` with no `PARTITION BY` plans one partition for the whole table. Instead, members are
spread over a fixed number of hash buckets of their natural key; each bucket numbers its members in natural-key
order, and each bucket's offset is the running total of the sizes of the buckets before it. The bucket-size
table has at most (groups x buckets) rows, a bound fixed by the bucket count, so it is broadcast.

Keys are a pure function of the member set and the bucket count: re-running a load, resuming it after a stop,
or running it on another cluster layout gives the same keys.

`number_in_key_order` gives keys in the natural-key order itself: members are range-partitioned and sorted,
the result is checkpointed in the shared folder so the sampled ranges cannot shift on recomputation, and per-
partition counts turn into offsets the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketyard.session import shared_dir

# Buckets used to spread key assignment. They bound the parallelism of the numbering window (one window
# partition per bucket) and the size of the offset table (groups x buckets rows). Part of the key function,
# so keep it fixed for the life of a warehouse.
KEY_BUCKETS = 1024


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_keys(
    members: DataFrame,
    key: Sequence[str],
    sk: str,
    base: int = 0,
    groups: Sequence[str] = (),
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Add `sk` = base + 1 .. base + N, distinct and without gaps, to members unique on `key`.

    With `groups` (such as the file a member first appeared in) all members of an earlier group get smaller
    keys than those of a later one, as if each group had been numbered after the previous one.
    """
    tagged = members.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    slots = [*groups, "_bucket"]
    sizes = tagged.groupBy(*slots).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*_asc(slots)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*slots, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*slots).orderBy(*_asc(key))
    numbered = tagged.withColumn("_n", F.row_number().over(within))
    joined = _join_nullsafe(numbered, offsets, slots)
    cols = list(members.columns)
    return joined.select(
        (F.lit(base).cast("long") + F.col("_offset") + F.col("_n")).cast("long").alias(sk), *cols
    )


def _join_nullsafe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_o_{c}") for c in on], "_offset")
    cond = None
    for c in on:
        e = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = e if cond is None else cond & e
    return left.join(F.broadcast(r), cond, "inner").drop(*[f"_o_{c}" for c in on])


def number_in_key_order(members: DataFrame, key: Sequence[str], sk: str, partitions: int | None = None) -> DataFrame:
    """Add `sk` = 1..N in ascending order of `key` (strings by code point, NULL first) to unique members."""
    shared_dir(members.sparkSession)
    n = partitions or int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(n, *_asc(key)).sortWithinPartitions(*_asc(key)).checkpoint(eager=True)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the row index below.
    row_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return joined.select(*members.columns, (F.col("_offset") + row_index + 1).cast("long").alias(sk))


def dense_keys_counted(
    members: DataFrame,
    key: Sequence[str],
    sk: str,
    base: int = 0,
    groups: Sequence[str] = (),
    buckets: int = KEY_BUCKETS,
) -> tuple[DataFrame, int]:
    """:func:`dense_keys` that also returns how many keys it assigned.

    The bucket sizes (at most groups x buckets rows) are brought to the driver, turned into offsets there and
    broadcast back; the caller learns the new maximum key without another pass over the members.
    """
    spark = members.sparkSession
    tagged = members.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    slots = [*groups, "_bucket"]
    sizes = tagged.groupBy(*slots).agg(F.count(F.lit(1)).alias("_size")).collect()
    ordered = sorted(sizes, key=lambda r: tuple((r[s] is not None, r[s]) for s in slots))
    running = 0
    rows = []
    for r in ordered:
        rows.append((*[r[s] for s in slots], running))
        running += r["_size"]
    schema = T.StructType(
        [T.StructField(s, tagged.schema[s].dataType, True) for s in slots] + [T.StructField("_offset", T.LongType())]
    )
    offsets = spark.createDataFrame(rows, schema)
    within = Window.partitionBy(*slots).orderBy(*_asc(key))
    numbered = _join_nullsafe(tagged.withColumn("_n", F.row_number().over(within)), offsets, slots)
    out = numbered.select(
        (F.lit(base).cast("long") + F.col("_offset") + F.col("_n")).cast("long").alias(sk), *members.columns
    )
    return out, running
