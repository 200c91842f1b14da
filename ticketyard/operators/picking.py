"""Choosing one row per key by an order, with deterministic tie-breaking.

`pick_per_key` is written as a grouped `max` over a struct rather than a ranking window: the aggregate has a
map-side partial step, so a hot key (the placeholder plate holds about a tenth of all tickets) is reduced to one
row per input partition before the shuffle instead of landing whole in one window task. Struct comparison is
field by field with NULL smallest, which gives the tie-break rule: after the ranking columns, the larger
summons number, then the row whose 43 ticket fields, in column order, are larger.

The summons number decides nearly every tie. So the other fields are compared only among rows of a key that share it, and
all other rows are aggregated with their ranks, summons number and payload alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.operators.repeats import split_repeats
from ticketyard.schema import TICKET_FIELDS


def pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    rank: Sequence[Column],
    payload: Sequence[str],
    tiebreak: Sequence[str] = tuple(TICKET_FIELDS),
) -> DataFrame:
    """One row per distinct `key` (NULL a value of its own) carrying `payload` from the row with the largest
    `rank` tuple; remaining ties go to the larger `tiebreak` tuple.

    Returns the key columns followed by the payload columns.
    """
    first, names = tiebreak[0], [f"_rank{i}" for i in range(len(rank))]
    needed = list(dict.fromkeys([*key, *tiebreak, *payload]))
    ranked = df.select(*needed, *[c.alias(name) for c, name in zip(rank, names, strict=True)])
    once, repeated = split_repeats(ranked, list(dict.fromkeys([*key, first])))
    narrow = list(dict.fromkeys([*names, first, *payload]))
    whole = list(dict.fromkeys([*names, *tiebreak, *payload]))
    kept = list(dict.fromkeys([*key, *narrow]))
    best = repeated.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(dict.fromkeys([*key, first]))]).agg(
        F.max(F.struct(*whole, *[k for k in key if k not in whole])).alias("_best")
    )
    rows = once.select(*kept).unionByName(best.select(*[F.col(f"_best.{c}").alias(c) for c in kept]))
    picked = rows.groupBy(*key).agg(F.max(F.struct(*narrow)).alias("_best"))
    return picked.select(*key, *[F.col(f"_best.{p}").alias(p) for p in payload])


def latest_rows(df: DataFrame, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Every row whose `order_col` equals its greatest value: a global top-1 that keeps ties.

    Computed as an aggregate followed by a filter against that single value, so no window collects the
    whole input into one partition.
    """
    top = df.agg(F.max(order_col).alias("_top"))
    return df.join(F.broadcast(top), F.col(order_col) == F.col("_top"), "inner").select(*columns)
