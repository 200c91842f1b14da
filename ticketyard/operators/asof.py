"""As-of lookups: for each row, the version of its key that was in force on the row's date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_force(df: DataFrame, versions: DataFrame, key: Sequence[str], since: str, at: Column, most_broadcast: int = 0) -> DataFrame:
    """`df` with the other columns of its key's latest version whose `since` is not after `at`; NULLs where there is none.

    The versions of a key become one sorted array, so this is an equality join that keeps every row of `df` once, however
    many versions it is compared with; no range join pairs rows. Memory follows the versions of a single key. Versions with
    equal `since` are ordered by their other columns. The versions are broadcast if there are at most `most_broadcast`.
    """
    carried = [c for c in versions.columns if c not in key and c != since]
    known = versions.where(F.col(since).isNotNull())
    small = most_broadcast and known.limit(most_broadcast + 1).count() <= most_broadcast
    lists = known.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(
        F.sort_array(F.collect_list(F.struct(F.col(since).alias("_since"), *carried)), asc=False).alias("_versions")
    )
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    joined = df.withColumn("_at", at).join(F.broadcast(lists) if small else lists, same, "left")
    found = F.get(F.filter("_versions", lambda v: v["_since"] <= F.col("_at")), F.lit(0))
    return joined.withColumn("_found", found).select(*df.columns, *[F.col(f"_found.{c}").alias(c) for c in carried])
