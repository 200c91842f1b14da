"""Bounded-memory summaries: frequent items (Misra-Gries) and hashed Bernoulli sampling.

Frequent items: each partition folds its Arrow batches into at most `k` counters, decrementing all counters by
the (k+1)-th largest whenever the summary overflows. A counter then undercounts its item's partition count by at
most n_i / (k + 1), and an item missing from a partition's summary occurs there at most that often. Summing
the partition summaries therefore undercounts every item by at most N / (k + 1) in total, with at most k rows
per partition leaving each task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("item", T.StringType(), True), T.StructField("count", T.LongType(), False)]
)


def _summaries(k: int):
    # Built as a closure so that it travels to the Python workers by value, with no package import there.
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for b in batches:
            rows += len(b)
            counters = counters.add(b["item"].value_counts(dropna=True), fill_value=0)
            if len(counters) > k:
                counters = counters - counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64")})
        # The NULL item carries the partition's row count, so the total comes out of the same pass.
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [rows]})], ignore_index=True)

    return run


def frequent_items(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per non-NULL item, a count that undercounts by at most N / (k + 1); the NULL row holds N (all rows).

    Items whose summed counter is zero are absent; any item with more than N / (k + 1) rows is present.
    """
    summaries = df.select(F.col(item).cast("string").alias("item")).mapInPandas(_summaries(k), SUMMARY_SCHEMA)
    return summaries.groupBy("item").agg(F.sum("count").cast("long").alias("count"))


def bernoulli_keep(fraction: float, salt: int, columns: Sequence[str]) -> Column:
    """True for a pseudo-random `fraction` of rows, decided by a salted hash of `columns`.

    Equal rows get the same decision, so sampling can run before de-duplication and still keep each distinct
    row independently with probability `fraction`; a new salt draws a new sample.
    """
    scale = 1 << 40
    h = F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in columns]), F.lit(scale))
    return h < F.lit(int(fraction * scale))
