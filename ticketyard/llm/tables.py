"""Reading the document tables and cutting lineage in the shared folder."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.session import scratch_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` once to the shared folder and reads it back: later steps neither recompute nor lose it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Returns freed memory to the system. Idle Python workers would otherwise keep it beside those of later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it, and only glibc needs it
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds Python copies of few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        give_back_memory()


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_sample(docs: DataFrame, most: int) -> DataFrame:
    """At most `most` rows of `docs(doc_id, text)` with a text, by a fixed random order; only hashes are sorted."""
    docs = docs.where("text is not null").withColumn("_order", F.xxhash64("doc_id", "text"))
    last = docs.select("_order").orderBy("_order").limit(most).agg(F.max("_order")).first()[0]
    return docs.where(F.col("_order") <= F.lit(last)).drop("_order").limit(most)
