"""Staged rows materialized once per version of the inputs, so many reports share one staging pass.

Staging a whole load scans every column for the whole-row de-duplication. The result is
written once as Parquet under the shared folder, by the tasks that hold the rows; later jobs read only the
columns they use. Fines are not part of it: they change, and are joined on every read. The folder name is a fingerprint of the input files (path, size and
modification time), so changed inputs get a new folder and a stale copy is never read. Publication is a rename
of a finished folder; a writer that loses a race removes only the folder it wrote itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketyard.schema import TICKET_FIELD_TYPES
from ticketyard.session import shared_dir

STAGED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TICKET_FIELD_TYPES]
    + [
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every data file under `paths`: name, size and modification time."""
    digest = hashlib.sha256()
    for path in paths:
        jvm, root, fs = _fs(spark, path)
        files = fs.listFiles(root, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode("utf-8"))
    return digest.hexdigest()[:24]


def materialized(spark: SparkSession, name: str, inputs: list[str], build) -> DataFrame:
    """`build()` written once under the shared folder for this version of `inputs`, then read from there."""
    final = f"{shared_dir(spark)}/ticketyard/materialized/{name}-{input_fingerprint(spark, inputs)}"
    jvm, final_path, fs = _fs(spark, final)
    Path = jvm.org.apache.hadoop.fs.Path
    if not fs.exists(Path(final_path, "_SUCCESS")):
        pending = f"{final}.pending-{uuid.uuid4().hex[:12]}"
        build().write.mode("errorifexists").parquet(pending)
        if not fs.rename(Path(pending), final_path):
            fs.delete(Path(pending), True)
    df = spark.read.schema(STAGED_SCHEMA).parquet(final)
    return df.select(*STAGED_SCHEMA.fieldNames())
