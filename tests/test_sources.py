"""Delivered file layouts and the declared tables, on rows and files built here."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import types as T

from tests.conftest import tickets
from ticketyard.schema import TICKET_FIELDS
from ticketyard.session import shared_dir
from ticketyard.sources.catalog import Declaration, DeclaredTables


def _scratch(spark, what):
    return f"{shared_dir(spark)}/tests/{what}-{uuid.uuid4().hex[:8]}"


def _headers():
    names = [n.replace("_", " ").title() for n in TICKET_FIELDS]
    names[TICKET_FIELDS.index("unregistered_vehicle")] = "Unregistered Vehicle?"
    names[TICKET_FIELDS.index("days_parking_in_effect")] = "Days Parking In Effect    "
    return names


def _write_text(spark, path, text):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def test_declared_tables_keep_their_rows(spark):
    plain = Declaration(T.StructType.fromDDL("k int, v string"))
    parted = Declaration(T.StructType.fromDDL("v string, k int"), ("k",), "orc")
    root = _scratch(spark, "declared")
    tables = DeclaredTables(spark, root, {"a": plain, "b": parted})
    rows = lambda t: sorted((r.k, r.v) for r in t.collect())
    assert tables.read("a").isEmpty() and tables.read("b").isEmpty()
    for table in ("a", "b"):
        tables.append(table, spark.createDataFrame([(1, "x")], "k int, v string"))
        tables.append(table, spark.createDataFrame([(2, "y")], "k int, v string"))
        # A rewrite may read the table, and one that stopped half way is never seen.
        tables.replace(table, tables.read(table).where("k = 2").unionByName(spark.createDataFrame([(3, "z")], "k int, v string")))
        spark.createDataFrame([(9, "lost")], "k int, v string").write.parquet(f"{root}/{table}/{7:08d}/_temporary/0")
    tables.drop_declarations()
    again = DeclaredTables(spark, root, {"a": plain, "b": parted})
    assert rows(again.read("a")) == rows(again.read("b")) == [(2, "y"), (3, "z")]
