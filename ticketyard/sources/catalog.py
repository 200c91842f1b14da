"""The warehouse's tables, declared in Spark's catalog with columns, partitions and a location.

Each warehouse is a database whose tables keep their rows in folders under one root. Dropping a declaration leaves the
rows where they are, and declaring the table again finds them. An append goes into the table's folder through Spark's own
writer. A table that is rewritten gets a new folder first, then its declaration is pointed there, so a stopped write
changes nothing that readers see. One job at a time may write to a warehouse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def cluster_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write, so each task writes few folders.

    A `rebalance` hint, unlike `repartition`, lets adaptive execution split a hot partition (a busy month) over
    several tasks and merge small ones, so the file count follows the data without a skewed write task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass(frozen=True)
class Declaration:
    """What `CREATE TABLE` says of a table, its name and location apart. Partition columns come last."""

    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"


class DeclaredTables:
    def __init__(self, spark: SparkSession, root: str, declarations: Mapping[str, Declaration]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.declarations = dict(declarations)
        self.database = "warehouse_" + hashlib.sha256(self.root.encode()).hexdigest()[:16]
        self._written: dict[str, list[str]] = {}
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        self.declare()

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _versions(self, table: str) -> list[int]:
        """Numbers of the table's finished folders."""
        folder = self._path(f"{self.root}/{table}")
        found = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        names = [s.getPath().getName() for s in found]
        return sorted(int(n) for n in names if n.isdigit() and self._fs.exists(self._path(f"{self.root}/{table}/{n}/_SUCCESS")))

    def location(self, table: str) -> str:
        """The folder of the table's current rows: the newest one whose write was finished."""
        return f"{self.root}/{table}/{max(self._versions(table), default=0):08d}"

    def declare(self) -> None:
        """Declare every table that the catalog does not have yet, with the rows and partitions at its location."""
        for table, declared in self.declarations.items():
            if self.spark.catalog.tableExists(self.name(table)):
                continue
            location = self.location(table)
            self._fs.mkdirs(self._path(location))
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.schema)
            parts = f"PARTITIONED BY ({', '.join(declared.partition_by)})" if declared.partition_by else ""
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING {declared.file_format} {parts} LOCATION '{location}'")
            if declared.partition_by:
                self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def drop_declarations(self) -> None:
        """Remove the tables from the catalog; their rows stay at their locations."""
        for table in self.declarations:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def append(self, table: str, df: DataFrame) -> None:
        declared = self.declarations[table]
        rows = df.select(*declared.schema.fieldNames())
        cluster_for_write(rows, declared.partition_by).write.insertInto(self.name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Write all rows of the table anew, then point its declaration to them. `df` may read the table itself."""
        declared = self.declarations[table]
        location = f"{self.root}/{table}/{max(self._versions(table), default=0) + 1:08d}"
        rows = df.select(*declared.schema.fieldNames())
        # What an interrupted write left in this folder was never declared.
        writer = cluster_for_write(rows, declared.partition_by).write.mode("overwrite").format(declared.file_format)
        (writer.partitionBy(*declared.partition_by) if declared.partition_by else writer).save(location)
        if declared.partition_by:
            # The catalog knows partitions by their folders, so the table is declared anew.
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self.declare()
        else:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name(table))
        # Readers may still hold the rows before these; older ones that this object wrote go.
        *older, _, _ = ["", "", *self._written.get(table, []), location]
        for folder in filter(None, older):
            self._fs.delete(self._path(folder), True)
        self._written[table] = [*self._written.get(table, []), location][-2:]
