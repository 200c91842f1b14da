"""Reading the landed Parquet tables of a data folder.

A data folder holds one Parquet table per name: `parking_tickets`, `fine_schedule` and `fine_payments`.
Only the columns a plan uses are read, and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.schema import FINE_SCHEMA, PAYMENT_FIELDS, RAW_TICKET_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ticket feed: the 43 ticket fields, then `source_file` and `loaded_at`."""
    df = spark.read.parquet(table_path(data_dir, "parking_tickets"))
    return df.select([F.col(f.name).cast(f.dataType) for f in RAW_TICKET_SCHEMA.fields])


def read_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published fine schedule: `code`, `fine_amount`."""
    df = spark.read.parquet(table_path(data_dir, "fine_schedule"))
    return df.select([F.col(f.name).cast(f.dataType) for f in FINE_SCHEMA.fields])


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment ledger as landed, repeats included."""
    return spark.read.parquet(table_path(data_dir, "fine_payments")).select(*PAYMENT_FIELDS)


def read_fine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fine schedule with its history: from `effective_from` on, `code` costs `fine_amount`."""
    df = spark.read.parquet(table_path(data_dir, "fine_changes"))
    return df.select(F.col("code").cast("int").alias("code"), "effective_from", "fine_amount").distinct()


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment notices: the ticket and the last day for payment."""
    return spark.read.parquet(table_path(data_dir, "payment_notices")).select("summons_number", "due_on")


def read_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings of disputed tickets as landed, repeats included."""
    df = spark.read.parquet(table_path(data_dir, "ticket_hearings"))
    return df.select("hearing_id", "summons_number", "heard_at", "outcome", "reduced_to")
