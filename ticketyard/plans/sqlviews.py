"""SQL over the stored warehouse: a report by table name, and what its declared tables hold."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.plans.tables import WAREHOUSE_TABLES
from ticketyard.plans.warehouse import TicketWarehouse, loaded_warehouse

# Tickets and fines by the attributes that the fact's dimension members hold.
WAREHOUSE_REPORT_SQL = """
SELECT t.year, t.quarter, i.issuing_agency, v.vehicle_body_type, c.violation_code,
       count(*) AS tickets, count(f.fine_amount) AS priced_tickets,
       CAST(coalesce(sum(CAST(f.fine_amount AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS total_fines
FROM fact_tickets f
JOIN dim_time_tbl t ON f.time_sk = t.time_sk
JOIN dim_issuer_tbl i ON f.issuer_sk = i.issuer_sk
JOIN dim_vehicle_tbl v ON f.vehicle_sk = v.vehicle_sk
JOIN dim_violation_tbl c ON f.violation_sk = c.violation_sk
GROUP BY t.year, t.quarter, i.issuing_agency, v.vehicle_body_type, c.violation_code
"""


def publish_views(wh: TicketWarehouse) -> None:
    """Make the five stored tables readable in the session's SQL without the name of the warehouse's database."""
    for name in WAREHOUSE_TABLES:
        wh.tables.read(name).createOrReplaceTempView(name)


def warehouse_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations by quarter, agency, vehicle type and code, asked in SQL of the warehouse of all weekly files."""
    publish_views(loaded_warehouse(spark, data_dir))
    return spark.sql(WAREHOUSE_REPORT_SQL)


def partition_rows(wh: TicketWarehouse) -> DataFrame:
    """Rows of each of the five tables by their partitions: `table_name`, `year`, `month`, `row_count`."""
    counts = []
    for name, declared in WAREHOUSE_TABLES.items():
        parts = [(F.col(c) if c in declared.partition_by else F.lit(None).cast("int")).alias(c) for c in ("year", "month")]
        rows = wh.tables.read(name).groupBy(*parts).agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(rows.select(F.lit(name).alias("table_name"), "year", "month", "row_count"))
    return functools.reduce(DataFrame.unionByName, counts)


def declared_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the warehouse's tables hold by partition, after their declarations were dropped and made again.

    Dropping a declaration deletes no rows, so the tables can be declared in another catalog or with another name.
    """
    wh = loaded_warehouse(spark, data_dir)
    wh.tables.drop_declarations()
    wh.tables.declare()
    return partition_rows(wh)
