"""Inputs shared by the jobs: staged rows of a whole table, fact-ready rows and ticket totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.money import sum_cents
from ticketyard.operators.facts import factable
from ticketyard.operators.staging import checked_fines, stage_tickets, timed_tickets, with_fine
from ticketyard.schema import TICKET_FIELDS
from ticketyard.plans.materialized import materialized
from ticketyard.sources.tables import read_fines, read_tickets, table_path


# The 43 ticket fields as a SQL select list, in file order.
TICKET_FIELD_LIST = ", ".join(TICKET_FIELDS)

# The strict 24-hour reading of the event time as a SQL expression.
EVENT_TIME_SQL = """CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               AND regexp_full_match(substr(violation_time, 1, 4), '[0-9]{4}')
              THEN try_strptime(issue_date || ' ' || substr(violation_time, 1, 4), '%m/%d/%Y %H%M') END"""


def staged_sql(by: str = "") -> str:
    """SQL for staged rows, each group of `by` (a column list ending in a comma) staged on its own."""
    return f"""
SELECT t.*, CAST(year(t.event_time) AS INTEGER) AS year, CAST(month(t.event_time) AS INTEGER) AS month,
       f.fine_amount
FROM (
  SELECT DISTINCT {by} {TICKET_FIELD_LIST}, {EVENT_TIME_SQL} AS event_time
  FROM parking_tickets
) t
LEFT JOIN fine_schedule f ON t.violation_code = f.code
WHERE t.event_time IS NOT NULL
"""


# Staged rows of the whole ticket table, in SQL for an independent engine: the strict 24-hour reading of the
# event time, rows without one dropped, whole-row de-duplication over the 43 fields, and the fine attached.
STAGED_TICKETS_SQL = staged_sql()

# Staged rows of each weekly file staged on its own, `source_file` first.
STAGED_TICKETS_PER_FILE_SQL = staged_sql("source_file,")

# Staged rows whose six natural-key parts are present: the facts of a whole-table load.
FACT_ROWS_SQL = f"""
SELECT * FROM ({STAGED_TICKETS_SQL}) s
WHERE plate_id IS NOT NULL AND plate_type IS NOT NULL AND violation_code IS NOT NULL
  AND violation_precinct IS NOT NULL AND issuer_code IS NOT NULL AND issuer_precinct IS NOT NULL
"""


def fines_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return checked_fines(read_fines(spark, data_dir))


def staged(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Staged rows of the whole ticket table as one load (or per group in `by`).

    The whole-load staging is materialized once per version of the ticket table and shared by every job; fines are
    joined as they are now.
    """
    lookup = fines_lookup(spark, data_dir)
    if by:
        return stage_tickets(read_tickets(spark, data_dir), lookup, by)
    inputs = [table_path(data_dir, "parking_tickets")]
    timed = materialized(spark, "timed_tickets", inputs, lambda: timed_tickets(read_tickets(spark, data_dir)))
    return with_fine(timed, lookup)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the whole table that become facts, with their natural keys."""
    return factable(staged(spark, data_dir))


def ticket_totals(priced: bool = True) -> list[Column]:
    """tickets, priced_tickets (non-NULL fine) and total_fines in exact cents."""
    cols = [F.count(F.lit(1)).alias("tickets")]
    if priced:
        cols.append(F.count("fine_amount").alias("priced_tickets"))
    cols.append(sum_cents("fine_amount").alias("total_fines"))
    return cols


def pick_sql(source: str, key: str, order: str, columns: str) -> str:
    """SQL for one row per `key` of `source`: the first by `order`, then by the 43 fields descending."""
    tiebreak = ", ".join(f"{c} DESC NULLS LAST" for c in TICKET_FIELDS)
    return (
        f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}, {tiebreak}) "
        f"AS _rn FROM ({source}) _src) _ranked WHERE _rn = 1"
    )
