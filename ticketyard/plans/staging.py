"""Jobs over staged and raw ticket rows: staging, enrichment, de-duplication and time readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.timeparse import event_time_meridiem as meridiem_reading
from ticketyard.operators.dimensions import VEHICLE
from ticketyard.operators.keys import number_in_key_order
from ticketyard.operators.picking import latest_rows, pick_per_key
from ticketyard.operators.staging import dedup_ticket_rows as dedup_rows
from ticketyard.operators.staging import enrich_fines as enrich_rows
from ticketyard.plans.common import STAGED_TICKETS_SQL, TICKET_FIELD_LIST, fines_lookup, pick_sql, staged
from ticketyard.sources.tables import read_tickets

# Staged rows of the whole table.
STAGE_TICKETS_SQL = STAGED_TICKETS_SQL

# Every raw row with the fine of its code.
ENRICH_FINES_SQL = """
SELECT t.summons_number, t.source_file, t.violation_code, f.fine_amount
FROM parking_tickets t LEFT JOIN fine_schedule f ON t.violation_code = f.code
"""

# Distinct raw tickets with copy count and first file.
DEDUP_TICKET_ROWS_SQL = f"""
SELECT {TICKET_FIELD_LIST}, COUNT(*) AS copies, MIN(source_file) AS first_file
FROM parking_tickets GROUP BY ALL
"""

_DATE_OK = "regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"
_H24 = (
    f"CASE WHEN {_DATE_OK} AND regexp_full_match(substr(violation_time, 1, 4), '[0-9]{{4}}') "
    "THEN try_strptime(issue_date || ' ' || substr(violation_time, 1, 4), '%m/%d/%Y %H%M') END"
)
_H12_OK = "regexp_full_match(violation_time, '[0-9]{4}[AP]') AND TRY_CAST(substr(violation_time, 1, 2) AS INTEGER) BETWEEN 1 AND 12"
_H12 = (
    f"CASE WHEN {_DATE_OK} THEN try_strptime(issue_date || ' ' || "
    "lpad(CAST(TRY_CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + "
    "CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS VARCHAR), 2, '0') || "
    "substr(violation_time, 3, 2), '%m/%d/%Y %H%M') END"
)

# Every raw row's event time on the 12-hour clock, falling back to the 24-hour reading.
EVENT_TIME_MERIDIEM_SQL = f"""
SELECT summons_number, issue_date, violation_time,
       CASE WHEN {_H12_OK} THEN {_H12} ELSE {_H24} END AS event_time
FROM parking_tickets
"""

# Every staged row at the greatest event time.
LATEST_TICKET_SQL = f"""
WITH s AS ({STAGED_TICKETS_SQL})
SELECT summons_number, plate_id, event_time FROM s WHERE event_time = (SELECT max(event_time) FROM s)
"""

# Vehicle attributes from the row whose issue-date text sorts last.
VEHICLE_LATEST_BY_DATE_TEXT_SQL = pick_sql(
    STAGED_TICKETS_SQL,
    "plate_id, plate_type",
    "issue_date DESC",
    "plate_id, plate_type, registration_state, vehicle_body_type, vehicle_make, vehicle_expiration_date, "
    "vehicle_color, unregistered_vehicle, vehicle_year",
)

# Vehicles numbered in ascending natural-key order, NULL first.
SURROGATE_KEYS_BY_NATURAL_ORDER_SQL = f"""
SELECT plate_id, plate_type,
       row_number() OVER (ORDER BY plate_id ASC NULLS FIRST, plate_type ASC NULLS FIRST) AS vehicle_sk
FROM (SELECT DISTINCT plate_id, plate_type FROM ({STAGED_TICKETS_SQL}) s) v
"""


def stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the whole ticket table as one load."""
    return staged(spark, data_dir)


def enrich_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its published fine (NULL for a NULL or unlisted code)."""
    return enrich_rows(read_tickets(spark, data_dir), fines_lookup(spark, data_dir))


def dedup_ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw tickets over the 43 fields with their copy count and first file."""
    return dedup_rows(read_tickets(spark, data_dir))


def event_time_meridiem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's event time read as a 12-hour clock with the A/P suffix, falling back to 24 hours."""
    raw = read_tickets(spark, data_dir)
    return raw.select("summons_number", "issue_date", "violation_time", meridiem_reading().alias("event_time"))


def latest_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row at the greatest event time, mistyped future years included."""
    return latest_rows(staged(spark, data_dir), "event_time", ["summons_number", "plate_id", "event_time"])


def vehicle_latest_by_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle attributes from the staged row whose issue-date *text* sorts last, as text by code point."""
    return pick_per_key(staged(spark, data_dir), VEHICLE.key, [F.col("issue_date")], VEHICLE.attributes)


def surrogate_keys_by_natural_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles numbered 1..N in ascending (plate_id, plate_type) order, NULL first, on any cluster layout."""
    vehicles = staged(spark, data_dir).select(*VEHICLE.key).distinct()
    return number_in_key_order(vehicles, VEHICLE.key, "vehicle_sk").select(*VEHICLE.key, "vehicle_sk")
