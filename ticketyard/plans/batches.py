"""What the incremental load does to each weekly file, computed for all files in one pass.

Each weekly file is staged on its own (`source_file` is part of the de-duplication and of every grouping), so
a file's candidates, first appearances and versions come out of grouped aggregates and small windows over
per-file rows, never out of a loop over files. The results equal those of applying the files one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketyard.operators.dimensions import (
    ISSUER,
    TIME,
    VEHICLE,
    VIOLATION,
    DimensionSpec,
    candidates,
)
from ticketyard.plans.common import EVENT_TIME_SQL, STAGED_TICKETS_PER_FILE_SQL, TICKET_FIELD_LIST, pick_sql, staged
from ticketyard.plans.star import write_table
from ticketyard.plans.tables import schema_of
from ticketyard.plans.warehouse import FILE, by_file, merge_load, new_warehouse, prepare_loads
from ticketyard.sources.tables import read_tickets

_VEHICLE_COLUMNS = (
    "plate_id, plate_type, registration_state, vehicle_body_type, vehicle_make, vehicle_expiration_date, "
    "vehicle_color, unregistered_vehicle, vehicle_year"
)

# Per weekly file, the latest staged row of each plate and plate type.
BATCH_VEHICLE_MEMBERS_SQL = pick_sql(
    STAGED_TICKETS_PER_FILE_SQL, "source_file, plate_id, plate_type", "event_time DESC", f"source_file, {_VEHICLE_COLUMNS}"
)

# Each vehicle and each event minute with the first file whose staged rows contain it.
UNSEEN_VEHICLES_SQL = (
    f"SELECT plate_id, plate_type, MIN(source_file) AS source_file FROM ({STAGED_TICKETS_PER_FILE_SQL}) s GROUP BY 1, 2"
)
UNSEEN_TIMESTAMPS_SQL = (
    f"SELECT event_time, MIN(source_file) AS source_file FROM ({STAGED_TICKETS_PER_FILE_SQL}) s GROUP BY 1"
)

# Versions of each vehicle's attributes across files: a new one wherever the file's candidate changes.
VEHICLE_HISTORY_SCD2_SQL = f"""
WITH c AS ({BATCH_VEHICLE_MEMBERS_SQL}),
marked AS (
  SELECT *, lag(struct_pack(registration_state, vehicle_body_type, vehicle_make, vehicle_expiration_date,
                            vehicle_color, unregistered_vehicle, vehicle_year))
              OVER (PARTITION BY plate_id, plate_type ORDER BY source_file) AS prev,
            struct_pack(registration_state, vehicle_body_type, vehicle_make, vehicle_expiration_date,
                        vehicle_color, unregistered_vehicle, vehicle_year) AS cur,
            row_number() OVER (PARTITION BY plate_id, plate_type ORDER BY source_file) AS n
  FROM c
),
starts AS (SELECT * FROM marked WHERE n = 1 OR prev IS DISTINCT FROM cur)
SELECT {_VEHICLE_COLUMNS}, source_file AS valid_from,
       lead(source_file) OVER (PARTITION BY plate_id, plate_type ORDER BY source_file) AS valid_to,
       lead(source_file) OVER (PARTITION BY plate_id, plate_type ORDER BY source_file) IS NULL AS is_current
FROM starts
"""

_READY_SQL = (
    "event_time IS NOT NULL AND plate_id IS NOT NULL AND plate_type IS NOT NULL AND violation_code IS NOT NULL "
    "AND violation_precinct IS NOT NULL AND issuer_code IS NOT NULL AND issuer_precinct IS NOT NULL"
)

# Per weekly file: raw and distinct rows, rejects by reason, fact-ready rows already stored and facts added.
LOAD_RECONCILIATION_SQL = f"""
WITH d AS (
  SELECT DISTINCT source_file, {TICKET_FIELD_LIST}, {EVENT_TIME_SQL} AS event_time FROM parking_tickets
),
k AS (SELECT *, {_READY_SQL} AS ready FROM d),
f AS (SELECT summons_number, MIN(source_file) AS first_file FROM k WHERE ready GROUP BY 1),
r AS (SELECT source_file, COUNT(*) AS raw_rows FROM parking_tickets GROUP BY 1)
SELECT r.source_file, r.raw_rows,
       COUNT(*) AS distinct_rows,
       COUNT(*) FILTER (WHERE k.event_time IS NULL) AS bad_time,
       COUNT(*) FILTER (WHERE k.event_time IS NOT NULL AND NOT k.ready) AS missing_key,
       COUNT(*) FILTER (WHERE k.ready AND k.source_file > f.first_file) AS already_stored,
       COUNT(*) FILTER (WHERE k.ready AND k.source_file = f.first_file) AS facts_added
FROM r JOIN k ON k.source_file = r.source_file LEFT JOIN f ON f.summons_number = k.summons_number
GROUP BY r.source_file, r.raw_rows
"""


def staged_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of each weekly file staged alone, with `source_file` first."""
    return staged(spark, data_dir, by=[FILE])


def batch_vehicle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly file, one candidate vehicle per plate and plate type: its latest staged ticket's attributes."""
    return candidates(staged_per_file(spark, data_dir), VEHICLE, by=[FILE])


def _merge_each_file(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    """A stored dimension after every weekly file's candidates are merged into it, one file after the other."""
    prepared = prepare_loads(by_file(read_tickets(spark, data_dir)), specs=[spec])
    wh = new_warehouse(spark)
    for load in prepared.labels:
        merge_load(wh, spec, *prepared.members(spec, [load]))
    return wh.dimension(spec)


def merge_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vehicle dimension after every weekly file is merged: last file's values, first file's key."""
    return _merge_each_file(spark, data_dir, VEHICLE)


def merge_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored violation dimension after every weekly file's shortest-description candidate is merged."""
    return _merge_each_file(spark, data_dir, VIOLATION)


def merge_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored issuer dimension: command and squad from the last file, agency as first stored."""
    return _merge_each_file(spark, data_dir, ISSUER)


def merge_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored time dimension, appended file by file (partitioned by year) without renumbering."""
    return _merge_each_file(spark, data_dir, TIME)


def unseen_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle with the first weekly file whose staged rows contain it."""
    return staged_per_file(spark, data_dir).groupBy(*VEHICLE.key).agg(F.min(FILE).alias(FILE))


def unseen_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event minute with the first weekly file whose staged rows contain it."""
    return staged_per_file(spark, data_dir).groupBy("event_time").agg(F.min(FILE).alias(FILE))


HISTORY_COLUMNS = [*VEHICLE.key, *VEHICLE.attributes, "valid_from", "valid_to", "is_current"]


def vehicle_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each vehicle's attributes across weekly files, written as a history table.

    A version starts at the first file with the vehicle and at each later file whose candidate differs from
    the current version (NULL equal to NULL). The windows run per vehicle over at most one row per file.
    """
    cands = batch_vehicle_members(spark, data_dir)
    per_vehicle = Window.partitionBy(*VEHICLE.key).orderBy(FILE)
    prev = [F.lag(a).over(per_vehicle) for a in VEHICLE.attributes]
    first = F.row_number().over(per_vehicle) == 1
    same = F.lit(True)
    for a, p in zip(VEHICLE.attributes, prev):
        same = same & F.col(a).eqNullSafe(p)
    starts = cands.withColumn("_starts", first | ~same).where("_starts")
    versions = starts.select(
        *VEHICLE.key,
        *VEHICLE.attributes,
        F.col(FILE).alias("valid_from"),
        F.lead(FILE).over(per_vehicle).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    schema = T.StructType(
        schema_of([*VEHICLE.key, *VEHICLE.attributes]).fields
        + [
            T.StructField("valid_from", T.StringType()),
            T.StructField("valid_to", T.StringType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )
    return write_table(spark, versions.select(*HISTORY_COLUMNS), "vehicle_history", schema)
