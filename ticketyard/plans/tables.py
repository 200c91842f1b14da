"""Stored schemas of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

from ticketyard.operators.dimensions import ATTRIBUTE_DIMENSIONS, ISSUER, TIME, VEHICLE, VIOLATION, DimensionSpec
from ticketyard.operators.facts import FACT_COLUMNS
from ticketyard.schema import TICKET_FIELD_TYPES
from ticketyard.sources.catalog import Declaration

_TYPES: dict[str, T.DataType] = dict(TICKET_FIELD_TYPES)
_TYPES.update(
    {
        "event_time": T.TimestampNTZType(),
        "weekday": T.StringType(),
        "weekofyear": T.IntegerType(),
        "hour": T.IntegerType(),
        "day": T.IntegerType(),
        "quarter": T.IntegerType(),
        "month": T.IntegerType(),
        "year": T.IntegerType(),
        "fine_amount": T.DoubleType(),
        "source_file": T.StringType(),
        "reason": T.StringType(),
        "raw_rows": T.LongType(),
        "distinct_rows": T.LongType(),
        "bad_time": T.LongType(),
        "missing_key": T.LongType(),
        "already_stored": T.LongType(),
        "facts_added": T.LongType(),
        "record": T.StringType(),
        "as_of": T.StringType(),
    }
)


def schema_of(columns) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.LongType() if c.endswith("_sk") else _TYPES[c], True) for c in columns]
    )


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return schema_of(spec.stored_columns)


FACT_SCHEMA = schema_of(FACT_COLUMNS)
REJECT_COLUMNS = ["source_file", "summons_number", "issue_date", "violation_time", "plate_id", "reason"]
REJECT_SCHEMA = schema_of(REJECT_COLUMNS)
AUDIT_COLUMNS = ["source_file", "raw_rows", "distinct_rows", "bad_time", "missing_key", "already_stored", "facts_added"]
AUDIT_SCHEMA = schema_of(AUDIT_COLUMNS)

DIMENSION_TABLES = {VEHICLE: "dim_vehicle_tbl", VIOLATION: "dim_violation_tbl", ISSUER: "dim_issuer_tbl", TIME: "dim_time_tbl"}
FACT_TABLE = "fact_tickets"

WAREHOUSE_TABLES = {
    # Members with attributes also hold which load these came from.
    **{DIMENSION_TABLES[spec]: Declaration(schema_of([*spec.stored_columns, "as_of"])) for spec in ATTRIBUTE_DIMENSIONS},
    DIMENSION_TABLES[TIME]: Declaration(dimension_schema(TIME), TIME.partition_by, "orc"),
    FACT_TABLE: Declaration(FACT_SCHEMA, ("year", "month")),
}
LOAD_TABLES = {
    "load_rejects": Declaration(REJECT_SCHEMA),
    "load_audit": Declaration(AUDIT_SCHEMA),
    "damaged_records": Declaration(schema_of(["source_file", "record"])),
}
