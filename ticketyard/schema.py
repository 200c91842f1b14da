"""Column names and types of the ticket feed, the fine schedule and the payment ledger.

The ticket feed carries 43 fields named by the header of the city's file (lower case, `_` for spaces,
no `?`), followed by two landing columns that say which weekly file a row came in and when it was landed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 43 ticket fields in file order, with the type each one is stored as.
TICKET_FIELD_TYPES: list[tuple[str, T.DataType]] = [
    ("summons_number", T.LongType()),
    ("plate_id", T.StringType()),
    ("registration_state", T.StringType()),
    ("plate_type", T.StringType()),
    ("issue_date", T.StringType()),
    ("violation_code", T.IntegerType()),
    ("vehicle_body_type", T.StringType()),
    ("vehicle_make", T.StringType()),
    ("issuing_agency", T.StringType()),
    ("street_code1", T.IntegerType()),
    ("street_code2", T.IntegerType()),
    ("street_code3", T.IntegerType()),
    ("vehicle_expiration_date", T.StringType()),
    ("violation_location", T.IntegerType()),
    ("violation_precinct", T.IntegerType()),
    ("issuer_precinct", T.IntegerType()),
    ("issuer_code", T.IntegerType()),
    ("issuer_command", T.StringType()),
    ("issuer_squad", T.StringType()),
    ("violation_time", T.StringType()),
    ("time_first_observed", T.StringType()),
    ("violation_county", T.StringType()),
    ("violation_in_front_of_or_opposite", T.StringType()),
    ("house_number", T.StringType()),
    ("street_name", T.StringType()),
    ("intersecting_street", T.StringType()),
    ("date_first_observed", T.StringType()),
    ("law_section", T.IntegerType()),
    ("sub_division", T.StringType()),
    ("violation_legal_code", T.StringType()),
    ("days_parking_in_effect", T.StringType()),
    ("from_hours_in_effect", T.StringType()),
    ("to_hours_in_effect", T.StringType()),
    ("vehicle_color", T.StringType()),
    ("unregistered_vehicle", T.IntegerType()),
    ("vehicle_year", T.IntegerType()),
    ("meter_number", T.StringType()),
    ("feet_from_curb", T.StringType()),
    ("violation_post_code", T.StringType()),
    ("violation_description", T.StringType()),
    ("no_standing_or_stopping_violation", T.StringType()),
    ("hydrant_violation", T.StringType()),
    ("double_parking_violation", T.StringType()),
]

TICKET_FIELDS: list[str] = [name for name, _ in TICKET_FIELD_TYPES]

TICKET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TICKET_FIELD_TYPES])

# Landing columns added by the loader of the weekly files.
LANDING_FIELDS = ["source_file", "loaded_at"]

RAW_TICKET_SCHEMA = T.StructType(
    TICKET_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

FINE_SCHEMA = T.StructType(
    [T.StructField("code", T.IntegerType(), True), T.StructField("fine_amount", T.DoubleType(), True)]
)

PAYMENT_FIELDS = ["payment_id", "summons_number", "paid_at", "amount_paid", "payment_channel"]

# The six natural-key parts a staged ticket needs to become a fact.
FACT_KEY_PARTS = [
    "plate_id",
    "plate_type",
    "violation_code",
    "violation_precinct",
    "issuer_code",
    "issuer_precinct",
]

# Exact money: fines and payments are summed as cents in this type.
MONEY = T.DecimalType(18, 2)
