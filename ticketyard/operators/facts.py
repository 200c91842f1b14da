"""The ticket fact: one row per staged ticket whose six natural-key parts are all present.

Each fact carries the surrogate key of the member whose natural key equals the ticket's in each of the four
dimensions, its fine and its location details. Staged rows with a NULL key part are rejects, not facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.operators.dimensions import ISSUER, TIME, VEHICLE, VIOLATION, DimensionSpec
from ticketyard.operators.repeats import MAX_BROADCAST_ROWS
from ticketyard.operators.staging import has_complete_keys

FACT_COLUMNS = [
    "issuer_sk",
    "time_sk",
    "vehicle_sk",
    "fine_amount",
    "street_code1",
    "street_code2",
    "street_code3",
    "summons_number",
    "plate_id",
    "time_first_observed",
    "house_number",
    "street_name",
    "intersecting_street",
    "date_first_observed",
    "law_section",
    "sub_division",
    "from_hours_in_effect",
    "to_hours_in_effect",
    "violation_sk",
    "year",
    "month",
]

_DETAIL_COLUMNS = [c for c in FACT_COLUMNS if not c.endswith("_sk")]


def factable(staged: DataFrame) -> DataFrame:
    """Staged rows that can become facts: all six key parts non-NULL."""
    return staged.where(has_complete_keys())


def few_members(dim: DataFrame, members: int, facts: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`dim` marked to go to every task if it has fewer `members` than there are `facts`, which then are not shuffled for it."""
    return F.broadcast(dim) if members <= min(facts, MAX_BROADCAST_ROWS) else dim


def _resolve(df: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    keys = dim.select(spec.sk, *spec.key)
    return df.join(keys, list(spec.key), "inner")


def resolve_facts(
    rows: DataFrame, vehicle: DataFrame, time: DataFrame, violation: DataFrame, issuer: DataFrame
) -> DataFrame:
    """Look up the four surrogate keys of fact-ready rows (see :func:`factable`) by natural key.

    Every key part is non-NULL here, so plain equi-joins are exact. Dimensions marked by :func:`few_members` are looked up
    where the rows are. The placeholder plate makes the vehicle join skewed; adaptive execution splits that partition at run
    time (skew-join handling).
    """
    df = rows.select(*_DETAIL_COLUMNS, "plate_type", "violation_code", "violation_precinct", "issuer_code",
                     "issuer_precinct", "event_time")
    for dim, spec in ((vehicle, VEHICLE), (time, TIME), (violation, VIOLATION), (issuer, ISSUER)):
        df = _resolve(df, dim, spec)
    return df.select(*FACT_COLUMNS)
