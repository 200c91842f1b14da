"""Weekly files as they really land: some rows come days late, under the name of a file that was applied already.

A delivery is what landed of one weekly file on one day. Deliveries apply in order of that day, then of the file's name, but
members follow the newest file: late rows of an old file add tickets and members and leave newer attributes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.operators.dimensions import ISSUER, TIME, VEHICLE, VIOLATION
from ticketyard.plans.common import pick_sql, staged_sql
from ticketyard.plans.warehouse import FILE, LOAD, STANDING, TicketWarehouse, new_warehouse, read_inputs, run_loads
from ticketyard.schema import FACT_KEY_PARTS


def by_delivery(raw: DataFrame) -> DataFrame:
    """Raw rows with each delivery as one load. A rerun over more part files of a delivery gives the same loads."""
    day = F.date_format("loaded_at", "yyyy-MM-dd")
    return raw.withColumns({LOAD: F.concat_ws(" ", day, FILE), STANDING: F.concat_ws(" ", FILE, day)})


def facts_with_members(wh: TicketWarehouse) -> DataFrame:
    """Each fact with its fine, the natural keys of its four members and attributes as the members hold them."""
    facts = wh.facts().select("summons_number", "fine_amount", *[spec.sk for spec in (VEHICLE, TIME, VIOLATION, ISSUER)])
    for spec in (VEHICLE, TIME, VIOLATION, ISSUER):
        facts = facts.join(wh.dimension(spec).select(spec.sk, *spec.key, *(a for a in spec.attributes if a in _SHOWN)), spec.sk)
    return facts.select(*_SHOWN)


_SHOWN = (
    "summons_number", "fine_amount", "event_time", "plate_id", "plate_type", "vehicle_color", "issuer_code", "issuer_precinct",
    "issuer_squad", "violation_code", "violation_precinct", "violation_description",
)


def load_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery applied to a new warehouse, late rows included; its facts with their members."""
    wh = new_warehouse(spark)
    raw, lookup = read_inputs(spark, data_dir)
    run_loads(wh, by_delivery(raw), lookup)
    return facts_with_members(wh)


_STAGED = staged_sql("source_file, CAST(loaded_at AS DATE) AS landed,")


def _members_sql(key: str, order: str, attribute: str) -> str:
    picked = pick_sql(_STAGED, f"landed, source_file, {key}", order, f"landed, source_file, {key}, {attribute}")
    newest = f"row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, landed DESC)"
    return f"SELECT {key}, {attribute} FROM ({picked}) c QUALIFY {newest} = 1"


# Facts of the first delivery that has any of a summons number, with the members' attributes of the newest file.
LATE_DELIVERIES_SQL = f"""
WITH ready AS (SELECT * FROM ({_STAGED}) s WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FACT_KEY_PARTS)}),
facts AS (SELECT * FROM ready
          QUALIFY rank() OVER (PARTITION BY summons_number ORDER BY landed, source_file) = 1)
SELECT f.summons_number, f.fine_amount, f.event_time, plate_id, plate_type, v.vehicle_color, issuer_code, issuer_precinct,
       i.issuer_squad, violation_code, violation_precinct, c.violation_description
FROM facts f
JOIN ({_members_sql("plate_id, plate_type", "event_time DESC", "vehicle_color")}) v USING (plate_id, plate_type)
JOIN ({_members_sql("issuer_code, issuer_precinct", "event_time DESC", "issuer_squad")}) i USING (issuer_code, issuer_precinct)
JOIN ({_members_sql("violation_code, violation_precinct", "length(violation_description) NULLS FIRST", "violation_description")}) c
  USING (violation_code, violation_precinct)
"""
