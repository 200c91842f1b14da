"""Reports over the facts of one whole-table load: tickets and fines by time, officer, vehicle and agency.

Facts are the staged rows whose six natural-key parts are present. A fact's time, officer code, violation code
and precinct are its own natural-key values, so those reports aggregate the fact-ready rows directly and skip
the surrogate-key joins. Reports on a member's *attribute* (a vehicle's body type, an issuer's agency) first
aggregate the facts per natural key, then join that small result to the members, so the join never sees the
raw ticket volume and the placeholder plate's tickets are already one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketyard.functions.money import cents, sum_cents
from ticketyard.functions.text import street_key
from ticketyard.operators.dimensions import ISSUER, VEHICLE
from ticketyard.operators.staging import has_complete_keys
from ticketyard.plans.common import FACT_ROWS_SQL, STAGED_TICKETS_SQL, fact_rows, pick_sql, staged, ticket_totals
from ticketyard.schema import MONEY, TICKET_FIELDS

_TOTALS_SQL = """COUNT(*) AS tickets, COUNT(fine_amount) AS priced_tickets,
       CAST(COALESCE(SUM(CAST(fine_amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_fines"""

_MONEY_SQL = "CAST(COALESCE(SUM(CAST(fine_amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2))"

# Tickets, priced tickets and fines per (year, month) of the facts of a whole-table load.
TICKETS_BY_MONTH_SQL = f"SELECT year, month, {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f GROUP BY year, month"

# The same per calendar quarter, ISO week, English weekday and hour of the event time.
TICKETS_BY_QUARTER_SQL = (
    f"SELECT year, CAST(quarter(event_time) AS INTEGER) AS quarter, {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f GROUP BY 1, 2"
)
TICKETS_BY_ISO_WEEK_SQL = (
    f"SELECT year, CAST(weekofyear(event_time) AS INTEGER) AS weekofyear, {_TOTALS_SQL} "
    f"FROM ({FACT_ROWS_SQL}) f GROUP BY 1, 2"
)
TICKETS_BY_WEEKDAY_SQL = f"SELECT dayname(event_time) AS weekday, {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f GROUP BY 1"
TICKETS_BY_HOUR_SQL = (
    f"SELECT CAST(hour(event_time) AS INTEGER) AS hour, {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f GROUP BY 1"
)

# Tickets and fines per officer code, and in total.
TICKETS_BY_OFFICER_SQL = f"SELECT issuer_code, {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f GROUP BY 1"
TOTAL_FINES_SQL = f"SELECT {_TOTALS_SQL} FROM ({FACT_ROWS_SQL}) f"

# Tickets and fines per body type of the vehicle member (latest staged row of the plate and plate type).
TICKETS_BY_BODY_TYPE_SQL = f"""
SELECT m.vehicle_body_type, {_TOTALS_SQL}
FROM ({FACT_ROWS_SQL}) f
JOIN ({pick_sql(STAGED_TICKETS_SQL, "plate_id, plate_type", "event_time DESC",
                "plate_id, plate_type, vehicle_body_type")}) m
  ON f.plate_id = m.plate_id AND f.plate_type = m.plate_type
GROUP BY 1
"""

# Tickets and fines per issuing agency of the issuer member (latest staged row of the code and precinct).
FINES_BY_AGENCY_SQL = f"""
SELECT m.issuing_agency, {_TOTALS_SQL}
FROM ({FACT_ROWS_SQL}) f
JOIN ({pick_sql(STAGED_TICKETS_SQL, "issuer_code, issuer_precinct", "event_time DESC",
                "issuer_code, issuer_precinct, issuing_agency")}) m
  ON f.issuer_code = m.issuer_code AND f.issuer_precinct = m.issuer_precinct
GROUP BY 1
"""

# Tickets and fines per (year, month) over every staged row.
MONTHLY_FINES_STAGED_SQL = f"SELECT year, month, {_TOTALS_SQL} FROM ({STAGED_TICKETS_SQL}) s GROUP BY 1, 2"

# Plates ranked by fact count, rank 100 or better, ties included.
TOP_PLATES_BY_TICKETS_SQL = f"""
SELECT plate_id, tickets, total_fines, CAST(rank() OVER (ORDER BY tickets DESC) AS INTEGER) AS rank
FROM (SELECT plate_id, COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines FROM ({FACT_ROWS_SQL}) f GROUP BY 1) p
QUALIFY rank <= 100
"""

# Violation codes ranked by fines, rank 10 or better, ties included.
TOP_VIOLATION_CODES_BY_FINES_SQL = f"""
SELECT violation_code, tickets, total_fines, CAST(rank() OVER (ORDER BY total_fines DESC) AS INTEGER) AS rank
FROM (SELECT violation_code, COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines FROM ({FACT_ROWS_SQL}) f GROUP BY 1) c
QUALIFY rank <= 10
"""

# Tickets and fines per (precinct, year, month) with precinct-year, precinct and grand subtotals.
PRECINCT_MONTH_ROLLUP_SQL = f"""
SELECT violation_precinct, year, month,
       CAST(CASE GROUPING(violation_precinct, year, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines
FROM ({FACT_ROWS_SQL}) f
GROUP BY ROLLUP (violation_precinct, year, month)
"""

# Staged tickets by registration state and plate type with every subtotal.
STATE_PLATE_TYPE_CUBE_SQL = f"""
SELECT registration_state, plate_type, GROUPING(registration_state) = 1 AS all_states,
       GROUPING(plate_type) = 1 AS all_types, COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines
FROM ({STAGED_TICKETS_SQL}) s
GROUP BY CUBE (registration_state, plate_type)
"""

# Officers ranked within their issuer precinct by fact count.
ISSUER_RANK_IN_PRECINCT_SQL = f"""
SELECT issuer_precinct, issuer_code, tickets, total_fines,
       CAST(rank() OVER (PARTITION BY issuer_precinct ORDER BY tickets DESC) AS INTEGER) AS rank
FROM (SELECT issuer_precinct, issuer_code, COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines
      FROM ({FACT_ROWS_SQL}) f GROUP BY 1, 2) i
"""

# Fines per day with the running total of its calendar year.
DAILY_FINES_RUNNING_TOTAL_SQL = f"""
SELECT day, tickets, total_fines,
       CAST(SUM(total_fines) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(18,2)) AS year_to_date
FROM (SELECT CAST(event_time AS DATE) AS day, COUNT(*) AS tickets, {_MONEY_SQL} AS total_fines
      FROM ({FACT_ROWS_SQL}) f GROUP BY 1) d
"""

# Each month's fact count against the previous calendar month's.
MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (SELECT year, month, COUNT(*) AS tickets FROM ({FACT_ROWS_SQL}) f GROUP BY 1, 2)
SELECT c.year, c.month, c.tickets, p.tickets AS prev_tickets,
       CAST(100.0 * (c.tickets - p.tickets) / p.tickets AS DOUBLE) AS change_pct
FROM m c LEFT JOIN m p ON p.year * 12 + p.month = c.year * 12 + c.month - 1
"""

# White space as a regular-expression class: space, tab, line breaks, form feed, vertical tab, no-break space.
_WS_SQL = r"'[ \t\n\r\f\x{0B}\x{A0}]'"

# Streets with the most staged tickets per violation precinct, rank 5 or better.
STREET_HOTSPOTS_SQL = f"""
SELECT violation_precinct, street, tickets,
       CAST(rank() OVER (PARTITION BY violation_precinct ORDER BY tickets DESC) AS INTEGER) AS rank
FROM (
  SELECT violation_precinct, street, COUNT(*) AS tickets
  FROM (SELECT violation_precinct,
               upper(regexp_replace(regexp_replace(street_name, '^' || {_WS_SQL} || '+|' || {_WS_SQL} || '+$', '', 'g'),
                                    {_WS_SQL} || '+', ' ', 'g')) AS street
        FROM ({STAGED_TICKETS_SQL}) s) n
  WHERE street IS NOT NULL AND street <> ''
  GROUP BY 1, 2
) p
QUALIFY rank <= 5
"""

# Each code's staged tickets per hour with the hour's share of the code's tickets.
HOURLY_PROFILE_BY_CODE_SQL = f"""
SELECT violation_code, hour, tickets, CAST(tickets AS DOUBLE) / SUM(tickets) OVER (PARTITION BY violation_code) AS share
FROM (SELECT violation_code, CAST(hour(event_time) AS INTEGER) AS hour, COUNT(*) AS tickets
      FROM ({STAGED_TICKETS_SQL}) s GROUP BY 1, 2) h
"""


def by_time(spark: SparkSession, data_dir: str, *grain: str) -> DataFrame:
    rows = fact_rows(spark, data_dir)
    d = F.to_date("event_time")
    derived = {
        "year": F.col("year"),
        "month": F.col("month"),
        "quarter": F.quarter(d),
        "weekofyear": F.weekofyear(d),
        "weekday": F.date_format(d, "EEEE"),
        "hour": F.hour("event_time"),
    }
    return rows.groupBy(*[derived[g].alias(g) for g in grain]).agg(*ticket_totals())


def tickets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, priced tickets and fines per calendar (year, month) of the event time."""
    return by_time(spark, data_dir, "year", "month")


def tickets_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per calendar (year, quarter)."""
    return by_time(spark, data_dir, "year", "quarter")


def tickets_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per (calendar year, ISO week) as the time dimension numbers weeks."""
    return by_time(spark, data_dir, "year", "weekofyear")


def tickets_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per English day name."""
    return by_time(spark, data_dir, "weekday")


def tickets_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per hour 0-23 of the 24-hour reading of the violation time."""
    return by_time(spark, data_dir, "hour")


def tickets_by_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per issuer code, all precincts together (code 0 is one group)."""
    return fact_rows(spark, data_dir).groupBy("issuer_code").agg(*ticket_totals())


def total_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all facts, priced facts and the total fine amount."""
    return fact_rows(spark, data_dir).agg(*ticket_totals())


def _by_member_attribute(spark: SparkSession, data_dir: str, spec, attribute: str) -> DataFrame:
    """Fact totals per attribute value of the facts' members, from one grouped pass over staged rows.

    Per natural key, one aggregate both picks the member's representative row (over every staged row of the
    key) and totals the key's fact-ready rows; the second aggregate then folds keys into attribute values.
    """
    ready = has_complete_keys()
    per_key = staged(spark, data_dir).groupBy(*spec.key).agg(
        F.max(F.struct(*spec.rank(), *[F.col(c) for c in TICKET_FIELDS])).alias("_member"),
        F.count(F.when(ready, 1)).alias("tickets"),
        F.count(F.when(ready, F.col("fine_amount"))).alias("priced_tickets"),
        F.sum(F.when(ready, cents("fine_amount"))).alias("total_fines"),
    ).where(F.col("tickets") > 0)
    return per_key.groupBy(F.col(f"_member.{attribute}").alias(attribute)).agg(
        F.sum("tickets").cast("long").alias("tickets"),
        F.sum("priced_tickets").cast("long").alias("priced_tickets"),
        F.coalesce(F.sum("total_fines"), F.lit(0)).cast(MONEY).alias("total_fines"),
    )


def tickets_by_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per body type of the fact's vehicle member (the member's latest value)."""
    return _by_member_attribute(spark, data_dir, VEHICLE, "vehicle_body_type")


def fines_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per issuing agency of the fact's issuer member."""
    return _by_member_attribute(spark, data_dir, ISSUER, "issuing_agency")


def monthly_fines_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per (year, month) over all staged rows, including those that never become facts."""
    return staged(spark, data_dir).groupBy("year", "month").agg(*ticket_totals())


def top_plates_by_tickets(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Plates ranked by fact count (rank = 1 + plates with more tickets); every plate ranked `top` or better."""
    per_plate = fact_rows(spark, data_dir).groupBy("plate_id").agg(
        F.count(F.lit(1)).alias("tickets"), sum_cents("fine_amount").alias("total_fines")
    )
    return _top_by(per_plate, "tickets", top).select("plate_id", "tickets", "total_fines", "rank")


def top_violation_codes_by_fines(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Violation codes ranked by total fines; every code ranked `top` or better."""
    per_code = fact_rows(spark, data_dir).groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("tickets"), sum_cents("fine_amount").alias("total_fines")
    )
    return _top_by(per_code, "total_fines", top).select("violation_code", "tickets", "total_fines", "rank")


def _top_by(df: DataFrame, measure: str, top: int) -> DataFrame:
    """Keep rows whose competition rank by `measure` (descending) is `top` or better, ties included.

    The cut-off value is found by an aggregate over the distinct measure values, which are few compared with
    the grouped rows; the rank itself is then a count of strictly larger values, done on the kept rows only.
    """
    counted = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(F.col(measure).desc())
    ranks = counted.select(
        measure,
        (F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("rank"),
    ).where(F.col("rank") <= top)
    return df.join(F.broadcast(ranks), measure, "inner")


def precinct_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and fines per (precinct, year, month) with precinct-year, precinct and grand subtotals."""
    rows = fact_rows(spark, data_dir)
    rolled = rows.rollup("violation_precinct", "year", "month").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("tickets"), sum_cents("fine_amount").alias("total_fines")
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return rolled.select("violation_precinct", "year", "month", level.cast("int").alias("level"), "tickets", "total_fines")


def state_plate_type_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged tickets by registration state and plate type with every subtotal; flags tell totals from NULLs."""
    cubed = staged(spark, data_dir).cube("registration_state", "plate_type").agg(
        F.grouping("registration_state").alias("_gs"),
        F.grouping("plate_type").alias("_gt"),
        F.count(F.lit(1)).alias("tickets"),
        sum_cents("fine_amount").alias("total_fines"),
    )
    return cubed.select(
        "registration_state",
        "plate_type",
        (F.col("_gs") == 1).alias("all_states"),
        (F.col("_gt") == 1).alias("all_types"),
        "tickets",
        "total_fines",
    )


def issuer_rank_in_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers ranked within their issuer precinct by fact count; ties share a rank and gaps follow."""
    per_issuer = fact_rows(spark, data_dir).groupBy("issuer_precinct", "issuer_code").agg(
        F.count(F.lit(1)).alias("tickets"), sum_cents("fine_amount").alias("total_fines")
    )
    w = Window.partitionBy("issuer_precinct").orderBy(F.col("tickets").desc())
    return per_issuer.select(
        "issuer_precinct", "issuer_code", "tickets", "total_fines", F.rank().over(w).cast("int").alias("rank")
    )


def daily_fines_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines per calendar day with a running total from the start of its calendar year."""
    per_day = fact_rows(spark, data_dir).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"), sum_cents("fine_amount").alias("total_fines")
    )
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "tickets", "total_fines", F.sum("total_fines").over(w).cast(MONEY).alias("year_to_date"))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's fact count against the calendar month before it (NULL when that month has none)."""
    per_month = fact_rows(spark, data_dir).groupBy("year", "month").agg(F.count(F.lit(1)).alias("tickets"))
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = per_month.withColumn("_idx", idx)
    prev = per_month.select((idx + 1).alias("_idx"), F.col("tickets").alias("prev_tickets"))
    joined = cur.join(prev, "_idx", "left")
    change = F.when(
        F.col("prev_tickets").isNotNull(),
        100.0 * (F.col("tickets") - F.col("prev_tickets")) / F.col("prev_tickets"),
    )
    return joined.select("year", "month", "tickets", "prev_tickets", change.cast("double").alias("change_pct"))


def street_hotspots(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Streets (normalised for case and spacing) with the most staged tickets in each violation precinct."""
    per_street = (
        staged(spark, data_dir)
        .select("violation_precinct", street_key("street_name").alias("street"))
        .where(F.col("street").isNotNull())
        .groupBy("violation_precinct", "street")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    w = Window.partitionBy("violation_precinct").orderBy(F.col("tickets").desc())
    ranked = per_street.select("violation_precinct", "street", "tickets", F.rank().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top)


def hourly_profile_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each violation code's staged tickets per hour, with the hour's share of the code's tickets."""
    per_hour = staged(spark, data_dir).groupBy("violation_code", F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    w = Window.partitionBy("violation_code")
    return per_hour.select(
        "violation_code", "hour", "tickets", (F.col("tickets") / F.sum("tickets").over(w)).cast("double").alias("share")
    )
