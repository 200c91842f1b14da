"""Plates seen in two places at nearly the same time: a sign that a plate was copied or misread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketyard.functions.text import plate_key
from ticketyard.functions.timeparse import event_time_meridiem
from ticketyard.operators.picking import pick_per_key
from ticketyard.plans.profiling import CURRENT_VERSIONS_SQL
from ticketyard.plans.staging import EVENT_TIME_MERIDIEM_SQL
from ticketyard.sources.tables import read_tickets

UNKNOWN_STATE = "99"
MOST_MINUTES = 30


def sightings(raw: DataFrame) -> DataFrame:
    """The current version of each summons as a sighting of a known plate and state in a known precinct."""
    payload = ["plate_id", "registration_state", "issue_date", "violation_time", "violation_precinct"]
    current = pick_per_key(raw, ["summons_number"], [F.col("source_file"), F.col("loaded_at")], payload)
    seen = current.select(
        "summons_number", plate_key("plate_id").alias("plate"), "registration_state",
        event_time_meridiem().alias("event_time"), "violation_precinct",
    )
    known_state = F.col("registration_state") != UNKNOWN_STATE
    return seen.where(known_state & F.expr("plate is not null and event_time is not null and violation_precinct != 0"))


def close_sightings(seen: DataFrame, minutes: int = MOST_MINUTES) -> DataFrame:
    """Sightings whose directly preceding one of the same vehicle was elsewhere, at most `minutes` earlier.

    Time is cut into slots of that length, so the preceding ticket that matters lies in the same slot or the one before.
    Each ticket is also sent to the next slot. A plate with very many tickets is thereby spread over its slots instead of
    being ordered in one task.
    """
    t = F.col("event_time")
    minute = F.unix_date(F.to_date(t)).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)
    slotted = seen.withColumn("_minute", minute).withColumn("_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
    slotted = slotted.withColumn("_slot", F.floor(F.col("_minute") / minutes) + F.col("_ahead"))
    order = Window.partitionBy("plate", "registration_state", "_slot").orderBy("event_time", "summons_number")
    before = slotted.withColumns({
        "previous_summons": F.lag("summons_number").over(order),
        "previous_precinct": F.lag("violation_precinct").over(order),
        "minutes_apart": (F.col("_minute") - F.lag("_minute").over(order)).cast("int"),
    })
    close = (F.col("minutes_apart") <= minutes) & (F.col("previous_precinct") != F.col("violation_precinct"))
    return before.where((F.col("_ahead") == 0) & close).select(
        *seen.columns, "previous_summons", "previous_precinct", "minutes_apart"
    )


def cloned_plate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets of a vehicle that was ticketed in another precinct within the half hour before."""
    return close_sightings(sightings(read_tickets(spark, data_dir)))


CLONED_PLATE_SIGHTINGS_SQL = f"""
WITH times AS (SELECT DISTINCT issue_date, violation_time, event_time FROM ({EVENT_TIME_MERIDIEM_SQL}) m
               WHERE event_time IS NOT NULL),
seen AS (SELECT summons_number, upper(trim(plate_id)) AS plate, registration_state, event_time, violation_precinct
         FROM ({CURRENT_VERSIONS_SQL}) c JOIN times USING (issue_date, violation_time)
         WHERE trim(plate_id) <> '' AND violation_precinct <> 0 AND registration_state <> '{UNKNOWN_STATE}'),
ordered AS (SELECT *, lag(summons_number) OVER w AS previous_summons, lag(violation_precinct) OVER w AS previous_precinct,
                   CAST(date_diff('minute', lag(event_time) OVER w, event_time) AS INTEGER) AS minutes_apart
            FROM seen WINDOW w AS (PARTITION BY plate, registration_state ORDER BY event_time, summons_number))
SELECT * FROM ordered WHERE minutes_apart <= {MOST_MINUTES} AND previous_precinct <> violation_precinct
"""
