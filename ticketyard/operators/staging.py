"""Staging: turn raw ticket rows into clean, de-duplicated, fine-enriched rows with an event time.

One load of raw rows is staged by: deriving `event_time` from the issue date and the first four characters of
the violation time; dropping rows whose time does not parse; keeping rows equal in all 43 ticket fields once
(NULL equal to NULL; rows sharing a summons number but differing anywhere all stay); and attaching the
published fine of the violation code, NULL when the code is NULL or unlisted and 0.00 kept distinct from NULL.

Plan shape: the time filter runs before the de-duplication so fewer rows are shuffled; the de-duplication shuffles a hash of
each row, and whole rows only where the hash recurs (see :mod:`ticketyard.operators.repeats`); the fine schedule is joined
map-side as a broadcast after its size and code uniqueness are checked, so the staged rows are never shuffled for the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.timeparse import event_time
from ticketyard.operators.repeats import distinct_rows, equals_together, split_repeats
from ticketyard.schema import FACT_KEY_PARTS, TICKET_FIELDS

# A lookup larger than this is joined by shuffle instead of being broadcast.
MAX_BROADCAST_CODES = 100_000


class LookupError_(ValueError):
    """The fine schedule breaks its promise of one amount per code."""


def checked_fines(fines: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_CODES) -> DataFrame:
    """The fine schedule with unique codes verified, marked for broadcast when its row count allows it.

    Raises :class:`LookupError_` if a code appears twice, since that would multiply ticket rows in the join.
    """
    stats = fines.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("code").alias("codes"),
                      F.count("code").alias("filled")).first()
    if stats["codes"] != stats["filled"]:
        raise LookupError_("fine schedule lists a violation code more than once")
    lookup = fines.where(F.col("code").isNotNull()).select(
        F.col("code").cast("int").alias("_fine_code"), F.col("fine_amount").cast("double").alias("fine_amount")
    )
    return F.broadcast(lookup) if stats["n"] <= max_broadcast_rows else lookup


def with_fine(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of the fine by `violation_code`; an unknown or NULL code keeps its row with a NULL fine."""
    return df.join(lookup, df["violation_code"] == lookup["_fine_code"], "left").drop("_fine_code")


def ticket_columns(raw: DataFrame, by: Sequence[str] = ()) -> list[Column]:
    return [F.col(c) for c in (*by, *TICKET_FIELDS)]


def timed_tickets(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staged rows without their fine: `by`, the 43 ticket fields, `event_time`, `year`, `month`."""
    timed = raw.select(*ticket_columns(raw, by), event_time().alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    return distinct_rows(timed, [*by, *TICKET_FIELDS]).withColumns({"year": F.year("event_time"), "month": F.month("event_time")})


def stage_tickets(raw: DataFrame, lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Staged rows of one load, or of each group named in `by` (such as `source_file`) staged on its own.

    Columns: `by`, the 43 ticket fields, `event_time`, `year`, `month`, `fine_amount`.
    `lookup` is the result of :func:`checked_fines`.
    """
    return with_fine(timed_tickets(raw, by), lookup)


def enrich_fines(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw row, repeats included, with the fine of its code: summons, file, code and amount."""
    return with_fine(raw.select("summons_number", "source_file", "violation_code"), lookup)


def dedup_ticket_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the 43 fields, with the number of copies and the first file."""
    once, repeated = split_repeats(raw.select(*TICKET_FIELDS, "source_file"), TICKET_FIELDS)
    return once.select(*TICKET_FIELDS, F.lit(1).cast("long").alias("copies"), F.col("source_file").alias("first_file")).unionByName(
        equals_together(repeated, TICKET_FIELDS).groupBy(*TICKET_FIELDS).agg(
            F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("first_file")
        )
    )


def has_complete_keys() -> Column:
    """True when all six natural-key parts a fact needs are present. Empty text is not NULL."""
    cond = F.lit(True)
    for c in FACT_KEY_PARTS:
        cond = cond & F.col(c).isNotNull()
    return cond


def reject_reason() -> Column:
    """'bad_time' when the event time does not parse, else 'missing_key' when a key part is NULL, else NULL.

    Needs the 43 ticket fields; the event time is derived here.
    """
    return F.when(event_time().isNull(), F.lit("bad_time")).when(~has_complete_keys(), F.lit("missing_key"))


def reject_tickets(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct raw tickets (per group in `by`) that cannot become facts, with the reason."""
    rejects = raw.select(*by, *TICKET_FIELDS, reject_reason().alias("reason")).where(F.col("reason").isNotNull())
    return distinct_rows(rejects, [*by, *TICKET_FIELDS]).select(
        *by, "summons_number", "issue_date", "violation_time", "plate_id", "reason"
    )
