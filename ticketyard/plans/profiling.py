"""Profiles of the raw ticket feed: versions of a summons, repeats, NULLs and blanks, late and unreadable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketyard.functions.text import is_blank
from ticketyard.functions.timeparse import event_time, valid_issue_date
from ticketyard.operators.repeats import equals_together
from ticketyard.operators.staging import with_fine
from ticketyard.plans.common import EVENT_TIME_SQL, TICKET_FIELD_LIST, fines_lookup
from ticketyard.schema import RAW_TICKET_SCHEMA, TICKET_FIELDS
from ticketyard.sources.tables import read_tickets

CURRENT_COLUMNS = ["source_file", "issue_date", "violation_time", "violation_code", "issuing_agency", "plate_id",
                   "vehicle_color"]


def current_versions(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per summons number: its current version and how many differing versions were sent.

    The current version is the row from the greatest file name, then the latest landing time, then the larger
    43 fields. Two grouped aggregates over one shuffle by summons: distinct versions with their latest arrival,
    then the best version per summons. Carries every ticket field of the current version.
    """
    versions = equals_together(raw, ["summons_number"]).groupBy(*TICKET_FIELDS).agg(
        F.max(F.struct(F.col("source_file").alias("_f"), F.col("loaded_at").alias("_l"))).alias("_arrival")
    )
    best = F.max(F.struct(F.col("_arrival._f").alias("source_file"), F.col("_arrival._l").alias("loaded_at"),
                          *[F.col(c) for c in TICKET_FIELDS])).alias("_cur")
    per_summons = versions.groupBy("summons_number").agg(F.count(F.lit(1)).alias("versions"), best)
    current = per_summons.select(
        "summons_number", "versions", "_cur.source_file", "_cur.loaded_at",
        *[F.col(f"_cur.{c}").alias(c) for c in TICKET_FIELDS if c != "summons_number"],
    )
    return with_fine(current, lookup)


def current_ticket_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summons number resolved to its most recent version, with the number of differing versions."""
    cur = current_versions(read_tickets(spark, data_dir), fines_lookup(spark, data_dir))
    return cur.select("summons_number", "versions", *CURRENT_COLUMNS, "fine_amount")


_CURRENT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in TICKET_FIELDS)

# Current version of each summons with its version count and fine.
CURRENT_VERSIONS_SQL = f"""
WITH v AS (SELECT summons_number, COUNT(*) AS versions
           FROM (SELECT DISTINCT {TICKET_FIELD_LIST} FROM parking_tickets) d GROUP BY 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY summons_number
                     ORDER BY source_file DESC, loaded_at DESC, {_CURRENT_ORDER}) AS _rn FROM parking_tickets) r
      WHERE _rn = 1)
SELECT c.*, v.versions, f.fine_amount
FROM c JOIN v ON c.summons_number = v.summons_number LEFT JOIN fine_schedule f ON c.violation_code = f.code
"""

CURRENT_TICKET_VERSION_SQL = f"""
SELECT summons_number, versions, {", ".join(CURRENT_COLUMNS)}, fine_amount FROM ({CURRENT_VERSIONS_SQL}) cv
"""


def duplicate_summons_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summons numbers with more than one raw row: rows, distinct versions, files, and exact or changed."""
    raw = read_tickets(spark, data_dir)
    per_version = raw.groupBy(*TICKET_FIELDS).agg(F.count(F.lit(1)).alias("_rows"))
    versions = per_version.groupBy("summons_number").agg(
        F.sum("_rows").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("raw_rows") > 1)
    files = raw.select("summons_number", "source_file").distinct().groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("files")
    )
    out = versions.join(files, "summons_number", "inner")
    kind = F.when(F.col("versions") == 1, "exact").otherwise("changed")
    return out.select("summons_number", "raw_rows", "versions", "files", kind.alias("kind"))


DUPLICATE_SUMMONS_REPORT_SQL = f"""
SELECT r.summons_number, r.raw_rows, v.versions, r.files,
       CASE WHEN v.versions = 1 THEN 'exact' ELSE 'changed' END AS kind
FROM (SELECT summons_number, COUNT(*) AS raw_rows, COUNT(DISTINCT source_file) AS files
      FROM parking_tickets GROUP BY 1 HAVING COUNT(*) > 1) r
JOIN (SELECT summons_number, COUNT(*) AS versions FROM (SELECT DISTINCT {TICKET_FIELD_LIST} FROM parking_tickets) d
      GROUP BY 1) v ON r.summons_number = v.summons_number
"""


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw feed: NULLs, blank texts (text columns only) and distinct non-NULL values.

    NULL and blank counts come from one wide aggregate. Distinct counts unpivot the columns into
    (column, value) pairs, de-duplicate them with a map-side partial aggregate, and count per column.
    """
    raw = read_tickets(spark, data_dir)
    fields = RAW_TICKET_SCHEMA.fields
    text = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    wide = raw.agg(
        *[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.count(F.when(is_blank(f.name), 1)).alias(f"b_{i}") for i, f in enumerate(fields) if f.name in text],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n_{i}").cast("long").alias("null_count"),
            (F.col(f"b_{i}").cast("long") if f.name in text else F.lit(None).cast("long")).alias("blank_count"),
        )
        for i, f in enumerate(fields)
    ]
    counts = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f.name).cast("string").alias("v"))
                            for f in fields])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy(F.col("c").alias("column_name")).agg(F.count(F.lit(1)).alias("distinct_count"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "null_count", "blank_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count")
    )


def _null_profile_sql() -> str:
    parts = []
    for f in RAW_TICKET_SCHEMA.fields:
        blank = (
            f"COUNT(*) FILTER (WHERE regexp_full_match({f.name}, '[ \\t\\n\\r\\f\\x{{0B}}\\x{{A0}}]*'))"
            if isinstance(f.dataType, T.StringType)
            else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{f.name}' AS column_name, COUNT(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
            f"{blank} AS blank_count, COUNT(DISTINCT {f.name}) AS distinct_count FROM parking_tickets"
        )
    return "\nUNION ALL\n".join(parts)


# Per column of the raw feed: NULLs, blank texts and distinct values.
COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly file: its date, rows, rows with a readable issue date, rows issued over a week before."""
    raw = read_tickets(spark, data_dir)
    file_date = F.to_date(F.regexp_extract("source_file", r"([0-9]{8})", 1), "yyyyMMdd")
    lag = F.datediff(F.col("file_date"), F.col("issued"))
    per_row = raw.select("source_file", file_date.alias("file_date"), valid_issue_date().alias("issued"))
    return per_row.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("issued").alias("dated"),
        F.count(F.when(lag > 7, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


LATE_ARRIVALS_SQL = """
SELECT source_file, file_date, COUNT(*) AS rows, COUNT(issued) AS dated,
       COUNT(*) FILTER (WHERE file_date - issued > 7) AS late_rows, CAST(MAX(file_date - issued) AS INTEGER) AS max_lag_days
FROM (SELECT source_file, CAST(strptime(regexp_extract(source_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_date,
             CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                  THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS issued
      FROM parking_tickets) r
GROUP BY 1, 2
"""


def invalid_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly file and cause, raw rows whose event time cannot be read: missing, bad_date or bad_time."""
    raw = read_tickets(spark, data_dir)
    cause = (
        F.when(F.col("issue_date").isNull() | F.col("violation_time").isNull(), "missing")
        .when(valid_issue_date().isNull(), "bad_date")
        .otherwise("bad_time")
    )
    failing = raw.where(event_time().isNull()).select("source_file", cause.alias("cause"))
    return failing.groupBy("source_file", "cause").agg(F.count(F.lit(1)).alias("rows"))


INVALID_TIME_REPORT_SQL = f"""
SELECT source_file,
       CASE WHEN issue_date IS NULL OR violation_time IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 OR try_strptime(issue_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
            ELSE 'bad_time' END AS cause,
       COUNT(*) AS rows
FROM parking_tickets WHERE ({EVENT_TIME_SQL}) IS NULL
GROUP BY 1, 2
"""
