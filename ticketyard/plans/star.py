"""The star schema of one whole-table load: four dimensions, the fact table and the quarantine of rejects.

Each builder writes its table to a fresh folder under the session's shared folder and returns the table
read back, so what a caller sees is what was stored. The time dimension is stored partitioned by year and the
fact table by year and month, which lets reports on a period read only that period's files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.operators.dimensions import ISSUER, TIME, VEHICLE, VIOLATION, DimensionSpec, build_dimension
from ticketyard.operators.facts import FACT_COLUMNS, factable, few_members, resolve_facts
from ticketyard.operators.staging import reject_tickets as reject_rows
from ticketyard.plans.common import staged
from ticketyard.plans.tables import FACT_SCHEMA, REJECT_SCHEMA, dimension_schema
from ticketyard.session import scratch_path
from ticketyard.sources.catalog import cluster_for_write
from ticketyard.sources.tables import read_tickets

# Distinct raw tickets that cannot become facts, with the reason.
REJECT_TICKETS_SQL = """
SELECT summons_number, issue_date, violation_time, plate_id,
       CASE WHEN event_time IS NULL THEN 'bad_time' ELSE 'missing_key' END AS reason
FROM (
  SELECT DISTINCT *,
         CASE WHEN regexp_full_match(issue_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
               AND regexp_full_match(substr(violation_time, 1, 4), '[0-9]{4}')
              THEN try_strptime(issue_date || ' ' || substr(violation_time, 1, 4), '%m/%d/%Y %H%M') END
           AS event_time
  FROM (SELECT * EXCLUDE (source_file, loaded_at) FROM parking_tickets) r
) d
WHERE event_time IS NULL OR plate_id IS NULL OR plate_type IS NULL OR violation_code IS NULL
   OR violation_precinct IS NULL OR issuer_code IS NULL OR issuer_precinct IS NULL
"""


def write_table(spark: SparkSession, df: DataFrame, name: str, schema, partition_by=()) -> DataFrame:
    """Write `df` as a new Parquet table under the shared folder and read it back with `schema`."""
    path = scratch_path(spark, name)
    writer = cluster_for_write(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = spark.read.schema(schema).parquet(path)
    return back.select(*schema.fieldNames())


def _dimension(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    dim = build_dimension(staged(spark, data_dir), spec)
    return write_table(spark, dim, spec.name, dimension_schema(spec), spec.partition_by)


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per (plate_id, plate_type) with the attributes of its latest staged ticket."""
    return _dimension(spark, data_dir, VEHICLE)


def dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per (violation_code, violation_precinct) described by its shortest description."""
    return _dimension(spark, data_dir, VIOLATION)


def dim_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per (issuer_code, issuer_precinct) with agency, command and squad of its latest ticket."""
    return _dimension(spark, data_dir, ISSUER)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member per event minute that occurs, with calendar attributes; stored partitioned by year."""
    return _dimension(spark, data_dir, TIME)


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of a whole-table load, written partitioned by year and month.

    The staged rows feed five plans (four dimensions and the facts); each reads its columns of the stored rows.
    """
    st = staged(spark, data_dir)
    specs = (VEHICLE, TIME, VIOLATION, ISSUER)
    # The four dimension jobs are independent; running them side by side keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        build = lambda spec: write_table(spark, build_dimension(st, spec), spec.name, dimension_schema(spec), spec.partition_by)
        jobs = {spec.name: pool.submit(build, spec) for spec in specs}
        dims = {name: job.result() for name, job in jobs.items()}
    facts = resolve_facts(factable(st), *(few_members(dims[s.name], dims[s.name].count()) for s in specs))
    out = write_table(spark, facts, "fact_tickets", FACT_SCHEMA, ("year", "month"))
    return out.select(*FACT_COLUMNS)


def reject_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw tickets of a whole-table load that cannot become facts, with the reason.

    Written as the quarantine table beside the warehouse tables and returned as stored.
    """
    rejects = reject_rows(read_tickets(spark, data_dir)).select(F.lit(None).cast("string").alias("source_file"), "*")
    stored = write_table(spark, rejects, "quarantine", REJECT_SCHEMA)
    return stored.select("summons_number", "issue_date", "violation_time", "plate_id", "reason")
