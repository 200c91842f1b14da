"""The ticket warehouse: loads of weekly files and late deliveries into tables of Spark's catalog.

Applying a load means: stage its rows alone; merge its candidates into the vehicle, violation and issuer dimensions (type 1:
new values overwrite, new members get keys above the stored maximum, absent members stay; the issuer's agency is kept as
first stored) and append its unseen minutes to the time dimension; then append as facts its staged rows whose six key parts
are present and whose summons number is not stored yet, and last the load's row in the audit.

A load is a weekly file, or what landed of one on a day. Its label gives the order in which loads apply, its standing tells
whose attributes are newer. Members remember the standing that their attributes came from, so a load that arrives late adds
its tickets and members and never brings old attributes back.

:func:`apply_loads` applies any number of loads in one pass and reaches exactly the state that applying them one at a time
reaches: each key's attributes come from the load of the greatest standing, fixed attributes and key order from its first
load, a summons becomes a fact in the first load where it is fact-ready, and new keys are numbered load by load.

A load counts as applied once the audit has it, with as many raw rows as have landed. A load that stopped anywhere before is
applied again: the merge gives the same members, and stored summons numbers are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.timeparse import event_time
from ticketyard.operators.dimensions import (
    ALL_DIMENSIONS,
    ISSUER,
    TIME,
    VEHICLE,
    VIOLATION,
    DimensionSpec,
    batch_changes,
    candidates,
    merge_batches,
    time_members,
)
from ticketyard.operators.facts import FACT_COLUMNS, few_members, resolve_facts
from ticketyard.operators.keys import dense_keys_counted
from ticketyard.operators.repeats import MAX_BROADCAST_ROWS, equals_together, for_every_task, split_repeats
from ticketyard.operators.staging import checked_fines, reject_reason, with_fine
from ticketyard.plans.tables import AUDIT_COLUMNS, DIMENSION_TABLES, FACT_TABLE, LOAD_TABLES, REJECT_COLUMNS, WAREHOUSE_TABLES
from ticketyard.schema import TICKET_FIELDS
from ticketyard.session import scratch_path
from ticketyard.sources.catalog import DeclaredTables, cluster_for_write
from ticketyard.sources.tables import read_fines, read_tickets

FILE = "source_file"
# The label of a row's load, in the order of application, and the load's standing among those with the same members.
LOAD, STANDING = "load_label", "load_standing"


class LoadInterrupted(RuntimeError):
    """Raised by the stop hooks of :func:`apply_loads`, standing for a job that died at that point."""


class TicketWarehouse:
    """The four dimensions, the fact table, the rejects and the audit of loads under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = DeclaredTables(spark, root, {**WAREHOUSE_TABLES, **LOAD_TABLES})
        self._top_keys: dict[DimensionSpec, int] = {}

    def facts(self) -> DataFrame:
        return self.tables.read(FACT_TABLE).select(*FACT_COLUMNS)

    def members(self, spec: DimensionSpec) -> DataFrame:
        """The dimension with all that is stored of it."""
        return self.tables.read(DIMENSION_TABLES[spec])

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return self.members(spec).select(*spec.stored_columns)

    def top_key(self, spec: DimensionSpec) -> int:
        """The greatest surrogate key, looked up once: only this object writes to the warehouse meanwhile."""
        if spec not in self._top_keys:
            self._top_keys[spec] = self.members(spec).agg(F.max(spec.sk)).first()[0] or 0
        return self._top_keys[spec]

    def keys_added(self, spec: DimensionSpec, n: int) -> None:
        self._top_keys[spec] = self.top_key(spec) + n

    def applied_rows(self) -> dict[str, int]:
        """The loads applied so far with their numbers of raw rows (one entry per load)."""
        applied = self.tables.read("load_audit").groupBy(FILE).agg(F.max("raw_rows").alias("n"))
        return {r[FILE]: r["n"] for r in applied.collect()}

    def applied_files(self) -> list[str]:
        return sorted(self.applied_rows())

    def clear(self) -> None:
        """Empty every table, the audit first: a load that stops meanwhile starts from the beginning again."""
        self._top_keys = {}
        for table in ("load_audit", *self.tables.declarations):
            stored = self.tables.read(table)
            if not stored.isEmpty():
                self.tables.replace(table, stored.limit(0))

    def compact(self, table: str) -> None:
        """Rewrite a table's files as few ones; rows and keys are unchanged. Every load leaves some files per partition."""
        self.tables.replace(table, self.tables.read(table))


@dataclass(frozen=True)
class PreparedLoads:
    """All that loads need besides the dimensions, stored by load: one pass over a backlog serves all its steps.

    Loads apply in the order of their labels, and none may be left out before another.
    """

    tickets: DataFrame
    changes: dict[DimensionSpec, DataFrame]
    counts: dict[str, tuple[int, ...]]

    @property
    def labels(self) -> list[str]:
        return sorted(self.counts)

    def members(self, spec: DimensionSpec, loads: Sequence[str]) -> tuple[DataFrame, bool]:
        """The candidates of the loads, and whether they are few enough to go to every task: a ticket names one at most."""
        few = sum(self.counts[load][1] for load in loads) <= MAX_BROADCAST_ROWS
        return self.changes[spec].where(F.col(LOAD).isin(list(loads))), few


def prepare_loads(rows: DataFrame, known: DataFrame | None = None, specs: Sequence[DimensionSpec] = ALL_DIMENSIONS) -> PreparedLoads:
    """De-duplicate the raw rows of each load, pick its candidate members and mark the tickets that will be facts.

    `rows` have a LOAD and a STANDING; `known` has the summons numbers of stored facts. A summons becomes a fact in the first
    of these loads where it is fact-ready, unless it is known.
    """
    spark = rows.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(spark, purpose)
        df.write.partitionBy(LOAD).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # De-duplicated once, for staged rows and rejects alike.
    whole = [LOAD, STANDING, *TICKET_FIELDS]
    once, repeated = split_repeats(rows.select(*whole), whole)
    repeated = equals_together(repeated, whole).groupBy(*whole).agg(F.count(F.lit(1)).alias("copies"))
    distinct = once.withColumn("copies", F.lit(1).cast("long")).unionByName(repeated)
    distinct = distinct.withColumns({"event_time": event_time(), "reason": reject_reason()})
    # Nearly every summons comes in one load only, which is then its first. The others are looked up.
    ready = rows.where(reject_reason().isNull())
    loads = ready.groupBy("summons_number").agg(F.min(LOAD).alias("first_load"), F.max(LOAD).alias("_last"))
    marked = loads.where("first_load != _last").select("summons_number", "first_load")
    if known is not None:
        # Stored facts are probed with the batch's summons numbers (broadcast when small), so the history is
        # scanned for one column and never shuffled; only the few hits meet the batch again, and have no first load in it.
        hits = known.join(loads.select("summons_number"), "summons_number", "left_semi").distinct()
        marked = marked.join(hits, "summons_number", "left_anti").unionByName(hits.withColumn("first_load", F.lit(None).cast("string")))
    marked = for_every_task(marked.withColumn("_marked", F.lit(True)))
    first_load = F.when(F.col("_marked"), F.col("first_load")).otherwise(F.col(LOAD))
    tickets = distinct.join(marked, "summons_number", "left").withColumn("first_load", first_load).drop("_marked")
    tickets = stored(tickets, "tickets")
    ready, added = F.col("reason").isNull(), F.col(LOAD).eqNullSafe(F.col("first_load"))
    counted = tickets.groupBy(LOAD).agg(
        F.sum("copies"), F.count(F.lit(1)), F.count_if(F.col("reason") == "bad_time"), F.count_if(F.col("reason") == "missing_key"),
        F.count_if(ready & ~added), F.count_if(ready & added),
    )
    timed = tickets.where("event_time is not null")
    picked = {s: timed.select(LOAD, *s.key).distinct() if s is TIME else candidates(timed, s, by=[LOAD, STANDING]) for s in specs}
    with ThreadPoolExecutor(max_workers=5) as pool:
        jobs = {spec: pool.submit(stored, cluster_for_write(members, [LOAD]), "candidates") for spec, members in picked.items()}
        counts = {r[0]: tuple(r)[1:] for r in counted.collect()}  # one row per load
        return PreparedLoads(tickets, {spec: job.result() for spec, job in jobs.items()}, counts)


def merge_load(wh: TicketWarehouse, spec: DimensionSpec, picked: DataFrame, few: bool = False, folded: bool = False) -> None:
    """Merge the candidates of a load into a stored dimension, or with `folded` those of several loads.

    `few` candidates go to every task, so that the stored members are not shuffled for them.
    Event minutes have no attributes of their own and are only ever added.
    """
    if not folded:
        changes = picked.withColumns({"as_of": F.col(STANDING), "_first_load": F.col(LOAD)} if spec is not TIME else {"_first_load": F.col(LOAD)})
    elif spec is TIME:
        changes = picked.groupBy("event_time").agg(F.min(LOAD).alias("_first_load"))
    else:
        changes = batch_changes(picked, spec, LOAD, STANDING)
    existing, new = merge_batches(wh.members(spec), changes, spec, few)
    new = new.select(*[c for c in new.columns if c not in (LOAD, STANDING)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered, added = dense_keys_counted(new, spec.key, spec.sk, base=wh.top_key(spec), groups=["_first_load"])
        if spec is not TIME:
            wh.tables.replace(DIMENSION_TABLES[spec], existing.unionByName(numbered.select(*existing.columns)))
        elif added:
            wh.tables.append(DIMENSION_TABLES[TIME], time_members(numbered.select(TIME.sk, "event_time")))
        wh.keys_added(spec, added)
    finally:
        new.unpersist()


def apply_loads(
    wh: TicketWarehouse, prepared: PreparedLoads, lookup: DataFrame, loads: Sequence[str] | None = None, seed: bool = False,
    stop: str | None = None,
) -> None:
    """Apply the named loads, or all that were prepared, as one run.

    `seed` replaces every table, as the first load of a warehouse does. `stop` ("after_dimensions" or "during_facts")
    interrupts the run there, as a lost job would; in the second case half of the facts are stored.
    """
    if seed:
        wh.clear()
    loads = prepared.labels if loads is None else list(loads)
    chosen = F.col(LOAD).isin(loads)
    tickets = prepared.tickets.where(chosen)
    with ThreadPoolExecutor(max_workers=5) as pool:
        jobs = [pool.submit(merge_load, wh, spec, *prepared.members(spec, loads), len(loads) > 1) for spec in ALL_DIMENSIONS]
        jobs.append(pool.submit(_append_rejects, wh, tickets, loads))
        for job in jobs:
            job.result()
    if stop == "after_dimensions":
        raise LoadInterrupted("stopped after the dimensions")
    new = with_fine(tickets.where(F.col("reason").isNull() & (F.col(LOAD) == F.col("first_load"))), lookup)
    new = new.withColumns({"year": F.year("event_time"), "month": F.month("event_time")})
    added = sum(prepared.counts[load][-1] for load in loads)
    dims = (few_members(wh.members(spec), wh.top_key(spec), added) for spec in (VEHICLE, TIME, VIOLATION, ISSUER))
    facts = resolve_facts(new, *dims)
    if stop:
        wh.tables.append(FACT_TABLE, facts.where("summons_number % 2 = 0"))
        raise LoadInterrupted("stopped while storing facts")
    wh.tables.append(FACT_TABLE, facts)
    audit = [F.struct(*[F.lit(v).alias(c) for c, v in zip(AUDIT_COLUMNS, (load, *prepared.counts[load]), strict=True)]) for load in loads]
    wh.tables.append("load_audit", wh.spark.range(0, 1, 1, 1).select(F.inline(F.array(*audit))))


def _append_rejects(wh: TicketWarehouse, tickets: DataFrame, loads: Sequence[str]) -> None:
    rejects = tickets.where("reason is not null").withColumn(FILE, F.col(LOAD)).select(*REJECT_COLUMNS)
    # A load that is applied again has left its rejects already.
    earlier = wh.tables.read("load_rejects").where(F.col(FILE).isin(list(loads))).select(*REJECT_COLUMNS)
    wh.tables.append("load_rejects", (rejects if earlier.isEmpty() else rejects.exceptAll(earlier)).coalesce(1))


def source_files(raw: DataFrame) -> list[str]:
    """The weekly file names of a ticket table in name order (one value per file, so few)."""
    return sorted(r[0] for r in raw.select(FILE).distinct().collect())


def by_file(raw: DataFrame) -> DataFrame:
    """Raw rows with each weekly file as one load; the later file by name has the newer attributes."""
    return raw.withColumns({LOAD: F.col(FILE), STANDING: F.col(FILE)})


def apply_files(wh: TicketWarehouse, raw: DataFrame, lookup: DataFrame, files: Sequence[str], seed: bool = False) -> None:
    """Apply the named weekly files of `raw`, whether or not they were applied before."""
    batch = by_file(raw.where(F.col(FILE).isin(list(files))))
    apply_loads(wh, prepare_loads(batch, None if seed else wh.facts().select("summons_number")), lookup, seed=seed)


def run_loads(
    wh: TicketWarehouse, rows: DataFrame, lookup: DataFrame, stops: dict[str, str] | None = None, one_at_a_time: bool = False,
) -> None:
    """Bring the warehouse up to date with the loads of `rows`, skipping those whose rows are all applied.

    The first load of an empty warehouse seeds it. All other pending loads are merged as one run (the same result), or one by
    one with `one_at_a_time`. A load named in `stops` is interrupted there; calling this again resumes from it.
    """
    landed = {r[LOAD]: r["n"] for r in rows.groupBy(LOAD).agg(F.count(F.lit(1)).alias("n")).collect()}
    applied = wh.applied_rows()
    pending = [f for f in sorted(landed) if landed[f] > applied.get(f, 0)]
    if not pending:
        return
    prepared = prepare_loads(rows.where(F.col(LOAD).isin(pending)), wh.facts().select("summons_number") if applied else None)
    seed, stops = not applied, dict(stops or {})
    while pending:
        # A run ends before a load with a planned stop, which then runs by itself.
        cut = next((k for k, f in enumerate(pending) if f in stops), len(pending))
        n = 1 if one_at_a_time or seed else max(1, cut)
        run, pending = pending[:n], pending[n:]
        apply_loads(wh, prepared, lookup, run, seed, stops.pop(run[0], None))
        seed = False


def run_incremental(
    wh: TicketWarehouse, raw: DataFrame, lookup: DataFrame, files: Sequence[str] | None = None,
    stops: dict[str, str] | None = None, one_at_a_time: bool = False,
) -> None:
    """:func:`run_loads` for weekly files: all of `raw`, or those named."""
    run_loads(wh, by_file(raw if files is None else raw.where(F.col(FILE).isin(list(files)))), lookup, stops, one_at_a_time)


def new_warehouse(spark: SparkSession) -> TicketWarehouse:
    return TicketWarehouse(spark, scratch_path(spark, "warehouse"))


def read_inputs(spark: SparkSession, data_dir: str):
    """The raw ticket table and the checked fine lookup of a data folder."""
    return read_tickets(spark, data_dir), checked_fines(read_fines(spark, data_dir))


def loaded_warehouse(spark: SparkSession, data_dir: str, one_at_a_time: bool = False) -> TicketWarehouse:
    """A new warehouse with every weekly file applied."""
    wh = new_warehouse(spark)
    run_incremental(wh, *read_inputs(spark, data_dir), one_at_a_time=one_at_a_time)
    return wh


def initial_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Seed a warehouse from the first weekly file (smallest name) and return the fact table as written."""
    wh = TicketWarehouse(spark, warehouse_root) if warehouse_root else new_warehouse(spark)
    raw, lookup = read_inputs(spark, data_dir)
    apply_files(wh, raw, lookup, [raw.agg(F.min(FILE)).first()[0]], seed=True)
    return wh.facts()


def incremental_load(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Apply every weekly file in name order, one after the other (the first seeds), and return the final fact table."""
    wh = TicketWarehouse(spark, warehouse_root) if warehouse_root else new_warehouse(spark)
    run_incremental(wh, *read_inputs(spark, data_dir), one_at_a_time=True)
    return wh.facts()


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed with the first weekly file, then merge the backlog of all later files in one run; the final fact table."""
    return loaded_warehouse(spark, data_dir).facts()


def replay_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full run of all weekly files, then the last one applied a second time; the fact table afterwards."""
    wh = loaded_warehouse(spark, data_dir)
    raw, lookup = read_inputs(spark, data_dir)
    apply_files(wh, raw, lookup, source_files(raw)[-1:])
    return wh.facts()


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run of all weekly files stopped once after a file's dimensions and once while a file's facts were being
    stored, restarted each time from the interrupted file; the final fact table."""
    wh = new_warehouse(spark)
    raw, lookup = read_inputs(spark, data_dir)
    files = source_files(raw)
    for name, where in ((files[len(files) // 3], "after_dimensions"), (files[(2 * len(files)) // 3], "during_facts")):
        try:
            run_incremental(wh, raw, lookup, stops={name: where})
        except LoadInterrupted:
            pass
    run_incremental(wh, raw, lookup)
    return wh.facts()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly file, applied one after the other: raw, distinct, rejected, already stored and added tickets."""
    return loaded_warehouse(spark, data_dir, one_at_a_time=True).tables.read("load_audit").select(*AUDIT_COLUMNS)


def compact_fact_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run of all weekly files, then the facts and the time dimension rewritten in few files; the fact table, equal row
    for row to the one before."""
    wh = loaded_warehouse(spark, data_dir)
    wh.compact(FACT_TABLE)
    wh.compact(DIMENSION_TABLES[TIME])
    return wh.facts()


def key_audit(wh: TicketWarehouse) -> DataFrame:
    """Violations of the warehouse's key rules, one row per rule; every count is zero in a sound warehouse.

    Rules: each fact key names a member of its dimension; no natural key has two members (NULL a value of its
    own); no surrogate key is used twice.
    """
    spark = wh.spark
    facts = wh.facts()
    checks = []
    for spec in (VEHICLE, TIME, VIOLATION, ISSUER):
        dim = wh.dimension(spec)
        orphans = facts.select(spec.sk).join(dim.select(spec.sk), spec.sk, "left_anti")
        checks.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                      .select(F.lit(f"fact {spec.sk} without member").alias("rule"), "violations"))
        twice = dim.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        checks.append(twice.agg(F.count(F.lit(1)).alias("violations"))
                      .select(F.lit(f"{spec.name} natural key with two members").alias("rule"), "violations"))
        reused = dim.groupBy(spec.sk).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        checks.append(reused.agg(F.count(F.lit(1)).alias("violations"))
                      .select(F.lit(f"{spec.name} surrogate key used twice").alias("rule"), "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("rule", F.col("violations").cast("long"))


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key rules checked on the warehouse left by an incremental run of every weekly file."""
    return key_audit(loaded_warehouse(spark, data_dir))
