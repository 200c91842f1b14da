"""The warehouse loads: a hand-worked two-file example, and laws checked on the odd-rows tables."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import fines, tickets
from ticketyard.operators.dimensions import ISSUER, TIME, VEHICLE, VIOLATION
from ticketyard.operators.staging import checked_fines
from ticketyard.plans import batches, star
from ticketyard.plans import warehouse as w
from ticketyard.plans.deliveries import by_delivery, facts_with_members
from ticketyard.plans.reports import total_fines
from ticketyard.plans.sqlviews import partition_rows
from ticketyard.plans.tables import WAREHOUSE_TABLES
from ticketyard.sources.tables import read_fines, read_tickets


def ticket(summons, file, plate, ptype, date, time, code, desc, color, issuer, agency):
    return {"summons_number": summons, "source_file": file, "plate_id": plate, "plate_type": ptype,
            "issue_date": date, "violation_time": time, "violation_code": code, "violation_description": desc,
            "vehicle_color": color, "issuer_code": issuer, "issuing_agency": agency, "violation_precinct": 1,
            "issuer_precinct": 1}


# Made-up tickets: two weekly files exercising repeats, late tickets, missing fines, NULL keys and bad dates.
FILE_A = [
    ticket(1, "A", "AAA", "PAS", "12/31/2014", "0900A", 21, "cleaning", "RED", 100, "T"),
    ticket(2, "A", "AAA", "PAS", "01/02/2015", "0143P", 21, None, "BLUE", 100, "T"),
    ticket(2, "A", "AAA", "PAS", "01/02/2015", "0143P", 21, None, "BLUE", 100, "T"),
    ticket(3, "A", "BBB", "COM", "01/02/2015", "0143A", 15, "x", "WHITE", 200, "P"),
    ticket(4, "A", None, "PAS", "01/03/2015", "1000A", 12, "y", "GREY", 200, "P"),
    ticket(5, "A", "CCC", "PAS", "02/30/2015", "1000A", 21, "z", "BLACK", 100, "T"),
]
FILE_B = [
    ticket(6, "B", "AAA", "PAS", "02/01/2015", "0800A", 21, "sc", "GREEN", 100, "X"),
    ticket(7, "B", "DDD", "PAS", "02/02/2015", "0800A", 21, "cleaning", "RED", 100, "X"),
]


@pytest.fixture()
def example(spark):
    raw = tickets(spark, FILE_A + FILE_B)
    lookup = checked_fines(fines(spark, [(21, 45.0), (12, 0.0)]))
    return raw, lookup


def _dim(wh, spec):
    return {tuple(r[k] for k in spec.key): r for r in wh.dimension(spec).collect()}


def _sizes(wh):
    return [wh.dimension(s).count() for s in (TIME, VEHICLE, VIOLATION, ISSUER)]


def test_two_file_example(spark, example):
    raw, lookup = example
    wh = w.new_warehouse(spark)
    w.apply_files(wh, raw, lookup, ["A"], seed=True)
    assert _sizes(wh) == [3, 3, 3, 2]
    assert _dim(wh, VEHICLE)[("AAA", "PAS")].vehicle_color == "BLUE"
    assert _dim(wh, VIOLATION)[(21, 1)].violation_description is None
    facts = wh.facts().collect()
    assert sorted(f.summons_number for f in facts) == [1, 2, 3]
    assert sum(Decimal(str(f.fine_amount)) for f in facts if f.fine_amount is not None) == Decimal("90")
    rejects = {r.summons_number: r.reason for r in wh.tables.read("load_rejects").collect()}
    assert rejects == {4: "missing_key", 5: "bad_time"}
    keys_a = {k: r.vehicle_sk for k, r in _dim(wh, VEHICLE).items()}
    assert sorted(keys_a.values()) == [1, 2, 3]

    w.apply_files(wh, raw, lookup, ["B"])
    assert _sizes(wh) == [5, 4, 3, 2]
    vehicles = _dim(wh, VEHICLE)
    assert {k: vehicles[k].vehicle_sk for k in keys_a} == keys_a
    assert vehicles[("DDD", "PAS")].vehicle_sk == 4
    assert vehicles[("AAA", "PAS")].vehicle_color == "GREEN"
    assert _dim(wh, VIOLATION)[(21, 1)].violation_description == "sc"
    issuer = _dim(wh, ISSUER)[(100, 1)]
    assert (issuer.issuing_agency, issuer.issuer_command) == ("T", None)
    facts = wh.facts().collect()
    assert sorted(f.summons_number for f in facts) == [1, 2, 3, 6, 7]
    assert sum(Decimal(str(f.fine_amount)) for f in facts if f.fine_amount is not None) == Decimal("180")

    before = _snapshot(wh)
    w.apply_files(wh, raw, lookup, ["B"])
    assert _snapshot(wh) == before


def test_fact_keys_name_matching_members(spark, example):
    raw, lookup = example
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, ["A", "B"])
    own = {r["summons_number"]: r for r in FILE_A + FILE_B}
    found = facts_with_members(wh).collect()
    assert len(found) == wh.facts().count()
    for r in found:
        ticket = own[r.summons_number]
        assert all(r[k] == ticket[k] for spec in (VEHICLE, VIOLATION, ISSUER) for k in spec.key)
        day, minute = ticket["issue_date"], ticket["violation_time"][:4]
        assert r.event_time.strftime("%m/%d/%Y%H%M") == day + minute


@pytest.fixture(scope="module")
def odd_inputs(spark, odd):
    raw = read_tickets(spark, odd)
    files = w.source_files(raw)[:6]
    return raw.where(F.col("source_file").isin(files)), checked_fines(read_fines(spark, odd)), files


def _snapshot(wh):
    return {n: sorted(map(tuple, wh.tables.read(n).collect()), key=str) for n in WAREHOUSE_TABLES}


def test_one_at_a_time_equals_one_run(spark, odd_inputs):
    raw, lookup, files = odd_inputs
    one, run = w.new_warehouse(spark), w.new_warehouse(spark)
    w.run_incremental(one, raw, lookup, files, one_at_a_time=True)
    w.run_incremental(run, raw, lookup, files)
    assert _snapshot(one) == _snapshot(run)


def test_replay_and_resume_change_nothing(spark, odd_inputs):
    raw, lookup, files = odd_inputs
    plain = w.new_warehouse(spark)
    w.run_incremental(plain, raw, lookup, files, one_at_a_time=True)
    expected = _snapshot(plain)
    w.apply_files(plain, raw, lookup, files[-1:])
    assert _snapshot(plain) == expected

    resumed = w.new_warehouse(spark)
    for stop in ({files[2]: "after_dimensions"}, {files[4]: "during_facts"}):
        with pytest.raises(w.LoadInterrupted):
            w.run_incremental(resumed, raw, lookup, files, stops=stop)
    w.run_incremental(resumed, raw, lookup, files, one_at_a_time=True)
    assert _snapshot(resumed) == expected


def test_reconciliation_law(spark, odd_inputs):
    raw, lookup, files = odd_inputs
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, files)
    audit = wh.tables.read("load_audit").collect()
    assert sorted(a.source_file for a in audit) == files
    for a in audit:
        assert a.distinct_rows == a.bad_time + a.missing_key + a.already_stored + a.facts_added
    assert sum(a.facts_added for a in audit) == wh.facts().count()
    distinct_summons = wh.facts().select("summons_number").distinct().count()
    per_file = wh.facts().groupBy("summons_number").agg(F.count(F.lit(1)).alias("n"))
    assert per_file.count() == distinct_summons


def test_dimensions_merged_alone_equal_the_load(spark, odd_inputs, tmp_path):
    raw, lookup, files = odd_inputs
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, files)
    raw.write.parquet(f"{tmp_path}/parking_tickets.parquet")
    merges = {VEHICLE: batches.merge_vehicle, VIOLATION: batches.merge_violation, ISSUER: batches.merge_issuer, TIME: batches.merge_time}
    for spec, merge in merges.items():
        alone = merge(spark, str(tmp_path)).collect()
        assert sorted(map(tuple, alone), key=str) == sorted(map(tuple, wh.dimension(spec).collect()), key=str)


def test_compaction_keeps_rows_and_keys(spark, example):
    raw, lookup = example
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, ["A", "B"], one_at_a_time=True)
    before = _snapshot(wh)
    files = len(wh.dimension(TIME).inputFiles())
    wh.compact("fact_tickets")
    wh.compact("dim_time_tbl")
    assert len(wh.dimension(TIME).inputFiles()) < files
    assert _snapshot(wh) == before
    assert wh.applied_files() == ["A", "B"]


def test_key_audit_finds_nothing_after_loads(spark, odd_inputs):
    raw, lookup, files = odd_inputs
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, files)
    w.apply_files(wh, raw, lookup, files[-1:])
    audit = {r.rule: r.violations for r in w.key_audit(wh).collect()}
    assert len(audit) == 12 and set(audit.values()) == {0}


def test_dropped_declarations_lose_no_rows(spark, odd_inputs):
    raw, lookup, files = odd_inputs
    wh = w.new_warehouse(spark)
    w.run_incremental(wh, raw, lookup, files)
    before, parts = _snapshot(wh), {(r.table_name, r.year, r.month): r.row_count for r in partition_rows(wh).collect()}
    for table in WAREHOUSE_TABLES:
        assert sum(n for (name, *_), n in parts.items() if name == table) == len(before[table])
    wh.tables.drop_declarations()
    assert not spark.catalog.tableExists(wh.tables.name("fact_tickets"))
    # Another job opens the same warehouse and goes on where this one ended.
    other = w.TicketWarehouse(spark, wh.tables.root)
    assert _snapshot(other) == before
    w.run_incremental(other, raw, lookup, files)
    assert _snapshot(other) == before


# Made-up tickets of one vehicle and officer, as they land: the first file's red and late rows must not come back.
DELIVERED = [
    (1, "A", "2025-01-07", "RED", "S1"), (2, "B", "2025-01-14", "BLUE", "S2"), (3, "A", "2025-01-15", "GREY", "S3"),
    (1, "B", "2025-01-16", "WHITE", "S4"), (4, "B", "2025-01-16", "BLACK", "S5"),
]


@pytest.mark.parametrize("one_at_a_time", [True, False])
def test_late_rows_add_tickets_and_leave_newer_attributes(spark, one_at_a_time):
    rows = [
        {**ticket(n, file, "AAA", "PAS", "01/02/2015", f"010{n}A", 21, "x", color, 100, "T"), "issuer_squad": squad,
         "loaded_at": datetime.fromisoformat(f"{day} 10:00:00")}
        for n, file, day, color, squad in DELIVERED
    ]
    raw, lookup = tickets(spark, rows), checked_fines(fines(spark, [(21, 45.0)]))
    wh = w.new_warehouse(spark)
    late = F.to_date("loaded_at") >= "2025-01-15"
    w.run_loads(wh, by_delivery(raw.where(~late)), lookup, one_at_a_time=one_at_a_time)
    keys = {r.plate_id: r.vehicle_sk for r in wh.dimension(VEHICLE).collect()}
    w.run_loads(wh, by_delivery(raw.where(late & (F.col("source_file") == "A"))), lookup, one_at_a_time=one_at_a_time)
    assert {(r.vehicle_color, r.issuer_squad) for r in facts_with_members(wh).collect()} == {("BLUE", "S2")}
    for _ in range(2):
        w.run_loads(wh, by_delivery(raw), lookup, one_at_a_time=one_at_a_time)
        found = facts_with_members(wh).collect()
        assert sorted(r.summons_number for r in found) == [1, 2, 3, 4]
        assert {(r.vehicle_color, r.issuer_squad) for r in found} == {("BLACK", "S5")}
    assert {r.plate_id: r.vehicle_sk for r in wh.dimension(VEHICLE).collect()} == keys


def test_reports_use_the_fines_of_now(spark, tmp_path):
    # A made-up ticket; the schedule keeps its size and time when its amount changes.
    row = {"summons_number": 1, "source_file": "A", "issue_date": "07/01/2025", "violation_time": "0900A", "violation_code": 21,
           "plate_id": "P", "plate_type": "PAS", "violation_precinct": 1, "issuer_precinct": 1, "issuer_code": 1}
    tickets(spark, [row]).write.parquet(f"{tmp_path}/parking_tickets.parquet")
    totals = []
    for amount in (45.0, 65.0):
        pq.write_table(pa.table({"code": pa.array([21], pa.int32()), "fine_amount": [amount]}), tmp_path / "fine_schedule.parquet")
        os.utime(tmp_path / "fine_schedule.parquet", (0, 0))
        totals.append(float(total_fines(spark, str(tmp_path)).first()["total_fines"]))
    assert totals == [45.0, 65.0]


def test_tickets_and_members_stay_where_few_others_meet_them(spark, small, monkeypatch):
    plans = []

    def watched(build):
        def run(*args):
            found = build(*args)
            plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (found if isinstance(found, tuple) else [found]))
            return found
        return run

    monkeypatch.setattr(star, "resolve_facts", watched(star.resolve_facts))
    monkeypatch.setattr(w, "merge_batches", watched(w.merge_batches))
    # As with large tables, none is small enough for Spark to choose this by itself.
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star.fact_tickets(spark, small)
        w.initial_load(spark, small)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(plans) == 9 and not any("SortMergeJoin" in plan for plan in plans)
