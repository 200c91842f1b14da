from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import fines, tickets
from ticketyard.operators.picking import pick_per_key
from ticketyard.operators.staging import checked_fines, dedup_ticket_rows, enrich_fines, reject_tickets, stage_tickets, timed_tickets
from ticketyard.functions.money import sum_cents

# Made-up ticket fields shared by the rows of these tests.
BASE = {"issue_date": "07/01/2025", "violation_time": "0930A", "plate_type": "PAS", "violation_precinct": 1,
        "issuer_code": 5, "issuer_precinct": 1, "source_file": "f1", "violation_code": 21}


def row(**kw):
    r = dict(BASE)
    r.update(kw)
    return r


def test_stage_dedups_whole_rows_and_keeps_versions(spark):
    raw = tickets(spark, [
        row(summons_number=1, plate_id="A"),
        row(summons_number=1, plate_id="A", source_file="f2"),  # resent in a later file: same ticket
        row(summons_number=1, plate_id="A", vehicle_color="GY"),  # changed version: stays
        row(summons_number=2, plate_id="B", violation_time="2575P"),  # unreadable time: dropped
        row(summons_number=3, plate_id="abc1234 "),  # text kept exactly
    ])
    staged = stage_tickets(raw, checked_fines(fines(spark, [(21, 45.0)])))
    rows = staged.orderBy("summons_number", "vehicle_color").collect()
    assert [r.summons_number for r in rows] == [1, 1, 3]
    assert rows[-1].plate_id == "abc1234 "
    assert all(r.fine_amount == 45.0 and r.year == 2025 and r.month == 7 for r in rows)


def test_fines_null_and_zero_stay_distinct(spark):
    raw = tickets(spark, [row(summons_number=1, violation_code=12), row(summons_number=2, violation_code=15),
                          row(summons_number=3, violation_code=None), row(summons_number=3, violation_code=None)])
    lookup = checked_fines(fines(spark, [(12, 0.0), (21, 45.0)]))
    got = {r.summons_number: r.fine_amount for r in enrich_fines(raw, lookup).collect()}
    assert got == {1: 0.0, 2: None, 3: None}
    assert enrich_fines(raw, lookup).count() == 4
    totals = stage_tickets(raw, lookup).agg(F.count("fine_amount"), sum_cents("fine_amount")).first()
    assert totals[0] == 1 and totals[1] == Decimal("0.00")


def test_duplicate_fine_codes_are_refused(spark):
    import pytest

    from ticketyard.operators.staging import LookupError_

    with pytest.raises(LookupError_):
        checked_fines(fines(spark, [(1, 5.0), (1, 6.0)]))


def test_whole_rows_are_compared_after_the_shuffle_only(spark):
    raw = tickets(spark, [row(summons_number=1), row(summons_number=1), row(summons_number=2)])
    for df, n in ((timed_tickets(raw), 2), (timed_tickets(raw, ["source_file"]), 2), (dedup_ticket_rows(raw), 2)):
        *_, before_shuffle = df._jdf.queryExecution().executedPlan().toString().split("Exchange")
        assert "Aggregate" not in before_shuffle
        assert df.count() == n


def test_dedup_counts_copies_and_first_file(spark):
    raw = tickets(spark, [row(summons_number=1, source_file="f3"), row(summons_number=1, source_file="f2"),
                          row(summons_number=1, source_file="f2")])
    r = dedup_ticket_rows(raw).first()
    assert (r.copies, r.first_file) == (3, "f2")


def test_rejects_give_reasons_and_blank_is_not_null(spark):
    raw = tickets(spark, [
        row(summons_number=1, plate_id=None),
        row(summons_number=2, plate_id="", violation_time=None),
        row(summons_number=3, plate_id=""),  # empty text is not NULL: a fact
        row(summons_number=4, plate_id="X", issuer_precinct=None),
    ])
    got = {r.summons_number: r.reason for r in reject_tickets(raw).collect()}
    assert got == {1: "missing_key", 2: "bad_time", 4: "missing_key"}


def test_pick_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, 10, "a"), ("k", 1, 10, None), ("k", 1, 9, "z"), (None, 0, 1, "n"), (None, 0, 2, "m")],
        "k string, r int, summons_number long, v string",
    )
    got = {r.k: r.v for r in pick_per_key(df, ["k"], [F.col("r")], ["v"], tiebreak=("summons_number", "v")).collect()}
    assert got == {"k": "a", None: "m"}
