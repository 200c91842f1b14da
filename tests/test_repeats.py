from pyspark.sql import functions as F

from tests.conftest import tickets
from ticketyard.operators.picking import pick_per_key
from ticketyard.operators.repeats import distinct_rows, row_digest, split_repeats
from ticketyard.plans.warehouse import by_file, prepare_loads
from ticketyard.schema import TICKET_FIELDS

# Made-up ticket fields shared by the rows of these tests.
BASE = {"issue_date": "07/01/2025", "violation_time": "0930A", "plate_type": "PAS", "violation_precinct": 1, "plate_id": "A",
        "issuer_code": 5, "issuer_precinct": 1, "source_file": "f1", "violation_code": 21}


def test_only_rows_that_may_repeat_are_shuffled_whole(spark):
    raw = tickets(spark, [{**BASE, "summons_number": n} for n in (1, 2, 3, 3)])
    once, repeated = split_repeats(raw, TICKET_FIELDS)
    assert sorted(r.summons_number for r in once.collect()) == [1, 2]
    assert [r.summons_number for r in repeated.collect()] == [3, 3]
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_hash_stay_apart(spark):
    # The hash skips NULLs, so these two different rows have the same one.
    df = spark.createDataFrame([("x", None), (None, "x"), (None, "x")], "a string, b string")
    assert split_repeats(df, ["a", "b"])[0].isEmpty()
    assert sorted(distinct_rows(df, ["a", "b"]).collect(), key=str) == sorted([("x", None), (None, "x")], key=str)
    assert df.select(row_digest(["a", "b"])).distinct().count() == 2


def test_more_recurring_hashes_than_a_task_may_get(spark):
    df = spark.range(20).select((F.col("id") % 12).alias("k"))
    once, repeated = split_repeats(df, ["k"], most=2)
    assert (once.count(), repeated.count()) == (4, 16)


def test_versions_of_a_summons_are_picked_by_all_fields(spark):
    rows = [("k", 5, 1, "b", "old"), ("k", 5, 1, "c", "new"), ("k", 5, 0, "z", "less"), ("k", 4, 9, "z", "early")]
    df = spark.createDataFrame(rows, "k string, r int, summons_number long, x string, v string")
    assert [tuple(r) for r in pick_per_key(df, ["k"], [F.col("r")], ["v"], ("summons_number", "x")).collect()] == [("k", "new")]


def test_first_loads_of_resent_and_stored_summonses(spark):
    sent = [(1, "f1"), (1, "f2"), (2, "f2"), (3, "f1"), (3, "f3")]
    raw = by_file(tickets(spark, [{**BASE, "summons_number": n, "source_file": f} for n, f in sent]))
    known = spark.createDataFrame([(3,), (9,)], "summons_number long")
    got = {(r.summons_number, r.load_label): r.first_load for r in prepare_loads(raw, known).tickets.collect()}
    assert got == {(1, "f1"): "f1", (1, "f2"): "f1", (2, "f2"): "f2", (3, "f1"): None, (3, "f3"): None}
