"""One-load dimensions and facts against SQL with keys set aside; estimates against exact answers."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ticketyard.operators.dimensions import ISSUER, TIME, VEHICLE, VIOLATION
from ticketyard.plans import estimates, payments, star
from ticketyard.plans.common import FACT_ROWS_SQL, STAGED_TICKETS_SQL, pick_sql, staged

PICKS = {
    VEHICLE.name: (star.dim_vehicle, VEHICLE, "event_time DESC"),
    VIOLATION.name: (star.dim_violation, VIOLATION, "COALESCE(-length(violation_description), 1) DESC"),
    ISSUER.name: (star.dim_issuer, ISSUER, "event_time DESC"),
}


def _duck(data_dir):
    con = duckdb.connect()
    for t in ("parking_tickets", "fine_schedule", "fine_payments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(rows):
    def n(v):
        if isinstance(v, decimal.Decimal):
            return float(v)
        return v
    return sorted((tuple(n(v) for v in r) for r in rows), key=str)


@pytest.mark.parametrize("name", sorted(PICKS))
def test_dimension_members_and_dense_keys(spark, small, name):
    job, spec, order = PICKS[name]
    dim = job(spark, small)
    cols = [c for c in spec.stored_columns if c != spec.sk]
    want = _duck(small).execute(pick_sql(STAGED_TICKETS_SQL, ", ".join(spec.key), order, ", ".join(cols))).fetchall()
    assert _norm(dim.select(*cols).collect()) == _norm(want)
    keys = sorted(r[0] for r in dim.select(spec.sk).collect())
    assert keys == list(range(1, len(keys) + 1))


def test_time_dimension(spark, small):
    dim = star.dim_time(spark, small)
    want = _duck(small).execute(
        f"SELECT DISTINCT event_time, dayname(event_time), CAST(weekofyear(event_time) AS INTEGER), "
        f"CAST(hour(event_time) AS INTEGER), CAST(day(event_time) AS INTEGER), CAST(quarter(event_time) AS INTEGER), "
        f"CAST(month(event_time) AS INTEGER), CAST(year(event_time) AS INTEGER) FROM ({STAGED_TICKETS_SQL}) s"
    ).fetchall()
    assert _norm(dim.drop("time_sk").collect()) == _norm(want)
    assert sorted(r[0] for r in dim.select("time_sk").collect()) == list(range(1, len(want) + 1))


def test_facts_point_at_matching_members(spark, small):
    facts = star.fact_tickets(spark, small)
    detail = [c for c in facts.columns if not c.endswith("_sk")]
    want = _duck(small).execute(f"SELECT {', '.join(detail)} FROM ({FACT_ROWS_SQL}) f").fetchall()
    assert _norm(facts.select(*detail).collect()) == _norm(want)
    vehicles = star.dim_vehicle(spark, small).select("vehicle_sk", F.col("plate_id").alias("member_plate"))
    joined = facts.join(vehicles, "vehicle_sk")
    assert joined.where(F.col("plate_id") == F.col("member_plate")).count() == facts.count()


def test_approx_distinct_within_five_percent(spark, small):
    st = staged(spark, small)
    exact = {(r[0], r[1]): r[2] for r in st.groupBy("year", "month").agg(F.count_distinct("plate_id")).collect()}
    est = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_plates_by_month(spark, small).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_lag_quantiles_within_rank_error(spark, small):
    lags = payments.payment_lags(spark, small).collect()
    by_agency = {}
    for r in lags:
        by_agency.setdefault(r.issuing_agency, []).append(r.lag)
    for r in payments.approx_payment_lag_quantiles(spark, small).collect():
        values = sorted(by_agency[r.issuing_agency])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = values[max(math.ceil((q - 0.01) * len(values)), 1) - 1]
            hi = values[min(math.ceil((q + 0.01) * len(values)), len(values)) - 1]
            assert lo <= est <= hi


def test_heavy_hitters_bounds(spark, small):
    st = staged(spark, small)
    n = st.count()
    exact = {r[0]: r[1] for r in st.where(F.col("plate_id").isNotNull()).groupBy("plate_id").count().collect()}
    got = {r.plate_id: r.estimated_tickets for r in estimates.heavy_hitter_plates(spark, small).collect()}
    assert {p for p, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert not {p for p, c in exact.items() if c < 0.004 * n} & set(got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_paid_ticket_model_ranks_held_out_tickets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = estimates.payment_propensity_model(spark, data_dir)
    labels = estimates.paid_ticket_features(spark, data_dir).select("summons_number", "label")
    scored = scores.join(labels, "summons_number")
    assert scored.count() == scores.count() == scores.select("summons_number").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_paid_ticket_model_reads_its_features_from_one_stored_copy(spark, small):
    files = estimates.payment_propensity_model(spark, small).inputFiles()
    assert files and all("paid-ticket-features" in f for f in files)
