"""Each job against its SQL statement of the same result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from ticketyard.plans import (
    accounts, batches, deliveries, estimates, monthly, patterns, payments, profiling, reports, sightings, staging, star,
)

CASES = {
    "tickets_by_month": (reports.tickets_by_month, reports.TICKETS_BY_MONTH_SQL),
    "tickets_by_quarter": (reports.tickets_by_quarter, reports.TICKETS_BY_QUARTER_SQL),
    "tickets_by_iso_week": (reports.tickets_by_iso_week, reports.TICKETS_BY_ISO_WEEK_SQL),
    "tickets_by_weekday": (reports.tickets_by_weekday, reports.TICKETS_BY_WEEKDAY_SQL),
    "tickets_by_hour": (reports.tickets_by_hour, reports.TICKETS_BY_HOUR_SQL),
    "tickets_by_officer": (reports.tickets_by_officer, reports.TICKETS_BY_OFFICER_SQL),
    "tickets_by_body_type": (reports.tickets_by_body_type, reports.TICKETS_BY_BODY_TYPE_SQL),
    "fines_by_agency": (reports.fines_by_agency, reports.FINES_BY_AGENCY_SQL),
    "total_fines": (reports.total_fines, reports.TOTAL_FINES_SQL),
    "monthly_fines_staged": (reports.monthly_fines_staged, reports.MONTHLY_FINES_STAGED_SQL),
    "top_plates_by_tickets": (reports.top_plates_by_tickets, reports.TOP_PLATES_BY_TICKETS_SQL),
    "top_violation_codes_by_fines": (reports.top_violation_codes_by_fines, reports.TOP_VIOLATION_CODES_BY_FINES_SQL),
    "precinct_month_rollup": (reports.precinct_month_rollup, reports.PRECINCT_MONTH_ROLLUP_SQL),
    "state_plate_type_cube": (reports.state_plate_type_cube, reports.STATE_PLATE_TYPE_CUBE_SQL),
    "issuer_rank_in_precinct": (reports.issuer_rank_in_precinct, reports.ISSUER_RANK_IN_PRECINCT_SQL),
    "daily_fines_running_total": (reports.daily_fines_running_total, reports.DAILY_FINES_RUNNING_TOTAL_SQL),
    "month_over_month_change": (reports.month_over_month_change, reports.MONTH_OVER_MONTH_CHANGE_SQL),
    "street_hotspots": (reports.street_hotspots, reports.STREET_HOTSPOTS_SQL),
    "hourly_profile_by_code": (reports.hourly_profile_by_code, reports.HOURLY_PROFILE_BY_CODE_SQL),
    "stage_tickets": (staging.stage_tickets, staging.STAGE_TICKETS_SQL),
    "enrich_fines": (staging.enrich_fines, staging.ENRICH_FINES_SQL),
    "dedup_ticket_rows": (staging.dedup_ticket_rows, staging.DEDUP_TICKET_ROWS_SQL),
    "event_time_meridiem": (staging.event_time_meridiem, staging.EVENT_TIME_MERIDIEM_SQL),
    "latest_ticket": (staging.latest_ticket, staging.LATEST_TICKET_SQL),
    "vehicle_latest_by_date_text": (staging.vehicle_latest_by_date_text, staging.VEHICLE_LATEST_BY_DATE_TEXT_SQL),
    "surrogate_keys_by_natural_order": (
        staging.surrogate_keys_by_natural_order, staging.SURROGATE_KEYS_BY_NATURAL_ORDER_SQL),
    "reject_tickets": (star.reject_tickets, star.REJECT_TICKETS_SQL),
    "batch_vehicle_members": (batches.batch_vehicle_members, batches.BATCH_VEHICLE_MEMBERS_SQL),
    "unseen_vehicles": (batches.unseen_vehicles, batches.UNSEEN_VEHICLES_SQL),
    "unseen_timestamps": (batches.unseen_timestamps, batches.UNSEEN_TIMESTAMPS_SQL),
    "vehicle_history_scd2": (batches.vehicle_history_scd2, batches.VEHICLE_HISTORY_SCD2_SQL),
    "current_ticket_version": (profiling.current_ticket_version, profiling.CURRENT_TICKET_VERSION_SQL),
    "duplicate_summons_report": (profiling.duplicate_summons_report, profiling.DUPLICATE_SUMMONS_REPORT_SQL),
    "column_null_profile": (profiling.column_null_profile, profiling.COLUMN_NULL_PROFILE_SQL),
    "late_arrivals": (profiling.late_arrivals, profiling.LATE_ARRIVALS_SQL),
    "invalid_time_report": (profiling.invalid_time_report, profiling.INVALID_TIME_REPORT_SQL),
    "payments_dedup": (payments.payments_dedup, payments.PAYMENTS_DEDUP_SQL),
    "unmatched_payments": (payments.unmatched_payments, payments.UNMATCHED_PAYMENTS_SQL),
    "ticket_balance": (payments.ticket_balance, payments.TICKET_BALANCE_SQL),
    "fines_recovered_by_agency": (payments.fines_recovered_by_agency, payments.FINES_RECOVERED_BY_AGENCY_SQL),
    "recovery_by_issue_month": (payments.recovery_by_issue_month, payments.RECOVERY_BY_ISSUE_MONTH_SQL),
    "scofflaw_plates": (payments.scofflaw_plates, payments.SCOFFLAW_PLATES_SQL),
    "payment_lag_percentiles": (payments.payment_lag_percentiles, payments.PAYMENT_LAG_PERCENTILES_SQL),
    "load_late_deliveries": (deliveries.load_late_deliveries, deliveries.LATE_DELIVERIES_SQL),
    "cloned_plate_sightings": (sightings.cloned_plate_sightings, sightings.CLONED_PLATE_SIGHTINGS_SQL),
    "price_facts_by_issue_date": (accounts.price_facts_by_issue_date, accounts.PRICE_FACTS_BY_ISSUE_DATE_SQL),
    "settle_ticket_accounts": (accounts.settle_ticket_accounts, accounts.SETTLE_TICKET_ACCOUNTS_SQL),
    "receivables_aging": (accounts.receivables_aging, accounts.RECEIVABLES_AGING_SQL),
    "tickets_with_vehicle_as_of": (patterns.tickets_with_vehicle_as_of, patterns.TICKETS_WITH_VEHICLE_AS_OF_SQL),
    "maintained_monthly_totals": (monthly.maintained_monthly_totals, monthly.MAINTAINED_MONTHLY_TOTALS_SQL),
    "issuer_anomaly_days": (estimates.issuer_anomaly_days, estimates.ISSUER_ANOMALY_DAYS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _duck(data_dir: str):
    con = duckdb.connect()
    for t in ("parking_tickets", "fine_schedule", "fine_payments", "fine_changes", "payment_notices", "ticket_hearings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small, name):
    job, sql = CASES[name]
    df = job(spark, small)
    res = _duck(small).execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _sorted(df.collect()) == _sorted(res.fetchall())


@pytest.mark.parametrize("name", ["stage_tickets", "reject_tickets", "current_ticket_version", "ticket_balance",
                                  "vehicle_history_scd2", "street_hotspots", "column_null_profile",
                                  "load_late_deliveries", "price_facts_by_issue_date", "settle_ticket_accounts",
                                  "receivables_aging", "tickets_with_vehicle_as_of", "maintained_monthly_totals"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert _sorted(job(spark, odd).collect()) == _sorted(_duck(odd).execute(sql).fetchall())
