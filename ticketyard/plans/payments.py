"""The payment ledger against the tickets: cleaning, quarantine, balances, recovery and payment lags.

Tickets are summons numbers with their current version. Payments are ledger rows with exact repeats kept once.
Payments are aggregated per summons before they meet the tickets, so every join is one row per summons on
the payment side and skew in the ledger never reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.money import cents, sum_cents
from ticketyard.functions.timeparse import event_time
from ticketyard.plans.common import EVENT_TIME_SQL, fines_lookup
from ticketyard.plans.profiling import CURRENT_VERSIONS_SQL, current_versions
from ticketyard.schema import MONEY, PAYMENT_FIELDS
from ticketyard.sources.tables import read_payments, read_tickets


def clean_payments(payments: DataFrame) -> DataFrame:
    """Ledger rows with records delivered twice kept once; nothing else changes."""
    return payments.select(*PAYMENT_FIELDS).distinct()


def payments_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment: the ledger with exact repeats removed."""
    return clean_payments(read_payments(spark, data_dir))


PAYMENTS_DEDUP_SQL = "SELECT DISTINCT payment_id, summons_number, paid_at, amount_paid, payment_channel FROM fine_payments"


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no summons number, or one that matches no ticket row at all."""
    pays = clean_payments(read_payments(spark, data_dir))
    tickets = read_tickets(spark, data_dir).select("summons_number").distinct()
    no_summons = pays.where(F.col("summons_number").isNull()).withColumn("reason", F.lit("no_summons"))
    unknown = (
        pays.where(F.col("summons_number").isNotNull())
        .join(tickets, "summons_number", "left_anti")
        .withColumn("reason", F.lit("unknown_summons"))
    )
    return no_summons.unionByName(unknown).select("payment_id", "summons_number", "amount_paid", "reason")


UNMATCHED_PAYMENTS_SQL = f"""
SELECT payment_id, summons_number, amount_paid,
       CASE WHEN summons_number IS NULL THEN 'no_summons' ELSE 'unknown_summons' END AS reason
FROM ({PAYMENTS_DEDUP_SQL}) p
WHERE summons_number IS NULL OR summons_number NOT IN (SELECT summons_number FROM parking_tickets)
"""


def payments_per_ticket(payments: DataFrame) -> DataFrame:
    """Per summons: distinct payments and their net amount in exact cents."""
    return (
        clean_payments(payments)
        .where(F.col("summons_number").isNotNull())
        .groupBy("summons_number")
        .agg(F.count(F.lit(1)).alias("payments"), sum_cents("amount_paid").alias("paid"))
    )


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summons with its current version's fields, fine due, payments, net paid and balance."""
    cur = current_versions(read_tickets(spark, data_dir), fines_lookup(spark, data_dir))
    per_ticket = payments_per_ticket(read_payments(spark, data_dir))
    joined = cur.join(per_ticket, "summons_number", "left")
    fine_due = cents("fine_amount")
    paid = F.coalesce(F.col("paid"), F.lit(0).cast(MONEY))
    return joined.select(
        "*",
        fine_due.alias("fine_due"),
        F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("n_payments"),
        paid.alias("paid_net"),
        (fine_due - paid).cast(MONEY).alias("balance"),
    )


def ticket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per summons: fine due, distinct payments, net paid (refunds negative) and the balance left."""
    b = balances(spark, data_dir)
    return b.select("summons_number", "fine_due", F.col("n_payments").alias("payments"), F.col("paid_net").alias("paid"),
                    "balance")


_PAID_SQL = f"""
SELECT summons_number, COUNT(*) AS payments, CAST(SUM(CAST(amount_paid AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS paid
FROM ({PAYMENTS_DEDUP_SQL}) p WHERE summons_number IS NOT NULL GROUP BY 1
"""

# Every summons with its current version, fine due, payments, net paid and balance.
BALANCES_SQL = f"""
SELECT c.*, CAST(c.fine_amount AS DECIMAL(18,2)) AS fine_due, COALESCE(p.payments, 0) AS n_payments,
       COALESCE(p.paid, CAST(0 AS DECIMAL(18,2))) AS paid_net,
       CAST(CAST(c.fine_amount AS DECIMAL(18,2)) - COALESCE(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM ({CURRENT_VERSIONS_SQL}) c LEFT JOIN ({_PAID_SQL}) p ON c.summons_number = p.summons_number
"""

TICKET_BALANCE_SQL = f"""
SELECT summons_number, fine_due, n_payments AS payments, paid_net AS paid, balance FROM ({BALANCES_SQL}) b
"""


def _recovery(df: DataFrame, *group) -> DataFrame:
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("fine_due"), F.lit(0)).cast(MONEY).alias("fines_issued"),
        F.coalesce(F.sum("paid_net"), F.lit(0)).cast(MONEY).alias("paid"),
    )
    pct = F.when(F.col("fines_issued") != 0, 100.0 * F.col("paid").cast("double") / F.col("fines_issued").cast("double"))
    return agg.select(*group, "tickets", "fines_issued", "paid", pct.cast("double").alias("recovery_pct"))


def fines_recovered_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issuing agency of the current version: tickets, fines issued, net paid and the recovery rate."""
    return _recovery(balances(spark, data_dir), "issuing_agency")


def recovery_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year, month) of the current version's event time (NULL when unreadable): issued and recovered."""
    b = balances(spark, data_dir).withColumn("_t", event_time())
    b = b.withColumn("year", F.year("_t")).withColumn("month", F.month("_t"))
    return _recovery(b, "year", "month")


_RECOVERY_SQL = """COUNT(*) AS tickets, CAST(COALESCE(SUM(fine_due), 0) AS DECIMAL(18,2)) AS fines_issued,
       CAST(COALESCE(SUM(paid_net), 0) AS DECIMAL(18,2)) AS paid,
       CASE WHEN COALESCE(SUM(fine_due), 0) <> 0
            THEN 100.0 * CAST(COALESCE(SUM(paid_net), 0) AS DOUBLE) / CAST(SUM(fine_due) AS DOUBLE) END AS recovery_pct"""

FINES_RECOVERED_BY_AGENCY_SQL = f"SELECT issuing_agency, {_RECOVERY_SQL} FROM ({BALANCES_SQL}) b GROUP BY 1"

RECOVERY_BY_ISSUE_MONTH_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, {_RECOVERY_SQL}
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM ({BALANCES_SQL}) b0) b GROUP BY 1, 2
"""


def scofflaw_plates(spark: SparkSession, data_dir: str, min_open: int = 3) -> DataFrame:
    """Plates of the current versions with at least `min_open` tickets whose balance is above zero."""
    b = balances(spark, data_dir).where((F.col("balance") > 0) & F.col("plate_id").isNotNull())
    return (
        b.groupBy("plate_id")
        .agg(F.count(F.lit(1)).alias("open_tickets"), F.sum("balance").cast(MONEY).alias("open_balance"))
        .where(F.col("open_tickets") >= min_open)
    )


SCOFFLAW_PLATES_SQL = f"""
SELECT plate_id, COUNT(*) AS open_tickets, CAST(SUM(balance) AS DECIMAL(18,2)) AS open_balance
FROM ({BALANCES_SQL}) b WHERE balance > 0 AND plate_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 3
"""


def payment_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid ticket with a readable event time: its current agency and the days from issue to first payment."""
    cur = current_versions(read_tickets(spark, data_dir), fines_lookup(spark, data_dir))
    issued = cur.select("summons_number", "issuing_agency", event_time().alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    first_paid = (
        clean_payments(read_payments(spark, data_dir))
        .where((F.col("amount_paid") > 0) & F.col("summons_number").isNotNull())
        .groupBy("summons_number")
        .agg(F.min("paid_at").alias("first_paid"))
    )
    return issued.join(first_paid, "summons_number", "inner").select(
        "issuing_agency", F.datediff(F.to_date("first_paid"), F.to_date("event_time")).alias("lag")
    )


def payment_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: paid tickets and the exact nearest-rank median and 90th percentile of days to payment.

    `percentile_disc` keeps a count per distinct lag value, so memory follows the range of lags, not the rows.
    """
    lags = payment_lags(spark, data_dir)
    return lags.groupBy("issuing_agency").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag)").cast("int").alias("p90"),
    )


_LAGS_SQL = f"""
SELECT c.issuing_agency, CAST(CAST(p.first_paid AS DATE) - CAST(c.t AS DATE) AS INTEGER) AS lag
FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM ({CURRENT_VERSIONS_SQL}) c0) c
JOIN (SELECT summons_number, MIN(paid_at) AS first_paid FROM ({PAYMENTS_DEDUP_SQL}) p0
      WHERE amount_paid > 0 AND summons_number IS NOT NULL GROUP BY 1) p ON c.summons_number = p.summons_number
WHERE c.t IS NOT NULL
"""

PAYMENT_LAG_PERCENTILES_SQL = f"""
SELECT issuing_agency, COUNT(*) AS n,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS p50, CAST(quantile_disc(lag, 0.9) AS INTEGER) AS p90
FROM ({_LAGS_SQL}) l GROUP BY 1
"""


def approx_payment_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per agency: paid tickets and sketch estimates of the median and 90th percentile of days to payment.

    `percentile_approx` keeps a bounded summary per group (rank error about 1/accuracy) and merges partial
    summaries, so it is one pass in bounded memory.
    """
    lags = payment_lags(spark, data_dir)
    agg = lags.groupBy("issuing_agency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("issuing_agency", "n", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"))
