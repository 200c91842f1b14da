"""Ticket accounts over time: fines as they were when tickets were issued, settled accounts, and what stays unpaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketyard.functions.money import cents, sum_cents
from ticketyard.functions.timeparse import event_time
from ticketyard.operators.asof import in_force
from ticketyard.operators.staging import MAX_BROADCAST_CODES
from ticketyard.plans.common import EVENT_TIME_SQL, FACT_ROWS_SQL, fact_rows
from ticketyard.plans.payments import BALANCES_SQL, PAYMENTS_DEDUP_SQL, balances, clean_payments
from ticketyard.plans.star import write_table
from ticketyard.plans.tables import schema_of
from ticketyard.schema import MONEY
from ticketyard.sources.tables import read_fine_changes, read_hearings, read_notices, read_payments


def with_fine_in_force(df: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    """`df` with the fine of its `violation_code` on the date of its `event_time` as column `name`."""
    dated = changes.select(F.col("code").alias("violation_code"), "effective_from", F.col("fine_amount").alias(name))
    return in_force(df, dated, ["violation_code"], "effective_from", F.to_date("event_time"), MAX_BROADCAST_CODES)


def price_facts_by_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the fine of the day of issue beside today's; stored by year and month like the fact table."""
    facts = fact_rows(spark, data_dir).select(
        "summons_number", "event_time", "violation_code", F.col("fine_amount").alias("old_fine"), "year", "month")
    priced = with_fine_in_force(facts, read_fine_changes(spark, data_dir), "fine_amount")
    schema = schema_of(["summons_number", "event_time", "violation_code"]).add("old_fine", T.DoubleType())
    for field in schema_of(["fine_amount", "year", "month"]):
        schema = schema.add(field)
    return write_table(spark, priced, "repriced_facts", schema, ("year", "month")).drop("year", "month")


def _fine_in_force_sql(code: str, time: str) -> str:
    return (f"(SELECT arg_max(c.fine_amount, c.effective_from) FROM fine_changes c "
            f"WHERE c.code = {code} AND c.effective_from <= CAST({time} AS DATE))")


PRICE_FACTS_BY_ISSUE_DATE_SQL = f"""
SELECT summons_number, event_time, violation_code, fine_amount AS old_fine,
       {_fine_in_force_sql("f.violation_code", "f.event_time")} AS fine_amount
FROM ({FACT_ROWS_SQL}) f
"""


def last_rulings(hearings: DataFrame) -> DataFrame:
    """Per ticket the outcome, in capitals, of its last hearing that had one, with the reduced fine."""
    decided = hearings.where("outcome is not null and summons_number is not null")
    last = F.max(F.struct("heard_at", "hearing_id", "outcome", "reduced_to")).alias("last")
    return decided.groupBy("summons_number").agg(last).select(
        "summons_number", F.upper(F.trim("last.outcome")).alias("ruling"), cents("last.reduced_to").alias("reduced_to"))


def settle_ticket_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticket what is due after hearings, what was paid, the latest due date and the account's status.

    Hearings, notices and payments are reduced to one row per ticket before they are joined. An account is overdue when
    its due date lies before the last day of the payment ledger.
    """
    payments = read_payments(spark, data_dir)
    today = payments.agg(F.to_date(F.max("paid_at")).alias("day")).first()["day"]
    tickets = balances(spark, data_dir).select(
        "summons_number", "violation_code", event_time().alias("event_time"), F.col("paid_net").alias("paid"))
    priced = with_fine_in_force(tickets, read_fine_changes(spark, data_dir), "in_force")
    due_dates = read_notices(spark, data_dir).groupBy("summons_number").agg(F.max("due_on").alias("due_on"))
    rows = priced.join(last_rulings(read_hearings(spark, data_dir)), "summons_number", "left").join(due_dates, "summons_number", "left")
    ruling = F.col("ruling")
    fine_due = (
        F.when(ruling == "DISMISSED", F.lit(0).cast(MONEY))
        .when(ruling == "REDUCED", F.coalesce("reduced_to", cents("in_force")))
        .otherwise(cents("in_force"))
    )
    rows = rows.withColumn("fine_due", fine_due).withColumn("balance", (F.col("fine_due") - F.col("paid")).cast(MONEY))
    status = (
        F.when(F.col("fine_due").isNull(), "unpriced")
        .when(F.col("balance") < 0, "refund")
        .when(ruling == "DISMISSED", "dismissed")
        .when(F.col("balance") == 0, "settled")
        .when(F.col("due_on") < F.lit(today), "overdue")
        .otherwise("open")
    )
    return rows.select("summons_number", "fine_due", "paid", "balance", "due_on", status.alias("status"))


SETTLE_TICKET_ACCOUNTS_SQL = f"""
WITH ruled AS (SELECT summons_number, upper(trim(outcome)) AS ruling, reduced_to FROM ticket_hearings WHERE outcome IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY heard_at DESC, hearing_id DESC) = 1),
noticed AS (SELECT summons_number, max(due_on) AS due_on FROM payment_notices GROUP BY 1),
tickets AS (SELECT summons_number, violation_code, paid_net AS paid, {EVENT_TIME_SQL} AS t FROM ({BALANCES_SQL}) b),
due AS (SELECT t.summons_number, paid, due_on, ruling, CAST(CASE WHEN ruling = 'DISMISSED' THEN 0
                    WHEN ruling = 'REDUCED' AND reduced_to IS NOT NULL THEN reduced_to
                    ELSE {_fine_in_force_sql("t.violation_code", "t.t")} END AS DECIMAL(18,2)) AS fine_due
        FROM tickets t LEFT JOIN ruled r ON r.summons_number = t.summons_number
        LEFT JOIN noticed n ON n.summons_number = t.summons_number)
SELECT summons_number, fine_due, paid, CAST(fine_due - paid AS DECIMAL(18,2)) AS balance, due_on,
       CASE WHEN fine_due IS NULL THEN 'unpriced' WHEN fine_due < paid THEN 'refund' WHEN ruling = 'DISMISSED' THEN 'dismissed'
            WHEN fine_due = paid THEN 'settled' WHEN due_on < (SELECT CAST(max(paid_at) AS DATE) FROM fine_payments) THEN 'overdue'
            ELSE 'open' END AS status
FROM due
"""


def _month_number(time: str) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and amounts outstanding at the end of each month of the payment ledger, by age of the ticket.

    A ticket meets its payments once, added up by month. It is then valued at each month's end inside the task and summed
    there, so only months and age bands are shuffled.
    """
    payments = clean_payments(read_payments(spark, data_dir))
    first, last = payments.agg(F.min(_month_number("paid_at")), F.max(_month_number("paid_at"))).first()
    by_month = payments.where("summons_number is not null").groupBy("summons_number", _month_number("paid_at").alias("m")).agg(
        sum_cents("amount_paid").alias("paid"))
    paid_until = by_month.groupBy("summons_number").agg(F.collect_list(F.struct("m", "paid")).alias("pays"))
    tickets = balances(spark, data_dir).select("summons_number", "fine_due", F.to_date(event_time()).alias("issued"))
    tickets = tickets.where("fine_due is not null and issued is not null").join(paid_until, "summons_number", "left")
    start = F.greatest(_month_number("issued"), F.lit(first))
    months = F.when(start <= F.lit(last), F.sequence(start, F.lit(last)))
    valued = tickets.select("*", F.explode(months).alias("month_end"))
    paid = F.aggregate(
        F.filter(F.coalesce("pays", F.array()), lambda p: p["m"] <= F.col("month_end")), F.lit(0).cast(MONEY),
        lambda total, p: (total + p["paid"]).cast(MONEY))
    year, month = F.floor(F.col("month_end") / 12).cast("int"), (F.col("month_end") % 12 + 1).cast("int")
    age = F.datediff(F.last_day(F.make_date(year, month, F.lit(1))), "issued")
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over 90")
    open_ = valued.select(year.alias("year"), month.alias("month"), band.alias("age_band"), (F.col("fine_due") - paid).alias("left"))
    return open_.where("left > 0").groupBy("year", "month", "age_band").agg(
        F.count(F.lit(1)).alias("tickets"), sum_cents("left").alias("outstanding"))


RECEIVABLES_AGING_SQL = f"""
WITH ends AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(paid_at)), date_trunc('month', max(paid_at)),
                                                          INTERVAL 1 MONTH)) AS DATE)) AS day FROM fine_payments),
tickets AS (SELECT summons_number, fine_due, CAST({EVENT_TIME_SQL} AS DATE) AS issued FROM ({BALANCES_SQL}) b),
valued AS (SELECT e.day, t.summons_number, e.day - issued AS age,
                  any_value(fine_due) - COALESCE(SUM(CAST(p.amount_paid AS DECIMAL(18,2))), 0) AS due
           FROM ends e JOIN tickets t ON t.issued <= e.day AND fine_due IS NOT NULL
           LEFT JOIN ({PAYMENTS_DEDUP_SQL}) p ON p.summons_number = t.summons_number AND CAST(p.paid_at AS DATE) <= e.day
           GROUP BY ALL)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over 90' END AS age_band,
       COUNT(*) AS tickets, CAST(SUM(due) AS DECIMAL(18,2)) AS outstanding
FROM valued WHERE due > 0 GROUP BY 1, 2, 3
"""
