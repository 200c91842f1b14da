"""Monthly totals kept up to date as weekly files and corrections arrive.

Two tables are kept. The history has each ticket's newest row of each file, reduced to its month and fine. The log has, for
each file, the months that it restated with their totals afterwards; a month's current totals are its newest row. A new file
is compared only with the history of its own tickets: the row before is taken out of its month, the new one put into its.

The log is written before the history. A run that stops in between is therefore seen as new again, and since the log already
names its file, the log is made anew from the whole history. The same happens when rows of an older file come late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketyard.functions.money import cents
from ticketyard.functions.timeparse import event_time
from ticketyard.operators.staging import has_complete_keys, with_fine
from ticketyard.plans.common import EVENT_TIME_SQL
from ticketyard.plans.warehouse import read_inputs
from ticketyard.schema import FACT_KEY_PARTS, MONEY, TICKET_FIELDS
from ticketyard.session import scratch_path
from ticketyard.sources.catalog import Declaration, DeclaredTables

HISTORY, LOG = "ticket_months", "monthly_totals"
TOTALS = ["tickets", "priced_tickets", "total_fines"]
_HISTORY_SCHEMA = "summons_number long, source_file string, loaded_at timestamp_ntz, year int, month int, fine decimal(18,2)"
_LOG_SCHEMA = "source_file string, year int, month int, tickets long, priced_tickets long, total_fines decimal(18,2)"


def ticket_months(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each ticket's newest row of each file that is fit to be a fact: its month and fine."""
    fit = raw.where(event_time().isNotNull() & has_complete_keys())
    newest = fit.groupBy("summons_number", "source_file").agg(F.max(F.struct("loaded_at", *TICKET_FIELDS)).alias("r"))
    rows = newest.select("summons_number", "source_file", "r.loaded_at", "r.violation_code",
                         event_time("r.issue_date", "r.violation_time").alias("t"))
    return with_fine(rows, lookup).select(
        "summons_number", "source_file", "loaded_at", F.year("t").alias("year"), F.month("t").alias("month"), cents("fine_amount").alias("fine"))


def restated_months(history: DataFrame, after: str = "", before: DataFrame | None = None) -> DataFrame:
    """The months that each file later than `after` restated, with their totals after it.

    `before` holds the totals after file `after`. A ticket has at most one row per file, so no window is large.
    """
    newest = history.groupBy("summons_number", "source_file").agg(F.max(F.struct("loaded_at", "year", "month", "fine")).alias("r"))
    by_file = Window.partitionBy("summons_number").orderBy("source_file")
    now, old = (F.struct(F.lit(sign).alias("sign"), *[r[c].alias(c) for c in ("year", "month", "fine")])
                for sign, r in ((1, F.col("r")), (-1, F.col("old"))))
    moves = newest.withColumn("old", F.lag("r").over(by_file)).where(F.col("source_file") > after)
    moves = moves.select("source_file", F.explode(F.array(now, F.when(F.col("old").isNotNull(), old))).alias("m")).where("m is not null")
    changes = moves.groupBy("source_file", "m.year", "m.month").agg(
        F.sum("m.sign").alias("tickets"), F.coalesce(F.sum(F.when(F.col("m.fine").isNotNull(), F.col("m.sign"))), F.lit(0)).alias("priced_tickets"),
        F.coalesce(F.sum((F.col("m.fine") * F.col("m.sign")).cast(MONEY)), F.lit(0)).cast(MONEY).alias("total_fines"),
    ).where("tickets != 0 or priced_tickets != 0 or total_fines != 0")
    if before is not None:
        changes = changes.unionByName(before.select(F.lit(after).alias("source_file"), "year", "month", *TOTALS))
    so_far = Window.partitionBy("year", "month").orderBy("source_file")  # one row per file
    totals = changes.select("source_file", "year", "month", *[F.sum(c).over(so_far).cast(t).alias(c)
                                                             for c, t in zip(TOTALS, ("long", "long", MONEY), strict=True)])
    return totals.where(F.col("source_file") > after)


class MonthlyTotals:
    """Monthly totals under a root folder. One run at a time may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = DeclaredTables(spark, root, {
            HISTORY: Declaration(StructType.fromDDL(_HISTORY_SCHEMA)), LOG: Declaration(StructType.fromDDL(_LOG_SCHEMA))})

    def restatements(self) -> DataFrame:
        """Per file the months it restated, with their totals after it."""
        return self.tables.read(LOG)

    def current(self) -> DataFrame:
        """Each month's totals; a month that lost its last ticket has zeros."""
        newest = F.max(F.struct("source_file", *TOTALS)).alias("r")
        return self.restatements().groupBy("year", "month").agg(newest).select("year", "month", *[f"r.{c}" for c in TOTALS])

    def apply(self, raw: DataFrame, lookup: DataFrame) -> None:
        """Bring the totals up to date with the files of `raw`. Rows that were applied before change nothing."""
        known = self.tables.read(HISTORY)
        fresh = ticket_months(raw, lookup).join(known, ["summons_number", "source_file", "loaded_at"], "left_anti").persist()
        try:
            first = fresh.agg(F.min("source_file")).first()[0]
            if first is None:
                return
            last = self.restatements().agg(F.max("source_file")).first()[0] or ""
            if first > last:
                touched = known.join(fresh.select("summons_number").distinct(), "summons_number", "left_semi")
                self.tables.append(LOG, restated_months(touched.unionByName(fresh), last, self.current()))
            else:
                self.tables.replace(LOG, restated_months(known.unionByName(fresh)))
            self.tables.append(HISTORY, fresh)
        finally:
            fresh.unpersist()


def maintained_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months that each weekly file restated, from new tables to which all files are applied in name order."""
    totals = MonthlyTotals(spark, scratch_path(spark, "monthly_totals"))
    totals.apply(*read_inputs(spark, data_dir))
    return totals.restatements()


_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ("source_file", "loaded_at", *TICKET_FIELDS))

# A full recount after every file, and the months that differ from the recount before.
MAINTAINED_MONTHLY_TOTALS_SQL = f"""
WITH fit AS (SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS t FROM parking_tickets) r
             WHERE t IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in FACT_KEY_PARTS)}),
files AS (SELECT DISTINCT source_file AS upto FROM parking_tickets),
best AS (SELECT * FROM fit QUALIFY row_number() OVER (PARTITION BY summons_number, source_file ORDER BY {_NEWEST_FIRST}) = 1),
facts AS (SELECT upto, year(t) AS y, month(t) AS m, fine_amount FROM
            (SELECT upto, t, violation_code FROM files JOIN best ON source_file <= upto
             QUALIFY row_number() OVER (PARTITION BY upto, summons_number ORDER BY source_file DESC) = 1)
          LEFT JOIN fine_schedule ON violation_code = code),
counted AS (SELECT upto, y, m, COUNT(*) AS n, COUNT(fine_amount) AS p, COALESCE(SUM(CAST(fine_amount AS DECIMAL(18,2))), 0) AS s
            FROM facts GROUP BY 1, 2, 3),
grid AS (SELECT upto, y, m, COALESCE(n, 0) AS n, COALESCE(p, 0) AS p, COALESCE(s, 0) AS s
         FROM (SELECT * FROM files, (SELECT DISTINCT y, m FROM counted)) g LEFT JOIN counted USING (upto, y, m)),
steps AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(p, 1, 0) OVER w AS p0, lag(s, 1, 0) OVER w AS s0
          FROM grid WINDOW w AS (PARTITION BY y, m ORDER BY upto))
SELECT upto AS source_file, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, n AS tickets, p AS priced_tickets,
       CAST(s AS DECIMAL(18,2)) AS total_fines
FROM steps WHERE n <> n0 OR p <> p0 OR s <> s0
"""
