"""Patterns over tickets: what was on record about a vehicle, codes fined together, and changes of a precinct's level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.operators.asof import in_force
from ticketyard.plans.batches import VEHICLE_HISTORY_SCD2_SQL, vehicle_history_scd2
from ticketyard.plans.common import FACT_ROWS_SQL, STAGED_TICKETS_SQL, fact_rows, staged
from ticketyard.plans.sightings import UNKNOWN_STATE
from ticketyard.sources.tables import read_tickets

_RECORDED = ["registration_state", "vehicle_make", "vehicle_color"]


def _file_date(name: str):
    return F.to_date(F.regexp_extract(name, r"([0-9]{8})", 1), "yyyyMMdd")


def tickets_with_vehicle_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the state, make and colour that were on record for its vehicle on the day of issue."""
    history = vehicle_history_scd2(spark, data_dir).where("plate_id is not null and plate_type is not null")
    versions = history.select("plate_id", "plate_type", _file_date("valid_from").alias("since"), F.col("valid_from").alias("recorded_in"), *_RECORDED)
    facts = fact_rows(spark, data_dir).select("summons_number", "plate_id", "plate_type", "event_time")
    return in_force(facts, versions, ["plate_id", "plate_type"], "since", F.to_date("event_time"))


TICKETS_WITH_VEHICLE_AS_OF_SQL = f"""
WITH versions AS (SELECT *, strptime(regexp_extract(valid_from, '[0-9]{{8}}'), '%Y%m%d') AS since,
                         strptime(regexp_extract(valid_to, '[0-9]{{8}}'), '%Y%m%d') AS until FROM ({VEHICLE_HISTORY_SCD2_SQL}) h)
SELECT f.summons_number, f.plate_id, f.plate_type, f.event_time, v.valid_from AS recorded_in, {", ".join(f"v.{c}" for c in _RECORDED)}
FROM ({FACT_ROWS_SQL}) f LEFT JOIN versions v
  ON v.plate_id = f.plate_id AND v.plate_type = f.plate_type AND f.event_time >= since AND (v.valid_to IS NULL OR f.event_time < until)
"""

#: A set of codes is reported when at least one vehicle in this many has all of them.
ONE_VEHICLE_IN = 100


def sets_of_codes(baskets: DataFrame, one_in: int = ONE_VEHICLE_IN) -> DataFrame:
    """Frequent sets of two or more `codes` (arrays without repeats) with their number of baskets and lift."""
    total = baskets.count()
    # Slightly below the exact share, which the filter then applies in whole numbers.
    found = FPGrowth(itemsCol="codes", minSupport=0.999 / one_in).fit(baskets).freqItemsets.where(F.col("freq") * one_in >= total).persist()
    try:
        single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), (F.col("freq") / total).alias("share"))
        sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), "freq")
        parts = sets.select("*", F.explode("items").alias("code")).join(single, "code").groupBy("items", "freq").agg(
            F.sort_array(F.collect_list("share")).alias("shares"))
        by_chance = F.aggregate("shares", F.lit(1.0), lambda product, share: product * share)
        rows = parts.select(F.array_join(F.col("items").cast("array<string>"), ",").alias("codes"), F.size("items").alias("size"),
                            F.col("freq").alias("vehicles"), (F.col("freq") / total / by_chance).alias("lift"))
        # The report is small: it holds sets, not vehicles.
        return rows.checkpoint()
    finally:
        found.unpersist()


def codes_fined_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of violation codes that at least one vehicle in a hundred was fined for, by frequent-pattern growth."""
    known = (F.col("registration_state") != UNKNOWN_STATE) & F.col("plate_id").isNotNull() & F.col("violation_code").isNotNull()
    fined = staged(spark, data_dir).where(known)
    return sets_of_codes(fined.groupBy("plate_id", "registration_state").agg(F.collect_set("violation_code").alias("codes")))


# Sets of two and three codes only.
CODE_PAIRS_AND_TRIPLES_SQL = f"""
WITH h AS (SELECT DISTINCT plate_id, registration_state, violation_code AS code FROM ({STAGED_TICKETS_SQL}) s
           WHERE plate_id IS NOT NULL AND registration_state <> '{UNKNOWN_STATE}' AND violation_code IS NOT NULL),
v AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT plate_id, registration_state FROM h)),
one AS (SELECT code, COUNT(*) / (SELECT n FROM v) AS share FROM h GROUP BY 1),
pairs AS (SELECT a.code AS a, b.code AS b, COUNT(*) AS n FROM h a JOIN h b USING (plate_id, registration_state)
          WHERE a.code < b.code GROUP BY 1, 2),
triples AS (SELECT a.code AS a, b.code AS b, c.code AS c, COUNT(*) AS n FROM h a JOIN h b USING (plate_id, registration_state)
            JOIN h c USING (plate_id, registration_state) WHERE a.code < b.code AND b.code < c.code GROUP BY 1, 2, 3)
SELECT a || ',' || b AS codes, 2 AS size, p.n AS vehicles, p.n / v.n / (x.share * y.share) AS lift
FROM pairs p, v, one x, one y WHERE x.code = a AND y.code = b AND p.n * {ONE_VEHICLE_IN} >= v.n
UNION ALL
SELECT a || ',' || b || ',' || c, 3, t.n, t.n / v.n / (x.share * y.share * z.share)
FROM triples t, v, one x, one y, one z WHERE x.code = a AND y.code = b AND z.code = c AND t.n * {ONE_VEHICLE_IN} >= v.n
"""


def level_segments(counts: np.ndarray) -> list[tuple[int, int]]:
    """The cut of daily counts into segments (first, last) of the least cost.

    The cost is the squared distance of each day from its segment's mean, and 3 * mean * ln(days) for each segment. Of equal
    costs, fewer segments win, then the earlier next beginning. Time grows with the square of the days, memory with the days.
    """
    n = len(counts)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts.astype(float) ** 2))
    penalty = 3 * counts.mean() * np.log(n)
    cost, pieces, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + penalty + cost[ends]
        equal = ends[total <= total.min() + 1e-9 * max(1.0, squares[-1])]
        following[i] = equal[np.argmin(pieces[equal])]
        cost[i], pieces[i] = total[following[i] - i - 1], pieces[following[i]] + 1
    segments, i = [], 0
    while i < n:
        segments.append((i, int(following[i]) - 1))
        i = following[i]
    return segments


def precinct_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precinct the stretches of days with a steady number of tickets, over the days that the weekly files cover.

    Tickets are counted per day before a precinct's days, at most one row each, meet in one task.
    """
    names = read_tickets(spark, data_dir).agg(F.min("source_file").alias("a"), F.max("source_file").alias("b"))
    first, end = names.select(F.date_sub(_file_date("a"), 7), _file_date("b")).first()
    if first is None:
        return spark.createDataFrame([], _SEGMENTS)
    days = (end - first).days

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        counts[rows["day"].to_numpy()] = rows["n"].to_numpy()
        found = [(int(rows["violation_precinct"].iloc[0]), first + pd.Timedelta(days=a), first + pd.Timedelta(days=b), int(counts[a : b + 1].sum()),
                  float(counts[a : b + 1].mean())) for a, b in level_segments(counts)]
        return pd.DataFrame(found, columns=["violation_precinct", "first_day", "last_day", "tickets", "daily_mean"])

    day = F.datediff(F.to_date("event_time"), F.lit(first))
    daily = staged(spark, data_dir).select("violation_precinct", day.alias("day")).where(
        (F.col("day") >= 0) & (F.col("day") < days) & F.col("violation_precinct").isNotNull())
    return daily.groupBy("violation_precinct", "day").agg(F.count(F.lit(1)).alias("n")).groupBy("violation_precinct").applyInPandas(cut, _SEGMENTS)


_SEGMENTS = "violation_precinct int, first_day date, last_day date, tickets long, daily_mean double"
