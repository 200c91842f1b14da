"""Estimates and detectors over staged tickets: sketches, samples, typo clusters, anomalies, a paid-ticket model."""

from __future__ import annotations

import random

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.text import plate_key
from ticketyard.functions.timeparse import event_time
from ticketyard.operators.graphs import one_substitution_clusters
from ticketyard.operators.sketches import bernoulli_keep, frequent_items
from ticketyard.operators.staging import stage_tickets
from ticketyard.plans.common import STAGED_TICKETS_SQL, fines_lookup, staged
from ticketyard.plans.payments import clean_payments
from ticketyard.plans.profiling import current_versions
from ticketyard.schema import TICKET_FIELDS
from ticketyard.session import scratch_path
from ticketyard.sources.tables import read_payments, read_tickets


def approx_distinct_plates_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per (year, month): a HyperLogLog++ estimate of distinct non-NULL plate texts (relative error ~`rsd`)."""
    return staged(spark, data_dir).groupBy("year", "month").agg(
        F.approx_count_distinct("plate_id", rsd).cast("double").alias("plates_estimate")
    )


def heavy_hitter_plates(
    spark: SparkSession, data_dir: str, share: float = 0.005, slack: float = 0.0005, counters: int = 4000
) -> DataFrame:
    """Plates holding at least `share` of all staged rows, with estimated counts, from one bounded pass.

    Counts undercount by at most N / (counters + 1) (0.025% of N with the defaults), so keeping estimates of at
    least (share - slack) * N returns every plate at `share` or above and none below share - slack.
    """
    summary = frequent_items(staged(spark, data_dir), "plate_id", counters).persist()
    total = summary.where(F.col("item").isNull()).agg(F.sum("count")).first()[0] or 0
    hitters = summary.where(F.col("item").isNotNull() & (F.col("count") >= (share - slack) * total))
    out = hitters.select(F.col("item").alias("plate_id"), F.col("count").cast("double").alias("estimated_tickets"))
    return out


def sampled_fine_total(spark: SparkSession, data_dir: str, fraction: float = 0.01, salt: int | None = None) -> DataFrame:
    """Monthly fines estimated from a `fraction` Bernoulli sample of staged tickets.

    The sample is drawn by a salted hash of the 43 ticket fields at the scan, before de-duplication: repeats
    of a row share its fate, so each distinct staged row is kept with probability `fraction`, and only the
    sample is shuffled. A fresh salt per run (unless one is given) draws a fresh sample.
    """
    salt = random.getrandbits(62) if salt is None else salt
    raw = read_tickets(spark, data_dir).where(bernoulli_keep(fraction, salt, TICKET_FIELDS))
    sample = stage_tickets(raw, fines_lookup(spark, data_dir))
    return sample.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("fine_amount"), F.lit(0.0)) / F.lit(fraction)).cast("double").alias("estimated_total"),
    )


def plate_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates (trimmed, upper-cased) linked when of equal length and one character apart, clustered.

    Links are found without comparing pairs: plates that agree in a half are brought together, and those that are equal
    without one character are linked there.
    """
    plates = (
        staged(spark, data_dir).select(plate_key("plate_id").alias("plate")).where(F.col("plate").isNotNull()).distinct()
    )
    return one_substitution_clusters(plates)


def issuer_anomaly_days(spark: SparkSession, data_dir: str, min_days: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Days on which an officer wrote more than mean + 3 standard deviations of their daily ticket counts."""
    daily = (
        staged(spark, data_dir)
        .where(F.col("issuer_code").isNotNull() & (F.col("issuer_code") != 0))
        .groupBy("issuer_code", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    stats = daily.groupBy("issuer_code").agg(
        F.count(F.lit(1)).alias("_days"), F.avg("tickets").alias("mean"), F.stddev_pop("tickets").alias("stddev")
    ).where(F.col("_days") >= min_days)
    return daily.join(stats, "issuer_code").where(F.col("tickets") > F.col("mean") + sigmas * F.col("stddev")).select(
        "issuer_code", "day", "tickets", F.col("mean").cast("double"), F.col("stddev").cast("double")
    )


ISSUER_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT issuer_code, CAST(event_time AS DATE) AS day, COUNT(*) AS tickets
           FROM ({STAGED_TICKETS_SQL}) s WHERE issuer_code IS NOT NULL AND issuer_code <> 0 GROUP BY 1, 2),
st AS (SELECT issuer_code, AVG(tickets) AS mean, STDDEV_POP(tickets) AS stddev FROM d GROUP BY 1 HAVING COUNT(*) >= 10)
SELECT d.issuer_code, d.day, d.tickets, CAST(st.mean AS DOUBLE) AS mean, CAST(st.stddev AS DOUBLE) AS stddev
FROM d JOIN st ON d.issuer_code = st.issuer_code WHERE d.tickets > st.mean + 3 * st.stddev
"""

_CATEGORICAL = ["plate_type", "registration_state", "issuing_agency", "violation_code_s", "vehicle_body_type",
                "weekday", "plate_kind"]
_NUMERIC = ["fine", "hour", "vehicle_age", "unpriced"]


def paid_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ticket versions with a readable event time, model features and the paid-in-60-days label."""
    cur = current_versions(read_tickets(spark, data_dir), fines_lookup(spark, data_dir))
    t = cur.withColumn("event_time", event_time()).where(F.col("event_time").isNotNull())
    paid = (
        clean_payments(read_payments(spark, data_dir))
        .where((F.col("amount_paid") > 0) & F.col("summons_number").isNotNull())
        .select("summons_number", "paid_at")
    )
    windowed = t.select("summons_number", "event_time").join(paid, "summons_number").where(
        (F.col("paid_at") >= F.col("event_time"))
        & (F.col("paid_at") <= F.col("event_time") + F.expr("INTERVAL 60 DAYS"))
    )
    labels = windowed.select("summons_number").distinct().withColumn("label", F.lit(1.0))
    plate = F.upper(F.trim(F.col("plate_id")))
    feats = t.select(
        "summons_number",
        "event_time",
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in
          ["plate_type", "registration_state", "issuing_agency", "vehicle_body_type"]],
        F.coalesce(F.col("violation_code").cast("string"), F.lit("?")).alias("violation_code_s"),
        F.date_format(F.to_date("event_time"), "EEEE").alias("weekday"),
        F.when(F.col("plate_id").isNull(), "none").when(plate.rlike("^[A-Z]+$"), "letters")
        .when(plate.rlike("^[0-9]+$"), "digits").otherwise("mixed").alias("plate_kind"),
        F.coalesce(F.col("fine_amount"), F.lit(0.0)).alias("fine"),
        F.hour("event_time").cast("double").alias("hour"),
        F.when(F.col("vehicle_year").between(1900, 2100), F.year("event_time") - F.col("vehicle_year"))
        .otherwise(F.lit(0)).cast("double").alias("vehicle_age"),
        F.col("fine_amount").isNull().cast("double").alias("unpriced"),
    )
    return feats.join(labels, "summons_number", "left").fillna({"label": 0.0})


def payment_propensity_model(
    spark: SparkSession, data_dir: str, train_before: str = "2026-03-01", score_until: str = "2026-05-01"
) -> DataFrame:
    """Train a logistic regression on tickets issued before `train_before`, score those up to `score_until`.

    Features come from the ticket only (plate kind and type, state, agency, code, body type, weekday, hour, fine,
    vehicle age); payments only give the label. Training and scoring are distributed Spark ML stages.
    """
    # Stored once: every fitted step reads the features again, and would repeat their joins and shuffles.
    features, path = paid_ticket_features(spark, data_dir), scratch_path(spark, "paid-ticket-features")
    features.write.parquet(path)
    data = spark.read.schema(features.schema).parquet(path)
    cutoff = F.to_timestamp_ntz(F.lit(f"{train_before} 00:00:00"))
    until = F.to_timestamp_ntz(F.lit(f"{score_until} 00:00:00"))
    train = data.where(F.col("event_time") < cutoff)
    score = data.where((F.col("event_time") >= cutoff) & (F.col("event_time") < until))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in _CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL], outputCols=[f"{c}_v" for c in _CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL] + _NUMERIC, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("summons_number", vector_to_array("probability")[1].cast("double").alias("score"))
