"""The four dimensions of the ticket warehouse, declared once and used by both the build and the merge.

A :class:`DimensionSpec` names a dimension's surrogate key, natural key, attributes, how the representative
row of a key is chosen, and which attributes a merge must never update. A full build is the pick over all
staged rows followed by key assignment; a batch merge picks within the batch, then upserts (type 1).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.operators.keys import dense_keys
from ticketyard.operators.picking import pick_per_key


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    sk: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    # Ranking columns of the representative row, largest wins; ties then follow the ticket fields.
    rank: Callable[[], list[Column]] = field(default=lambda: [F.col("event_time")])
    # Attributes a merge keeps as first stored.
    fixed: tuple[str, ...] = ()
    # Stored column order.
    columns: tuple[str, ...] = ()
    # Partition columns of the stored table.
    partition_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> tuple[str, ...]:
        return self.columns or (self.sk, *self.key, *self.attributes)


def _shortest_description() -> list[Column]:
    # Shortest description wins; NULL counts as shorter than any text, even the empty one.
    return [F.coalesce(-F.length("violation_description"), F.lit(1))]


VEHICLE = DimensionSpec(
    name="dim_vehicle",
    sk="vehicle_sk",
    key=("plate_id", "plate_type"),
    attributes=(
        "registration_state",
        "vehicle_body_type",
        "vehicle_make",
        "vehicle_expiration_date",
        "vehicle_color",
        "unregistered_vehicle",
        "vehicle_year",
    ),
)

VIOLATION = DimensionSpec(
    name="dim_violation",
    sk="violation_sk",
    key=("violation_code", "violation_precinct"),
    attributes=("violation_location", "violation_description", "violation_post_code"),
    rank=_shortest_description,
)

ISSUER = DimensionSpec(
    name="dim_issuer",
    sk="issuer_sk",
    key=("issuer_code", "issuer_precinct"),
    attributes=("issuing_agency", "issuer_command", "issuer_squad"),
    fixed=("issuing_agency",),
    columns=("issuer_sk", "issuer_code", "issuing_agency", "issuer_command", "issuer_squad", "issuer_precinct"),
)

TIME = DimensionSpec(
    name="dim_time",
    sk="time_sk",
    key=("event_time",),
    attributes=("weekday", "weekofyear", "hour", "day", "quarter", "month", "year"),
    partition_by=("year",),
)

ATTRIBUTE_DIMENSIONS = (VEHICLE, VIOLATION, ISSUER)
ALL_DIMENSIONS = (VEHICLE, TIME, VIOLATION, ISSUER)


def candidates(staged: DataFrame, spec: DimensionSpec, by: Sequence[str] = ()) -> DataFrame:
    """One representative row per natural key (per group in `by`): key and attribute columns."""
    if spec is TIME:
        return time_members(staged.select(*by, "event_time").distinct())
    return pick_per_key(staged, [*by, *spec.key], spec.rank(), spec.attributes)


def time_members(times: DataFrame) -> DataFrame:
    """Calendar attributes of each event minute: English weekday, ISO week, hour, day, quarter, month, year."""
    t = F.col("event_time")
    d = F.to_date(t)
    extra = [c for c in times.columns if c != "event_time"]
    return times.select(
        *extra,
        t,
        F.date_format(d, "EEEE").alias("weekday"),
        F.weekofyear(d).alias("weekofyear"),
        F.hour(t).alias("hour"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    )


def build_dimension(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The whole dimension of one load: a member per natural key with dense keys 1..N."""
    members = candidates(staged, spec)
    return dense_keys(members, spec.key, spec.sk).select(*spec.stored_columns)


def null_safe_match(left: DataFrame, right: DataFrame, key: Sequence[str], lp: str, rp: str) -> Column:
    cond = None
    for k in key:
        e = F.col(f"{lp}.{k}").eqNullSafe(F.col(f"{rp}.{k}"))
        cond = e if cond is None else cond & e
    return cond


def batch_changes(cands: DataFrame, spec: DimensionSpec, load: str = "source_file", standing: str = "source_file") -> DataFrame:
    """Fold the candidates of several loads (one row per load and key) into what applying them one by one does.

    Per key: the attributes of the candidate with the greatest `standing` (type 1 overwrite), which is kept as `as_of`; the
    fixed attributes of the candidate in the first `load`, and that load. One grouped aggregate with a map-side partial step.
    """
    updatable = [a for a in spec.attributes if a not in spec.fixed]
    last = F.max(F.struct(F.col(standing).alias("_f"), *[F.col(a) for a in updatable])).alias("_last")
    first = F.min(F.struct(F.col(load).alias("_f"), *[F.col(a) for a in spec.fixed])).alias("_first")
    folded = cands.groupBy(*spec.key).agg(last, first)
    return folded.select(
        *spec.key,
        *[F.col(f"_last.{a}").alias(a) if a in updatable else F.col(f"_first.{a}").alias(a) for a in spec.attributes],
        F.col("_last._f").alias("as_of"),
        F.col("_first._f").alias("_first_load"),
    )


def merge_batches(stored: DataFrame, changes: DataFrame, spec: DimensionSpec, few: bool = False) -> tuple[DataFrame, DataFrame]:
    """Type 1 upsert of folded batch changes (see :func:`batch_changes`) into a stored dimension.

    Returns the kept-or-updated stored members (with their keys) and the new members still to be numbered,
    each new member tagged with the first load that contained it. A stored member holds in `as_of` where its attributes
    came from and keeps them against changes of a lesser standing, so loads may arrive in any order.

    The stored side is only probed, never shuffled for a small batch: stored members are left-joined to the
    batch changes, and the batch keys already stored are found by a semi join of the stored keys against the
    batch. The batch side of both joins is broadcast with `few` changes, else when Spark's estimate of its size allows.
    """
    if few:
        changes = F.broadcast(changes)
    known = _stored_keys(stored, changes, spec.key)
    if few:
        known = F.broadcast(known)
    c, kn = changes.alias("c"), known.alias("kn")
    new = c.join(kn, null_safe_match(c, kn, spec.key, "c", "kn"), "left_anti")
    if "as_of" not in changes.columns:
        return stored, new  # nothing to update
    s = stored.alias("s")
    b = changes.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = s.join(b, null_safe_match(s, b, spec.key, "s", "b"), "left")
    newer = F.col("b._in_batch").isNotNull() & (F.col("b.as_of") >= F.col("s.as_of"))
    cols = [F.col(f"s.{spec.sk}"), *[F.col(f"s.{k}").alias(k) for k in spec.key]]
    for a in spec.attributes:
        if a in spec.fixed:
            cols.append(F.col(f"s.{a}").alias(a))
        else:
            cols.append(F.when(newer, F.col(f"b.{a}")).otherwise(F.col(f"s.{a}")).alias(a))
    cols.append(F.when(newer, F.col("b.as_of")).otherwise(F.col("s.as_of")).alias("as_of"))
    existing = joined.select(*cols).select(*spec.stored_columns, "as_of")
    return existing, new


def _stored_keys(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The natural keys of the changes that the stored dimension has."""
    sk, bk = stored.select(*key).alias("sk"), changes.select(*key).alias("bk")
    return sk.join(bk, null_safe_match(sk, bk, key, "sk", "bk"), "left_semi")
