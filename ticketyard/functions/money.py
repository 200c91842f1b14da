"""Exact money arithmetic: amounts are summed as two-decimal cents, never as floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketyard.schema import MONEY


def cents(amount: str | Column) -> Column:
    """An amount in dollars as `decimal(18,2)`."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.cast(MONEY)


def sum_cents(amount: str | Column) -> Column:
    """Sum of the non-NULL amounts as `decimal(18,2)`; 0.00 when there is none."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast(MONEY)).cast(MONEY)
