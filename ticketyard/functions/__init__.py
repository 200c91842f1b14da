"""Column expressions built only from Spark's built-in functions, so they stay inside code generation."""

from ticketyard.functions.money import cents, sum_cents
from ticketyard.functions.text import is_blank, street_key, plate_key
from ticketyard.functions.timeparse import (
    clock_24h,
    event_time,
    event_time_meridiem,
    issue_day,
    valid_issue_date,
)

__all__ = [
    "cents",
    "sum_cents",
    "is_blank",
    "street_key",
    "plate_key",
    "clock_24h",
    "event_time",
    "event_time_meridiem",
    "issue_day",
    "valid_issue_date",
]
