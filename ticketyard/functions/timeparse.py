"""Reading the ticket's issue date and violation time into a wall-clock timestamp.

The feed types dates as `MM/dd/yyyy` and times as `hhmm` followed by `A` or `P`. The warehouse reads the
first four characters of the time as a 24-hour clock and ignores the suffix, so `0143P` is 01:43. Anything
that is not exactly two-digit month, day, four-digit year and four time digits, or that names an impossible
date or time, gives NULL instead of failing the job (Spark's ANSI mode would raise on a bad parse).
The result is a `timestamp_ntz`: wall time without a zone, the same in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_CLOCK_PATTERN = r"^[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_issue_date(issue_date: str | Column = "issue_date") -> Column:
    """The issue date as a `date` when the text is exactly a real `MM/dd/yyyy` date, else NULL."""
    d = _col(issue_date)
    shaped = d.rlike(_DATE_PATTERN)
    made = F.try_make_timestamp_ntz(
        F.substring(d, 7, 4).try_cast("int"),
        F.substring(d, 1, 2).try_cast("int"),
        F.substring(d, 4, 2).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(shaped, F.to_date(made))


def issue_day(issue_date: str | Column = "issue_date") -> Column:
    """Alias of :func:`valid_issue_date`, named for use in reports."""
    return valid_issue_date(issue_date)


def clock_24h(violation_time: str | Column = "violation_time") -> Column:
    """The first four characters of the time when they are four digits, else NULL."""
    hhmm = F.substring(_col(violation_time), 1, 4)
    return F.when(hhmm.rlike(_CLOCK_PATTERN), hhmm)


def _at(issue_date: Column, hour: Column, minute: Column) -> Column:
    return F.when(
        issue_date.rlike(_DATE_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(issue_date, 7, 4).try_cast("int"),
            F.substring(issue_date, 1, 2).try_cast("int"),
            F.substring(issue_date, 4, 2).try_cast("int"),
            hour,
            minute,
            F.lit(0),
        ),
    )


def event_time(issue_date: str | Column = "issue_date", violation_time: str | Column = "violation_time") -> Column:
    """`issue_date` at the 24-hour reading of the first four characters of `violation_time`.

    Equivalent to a strict parse of `MM/dd/yyyy HHmm` over `issue_date || ' ' || substr(violation_time, 1, 4)`.
    """
    d = _col(issue_date)
    hhmm = clock_24h(violation_time)
    return _at(d, F.substring(hhmm, 1, 2).try_cast("int"), F.substring(hhmm, 3, 2).try_cast("int"))


def event_time_meridiem(
    issue_date: str | Column = "issue_date", violation_time: str | Column = "violation_time"
) -> Column:
    """Read the time as a 12-hour clock with an `A`/`P` suffix, falling back to the 24-hour reading.

    `hhmmA` or `hhmmP` with hour 01-12: 12A is the midnight hour, 12P noon, 01P-11P add twelve. When the text
    is not of that shape, the 24-hour reading of :func:`event_time` is used, so no row is lost to the option.
    """
    d = _col(issue_date)
    t = _col(violation_time)
    shaped = t.rlike(r"^[0-9]{4}[AP]\z")
    hour12 = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 3, 2).try_cast("int")
    usable = shaped & hour12.between(1, 12)
    hour24 = F.when(F.substring(t, 5, 1) == "A", hour12 % 12).otherwise(hour12 % 12 + 12)
    twelve_hour = _at(d, hour24, minute)
    return F.when(usable, twelve_hour).otherwise(event_time(d, t))
