import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticketyard.functions.timeparse import event_time, event_time_meridiem, valid_issue_date

T = dt.datetime

CASES_24H = [
    ("07/01/2025", "0143P", T(2025, 7, 1, 1, 43)),  # suffix ignored on the 24-hour reading
    ("07/01/2025", "1430", T(2025, 7, 1, 14, 30)),
    ("07/01/2025", "2575P", None),
    ("07/01/2025 12:00:00 AM", "0100A", None),
    ("02/30/2026", "0100A", None),
    ("13/07/2025", "0100A", None),
    ("", "0100A", None),
    (None, "0100A", None),
    ("07/01/2025", None, None),
    ("07/01/2025", "12:3", None),
    ("07/01/2025", "  ", None),
    ("07/01/2025", "0860A", None),
    ("7/1/2025", "0100A", None),
    ("07/01/2052", "0000A", T(2052, 7, 1, 0, 0)),
    ("02/29/2024", "2359P", T(2024, 2, 29, 23, 59)),
]

CASES_12H = [
    ("07/01/2025", "0143P", T(2025, 7, 1, 13, 43)),
    ("07/01/2025", "1205A", T(2025, 7, 1, 0, 5)),
    ("07/01/2025", "1200P", T(2025, 7, 1, 12, 0)),
    ("07/01/2025", "0030A", T(2025, 7, 1, 0, 30)),
    ("07/01/2025", "1430", T(2025, 7, 1, 14, 30)),
    ("07/01/2025", "1330P", T(2025, 7, 1, 13, 30)),
    ("07/01/2025", "0143X", T(2025, 7, 1, 1, 43)),
    ("07/01/2025", "0860A", None),
    ("02/30/2025", "0143P", None),
]


@pytest.mark.parametrize("cases, fn", [(CASES_24H, event_time), (CASES_12H, event_time_meridiem)])
def test_readings(spark, cases, fn):
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "issue_date string, violation_time string")
    got = [r[0] for r in df.select(fn().alias("t")).collect()]
    assert got == [want for _, _, want in cases]
    assert dict(df.select(fn().alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_valid_issue_date(spark):
    df = spark.createDataFrame([("07/01/2025",), ("02/30/2025",), ("07/01/2025 12:00:00 AM",), (None,)], "d string")
    got = [r[0] for r in df.select(valid_issue_date(F.col("d"))).collect()]
    assert got == [dt.date(2025, 7, 1), None, None, None]


def test_wall_clock_in_any_session_zone(spark):
    from ticketyard.operators.dimensions import time_members

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 8 March 2026 does not exist in New York (clocks jump to 03:00); the wall time must survive.
        df = spark.createDataFrame([("03/08/2026", "0230A")], "issue_date string, violation_time string")
        row = time_members(df.select(event_time().alias("event_time"))).first()
        assert row.event_time == T(2026, 3, 8, 2, 30)
        assert (row.hour, row.day, row.weekday, row.weekofyear) == (2, 8, "Sunday", 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trailing_line_break_is_not_a_date(spark):
    df = spark.createDataFrame([("01/02/2026\n", "0930A"), ("01/02/2026", "0930A")], "d string, t string")
    read = [r[0] for r in df.select(event_time(F.col("d"), F.col("t"))).collect()]
    assert read[0] is None and read[1] is not None
