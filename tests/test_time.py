"""Spans between zone-less times follow the wall clock in any session time zone.

The test session runs in America/New_York, where 2023-03-12 02:00-03:00 does not exist
and 2023-11-05 01:00-02:00 happens twice.  The times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.functions.time import (
    epoch_micros,
    micros_between,
    month_start,
    next_midnight,
    next_month_start,
    whole_days,
    whole_hours,
)
from rfmlens.operators.metrics import monthly_as_of_bucket

CASES = [
    ("2023-02-16 14:49:00", "2023-03-12 02:00:18.974062"),  # end inside the spring gap
    ("2023-03-12 02:30:00", "2023-03-12 03:10:00"),  # start inside the gap
    ("2023-03-11 12:00:00", "2023-03-13 11:30:00"),  # across the spring change
    ("2023-11-05 01:30:00", "2023-11-05 01:10:00"),  # negative, in the repeated hour
    ("2023-07-01 00:30:00", "2024-01-01 00:00:00"),  # summer to winter
    ("2023-01-01 00:00:00", "2024-01-01 00:00:00"),
]


def _wall_micros(start: str, end: str) -> int:
    span = dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)
    return span // dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def spans(spark):
    rows = [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in CASES]
    frame = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    return frame.select(
        micros_between(F.col("a"), F.col("b")).alias("micros"),
        whole_hours(F.col("a"), F.col("b")).alias("hours"),
        whole_days(F.col("a"), F.col("b")).alias("days"),
        epoch_micros(F.col("b")).alias("epoch"),
    ).collect()


def test_session_zone_has_daylight_saving(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_spans_follow_the_wall_clock(spans):
    for (a, b), row in zip(CASES, spans):
        want = _wall_micros(a, b)
        assert row.micros == want, (a, b)
        assert row.hours == want // 3_600_000_000, (a, b)
        assert row.days == want // 86_400_000_000, (a, b)
        assert row.epoch == _wall_micros("1970-01-01 00:00:00", b), b


def test_midnights_and_month_starts_stay_zone_less(spark):
    rows = [
        (dt.datetime(2023, 3, 12, 2, 30),),  # inside the spring gap
        (dt.datetime(2023, 3, 1, 0, 0),),  # exactly a month start
        (dt.datetime(2023, 11, 5, 1, 30),),  # in the repeated hour
        (dt.datetime(2023, 12, 31, 23, 59, 59, 999999),),
    ]
    frame = spark.createDataFrame(rows, "t timestamp_ntz").select(
        next_midnight(F.col("t")).alias("midnight"),
        month_start(F.col("t")).alias("month"),
        next_month_start(F.col("t")).alias("next_month"),
        monthly_as_of_bucket(F.col("t")).alias("bucket"),
    )
    assert all(isinstance(f.dataType, T.TimestampNTZType) for f in frame.schema.fields)
    got = [tuple(r) for r in frame.collect()]
    day = dt.datetime
    assert got == [
        (day(2023, 3, 13), day(2023, 3, 1), day(2023, 4, 1), day(2023, 4, 1)),
        (day(2023, 3, 2), day(2023, 3, 1), day(2023, 4, 1), day(2023, 3, 1)),
        (day(2023, 11, 6), day(2023, 11, 1), day(2023, 12, 1), day(2023, 12, 1)),
        (day(2024, 1, 1), day(2023, 12, 1), day(2024, 1, 1), day(2024, 1, 1)),
    ]
