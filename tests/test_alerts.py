"""Alerts equal a query over the whole tables, and come out once while the feeds run."""

from __future__ import annotations

import datetime as dt

from careflow.streaming import alerts
from tests.compare import assert_same, duck


def test_alerts_equal_a_query_over_the_tables(spark, sf001):
    assert_same(alerts.stream_undelivered_reminders(spark, sf001), duck(sf001), alerts.undelivered_reminders_sql())


def test_a_receipt_can_be_in_time_for_several_days(spark):
    def days(hours: int, at: dt.datetime) -> list[int]:
        row = spark.createDataFrame([(at,)], "time timestamp_ntz").select(alerts._micros("time").alias("at")).select(
            alerts._deadlines("at", hours * 60 * alerts.MINUTE)).first()
        return [(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t, hours=-hours)).day for t in row[0]]

    assert days(1, dt.datetime(2026, 6, 8, 6, 29, 59)) == []
    assert days(1, dt.datetime(2026, 6, 8, 6, 30)) == days(1, dt.datetime(2026, 6, 8, 8)) == [8]
    assert days(1, dt.datetime(2026, 6, 8, 8, 0, 0, 1)) == []
    assert days(48, dt.datetime(2026, 6, 8, 7)) == [6, 7, 8]
