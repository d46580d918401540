"""Visits from the stream equal those of the whole log, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

from careflow.streaming import visits as streamed
from tests.compare import assert_same, duck
from tests.fixture import frame


def test_visits_equal_a_query_over_the_log(spark, sf001):
    assert_same(streamed.stream_visits(spark, sf001), duck(sf001), streamed.visits_sql())


def test_late_requests_join_visits(spark, tmp_path):
    start = dt.datetime(2026, 6, 8, 23, 0)
    # Made-up requests: minutes after the start.  0-29 and 30-59 are one visit; 89 is exactly one gap later; 300 is alone.
    minutes = [0, 29, 58, 59, 89, 300, 1500]
    order = random.Random(1).sample(range(len(minutes)), len(minutes))
    for number, batch in enumerate((order[:3], order[3:5], order[5:] + order[:1])):
        rows = [{"seq": i, "ts": start + dt.timedelta(minutes=minutes[i]), "kind": "book" if i == 1 else "slots", "actor_role": "patient",
                 "actor_id": 1, "body": "{"} for i in batch]
        frame(spark, "request_log", [*rows, {**rows[0], "seq": 100 + number, "actor_id": None}]).write.parquet(f"{tmp_path}/src/{number}")
        feed = streamed.table_stream(spark, f"{tmp_path}/src/*", "request_log")
        streamed.run_available(streamed.start_visits(feed, f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    got = [((r.visit_start - start).seconds // 60 + (r.visit_start - start).days * 1440, r.requests, r.bookings)
           for r in streamed.visits(spark, f"{tmp_path}/out").orderBy("visit_start").collect()]
    assert got == [(0, 4, 1), (89, 1, 0), (300, 1, 0), (1500, 1, 0)]
