"""Typing and validation of raw request bodies."""

from __future__ import annotations

import datetime as dt

from careflow.sources.requests import commands, parse_requests
from careflow.sources.tables import conform, schema_of

TS = dt.datetime(2026, 1, 1, 8, 0)


def log(spark, rows):
    schema = schema_of("request_log")
    data = [{"seq": s, "ts": TS, "kind": k, "actor_role": None, "actor_id": None, "body": b} for s, k, b in rows]
    return conform(spark.createDataFrame(data, schema), schema)


# Request bodies below are made up for the test, including the broken ones.
BODIES = [
    (1, "slots", '{"doctor_id":12,"date":"2026-01-05"}', True),
    (2, "slots", '{"doctor_id":12.0,"date":"2026-01-05"}', True),
    (3, "slots", '{"doctor_id":"12.0","date":"2026-01-05"}', True),
    (4, "slots", '{"doctor_id":"abc","date":"2026-01-05"}', False),
    (5, "slots", '{"doctor_id":12.5,"date":"2026-01-05"}', False),
    (6, "slots", '{"doctor_id":12,"date":"2026-1-5"}', False),
    (7, "slots", '{"doctor_id":12,"da', False),
    (8, "slots", '{"date":"2026-01-05"}', False),
    (9, "slots", '[1, 2]', False),
    (10, "cancel", '{"booking_code":"MB-20260101-0001"}', True),
    (11, "cancel", '{}', False),
    (12, "doctor_search", '{}', True),
    (13, "login", '{"identifier":"x","success":"yes"}', False),
    (14, "login", '{"identifier":"x","success":true}', True),
    (15, "unknown_kind", '{"anything":1}', True),
    (16, "slots", '{"doctor_id":null,"date":"2026-01-05"}', False),
]


def test_verdicts(spark):
    df = log(spark, [(s, k, b) for s, k, b, _ in BODIES] + [(1, "slots", BODIES[0][2])])
    got = {r.seq: (r.valid, r.reason) for r in parse_requests(df).collect()}
    assert len(got) == len(BODIES)
    for seq, _, _, valid in BODIES:
        assert got[seq][0] is valid, seq
        assert (got[seq][1] is None) is valid


def test_ids_read_as_integers_and_defaults_fill(spark):
    df = log(spark, [(s, k, b) for s, k, b, _ in BODIES[:3]] + [
        (20, "book", '{"patient_name":"A","patient_email":"a@x.vn","doctor_id":"3","clinic_id":1,'
                     '"date":"2026-01-05","time":"9:00","symptoms":""}')])
    assert {r.doctor_id for r in commands(df, "slots").collect()} == {12}
    b = commands(df, "book").first()
    assert (b.booking_for, b.payment_method, b.patient_phone, b.doctor_id) == ("self", "at_hospital", "", 3)


def test_one_pass_tables_equal_per_kind_commands(spark, sf0001, tmp_path):
    from careflow.sources.requests import KINDS, request_table, write_request_tables
    from careflow.sources.tables import Tables
    log_ = Tables(spark, sf0001).request_log
    folder = str(tmp_path / "requests")
    write_request_tables(log_, folder)
    for kind in KINDS:
        a = request_table(spark, folder, kind)
        b = commands(log_, kind)
        assert a.columns == b.columns
        assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr), kind


def test_every_request_is_in_one_table(spark, tmp_path):
    from careflow.sources.requests import read_request_tables, write_request_tables
    rows = [(s, k, b) for s, k, b, _ in BODIES] + [(30, None, "{}"), (31, "", "{}"), (32, "quarantine", "{}")]
    write_request_tables(log(spark, rows), str(tmp_path / "requests"))
    got = read_request_tables(spark, str(tmp_path / "requests")).collect()
    assert {r.seq: r.kind for r in got} == {s: k for s, k, _ in rows} and len(got) == len(rows)
    assert {r.seq for r in got if r.request_table == "quarantine" and r.valid} == set()
    assert {r.seq for r in got if r.request_table == "other"} >= {15}
    write_request_tables(log(spark, []), str(tmp_path / "none"))
    assert read_request_tables(spark, str(tmp_path / "none")).count() == 0
