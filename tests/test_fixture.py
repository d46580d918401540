"""Hand-worked cases on a six-appointment fixture."""

from __future__ import annotations

import datetime as dt

import pytest

from careflow.operators import billing, care, geo, notify, reports, scheduling

from tests.fixture import D, TS, commands, frame, tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def test_slot_availability(spark, t):
    req = commands(spark, "slots", [{"seq": 1, "doctor_id": 1, "date": D}, {"seq": 2, "doctor_id": 3, "date": D}])
    rows = {r.seq: r for r in scheduling.slot_availability(req, t["appointments"]).collect()}
    assert rows[1].booked == ["08:00", "09:00", "12:15"]
    assert len(rows[1].available) == 14 and "08:00" not in rows[1].available
    assert rows[2].booked == [] and len(rows[2].available) == 16


def test_suggestions_follow_grid_order(spark, t):
    from pyspark.sql import functions as F
    held = F.array(F.lit("08:00"), F.lit("09:00"), F.lit("12:15"))
    got = spark.range(1).select(scheduling.suggestions(held, F.lit("08:00")).alias("s")).first().s
    assert got == ["08:30", "09:30", "10:00", "10:30"]


def test_patient_appointments_order(t):
    rows = care.patient_appointments(t["appointments"], t["doctors"], t["clinics"]).filter("user_id = 1") \
        .orderBy("position").collect()
    assert [r.appointment_id for r in rows] == [6, 1, 2, 5]
    assert rows[-1].doctor_name == "—"


def test_distances_and_ties(spark, t):
    p = commands(spark, "nearby", [{"seq": 1, "lat": 0.0, "lng": 0.0}])
    rows = {r.clinic_id: r for r in geo.clinic_distances(p, t["clinics"]).collect()}
    assert round(rows[1].distance_km, 6) == round(rows[2].distance_km, 6) == 111.194927
    assert round(rows[3].distance_km, 6) == 20015.086796
    assert [rows[i].position for i in (1, 2, 3)] == [1, 2, 3]
    near = geo.nearest_clinics(p, t["clinics"], 1).collect()
    assert [(r.clinic_id, r.position) for r in near] == [(1, 1)]


def test_unpaid_appointments(t):
    got = {r.appointment_id for r in billing.unpaid_appointments(t["appointments"], t["payments"]).collect()}
    assert got == {4, 5, 6}


def test_reminders_due_skip_unknown_doctors(t):
    got = {r.appointment_id for r in notify.reminders_due(t["appointments"], t["doctors"], t["clinics"], D).collect()}
    assert got == {1, 3}


def test_rerun_after_receipts_yields_only_failures(spark, t):
    receipts = frame(spark, "reminder_receipts", [
        {"appointment_id": 1, "attempted_at": TS, "sent": 1},
        {"appointment_id": 1, "attempted_at": TS, "sent": 1},
        {"appointment_id": 3, "attempted_at": TS, "sent": 0, "error": "mailbox full"},
        {"appointment_id": 99, "attempted_at": TS, "sent": 1}])
    merged = notify.mark_reminders_sent(t["appointments"], receipts)
    again = notify.mark_reminders_sent(merged, receipts)
    assert sorted(merged.collect()) == sorted(again.collect())
    assert {r.appointment_id for r in notify.reminders_due(merged, t["doctors"], t["clinics"], D).collect()} == {3}
    assert merged.exceptAll(t["appointments"]).count() == 1


def test_admin_totals(t):
    r = reports.admin_totals(t["doctors"], t["users"], t["appointments"], t["payments"]).first()
    assert (r.doctors, r.patients, r.appointments, r.revenue) == (3, 2, 6, 500000)


def test_bookings_in_a_batch(spark, t):
    def b(seq, doctor, clinic, time):
        return {"seq": seq, "actor_role": "patient", "actor_id": 1, "patient_name": "X", "patient_email": "x@e.vn",
                "doctor_id": doctor, "clinic_id": clinic, "date": D, "time": time, "symptoms": ""}
    cmds = commands(spark, "book", [b(1, 1, 1, "08:30"), b(2, 1, 1, "08:30"), b(3, 2, 2, "08:00")])
    outcomes, table = scheduling.book_appointments(t["appointments"], cmds, t["doctors"], t["clinics"])
    got = {r.seq: (r.outcome, r.id, r.suggested) for r in outcomes.collect()}
    assert got[1] == ("booked", 7, None)
    assert got[2] == ("conflict", None, ["09:30", "10:00", "10:30", "11:00"])
    assert got[3] == ("booked", 8, None)
    new = {r.id: r for r in table.filter("id > 6").collect()}
    assert new[7].booking_code == "MB-20260601-0007" and new[7].payment_status == "pay_later"


def test_approval_may_double_book(spark, t):
    cmds = commands(spark, "book", [{"seq": 1, "actor_role": "patient", "actor_id": 1, "patient_name": "X",
                                     "patient_email": "x@e.vn", "doctor_id": 1, "clinic_id": 1, "date": D,
                                     "time": "08:30", "symptoms": ""}])
    _, table = scheduling.book_appointments(t["appointments"], cmds, t["doctors"], t["clinics"])
    review = commands(spark, "review", [{"seq": 2, "actor_role": "doctor", "actor_id": 1, "appointment_id": 2,
                                         "action": "approve"}])
    _, reviewed = scheduling.review_appointments(table, review)
    held = reviewed.filter("status = 'confirmed' AND doctor_id = 1 AND appointment_time = '08:30'")
    assert {r.id for r in held.collect()} == {2, 7}


def test_reschedules(spark, t):
    cmds = commands(spark, "reschedule", [
        {"seq": 1, "actor_role": "patient", "actor_id": 1, "appointment_id": 2, "date": D, "time": "10:00"},
        {"seq": 2, "actor_role": "patient", "actor_id": 1, "appointment_id": 3, "date": D, "time": "10:00"},
        {"seq": 3, "actor_role": "patient", "actor_id": 1, "appointment_id": 1, "date": D, "time": "08:00"}])
    outcomes, _ = scheduling.reschedule_appointments(t["appointments"], cmds)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == {1: "not_confirmed", 2: "forbidden", 3: "rescheduled"}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ids_are_dense_and_in_order_for_many_wide_rows(spark, tmp_path, adaptive):
    from pyspark.sql import functions as F
    from careflow.functions.ids import assign_ids
    rows = 1_000_000
    df = spark.range(0, rows * 3, 3, numPartitions=7).select((F.col("id") * 7 % (rows * 3)).alias("seq"), F.repeat(F.lit("wide "), 20).alias("text"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        assign_ids(df, "seq", F.lit(100)).write.parquet(str(tmp_path / "ids"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    out = spark.read.parquet(str(tmp_path / "ids"))
    assert out.count() == rows
    assert out.filter(F.col("id") != F.col("seq") / 3 + 101).isEmpty()


def test_positions_match_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from careflow.functions.ranking import positions
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.date_add(F.lit("2026-01-01"),
                                     (F.col("id") % 17).cast("int")).alias("d"), "id")
    got = positions(df, ["g"], F.col("d"), True, [F.col("d").desc(), F.col("id")])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(F.col("d").desc(), "id")))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_first_row_of_each_key(spark):
    from careflow.functions.ids import first_per_key
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), (None, 3, "z"), ("b", 1, "w"), ("b", 1, "v")], "k string, id int, text string")
    got = first_per_key(df, ["k"], ["id", "text"])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == [("a", 1, "y"), ("b", 1, "v"), (None, 3, "z")]
