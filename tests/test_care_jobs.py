"""Follow-up, staffing, merging and research jobs, and the tables that commands leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careflow.operators import forecast, merging, notify, research
from careflow.plans import jobs
from careflow.sources.tables import Tables, schema_of
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def tables(spark, sf001) -> Tables:
    return Tables(spark, sf001)


def test_review_mail(spark, sf001, tables):
    mail = jobs.doctor_review_mail(spark, sf001)
    assert_same(mail.select("kind", "review_id", "recipient", "reason"), duck(sf001), notify.DOCTOR_REVIEW_MAIL_SQL)
    named = mail.join(tables.doctor_reviews.select(F.col("id").alias("review_id"), "doctor_id"), "review_id").join(
        tables.doctors.select(F.col("id").alias("doctor_id"), "name"), "doctor_id")
    assert named.filter(~F.contains("body", "name") | (F.col("reason").isNotNull() & ~F.contains("body", "reason"))).isEmpty()


def test_forecast_knows_closed_weekdays(spark):
    from tests.fixture import frame
    as_of = dt.date(2026, 7, 1)
    days = [as_of - dt.timedelta(days=n) for n in range(1, 365)]
    rows = [{"id": i, "doctor_id": 1, "clinic_id": 1, "appointment_date": d, "appointment_time": "08:00", "status": "confirmed"}
            for i, d in enumerate(d for d in days for _ in range(10) if d.weekday() != 6)]
    clinics = frame(spark, "clinics", [{"id": 1, "name": "x"}])
    got = {r.date.weekday(): r.expected for r in forecast.clinic_demand_forecast(clinics, frame(spark, "appointments", rows), as_of, 7).collect()}
    assert got[6] < 0.1 and all(9 < got[d] < 11 for d in range(6))


def test_gaps_between_payments_know_no_time_zone(spark):
    import decimal
    from careflow.operators.billing import repeated_payments
    from tests.fixture import frame
    # In New York clocks jumped from two to three in this night; the clinic's own clock did not.
    times = [dt.datetime(2026, 3, 8, 1, 59, 59, 900_000), dt.datetime(2026, 3, 8, 3, 0, 0, 100_000), dt.datetime(2026, 3, 8, 3, 0, 0, 300_000)]
    rows = [{"id": i, "appointment_id": 1, "patient_id": 1, "amount": decimal.Decimal(5), "method": "cash", "status": "paid", "paid_at": t} for i, t in enumerate(times)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [(r.payment_id, r.gap_us) for r in repeated_payments(frame(spark, "payments", rows)).collect()] == [(2, 200_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_forecast_is_no_worse_than_the_recent_average(spark, sf001, tables):
    as_of = dt.date(2026, 7, 1)
    got = forecast.clinic_demand_forecast(tables.clinics, tables.appointments, as_of)
    earlier = tables.appointments.filter(F.col("appointment_date") < as_of)
    assert sorted(got.collect()) == sorted(forecast.clinic_demand_forecast(tables.clinics, earlier, as_of).collect())
    confirmed = tables.appointments.filter("status = 'confirmed'")
    true = confirmed.groupBy("clinic_id", F.col("appointment_date").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    plain = confirmed.filter(F.datediff(F.lit(as_of), "appointment_date").between(1, 56)).groupBy("clinic_id").agg((F.count(F.lit(1)) / 56).alias("plain"))
    rows = got.join(true, ["clinic_id", "date"], "left").join(plain, "clinic_id", "left").fillna(0)
    error = rows.agg(F.avg((F.col("expected") - F.col("n")) ** 2).alias("own"), F.avg((F.col("plain") - F.col("n")) ** 2).alias("plain"),
                     F.count(F.lit(1)).alias("rows"), F.min("expected").alias("least")).first()
    assert error.rows == 28 * tables.clinics.count() and error.least >= 0
    assert error.own <= 1.1 * error.plain


def test_merging_keeps_every_row_and_is_done_once(tables):
    merged = merging.merged_accounts(tables.users).cache()
    users = merging.merge_users(tables.users, merged)
    assert 0 < merged.count() == tables.users.count() - users.count()
    assert merging.merged_accounts(users).isEmpty()
    for name, column in merging.HISTORIES.items():
        moved = merging.move_history(tables[name], name, merged)
        assert moved.drop(column).exceptAll(tables[name].drop(column)).isEmpty() and moved.count() == tables[name].count()


def test_kept_account_is_filled_from_the_lowest_id(spark):
    users = spark.createDataFrame([
        (5, " A@x.vn", None, None, None), (7, "a@X.vn ", "patient", None, "p7"), (6, "a@x.vn", "patient", "c6", "p6"),
        (1, "a@x.vn", "doctor", "c1", "p1"), (8, " ", "patient", "c8", "p8"), (9, "", None, "c9", "p9")],
        "id long, email string, role string, cccd string, phone string")
    merged = merging.merged_accounts(users)
    assert sorted(tuple(r) for r in merged.collect()) == [(6, 5), (7, 5)]
    kept = {r.id: r for r in merging.merge_users(users, merged).collect()}
    assert sorted(kept) == [1, 5, 8, 9] and tuple(kept[5]) == (5, " A@x.vn", "patient", "c6", "p6")


def test_research_export_hides_who_and_links_records(spark, tables):
    secret = "made up for this test"
    got = research.research_export(tables.medical_records, tables.users, tables.doctors, secret)
    assert got.columns == ["patient_key", "doctor_key", "year", "month", "age_group", "gender", "specialty_id", "diagnosis", "prescription"]
    assert got.count() == tables.medical_records.count()
    assert got.select("patient_key").distinct().count() == tables.medical_records.select("patient_id").distinct().count()
    other = research.research_export(tables.medical_records, tables.users, tables.doctors, "another one")
    assert got.join(other, "patient_key", "left_semi").isEmpty()
    births = spark.createDataFrame([(1, dt.date(2000, 6, 15)), (2, dt.date(2006, 6, 16)), (3, dt.date(2030, 1, 1)), (4, None)], "id long, dob date")
    records = births.select(F.col("id").alias("patient_id"), F.lit(1).alias("doctor_id"), F.lit("2026-06-15 08:00:00").cast("timestamp_ntz").alias("created_at"),
                            F.lit("d").alias("diagnosis"), F.col("id").cast("string").alias("prescription"))
    aged = research.research_export(records, births.withColumn("gender", F.lit("male")), tables.doctors, secret)
    assert {r.prescription: r.age_group for r in aged.collect()} == {"1": 20, "2": 10, "3": None, "4": None}


def test_a_booking_of_the_same_log_is_cancelled_by_its_code(spark, tables):
    from careflow.functions.ids import max_id
    from careflow.operators.replay import REPLAY_KINDS, replay_commands, unify_commands
    from careflow.sources.requests import commands
    new_id = tables.appointments.select(max_id(tables.appointments)).first()[0] + 1
    doctor, clinic = tables.doctors.first(), tables.clinics.first()
    # Requests made up for the test: a guest books a free day and cancels by the code of that booking.
    book = f'{{"patient_name":"A","patient_email":"a@x","doctor_id":{doctor.id},"clinic_id":{clinic.id},"date":"2031-01-01","time":"08:00","symptoms":""}}'
    log = spark.createDataFrame([
        (1, dt.datetime(2030, 12, 1), "book", None, None, book),
        (2, dt.datetime(2030, 12, 2), "cancel", None, None, f'{{"booking_code":"MB-20301201-{new_id:04d}"}}'),
        (3, dt.datetime(2030, 12, 3), "book", None, None, book)], schema_of("request_log"))
    outcomes, table = replay_commands(tables.appointments, unify_commands({k: commands(log, k) for k in REPLAY_KINDS}), tables.doctors, tables.clinics)
    assert [(r.seq, r.outcome, r.appointment_id) for r in outcomes.orderBy("seq").collect()] == [
        (1, "booked", new_id), (2, "cancelled", new_id), (3, "booked", new_id + 1)]
    assert {r.id: r.status for r in table.filter(F.col("id") >= new_id).collect()} == {new_id: "cancelled", new_id + 1: "confirmed"}


def test_commands_change_what_they_name_and_nothing_else(spark, tables):
    from careflow.operators.scheduling import cancel_appointments, edit_appointments, reschedule_appointments
    from careflow.sources.requests import commands
    for change, kind, fields in ((edit_appointments, "edit", None), (reschedule_appointments, "reschedule", {"appointment_date", "appointment_time"}),
                                 (cancel_appointments, "cancel", {"status"})):
        outcomes, new = change(tables.appointments, commands(tables.request_log, kind))
        assert new.columns == tables.appointments.columns and new.count() == tables.appointments.count()
        done = {r.appointment_id for r in outcomes.filter(F.col("outcome").isin("updated", "rescheduled", "cancelled")).collect()}
        old = {r.id: r.asDict() for r in tables.appointments.collect()}
        changed = {r.id: {c for c, v in r.asDict().items() if v != old[r.id][c]} for r in new.collect()}
        touched = {i for i, columns in changed.items() if columns}
        assert touched <= done and (fields is None or all(changed[i] <= fields for i in touched))
        assert len(touched) > 0 and "id" not in set().union(*changed.values())
