"""Patient and doctor histories: appointments, records, aftercare, threads and timelines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.ranking import positions
from careflow.functions.text import MISSING_NAME, blank_as_empty, strip_ws


def _names(df: DataFrame, id_col: str, out: str) -> DataFrame:
    return df.select(F.col("id").alias(id_col), F.col("name").alias(out))


def patient_appointments(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame) -> DataFrame:
    """Signed-up patients' appointments in any status, newest date first, id order within a day."""
    a = appointments.filter(F.col("user_id").isNotNull())
    a = positions(a, ["user_id"], F.col("appointment_date"), True,
                  [F.col("appointment_date").desc(), F.col("id").asc()])
    a = (a.join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left")
         .join(_names(clinics, "clinic_id", "clinic_name"), "clinic_id", "left"))
    return a.select("user_id", F.col("id").alias("appointment_id"), "position", "appointment_date",
                    "appointment_time", "status",
                    F.coalesce("doctor_name", F.lit(MISSING_NAME)).alias("doctor_name"),
                    F.coalesce("clinic_name", F.lit(MISSING_NAME)).alias("clinic_name"),
                    "booking_code", "payment_status")


PATIENT_APPOINTMENTS_SQL = f"""
SELECT a.user_id, a.id AS appointment_id,
       CAST(row_number() OVER (PARTITION BY a.user_id ORDER BY a.appointment_date DESC, a.id) AS INTEGER) AS position,
       a.appointment_date, a.appointment_time, a.status,
       coalesce(d.name, '{MISSING_NAME}') AS doctor_name, coalesce(c.name, '{MISSING_NAME}') AS clinic_name,
       a.booking_code, a.payment_status
FROM appointments a LEFT JOIN doctors d ON d.id = a.doctor_id LEFT JOIN clinics c ON c.id = a.clinic_id
WHERE a.user_id IS NOT NULL
"""


def doctor_appointments(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame) -> DataFrame:
    """Each known doctor's appointments, guests included, newest date first.

    One doctor can hold a large share of all appointments, so positions are
    taken per (doctor, date) and offset by the counts of later dates.
    """
    a = positions(appointments, ["doctor_id"], F.col("appointment_date"), True,
                  [F.col("appointment_date").desc(), F.col("id").asc()])
    a = (a.join(doctors.select(F.col("id").alias("doctor_id")), "doctor_id", "left_semi")
         .join(_names(clinics, "clinic_id", "clinic_name"), "clinic_id", "left"))
    return a.select("doctor_id", F.col("id").alias("appointment_id"), "position", "appointment_date",
                    "appointment_time", "status", "patient_name", "patient_email",
                    blank_as_empty("patient_phone").alias("patient_phone"),
                    F.coalesce("clinic_name", F.lit(MISSING_NAME)).alias("clinic_name"))


DOCTOR_APPOINTMENTS_SQL = f"""
SELECT a.doctor_id, a.id AS appointment_id,
       CAST(row_number() OVER (PARTITION BY a.doctor_id ORDER BY a.appointment_date DESC, a.id) AS INTEGER) AS position,
       a.appointment_date, a.appointment_time, a.status, a.patient_name, a.patient_email,
       coalesce(a.patient_phone, '') AS patient_phone, coalesce(c.name, '{MISSING_NAME}') AS clinic_name
FROM appointments a LEFT JOIN clinics c ON c.id = a.clinic_id
WHERE a.doctor_id IN (SELECT id FROM doctors)
"""


def first_by_code(appointments: DataFrame, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """For each distinct code asked for, the lowest appointment id holding it: (code, target_id).

    Appointments are first cut to the asked codes by a semi join, so only they
    reach the aggregation.
    """
    wanted = codes.select(F.col(code_col).alias("booking_code")).filter(
        F.col("booking_code").isNotNull()).distinct()
    held = appointments.select("booking_code", "id").join(wanted, "booking_code", "left_semi")
    return held.groupBy("booking_code").agg(F.min("id").alias("target_id")) \
        .withColumnRenamed("booking_code", code_col)


def booking_lookup(lookups: DataFrame, appointments: DataFrame, doctors: DataFrame,
                   clinics: DataFrame) -> DataFrame:
    """Answer code lookups (seq, code): the code is trimmed and matched case-sensitively."""
    l = lookups.select("seq", strip_ws("code").alias("code"))
    first = first_by_code(appointments, l)
    targets = l.join(first, "code", "left")
    wanted = appointments.join(first.select(F.col("target_id").alias("id")), "id", "left_semi")
    a = wanted.select(F.col("id").alias("target_id"), "status", "appointment_date", "appointment_time",
                      "patient_name", "doctor_id", "clinic_id")
    a = (a.join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left")
         .join(_names(clinics, "clinic_id", "clinic_name"), "clinic_id", "left"))
    out = targets.join(a, "target_id", "left")
    found = F.col("target_id").isNotNull()
    return out.select(
        "seq",
        F.when(found, F.lit("found")).otherwise(F.lit("not_found")).alias("outcome"),
        F.col("target_id").alias("appointment_id"), "status", "appointment_date", "appointment_time",
        "patient_name",
        F.when(found, F.coalesce("doctor_name", F.lit(MISSING_NAME))).alias("doctor_name"),
        F.when(found, F.coalesce("clinic_name", F.lit(MISSING_NAME))).alias("clinic_name"))


def patient_medical_records(records: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each patient's medical records, newest first, with the doctor's name."""
    r = positions(records, ["patient_id"], F.to_date("created_at"), True,
                  [F.col("created_at").desc(), F.col("id").asc()])
    r = r.join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left")
    return r.select("patient_id", F.col("id").alias("record_id"), "position", "appointment_id",
                    F.coalesce("doctor_name", F.lit(MISSING_NAME)).alias("doctor_name"),
                    "diagnosis", "prescription", blank_as_empty("notes").alias("notes"), "created_at")


PATIENT_MEDICAL_RECORDS_SQL = f"""
SELECT r.patient_id, r.id AS record_id,
       CAST(row_number() OVER (PARTITION BY r.patient_id ORDER BY r.created_at DESC, r.id) AS INTEGER) AS position,
       r.appointment_id, coalesce(d.name, '{MISSING_NAME}') AS doctor_name, r.diagnosis, r.prescription,
       coalesce(r.notes, '') AS notes, r.created_at
FROM medical_records r LEFT JOIN doctors d ON d.id = r.doctor_id
"""


def patient_aftercare(aftercare: DataFrame, doctors: DataFrame) -> DataFrame:
    """Each patient's aftercare plans, newest first, with the doctor's name."""
    a = positions(aftercare, ["patient_id"], F.to_date("created_at"), True,
                  [F.col("created_at").desc(), F.col("id").asc()])
    a = a.join(_names(doctors, "doctor_id", "doctor_name"), "doctor_id", "left")
    return a.select("patient_id", F.col("id").alias("aftercare_id"), "position", "appointment_id",
                    F.coalesce("doctor_name", F.lit(MISSING_NAME)).alias("doctor_name"),
                    "instructions", "follow_up_date", "status", "created_at")


PATIENT_AFTERCARE_SQL = f"""
SELECT a.patient_id, a.id AS aftercare_id,
       CAST(row_number() OVER (PARTITION BY a.patient_id ORDER BY a.created_at DESC, a.id) AS INTEGER) AS position,
       a.appointment_id, coalesce(d.name, '{MISSING_NAME}') AS doctor_name, a.instructions,
       a.follow_up_date, a.status, a.created_at
FROM aftercare a LEFT JOIN doctors d ON d.id = a.doctor_id
"""


def message_threads(messages: DataFrame) -> DataFrame:
    """Every appointment's messages in sending order (the full view)."""
    m = positions(messages, ["appointment_id"], F.to_date("sent_at"), False,
                  [F.col("sent_at").asc(), F.col("id").asc()])
    return m.select("appointment_id", F.col("id").alias("message_id"), "position", "from_user_id",
                    "to_doctor_id", "sender_role", "content", "sent_at", "is_read")


def doctor_thread_view(threads: DataFrame) -> DataFrame:
    """The doctor's view of threads: without the recipient and read flag."""
    return threads.drop("to_doctor_id", "is_read")


MESSAGE_THREADS_SQL = """
SELECT appointment_id, id AS message_id,
       CAST(row_number() OVER (PARTITION BY appointment_id ORDER BY sent_at, id) AS INTEGER) AS position,
       from_user_id, to_doctor_id, sender_role, content, sent_at, is_read
FROM messages
"""

# Tie order of event kinds at equal times within a patient's timeline.
TIMELINE_KINDS = ("appointment", "payment", "message", "record", "aftercare")


def appointment_start(date_col: str = "appointment_date", time_col: str = "appointment_time"):
    """The appointment's start as a timestamp; the date at midnight when the time is not H:MM or HH:MM."""
    t = F.col(time_col)
    ok = t.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$")
    hh = F.split(t, ":").getItem(0).cast("int")
    mm = F.split(t, ":").getItem(1).cast("int")
    d = F.col(date_col)
    midnight = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, midnight + F.make_dt_interval(F.lit(0), hh, mm)).otherwise(midnight)


def patient_timeline(appointments: DataFrame, payments: DataFrame, messages: DataFrame,
                     records: DataFrame, aftercare: DataFrame) -> DataFrame:
    """One ordered history per patient over five event kinds."""
    def ev(df: DataFrame, patient: str, kind: str, ts) -> DataFrame:
        return df.select(F.col(patient).alias("patient_id"), F.lit(kind).alias("kind"),
                         F.col("id").alias("source_id"), ts.alias("event_ts"))

    events = (
        ev(appointments.filter(F.col("user_id").isNotNull()), "user_id", "appointment", appointment_start())
        .unionByName(ev(payments, "patient_id", "payment", F.col("paid_at")))
        .unionByName(ev(messages.filter(F.col("sender_role") == "patient"), "from_user_id", "message",
                        F.col("sent_at")))
        .unionByName(ev(records, "patient_id", "record", F.col("created_at")))
        .unionByName(ev(aftercare, "patient_id", "aftercare", F.col("created_at")))
    )
    rank = F.array_position(F.array(*[F.lit(k) for k in TIMELINE_KINDS]), F.col("kind"))
    out = positions(events, ["patient_id"], F.to_date("event_ts"), False,
                    [F.col("event_ts").asc(), rank.asc(), F.col("source_id").asc()])
    return out.select("patient_id", "kind", "source_id", "event_ts",
                      F.col("position").cast("long").alias("position"))


PATIENT_TIMELINE_SQL = """
WITH e AS (
  SELECT user_id AS patient_id, 'appointment' AS kind, 1 AS k, id AS source_id,
         CASE WHEN regexp_full_match(appointment_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
              THEN CAST(appointment_date AS TIMESTAMP)
                   + to_minutes(CAST(split_part(appointment_time, ':', 1) AS INTEGER) * 60
                                + CAST(split_part(appointment_time, ':', 2) AS INTEGER))
              ELSE CAST(appointment_date AS TIMESTAMP) END AS event_ts
  FROM appointments WHERE user_id IS NOT NULL
  UNION ALL SELECT patient_id, 'payment', 2, id, paid_at FROM payments
  UNION ALL SELECT from_user_id, 'message', 3, id, sent_at FROM messages WHERE sender_role = 'patient'
  UNION ALL SELECT patient_id, 'record', 4, id, created_at FROM medical_records
  UNION ALL SELECT patient_id, 'aftercare', 5, id, created_at FROM aftercare)
SELECT patient_id, kind, source_id, event_ts,
       row_number() OVER (PARTITION BY patient_id ORDER BY event_ts, k, source_id) AS position
FROM e
"""


def booking_lookup_sql() -> str:
    from careflow.sources.requests import commands_sql, duck_trim
    return f"""
WITH {commands_sql('lookup', 'l')},
firsts AS (SELECT booking_code, min(id) AS id FROM appointments GROUP BY 1),
t AS (SELECT l.seq, f.id FROM l LEFT JOIN firsts f ON f.booking_code = {duck_trim('l.code')})
SELECT t.seq, CASE WHEN a.id IS NULL THEN 'not_found' ELSE 'found' END AS outcome, a.id AS appointment_id,
       a.status, a.appointment_date, a.appointment_time, a.patient_name,
       CASE WHEN a.id IS NOT NULL THEN coalesce(d.name, '{MISSING_NAME}') END AS doctor_name,
       CASE WHEN a.id IS NOT NULL THEN coalesce(c.name, '{MISSING_NAME}') END AS clinic_name
FROM t LEFT JOIN appointments a ON a.id = t.id
LEFT JOIN doctors d ON d.id = a.doctor_id LEFT JOIN clinics c ON c.id = a.clinic_id
"""


def missed_follow_ups(aftercare: DataFrame, appointments: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Plans whose follow-up date lies before ``as_of`` and whose patient has not been back to the doctor since.

    A return visit is any confirmed appointment of that patient with that doctor after the day of the plan.
    """
    due = aftercare.filter(F.col("follow_up_date") < F.lit(as_of))
    last = appointments.filter((F.col("status") == "confirmed") & F.col("user_id").isNotNull()).groupBy(
        F.col("user_id").alias("patient_id"), "doctor_id").agg(F.max("appointment_date").alias("_last"))
    missed = due.join(last, ["patient_id", "doctor_id"], "left").filter(
        F.col("_last").isNull() | (F.col("_last") <= F.to_date("created_at")))
    contacts = users.select(F.col("id").alias("patient_id"), "fullname", "email", "phone")
    return missed.join(contacts, "patient_id", "left").select(
        F.col("id").alias("aftercare_id"), "patient_id", "doctor_id", "follow_up_date",
        F.datediff(F.lit(as_of), "follow_up_date").alias("days_overdue"), "fullname", "email", "phone")


def missed_follow_ups_sql(as_of: str) -> str:
    return f"""
SELECT p.id AS aftercare_id, p.patient_id, p.doctor_id, p.follow_up_date,
       CAST(DATE '{as_of}' - p.follow_up_date AS INTEGER) AS days_overdue, u.fullname, u.email, u.phone
FROM aftercare p LEFT JOIN users u ON u.id = p.patient_id
WHERE p.follow_up_date < DATE '{as_of}' AND NOT EXISTS (
  SELECT 1 FROM appointments a WHERE a.status = 'confirmed' AND a.user_id = p.patient_id AND a.doctor_id = p.doctor_id
    AND a.appointment_date > CAST(p.created_at AS DATE))
"""
