"""Mail as data: reminders due, the daily outbox, and merging delivery receipts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import is_blank, norm
from careflow.operators.reports import booking_date

# Placeholder for blank symptoms in mail bodies.
NO_SYMPTOMS = "—"


def to_remind(appointments: DataFrame) -> DataFrame:
    """Confirmed appointments whose reminder has not been sent."""
    return appointments.filter((F.col("status") == "confirmed") & (F.col("reminder_sent").isNull() | (F.col("reminder_sent") == 0)))


def reminders_due(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """Confirmed appointments on ``as_of`` not yet reminded, whose doctor and clinic both exist."""
    a = to_remind(appointments.filter(F.col("appointment_date") == F.lit(as_of)))
    d = doctors.groupBy(F.col("id").alias("doctor_id")).agg(F.min_by("name", "id").alias("doctor_name"))
    c = clinics.groupBy(F.col("id").alias("clinic_id")).agg(F.min_by("name", "id").alias("clinic_name"))
    return a.join(d, "doctor_id").join(c, "clinic_id").select(
        F.col("id").alias("appointment_id"), F.col("patient_email").alias("recipient"), "patient_name",
        "doctor_name", "clinic_name", "appointment_date", "appointment_time")


def reminders_due_sql(as_of: str) -> str:
    return f"""
SELECT a.id AS appointment_id, a.patient_email AS recipient, a.patient_name, d.name AS doctor_name,
       c.name AS clinic_name, a.appointment_date, a.appointment_time
FROM appointments a JOIN doctors d ON d.id = a.doctor_id JOIN clinics c ON c.id = a.clinic_id
WHERE a.appointment_date = DATE '{as_of}' AND a.status = 'confirmed'
  AND (a.reminder_sent IS NULL OR a.reminder_sent = 0)
"""


def mark_reminders_sent(appointments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Set reminder_sent = 1 where some receipt reports a delivery; all else unchanged."""
    delivered = receipts.filter(F.col("sent") == 1).select(F.col("appointment_id").alias("id")).distinct() \
        .withColumn("_delivered", F.lit(True))
    return appointments.join(delivered, "id", "left").withColumn(
        "reminder_sent", F.when(F.col("_delivered"), F.lit(1)).otherwise(F.col("reminder_sent"))
    ).select(*appointments.columns)


MARK_REMINDERS_SENT_SQL = """
SELECT a.id, CASE WHEN EXISTS (SELECT 1 FROM reminder_receipts r WHERE r.appointment_id = a.id AND r.sent = 1)
                  THEN 1 ELSE a.reminder_sent END AS reminder_sent
FROM appointments a
"""


def _names(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame) -> DataFrame:
    d = doctors.select(F.col("id").alias("doctor_id"), F.col("name").alias("doctor_name"),
                       F.col("email").alias("doctor_email"))
    c = clinics.select(F.col("id").alias("clinic_id"), F.col("name").alias("clinic_name"))
    return appointments.join(d, "doctor_id", "left").join(c, "clinic_id", "left")


def notification_outbox(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame,
                        day: dt.date) -> DataFrame:
    """The mails of ``day``: booking confirmations, doctor notices and reminders, as rows."""
    booked = _names(appointments.filter(booking_date() == F.lit(day)), doctors, clinics)
    symptoms = F.when(is_blank("symptoms"), F.lit(NO_SYMPTOMS)) \
        .otherwise(F.col("symptoms"))
    when_where = F.format_string("%s %s", F.col("appointment_date").cast("string"), F.col("appointment_time"))
    confirmation = booked.select(
        F.lit("confirmation").alias("kind"), F.col("id").alias("appointment_id"),
        F.col("patient_email").alias("recipient"),
        F.format_string("Appointment confirmed: %s", F.col("booking_code")).alias("subject"),
        F.format_string("Dear %s, your appointment with %s at %s on %s is confirmed. Symptoms: %s.",
                        "patient_name", F.coalesce("doctor_name", F.lit("—")),
                        F.coalesce("clinic_name", F.lit("—")), when_where, symptoms).alias("body"))
    to_doctor = norm("doctor_email")
    notice = booked.filter(F.col("doctor_email").contains("@")).select(
        F.lit("doctor_notice").alias("kind"), F.col("id").alias("appointment_id"),
        to_doctor.alias("recipient"),
        F.format_string("New appointment: %s", when_where).alias("subject"),
        F.format_string("Dear %s, %s booked %s at %s. Symptoms: %s.", F.col("doctor_name"),
                        "patient_name", when_where, F.coalesce("clinic_name", F.lit("—")), symptoms)
        .alias("body"))
    due = reminders_due(appointments, doctors, clinics, day)
    reminder = due.select(
        F.lit("reminder").alias("kind"), "appointment_id", "recipient",
        F.format_string("Reminder: appointment on %s %s", F.col("appointment_date").cast("string"),
                        F.col("appointment_time")).alias("subject"),
        F.format_string("Dear %s, this is a reminder of your appointment with %s at %s on %s %s.",
                        "patient_name", "doctor_name", "clinic_name",
                        F.col("appointment_date").cast("string"), F.col("appointment_time")).alias("body"))
    return confirmation.unionByName(notice).unionByName(reminder)


# Reason given to a rejected doctor when none is stored.
DEFAULT_REJECTION = "Không đáp ứng yêu cầu."


def doctor_review_mail(reviews: DataFrame, doctors: DataFrame) -> DataFrame:
    """One mail per decision to approve or reject a doctor's profile, for doctors with a usable email."""
    d = doctors.filter(F.col("email").contains("@")).select(F.col("id").alias("doctor_id"), "name", norm("email").alias("recipient"))
    r = reviews.filter(F.col("decision").isin("approve", "reject")).join(d, "doctor_id")
    rejected = F.col("decision") == "reject"
    reason = F.when(rejected, F.when(F.col("reason") != "", F.col("reason")).otherwise(F.lit(DEFAULT_REJECTION)))
    return r.select(
        F.when(rejected, F.lit("doctor_rejection")).otherwise(F.lit("doctor_approval")).alias("kind"),
        F.col("id").alias("review_id"), "recipient", reason.alias("reason"),
        F.when(rejected, F.lit("Your profile was not approved")).otherwise(F.lit("Your profile was approved")).alias("subject"),
        F.when(rejected, F.concat(F.lit("Dear "), "name", F.lit(", your profile was not approved. Reason: "), reason))
        .otherwise(F.concat(F.lit("Dear "), "name", F.lit(", your profile was approved. Patients can now book you."))).alias("body"))


DOCTOR_REVIEW_MAIL_SQL = f"""
SELECT CASE decision WHEN 'reject' THEN 'doctor_rejection' ELSE 'doctor_approval' END AS kind, r.id AS review_id,
       lower(regexp_replace(d.email, '^\\s+|\\s+$', '', 'g')) AS recipient,
       CASE decision WHEN 'reject' THEN coalesce(nullif(r.reason, ''), '{DEFAULT_REJECTION}') END AS reason
FROM doctor_reviews r JOIN doctors d ON d.id = r.doctor_id
WHERE decision IN ('approve', 'reject') AND contains(d.email, '@')
"""
