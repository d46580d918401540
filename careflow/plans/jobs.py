"""Every job as a function of (spark, tables_path).

``tables_path`` is a folder holding one Parquet file per table
(``<path>/<table>.parquet``).  Jobs that change a table write the new table to
a fresh run folder (see :mod:`careflow.plans.sinks`) and return their per-row
outcomes; read-only jobs return their result lazily.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators import accounts, billing, care, directory, forecast, geo, merging, notify, records, reports, research, scheduling, waiting_list
from careflow.plans.sinks import RunFolder
from careflow.session import run_dir
from careflow.sources.requests import commands, read_request_tables, write_request_tables
from careflow.sources.tables import Tables

# Day used by the daily jobs when none is given.
DEFAULT_DAY = dt.date(2026, 6, 8)


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _checkpointer(spark: SparkSession):
    """Reliable checkpoints in the shared work folder, to cut lineage inside loops."""
    from careflow.session import reliable_checkpointer
    return reliable_checkpointer(spark)


# ------------------------------------------------------------------ directory


def clinic_directory(spark: SparkSession, path: str) -> DataFrame:
    return directory.clinic_directory(_t(spark, path).clinics)


def service_catalog(spark: SparkSession, path: str, clinic_id: int | None = None) -> DataFrame:
    return directory.service_catalog(_t(spark, path).services, clinic_id)


def doctor_fees(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return directory.doctor_fees(t.doctors, t.services)


def doctor_profiles(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return directory.doctor_profiles(t.doctors, t.clinics)


def clinic_specialties(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return directory.clinic_specialties(t.clinics, t.specialties)


def staffed_specialties(spark: SparkSession, path: str) -> DataFrame:
    return directory.staffed_specialties(_t(spark, path).doctors)


def doctor_search(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return directory.doctor_search(commands(t.request_log, "doctor_search"), t.doctors, t.services)


def clinic_text_search(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return directory.clinic_text_search(commands(t.request_log, "clinic_search"), t.clinics)


def clinic_distances(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return geo.clinic_distances(commands(t.request_log, "nearby"), t.clinics)


def nearest_clinics(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    t = _t(spark, path)
    return geo.nearest_clinics(commands(t.request_log, "nearby"), t.clinics, k)


# ------------------------------------------------------------------ care histories


def patient_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.patient_appointments(t.appointments, t.doctors, t.clinics)


def doctor_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.doctor_appointments(t.appointments, t.doctors, t.clinics)


def booking_lookup(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.booking_lookup(commands(t.request_log, "lookup"), t.appointments, t.doctors, t.clinics)


def patient_medical_records(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.patient_medical_records(t.medical_records, t.doctors)


def patient_aftercare(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.patient_aftercare(t.aftercare, t.doctors)


def message_threads(spark: SparkSession, path: str) -> DataFrame:
    return care.message_threads(_t(spark, path).messages)


def patient_timeline(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return care.patient_timeline(t.appointments, t.payments, t.messages, t.medical_records, t.aftercare)


# ------------------------------------------------------------------ billing


def patient_payments(spark: SparkSession, path: str) -> DataFrame:
    return billing.patient_payments(_t(spark, path).payments)


def unpaid_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return billing.unpaid_appointments(t.appointments, t.payments)


def repeated_payments(spark: SparkSession, path: str) -> DataFrame:
    return billing.repeated_payments(_t(spark, path).payments)


def record_payments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "record_payments")
    rows, _ = billing.record_payments(t.payments, commands(t.request_log, "payment"))
    out = run.saved(rows, "recorded")
    run.save(t.payments.unionByName(out.drop("seq")), "payments")
    return out


# ------------------------------------------------------------------ reports


def admin_totals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.admin_totals(t.doctors, t.users, t.appointments, t.payments)


def monthly_revenue(spark: SparkSession, path: str, year: int = 2026) -> DataFrame:
    return reports.monthly_revenue(spark, _t(spark, path).payments, year)


def status_mix(spark: SparkSession, path: str) -> DataFrame:
    return reports.status_mix(_t(spark, path).appointments)


def dangling_references(spark: SparkSession, path: str) -> DataFrame:
    return reports.dangling_references(_t(spark, path))


def doctor_monthly_utilisation(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.doctor_monthly_utilisation(t.doctors, t.appointments)


def symptom_keyword_demand(spark: SparkSession, path: str) -> DataFrame:
    return reports.symptom_keyword_demand(_t(spark, path).appointments)


def approx_patients_per_clinic_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_patients_per_clinic_month(_t(spark, path).appointments)


def approx_booking_lead_days(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_booking_lead_days(_t(spark, path).appointments)


# ------------------------------------------------------------------ accounts


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return accounts.user_profiles(_t(spark, path).users)


def patient_roster(spark: SparkSession, path: str) -> DataFrame:
    return accounts.patient_roster(_t(spark, path).users)


def doctor_roster(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return accounts.doctor_roster(t.doctors, t.users)


def validate_patient_signups(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return accounts.validate_patient_signups(commands(t.request_log, "patient_signup"), t.users)


def validate_doctor_signups(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return accounts.validate_doctor_signups(commands(t.request_log, "doctor_signup"), t.users)


def resolve_accounts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return accounts.resolve_accounts(commands(t.request_log, "login"), t.users, t.doctors)


def login_counts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    logins = commands(t.request_log, "login").filter(F.col("success"))
    resolved = accounts.resolve_accounts(logins, t.users, t.doctors)
    run = RunFolder(spark, "login_counts")
    new_users = spark.read.parquet(run.save(accounts.login_counts(t.users, resolved), "users"))
    return new_users.select(F.col("id").alias("user_id"), "login_count")


def reset_attempt_audit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return accounts.reset_attempt_audit(commands(t.request_log, "reset_request"),
                                        commands(t.request_log, "reset_attempt"))


def register_patients(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "register_patients")
    decided = accounts.admit_patient_signups(commands(t.request_log, "patient_signup"), t.users,
                                             _checkpointer(spark))
    decided = run.saved(decided, "verdicts")
    rows, new_users = accounts.register_patients(t.users, decided)
    rows = run.saved(rows, "admitted")
    run.save(new_users, "users")
    return rows


def register_doctors(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "register_doctors")
    rows, new_doctors, new_users = accounts.register_doctors(
        t.users, t.doctors, t.specialties, commands(t.request_log, "doctor_signup"))
    rows = run.saved(rows, "admitted")
    run.save(new_doctors, "doctors")
    run.save(new_users, "users")
    return rows


def update_profiles(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "update_profiles")
    outcomes, new_users = accounts.update_profiles(t.users, commands(t.request_log, "profile_update"))
    outcomes = run.saved(outcomes, "outcomes")
    run.save(new_users, "users")
    return outcomes


# ------------------------------------------------------------------ scheduling


def slot_availability(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return scheduling.slot_availability(commands(t.request_log, "slots"), t.appointments)


def doctor_day_capacity(spark: SparkSession, path: str, start: dt.date = dt.date(2026, 6, 1),
                        end: dt.date = dt.date(2026, 6, 14)) -> DataFrame:
    t = _t(spark, path)
    return scheduling.doctor_day_capacity(t.doctors, t.services, t.appointments, start, end)


def double_booked_slots(spark: SparkSession, path: str) -> DataFrame:
    return scheduling.double_booked_slots(_t(spark, path).appointments)


def fill_booking_contacts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return scheduling.fill_booking_contacts(commands(t.request_log, "book"), t.users)


def authorize_commands(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    log = t.request_log
    return scheduling.authorize_commands(
        t.appointments, commands(log, "edit"), commands(log, "reschedule"), commands(log, "cancel"),
        commands(log, "review"))


def slot_conflicts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    log = t.request_log
    return scheduling.slot_conflicts(t.appointments, commands(log, "book"), commands(log, "edit"),
                                     commands(log, "reschedule"))


def _mutation(spark: SparkSession, path: str, job: str, kind: str, fn) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, job)
    outcomes, new_table = fn(t.appointments, commands(t.request_log, kind))
    outcomes = run.saved(outcomes, "outcomes")
    run.save(new_table, "appointments")
    return outcomes


def edit_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _mutation(spark, path, "edit_appointments", "edit", scheduling.edit_appointments)


def reschedule_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _mutation(spark, path, "reschedule_appointments", "reschedule", scheduling.reschedule_appointments)


def cancel_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _mutation(spark, path, "cancel_appointments", "cancel", scheduling.cancel_appointments)


def review_appointments(spark: SparkSession, path: str) -> DataFrame:
    return _mutation(spark, path, "review_appointments", "review", scheduling.review_appointments)


def book_appointments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "book_appointments")
    outcomes, new_table = scheduling.book_appointments(t.appointments, commands(t.request_log, "book"),
                                                       t.doctors, t.clinics)
    outcomes = run.saved(outcomes, "outcomes")
    run.save(new_table, "appointments")
    return outcomes


def linked_doctor_groups(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return scheduling.linked_doctor_groups(commands(t.request_log, "edit"), t.appointments,
                                           _checkpointer(spark))


# ------------------------------------------------------------------ records


def _append(spark: SparkSession, path: str, job: str, kind: str, table: str, fn) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, job)
    rows, _ = fn(t[table], commands(t.request_log, kind))
    rows = run.saved(rows, "stored")
    run.save(t[table].unionByName(rows.drop("seq")), table)
    return rows


def append_messages(spark: SparkSession, path: str) -> DataFrame:
    return _append(spark, path, "append_messages", "message", "messages", records.append_messages)


def append_medical_records(spark: SparkSession, path: str) -> DataFrame:
    return _append(spark, path, "append_medical_records", "medical_record", "medical_records",
                   records.append_medical_records)


def append_aftercare(spark: SparkSession, path: str) -> DataFrame:
    return _append(spark, path, "append_aftercare", "aftercare", "aftercare", records.append_aftercare)


# ------------------------------------------------------------------ notifications


def mark_reminders_sent(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "mark_reminders_sent")
    new = spark.read.parquet(run.save(notify.mark_reminders_sent(t.appointments, t.reminder_receipts),
                                      "appointments"))
    return new.select("id", "reminder_sent")


def notification_outbox(spark: SparkSession, path: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    t = _t(spark, path)
    run = RunFolder(spark, "notification_outbox")
    box = notify.notification_outbox(t.appointments, t.doctors, t.clinics, day)
    return spark.read.json(run.save(box, "outbox", "json", ignoreNullFields="false"),
                           schema="kind string, appointment_id bigint, recipient string, subject string, "
                                  "body string")


def daily_reminder_run(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Find the day's due reminders, write them to the outbox, then merge delivery receipts.

    Returns the reminders of this run.  The receipts merge writes a new
    appointments table; run again on it, only undelivered reminders come back.
    """
    t = _t(spark, path)
    run = RunFolder(spark, "daily_reminder_run")
    due = run.saved(notify.reminders_due(t.appointments, t.doctors, t.clinics, as_of), "outbox")
    run.save(notify.mark_reminders_sent(t.appointments, t.reminder_receipts), "appointments")
    return due


# ------------------------------------------------------------------ request feed


def ingest_requests(spark: SparkSession, path: str) -> DataFrame:
    """Type the request feed into a table per kind and a quarantine, and return every seq's verdict."""
    folder = f"{run_dir(spark, 'ingest_requests')}/requests"
    write_request_tables(_t(spark, path).request_log, folder)
    return read_request_tables(spark, folder).select("seq", "kind", "ts", "valid", "reason")


def apply_appointment_commands(spark: SparkSession, path: str) -> DataFrame:
    """Replay the logged booking, edit, reschedule, cancel and review commands in seq order.

    Writes the final appointments table and returns every command's outcome.
    """
    from careflow.operators.replay import REPLAY_KINDS, replay_commands, unify_commands
    t = _t(spark, path)
    run = RunFolder(spark, "apply_appointment_commands")
    cmds = unify_commands({k: commands(t.request_log, k) for k in REPLAY_KINDS})
    outcomes, table = replay_commands(t.appointments, cmds, t.doctors, t.clinics, _checkpointer(spark))
    outcomes = run.saved(outcomes, "outcomes")
    run.save(table, "appointments")
    return outcomes


def appointment_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every state that each appointment went through while the logged commands were applied in seq order."""
    from careflow.operators.replay import REPLAY_KINDS, appointment_versions as versions, replay_history, unify_commands
    t = _t(spark, path)
    cmds = unify_commands({k: commands(t.request_log, k) for k in REPLAY_KINDS})
    states = replay_history(t.appointments, cmds, t.doctors, t.clinics, _checkpointer(spark))[2]
    return RunFolder(spark, "appointment_versions").saved(versions(t.appointments, states), "versions")


def cancellation_risk(spark: SparkSession, path: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Risk of cancellation for every upcoming confirmed appointment."""
    from careflow.operators.risk import cancellation_risk as risk
    return risk(_t(spark, path).appointments, as_of)


def doctor_review_mail(spark: SparkSession, path: str) -> DataFrame:
    """Write the mails about admins' decisions for the mail sender, and return them."""
    t = _t(spark, path)
    return RunFolder(spark, "doctor_review_mail").saved(notify.doctor_review_mail(t.doctor_reviews, t.doctors), "outbox")


def missed_follow_ups(spark: SparkSession, path: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    t = _t(spark, path)
    return care.missed_follow_ups(t.aftercare, t.appointments, t.users, as_of)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return billing.payment_reconciliation(t.appointments, t.payments, t.doctors, t.services)


def clinic_demand_forecast(spark: SparkSession, path: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    t = _t(spark, path)
    return forecast.clinic_demand_forecast(t.clinics, t.appointments, as_of)


def fill_freed_slots(spark: SparkSession, path: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    t = _t(spark, path)
    return waiting_list.fill_freed_slots(t.appointments, t.doctors, as_of)


def merge_patient_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Write the users and history tables after merging, and return the merged accounts with the rows that moved."""
    t = _t(spark, path)
    run = RunFolder(spark, "merge_patient_accounts")
    merged = run.saved(merging.moved_rows(merging.merged_accounts(t.users), {name: t[name] for name in merging.HISTORIES}), "merged")
    run.save(merging.merge_users(t.users, merged), "users")
    for name in merging.HISTORIES:
        run.save(merging.move_history(t[name], name, merged), name)
    return merged


def research_export(spark: SparkSession, path: str, secret: str | None = None) -> DataFrame:
    """Records for research.  The secret comes from RESEARCH_SECRET; without it, keys hold for this run only."""
    t = _t(spark, path)
    return research.research_export(t.medical_records, t.users, t.doctors, secret or os.environ.get("RESEARCH_SECRET") or secrets.token_hex())
