"""Appending care records written through the request feed: messages, diagnoses, aftercare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.ids import assign_ids, max_id



def _by_doctor():
    return F.col("actor_role") == "doctor"



def append_messages(messages: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store chat messages of patients and doctors.  Returns (stored rows with seq, new table).

    A doctor's message stores the doctor's id as both sender and doctor and
    drops the recipient.
    """
    c = cmds.filter(F.col("actor_id").isNotNull() & F.col("actor_role").isin("patient", "doctor"))
    c = c.select("seq", F.col("actor_id").alias("from_user_id"),
                 F.when(_by_doctor(), F.col("actor_id")).otherwise(F.col("to_doctor_id")).alias("to_doctor_id"),
                 "appointment_id", "content", F.col("ts").alias("sent_at"), F.lit(0).alias("is_read"),
                 F.col("actor_role").alias("sender_role"))
    rows = assign_ids(c, "seq", max_id(messages)).select("seq", *messages.columns)
    return rows, messages.unionByName(rows.drop("seq"))


def append_medical_records(records: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store diagnoses written by doctors; other roles are refused."""
    c = cmds.filter(_by_doctor() & F.col("actor_id").isNotNull()).select(
        "seq", "patient_id", F.col("actor_id").alias("doctor_id"), "appointment_id", "diagnosis",
        "prescription", F.coalesce("notes", F.lit("")).alias("notes"), F.col("ts").alias("created_at"))
    rows = assign_ids(c, "seq", max_id(records)).select("seq", *records.columns)
    return rows, records.unionByName(rows.drop("seq"))


def append_aftercare(aftercare: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store aftercare plans written by doctors, with an optional follow-up date."""
    c = cmds.filter(_by_doctor() & F.col("actor_id").isNotNull()).select(
        "seq", "appointment_id", "patient_id", F.col("actor_id").alias("doctor_id"), "instructions",
        "follow_up_date", F.lit("active").alias("status"), F.col("ts").alias("created_at"))
    rows = assign_ids(c, "seq", max_id(aftercare)).select("seq", *aftercare.columns)
    return rows, aftercare.unionByName(rows.drop("seq"))


def _append_sql(kind: str, table: str, select: str, where: str) -> str:
    from careflow.sources.requests import commands_sql
    return f"""
WITH {commands_sql(kind, 'c')}
SELECT c.seq, (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY c.seq) AS id, {select}
FROM c WHERE {where}
"""


def append_messages_sql() -> str:
    return _append_sql(
        "message", "messages",
        "actor_id AS from_user_id, CASE WHEN actor_role = 'doctor' THEN actor_id ELSE to_doctor_id END AS to_doctor_id, "
        "appointment_id, content, ts AS sent_at, 0 AS is_read, actor_role AS sender_role",
        "actor_id IS NOT NULL AND actor_role IN ('patient', 'doctor')")


def append_medical_records_sql() -> str:
    return _append_sql(
        "medical_record", "medical_records",
        "patient_id, actor_id AS doctor_id, appointment_id, diagnosis, prescription, coalesce(notes, '') AS notes, "
        "ts AS created_at",
        "actor_role = 'doctor' AND actor_id IS NOT NULL")


def append_aftercare_sql() -> str:
    return _append_sql(
        "aftercare", "aftercare",
        "appointment_id, patient_id, actor_id AS doctor_id, instructions, follow_up_date, 'active' AS status, "
        "ts AS created_at",
        "actor_role = 'doctor' AND actor_id IS NOT NULL")
