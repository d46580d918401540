"""Merging accounts that one patient opened under variants of the same email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.functions.text import norm

#: Tables that name patients, and the column that does.
HISTORIES = {"appointments": "user_id", "payments": "patient_id", "messages": "from_user_id", "medical_records": "patient_id",
             "aftercare": "patient_id"}


def _patients(users: DataFrame) -> DataFrame:
    return users.filter((F.coalesce("role", F.lit("patient")) == "patient") & (norm("email") != "")).withColumn("_key", norm("email"))


def merged_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_id) of each patient account that merges into the lowest id with the same email."""
    patients = _patients(users)
    kept = patients.groupBy("_key").agg(F.min("id").alias("kept_id"))
    return patients.select(F.col("id").alias("user_id"), "_key").join(kept, "_key").filter("user_id <> kept_id").select("user_id", "kept_id")


def _names_patient(name: str):
    """Rows whose column holds a patient's id; doctors' messages hold doctor ids."""
    return F.col("sender_role") == "patient" if name == "messages" else F.lit(True)


def moved_rows(merged: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``merged`` with how many rows of each history move."""
    for name, column in HISTORIES.items():
        rows = tables[name].filter(_names_patient(name)).groupBy(F.col(column).alias("user_id")).agg(F.count(F.lit(1)).alias(name))
        merged = merged.join(rows, "user_id", "left")
    return merged.select("user_id", "kept_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in HISTORIES))


def merge_users(users: DataFrame, merged: DataFrame) -> DataFrame:
    """The users table without merged accounts; what a kept account lacks comes from them, lowest id first."""
    fields = [c for c in users.columns if c != "id"]
    parts = _patients(users).join(merged.select(F.col("user_id").alias("id"), "kept_id"), "id").groupBy("kept_id").agg(
        *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(f"_{c}") for c in fields))
    rest = users.join(merged.select(F.col("user_id").alias("id")), "id", "left_anti")
    return rest.join(parts.withColumnRenamed("kept_id", "id"), "id", "left").select(
        *(c if c == "id" else F.coalesce(c, f"_{c}").alias(c) for c in users.columns))


def move_history(table: DataFrame, name: str, merged: DataFrame) -> DataFrame:
    """A history table that names the kept accounts."""
    column = HISTORIES[name]
    to = merged.select(F.col("user_id").alias("_from"), F.col("kept_id").alias("_to"))
    moved = table.join(to, (F.col(column) == F.col("_from")) & _names_patient(name), "left")
    return moved.withColumn(column, F.coalesce("_to", column)).select(*table.columns)


MERGED_ACCOUNTS_SQL = r"""
WITH p AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM users WHERE coalesce(role, 'patient') = 'patient'),
m AS (SELECT id AS user_id, min(id) OVER (PARTITION BY k) AS kept_id FROM p WHERE k <> '')
SELECT user_id, kept_id,
       (SELECT count(*) FROM appointments t WHERE t.user_id = m.user_id) AS appointments,
       (SELECT count(*) FROM payments t WHERE t.patient_id = m.user_id) AS payments,
       (SELECT count(*) FROM messages t WHERE t.from_user_id = m.user_id AND t.sender_role = 'patient') AS messages,
       (SELECT count(*) FROM medical_records t WHERE t.patient_id = m.user_id) AS medical_records,
       (SELECT count(*) FROM aftercare t WHERE t.patient_id = m.user_id) AS aftercare
FROM m WHERE user_id <> kept_id
"""
