"""Medical records for research, with nothing in them that names a patient or doctor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.accounts import gender_label


def pseudonym(kind: str, id_col: str, secret: str) -> Column:
    """A key for an id that only holders of the secret can compute: a nested SHA-256 of both."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), F.col(id_col).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|{kind}|"), inner), 256)


def research_export(records: DataFrame, users: DataFrame, doctors: DataFrame, secret: str) -> DataFrame:
    """One row per record: keys in place of ids, month, age in tens, gender, specialty, diagnosis and prescription.

    Records of one person keep one key for as long as the secret stays the same.
    """
    if not secret:
        raise ValueError("a secret is needed")
    u = users.select(F.col("id").alias("patient_id"), "dob", gender_label().alias("gender"))
    d = doctors.select(F.col("id").alias("doctor_id"), "specialty_id")
    day = F.to_date("created_at")
    before_birthday = F.month(day) * 100 + F.dayofmonth(day) < F.month("dob") * 100 + F.dayofmonth("dob")
    age = F.year(day) - F.year("dob") - before_birthday.cast("int")
    return records.join(u, "patient_id", "left").join(d, "doctor_id", "left").select(
        pseudonym("patient", "patient_id", secret).alias("patient_key"), pseudonym("doctor", "doctor_id", secret).alias("doctor_key"),
        F.year(day).alias("year"), F.month(day).alias("month"),
        F.when(F.col("dob") <= day, (F.floor(age / 10) * 10).cast("int")).alias("age_group"),
        F.coalesce("gender", F.lit("")).alias("gender"), "specialty_id", "diagnosis", "prescription")
