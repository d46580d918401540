"""Declared schemas of the clinic tables and a loader that conforms files to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

# Column order is the file order of each table.
SCHEMAS: dict[str, str] = {
    "specialties": "id bigint, name string",
    "clinics": (
        "id bigint, name string, address string, lat double, lng double, phone string, "
        "specialty_ids string"
    ),
    "services": (
        "id bigint, name string, description string, price bigint, category string, "
        "clinic_id bigint"
    ),
    "doctors": (
        "id bigint, name string, specialty_id bigint, specialty_name string, clinic_id bigint, "
        "experience_years int, rating double, symptoms string, email string"
    ),
    "users": (
        "id bigint, fullname string, email string, username string, phone string, "
        "password_hash string, created_at timestamp_ntz, role string, cccd string, "
        "gender string, dob date, login_count bigint, status string"
    ),
    "appointments": (
        "id bigint, patient_name string, patient_email string, doctor_id bigint, "
        "clinic_id bigint, appointment_date date, appointment_time string, symptoms string, "
        "status string, user_id bigint, reminder_sent int, patient_phone string, "
        "attachment string, rejection_reason string, booking_for string, booking_code string, "
        "patient_dob date, patient_gender string, patient_address string, "
        "payment_method string, payment_status string, patient_cccd string"
    ),
    "payments": (
        "id bigint, appointment_id bigint, patient_id bigint, amount decimal(18,2), "
        "method string, status string, paid_at timestamp_ntz"
    ),
    "messages": (
        "id bigint, from_user_id bigint, to_doctor_id bigint, appointment_id bigint, "
        "content string, sent_at timestamp_ntz, is_read int, sender_role string"
    ),
    "medical_records": (
        "id bigint, patient_id bigint, doctor_id bigint, appointment_id bigint, "
        "diagnosis string, prescription string, notes string, created_at timestamp_ntz"
    ),
    "aftercare": (
        "id bigint, appointment_id bigint, patient_id bigint, doctor_id bigint, "
        "instructions string, follow_up_date date, status string, created_at timestamp_ntz"
    ),
    "request_log": (
        "seq bigint, ts timestamp_ntz, kind string, actor_role string, actor_id bigint, "
        "body string"
    ),
    "reminder_receipts": (
        "appointment_id bigint, attempted_at timestamp_ntz, sent int, error string"
    ),
    "doctor_reviews": "id bigint, doctor_id bigint, decision string, reason string, decided_at timestamp_ntz",
}



def schema_of(name: str) -> StructType:
    """The declared StructType of a table."""
    return _parse_datatype_string(SCHEMAS[name])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, casting where the stored type differs.

    Columns the input lacks are added as typed nulls; extra columns are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a tables folder (``<base>/<name>.parquet``) with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), schema_of(name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).appointments``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
