"""A small hand-worked set of clinic tables with known answers.

All names, emails and amounts are made up for the tests.  ``D`` is the day
most appointments fall on.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from careflow.sources.tables import conform, schema_of

D = dt.date(2026, 6, 8)
D1 = D + dt.timedelta(days=1)
TS = dt.datetime(2026, 6, 1, 9, 0, 0)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = schema_of(table)
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return conform(spark.createDataFrame(full, schema), schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    t = {}
    t["specialties"] = frame(spark, "specialties", [
        {"id": 1, "name": "Nội tổng quát"}, {"id": 2, "name": "Tim mạch"}])
    t["clinics"] = frame(spark, "clinics", [
        {"id": 1, "name": "Phòng khám Một", "address": "1 Đường A, Quận 1", "lat": 0.0, "lng": 1.0,
         "phone": "0281", "specialty_ids": "1, 2"},
        {"id": 2, "name": "Phòng khám Hai", "address": "2 Đường B", "lat": 1.0, "lng": 0.0,
         "phone": "0282", "specialty_ids": "2,99"},
        {"id": 3, "name": "Phòng khám Ba", "address": "3 Đường C", "lat": 0.0, "lng": 180.0,
         "phone": "0283", "specialty_ids": None}])
    t["doctors"] = frame(spark, "doctors", [
        {"id": 1, "name": "BS. An", "specialty_id": 1, "specialty_name": "Nội tổng quát", "clinic_id": 1,
         "experience_years": 10, "rating": 4.5, "symptoms": "Ho, sốt", "email": "a@example.com"},
        {"id": 2, "name": "BS. Bình", "specialty_id": 2, "specialty_name": "Tim mạch", "clinic_id": 2,
         "experience_years": 5, "rating": 4.0, "symptoms": "đau ngực", "email": None},
        {"id": 3, "name": "BS. Chi", "specialty_id": 99, "specialty_name": "Other", "clinic_id": 9,
         "experience_years": 1, "rating": 3.0, "symptoms": None, "email": "c@example.com"}])
    t["services"] = frame(spark, "services", [
        {"id": 1, "name": "Khám", "description": "x", "price": 300000, "category": "Nội tổng quát", "clinic_id": 1},
        {"id": 2, "name": "Khám nhanh", "description": "y", "price": 150000, "category": "Nội tổng quát",
         "clinic_id": 1},
        {"id": 3, "name": "Tim", "description": "z", "price": 500000, "category": "Tim mạch", "clinic_id": 1}])
    t["users"] = frame(spark, "users", [
        {"id": 1, "fullname": "Patient One", "email": "p1@example.com", "username": "p1", "role": "patient",
         "created_at": TS},
        {"id": 2, "fullname": "Patient Two", "email": "p2@example.com", "username": "p2", "role": "patient",
         "created_at": TS},
        {"id": 3, "fullname": "Doctor A", "email": "a@example.com", "role": "doctor", "status": "locked",
         "created_at": TS}])

    def appt(i, doctor, clinic, day, time, status, user, sent):
        return {"id": i, "patient_name": f"Name {i}", "patient_email": f"n{i}@example.com", "doctor_id": doctor,
                "clinic_id": clinic, "appointment_date": day, "appointment_time": time, "status": status,
                "user_id": user, "reminder_sent": sent, "booking_for": "self",
                "booking_code": f"MB-20260601-{i:04d}", "payment_method": "at_hospital",
                "payment_status": "pay_later", "symptoms": "ho"}
    t["appointments"] = frame(spark, "appointments", [
        appt(1, 1, 1, D, "08:00", "confirmed", 1, 0),
        appt(2, 1, 1, D, "08:30", "cancelled", 1, 0),
        appt(3, 1, 1, D, "09:00", "confirmed", None, None),
        appt(4, 1, 1, D, "12:15", "confirmed", 2, 1),
        appt(5, 7, 1, D, "08:00", "confirmed", 1, 0),
        appt(6, 2, 2, D1, "08:00", "confirmed", 1, 0)])
    t["payments"] = frame(spark, "payments", [
        {"id": 1, "appointment_id": 1, "patient_id": 1, "amount": decimal.Decimal("200000.50"), "method": "cash",
         "status": "paid", "paid_at": TS},
        {"id": 2, "appointment_id": 1, "patient_id": 1, "amount": decimal.Decimal("200000.25"), "method": "cash",
         "status": "paid", "paid_at": TS + dt.timedelta(milliseconds=116)},
        {"id": 3, "appointment_id": 6, "patient_id": 2, "amount": decimal.Decimal("100000.00"), "method": "card",
         "status": "paid", "paid_at": TS}])
    return t


def commands(spark: SparkSession, kind: str, rows: list[dict]) -> DataFrame:
    """Typed commands as the request feed would give them (seq, ts, actor and body fields)."""
    from careflow.sources.requests import DEFAULTS, FIELD_TYPES, _SQL_TYPES, _fields_of
    fields = _fields_of(kind)
    ddl = ("seq bigint, ts timestamp_ntz, kind string, actor_role string, actor_id bigint, "
           + ", ".join(f"{f} {_SQL_TYPES[FIELD_TYPES[f]]}" for f in fields))
    defaults = DEFAULTS.get(kind, {})
    data = []
    for r in rows:
        row = {"kind": kind, "ts": r.get("ts", TS), **{f: defaults.get(f) for f in fields}}
        row.update(r)
        data.append(row)
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string(ddl)
    return spark.createDataFrame([{f.name: d.get(f.name) for f in schema.fields} for d in data], schema)
