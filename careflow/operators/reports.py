"""Dashboards and audits: totals, revenue, status mix, utilisation, demand and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.slots import SLOT_GRID, on_grid
from careflow.functions.text import norm


def admin_totals(doctors: DataFrame, users: DataFrame, appointments: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """One row: doctors, patients (role exactly 'patient'), appointments and whole-VND revenue."""
    patients = users.select(F.count_if(F.col("role") == "patient").cast("long")).scalar()
    appts = appointments.select(F.count(F.lit(1)).cast("long")).scalar()
    revenue = payments.select(F.coalesce(F.sum("amount"), F.lit(0)).cast("long")).scalar()
    return doctors.agg(F.count(F.lit(1)).cast("long").alias("doctors")).select(
        "doctors", patients.alias("patients"), appts.alias("appointments"), revenue.alias("revenue"))


ADMIN_TOTALS_SQL = """
SELECT (SELECT count(*) FROM doctors) AS doctors,
       (SELECT count(*) FROM users WHERE role = 'patient') AS patients,
       (SELECT count(*) FROM appointments) AS appointments,
       (SELECT CAST(trunc(coalesce(sum(amount), 0)) AS BIGINT) FROM payments) AS revenue
"""


def monthly_revenue(spark: SparkSession, payments: DataFrame, year: int = 2026) -> DataFrame:
    """Revenue in millions for each of the 12 months of ``year``; 0.0 for months without payments."""
    # A range on paid_at (not year(paid_at)) so the filter reaches the Parquet scan.
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    by_month = (payments.filter((F.col("paid_at") >= start) & (F.col("paid_at") < end))
                .groupBy(F.month("paid_at").alias("month"))
                .agg(F.sum("amount").alias("total")))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(by_month, "month", "left").select(
        "month", (F.coalesce("total", F.lit(0)) / F.lit(1_000_000)).cast("double").alias("revenue_millions"))


MONTHLY_REVENUE_SQL = """
SELECT m.month, CAST(coalesce(sum(p.amount), 0) / 1000000 AS DOUBLE) AS revenue_millions
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN payments p ON year(p.paid_at) = 2026 AND month(p.paid_at) = m.month
GROUP BY m.month
"""


def status_mix(appointments: DataFrame) -> DataFrame:
    """Count and share of appointments by stored status."""
    total = appointments.select(F.count(F.lit(1))).scalar()
    return appointments.groupBy("status").agg(F.count(F.lit(1)).alias("appointments")).select(
        "status", "appointments", (F.col("appointments") / total).cast("double").alias("share"))


STATUS_MIX_SQL = """
SELECT status, count(*) AS appointments,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM appointments) AS share
FROM appointments GROUP BY status
"""

# Every foreign-key column and the id column it refers to.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("services", "clinic_id", "clinics"),
    ("doctors", "clinic_id", "clinics"),
    ("appointments", "clinic_id", "clinics"),
    ("appointments", "doctor_id", "doctors"),
    ("medical_records", "doctor_id", "doctors"),
    ("aftercare", "doctor_id", "doctors"),
    ("appointments", "user_id", "users"),
    ("payments", "patient_id", "users"),
    ("medical_records", "patient_id", "users"),
    ("aftercare", "patient_id", "users"),
    ("payments", "appointment_id", "appointments"),
    ("messages", "appointment_id", "appointments"),
    ("medical_records", "appointment_id", "appointments"),
    ("aftercare", "appointment_id", "appointments"),
    ("reminder_receipts", "appointment_id", "appointments"),
)


def dangling_references(tables) -> DataFrame:
    """Per foreign-key column: non-null values checked and those pointing at no row.

    Values are counted per distinct id first (a map-side partial aggregate), so
    only distinct ids meet the target's ids in the join.
    """
    parts = []
    for table, column, target in REFERENCES:
        vals = (tables[table].filter(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n")))
        ids = tables[target].select(F.col("id").alias("ref"), F.lit(True).alias("hit")).distinct()
        joined = vals.join(ids, "ref", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("hit").isNull(), F.col("n"))), F.lit(0)).cast("long")
            .alias("dangling"))
            .select(F.lit(f"{table}.{column}").alias("source"), "checked", "dangling"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS source, count(*) AS checked, "
    f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {g} x WHERE x.id = s.{c})) AS dangling "
    f"FROM {t} s WHERE s.{c} IS NOT NULL"
    for t, c, g in REFERENCES)


def doctor_monthly_utilisation(doctors: DataFrame, appointments: DataFrame) -> DataFrame:
    """Share of each known doctor's monthly slot grid held by confirmed appointments."""
    a = (appointments.filter(F.col("status") == "confirmed")
         .join(doctors.select(F.col("id").alias("doctor_id")), "doctor_id", "left_semi")
         .select("doctor_id", F.year("appointment_date").alias("year"),
                 F.month("appointment_date").alias("month"), "appointment_date",
                 F.when(on_grid("appointment_time"), F.col("appointment_time")).alias("grid_time"),
                 F.dayofmonth(F.last_day("appointment_date")).alias("days")))
    # Distinct held slots per day first, so the hot doctor's many repeats collapse early.
    per_slot = a.groupBy("doctor_id", "year", "month", "days", "appointment_date", "grid_time").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_slot.groupBy("doctor_id", "year", "month", "days").agg(
        F.sum("n").alias("appointments"),
        F.count_if(F.col("grid_time").isNotNull()).alias("held_slots"))
    return out.select("doctor_id", "year", "month", F.col("appointments").cast("long"),
                      F.col("held_slots").cast("long"),
                      (F.col("held_slots") / (F.lit(len(SLOT_GRID)) * F.col("days"))).cast("double")
                      .alias("utilisation"))


def _grid_sql() -> str:
    return ", ".join(f"'{t}'" for t in SLOT_GRID)


DOCTOR_MONTHLY_UTILISATION_SQL = f"""
SELECT doctor_id, CAST(year(appointment_date) AS INTEGER) AS year, CAST(month(appointment_date) AS INTEGER) AS month,
       count(*) AS appointments,
       count(DISTINCT (appointment_date, appointment_time)) FILTER (WHERE appointment_time IN ({_grid_sql()})) AS held_slots,
       CAST(count(DISTINCT (appointment_date, appointment_time)) FILTER (WHERE appointment_time IN ({_grid_sql()})) AS DOUBLE)
         / ({len(SLOT_GRID)} * day(last_day(min(appointment_date)))) AS utilisation
FROM appointments
WHERE status = 'confirmed' AND doctor_id IN (SELECT id FROM doctors)
GROUP BY 1, 2, 3
"""


def symptom_keyword_demand(appointments: DataFrame) -> DataFrame:
    """Appointments per symptom keyword and month; keywords compare trimmed and lower-cased."""
    kw = F.array_distinct(F.filter(F.transform(F.split("symptoms", ","), lambda k: norm(k)),
                                   lambda k: k != ""))
    a = appointments.filter(F.col("symptoms").isNotNull()).select(
        F.explode(kw).alias("keyword"), F.year("appointment_date").alias("year"),
        F.month("appointment_date").alias("month"))
    return a.groupBy("keyword", "year", "month").agg(F.count(F.lit(1)).alias("appointments"))


SYMPTOM_KEYWORD_DEMAND_SQL = r"""
WITH k AS (
  SELECT DISTINCT a.id, lower(regexp_replace(p.piece, '^\s+|\s+$', '', 'g')) AS keyword,
         CAST(year(a.appointment_date) AS INTEGER) AS year, CAST(month(a.appointment_date) AS INTEGER) AS month
  FROM appointments a, unnest(string_split(a.symptoms, ',')) AS p(piece)
  WHERE a.symptoms IS NOT NULL)
SELECT keyword, year, month, count(*) AS appointments FROM k WHERE keyword <> '' GROUP BY 1, 2, 3
"""

# Exact counterpart of the estimate, for checking its error.
PATIENTS_PER_CLINIC_MONTH_EXACT_SQL = """
SELECT clinic_id, CAST(year(appointment_date) AS INTEGER) AS year, CAST(month(appointment_date) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS patients_estimate
FROM appointments WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
"""


# Size of the distinct-count sketches as a power of two; counts are off by about 1%.
SKETCH_BITS = 14


def approx_patients_per_clinic_month(appointments: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct signed-up patients per clinic and month, from one mergeable sketch per group."""
    a = appointments.filter(F.col("user_id").isNotNull())
    return a.groupBy("clinic_id", F.year("appointment_date").alias("year"), F.month("appointment_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("patients_estimate"))


def booking_date(code_col: str = "booking_code"):
    """The booking date encoded as yyyyMMdd between the dashes of a booking code, else null."""
    digits = F.regexp_extract(F.col(code_col), r"^[^-]*-([0-9]{8})-", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def approx_booking_lead_days(appointments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of booking-to-visit days per clinic."""
    a = appointments.select("clinic_id", F.datediff("appointment_date", booking_date()).alias("lead"))
    a = a.filter(F.col("lead").isNotNull())
    q = F.percentile_approx("lead", [0.5, 0.9], accuracy)
    return a.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("appointments"), q.alias("q")).select(
        "clinic_id", "appointments", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))
