"""Payments: histories, unpaid visits, repeated submissions and recording new payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.ids import assign_ids, max_id
from careflow.operators.directory import DOCTOR_FEES_SQL, doctor_fees
from careflow.functions.ranking import positions


def patient_payments(payments: DataFrame) -> DataFrame:
    """Each patient's payments, newest first; repeated submissions stay separate rows."""
    p = positions(payments, ["patient_id"], F.to_date("paid_at"), True,
                  [F.col("paid_at").desc(), F.col("id").asc()])
    return p.select("patient_id", F.col("id").alias("payment_id"), "position", "appointment_id",
                    "amount", "method", "status", "paid_at")


PATIENT_PAYMENTS_SQL = """
SELECT patient_id, id AS payment_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY paid_at DESC, id) AS INTEGER) AS position,
       appointment_id, amount, method, status, paid_at
FROM payments
"""


def unpaid_appointments(appointments: DataFrame, payments: DataFrame) -> DataFrame:
    """Confirmed, signed-up appointments with no payment by their own patient."""
    a = appointments.filter((F.col("status") == "confirmed") & F.col("user_id").isNotNull())
    paid = payments.select(F.col("appointment_id").alias("id"), F.col("patient_id").alias("user_id"))
    return a.join(paid, ["id", "user_id"], "left_anti").select(
        "user_id", F.col("id").alias("appointment_id"), "appointment_date", "appointment_time",
        "doctor_id")


UNPAID_APPOINTMENTS_SQL = """
SELECT a.user_id, a.id AS appointment_id, a.appointment_date, a.appointment_time, a.doctor_id
FROM appointments a
WHERE a.status = 'confirmed' AND a.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.appointment_id = a.id AND p.patient_id = a.user_id)
"""

# A repeat is paid less than this many microseconds after its predecessor.
REPEAT_WINDOW_US = 1_000_000


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Payments following an identical one (appointment, payer, amount, method) within a second."""
    keys = ["appointment_id", "patient_id", "amount", "method"]
    w = Window.partitionBy(*keys).orderBy("paid_at", "id")
    p = payments.select("id", *keys, "paid_at",
                        F.lag("id").over(w).alias("previous_id"),
                        F.lag("paid_at").over(w).alias("previous_at"))
    # Taken from the clinics' own clock, so that no time zone comes in.
    gap = F.expr("timestampdiff(MICROSECOND, previous_at, paid_at)")
    return (p.filter(F.col("previous_id").isNotNull())
            .withColumn("gap_us", gap)
            .filter(F.col("gap_us") < REPEAT_WINDOW_US)
            .select(F.col("id").alias("payment_id"), "previous_id", "appointment_id", "patient_id",
                    "gap_us"))


REPEATED_PAYMENTS_SQL = """
WITH p AS (
  SELECT id, appointment_id, patient_id, paid_at,
         lag(id) OVER w AS previous_id, lag(paid_at) OVER w AS previous_at
  FROM payments
  WINDOW w AS (PARTITION BY appointment_id, patient_id, amount, method ORDER BY paid_at, id))
SELECT id AS payment_id, previous_id, appointment_id, patient_id,
       epoch_us(paid_at) - epoch_us(previous_at) AS gap_us
FROM p WHERE previous_id IS NOT NULL AND epoch_us(paid_at) - epoch_us(previous_at) < 1000000
"""


def record_payments(payments: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record payment commands of known actors as paid payments.

    Returns (recorded rows with their seq, new payments table).  Ids continue
    from the table's largest id in seq order.
    """
    c = cmds.filter(F.col("actor_id").isNotNull()).select(
        "seq", "appointment_id", F.col("actor_id").alias("patient_id"),
        F.col("amount").cast("decimal(18,2)").alias("amount"), "method",
        F.lit("paid").alias("status"), F.col("ts").alias("paid_at"))
    rows = assign_ids(c, "seq", max_id(payments)).select(
        "seq", "id", "appointment_id", "patient_id", "amount", "method", "status", "paid_at")
    return rows, payments.unionByName(rows.drop("seq"))


def record_payments_sql() -> str:
    from careflow.sources.requests import commands_sql
    return f"""
WITH {commands_sql('payment', 'c')}
SELECT seq, (SELECT coalesce(max(id), 0) FROM payments) + row_number() OVER (ORDER BY seq) AS id,
       appointment_id, actor_id AS patient_id, amount, method, 'paid' AS status, ts AS paid_at
FROM c WHERE actor_id IS NOT NULL
"""


# What the booking page asks for when no fee is listed, in VND.
STANDARD_FEE = 200_000


def payment_reconciliation(appointments: DataFrame, payments: DataFrame, doctors: DataFrame, services: DataFrame) -> DataFrame:
    """Money received against the fee due for every appointment, and for every unknown appointment that was paid.

    Only confirmed appointments owe anything.  A negative balance is to be collected, a positive one refunded.
    """
    fees = doctor_fees(doctors, services).select("doctor_id", "fee")
    due = F.when(F.col("status") == "confirmed", F.coalesce(F.when(F.col("fee") != 0, F.col("fee")), F.lit(STANDARD_FEE))).otherwise(0)
    owed = appointments.select(F.col("id").alias("appointment_id"), "status", "doctor_id").join(fees, "doctor_id", "left").select(
        "appointment_id", "status", due.cast("decimal(28,2)").alias("due"))
    received = payments.groupBy("appointment_id").agg(F.sum("amount").cast("decimal(28,2)").alias("paid"))
    none = F.lit(0).cast("decimal(28,2)")
    both = owed.join(received, "appointment_id", "full").select(
        "appointment_id", "status", F.coalesce("due", none).alias("due"), F.coalesce("paid", none).alias("paid"))
    return both.withColumn("balance", (F.col("paid") - F.col("due")).cast("decimal(28,2)"))


PAYMENT_RECONCILIATION_SQL = f"""
WITH fees AS ({DOCTOR_FEES_SQL}),
owed AS (SELECT a.id, a.status, CASE WHEN a.status = 'confirmed' THEN coalesce(nullif(f.fee, 0), {STANDARD_FEE}) ELSE 0 END AS due
         FROM appointments a LEFT JOIN fees f ON f.doctor_id = a.doctor_id),
received AS (SELECT appointment_id, sum(amount) AS paid FROM payments GROUP BY 1)
SELECT coalesce(o.id, r.appointment_id) AS appointment_id, o.status, CAST(coalesce(o.due, 0) AS DECIMAL(28, 2)) AS due,
       CAST(coalesce(r.paid, 0) AS DECIMAL(28, 2)) AS paid, CAST(coalesce(r.paid, 0) - coalesce(o.due, 0) AS DECIMAL(28, 2)) AS balance
FROM owed o FULL JOIN received r ON r.appointment_id = o.id
"""
