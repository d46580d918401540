"""Alerts for reminders that were not delivered in time.

Reminders and delivery receipts are two feeds in order of time.  Either can run ahead of the other; the
slower one sets the clock.  What both say of an appointment is gathered under the deadline that it counts for, and
comes out when the clock has passed that deadline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.operators.notify import to_remind
from careflow.session import run_dir
from careflow.sources.tables import Tables
from careflow.streaming.common import run_available, use_rocksdb_state

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
#: Reminders go out from half past six, and the last at seven.
SENT_AT_HOUR = 7
SENDING_TIME = 30 * MINUTE

REMINDER_FEED = "appointment_id long, patient_name string, patient_phone string, sent_at timestamp_ntz"
RECEIPT_FEED = "appointment_id long, attempted_at timestamp_ntz, sent int"
#: Times are microseconds on the clinics' own clocks, which no time zone touches.
_ALERT = "appointment_id long, patient_name string, patient_phone string, deadline long, failed_attempts long"


def _micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {time})")


def reminder_feed(appointments: DataFrame, doctors: DataFrame, clinics: DataFrame) -> DataFrame:
    """The reminders of all days, each at seven on its appointment's date; doctor and clinic must exist."""
    known = to_remind(appointments).join(doctors.select(F.col("id").alias("doctor_id")), "doctor_id", "left_semi").join(
        clinics.select(F.col("id").alias("clinic_id")), "clinic_id", "left_semi")
    at = F.expr(f"timestampadd(HOUR, {SENT_AT_HOUR}, cast(appointment_date AS timestamp_ntz))")
    return known.select(F.col("id").alias("appointment_id"), "patient_name", "patient_phone", at.alias("sent_at"))


def _deadlines(at: str, wait: int) -> Column:
    """The deadlines, ``wait`` after seven, of the days for which a receipt is in time: from half past six to the deadline."""
    first = F.col(at) + F.pmod(F.lit(SENT_AT_HOUR * 60 * MINUTE + wait) - F.col(at), F.lit(DAY))
    last = F.col(at) + (SENDING_TIME + wait)
    return F.when(first <= last, F.sequence(first, last, F.lit(DAY))).otherwise(F.array().cast("array<long>"))


def start_undelivered_reminders(reminders: DataFrame, receipts: DataFrame, out: str, checkpoint: str, hours: int = 1,
                                trigger: dict | None = None):
    """Write an alert for each reminder without a delivery by ``hours`` after seven, once, as soon as both feeds are past that time.

    A row without an appointment only moves its feed's clock.  A feed that can fall silent needs such rows, also after a restart.
    """
    wait = hours * 60 * MINUTE

    def timed(feed: DataFrame) -> DataFrame:
        # Deadlines are the clock, put back by the wait.  Rows of one time can come in several micro-batches, so it stays a little behind them.
        return feed.withColumn("deadline", F.timestamp_micros("deadline")).withWatermark("deadline", f"{hours} hours 1 second")

    due = reminders.select("appointment_id", (_micros("sent_at") + wait).alias("deadline"), F.struct("patient_name", "patient_phone").alias("reminder"))
    # One copy of each receipt, without its appointment, moves the clock; the others count for their deadlines.
    tried = receipts.withColumn("at", _micros("attempted_at"))
    tried = tried.select("at", "sent", F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("long").alias("appointment_id"), (F.col("at") + wait).alias("deadline"))),
        F.transform(_deadlines("at", wait), lambda end: F.struct(F.col("appointment_id"), end.alias("deadline"))))).alias("_for"))
    tried = tried.select("_for.*", "at", "sent")
    # A test of the id alone would be moved ahead of the clock, which then missed the rows without one.
    rows = timed(due).unionByName(timed(tried), allowMissingColumns=True).filter("appointment_id is not null or deadline is null")
    found = rows.groupBy("appointment_id", "deadline").agg(
        F.max("reminder").alias("reminder"), F.max(F.col("sent") == 1).alias("delivered"),
        F.collect_set(F.when(F.col("sent") == 0, F.col("at"))).alias("failed"))
    alerts = found.filter("reminder is not null and not coalesce(delivered, false)").select(
        "appointment_id", "reminder.*", F.unix_micros("deadline").alias("deadline"), F.size("failed").cast("long").alias("failed_attempts"))
    return (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start(out))


def undelivered_reminders(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written so far."""
    return spark.read.schema(_ALERT).parquet(out).withColumn(
        "deadline", F.expr("timestampadd(MICROSECOND, deadline, TIMESTAMP_NTZ '1970-01-01')"))


def stream_undelivered_reminders(spark: SparkSession, path: str, hours: int = 1, parts: int = 3) -> DataFrame:
    """Play the stored reminders and receipts through the stream, in ``parts`` with a restart after each, and return all alerts."""
    use_rocksdb_state(spark)
    t = Tables(spark, path)
    base = run_dir(spark, "stream_undelivered_reminders")
    reminders = reminder_feed(t.appointments, t.doctors, t.clinics)
    receipts = t.reminder_receipts.select("appointment_id", "attempted_at", "sent")
    cuts = reminders.select(_micros("sent_at").alias("at")).approxQuantile("at", [k / parts for k in range(1, parts)], 0.01)
    # When both feeds have ended, every deadline has passed.
    end = spark.sql("SELECT TIMESTAMP_NTZ '9000-01-01' AS sent_at, TIMESTAMP_NTZ '9000-01-01' AS attempted_at")
    bounds = [None, *map(int, cuts), None]
    for number in range(parts + 1):
        for name, feed, time in (("reminders", reminders, "sent_at"), ("receipts", receipts, "attempted_at")):
            if number == parts:
                rows = end.select(time)
            else:
                low, high = bounds[number], bounds[number + 1]
                rows = feed
                if low is not None:
                    rows = rows.filter(_micros(time) > low)
                if high is not None:
                    rows = rows.filter(_micros(time) <= high)
            rows.write.parquet(f"{base}/{name}/{number}")
        run_available(start_undelivered_reminders(
            spark.readStream.schema(REMINDER_FEED).parquet(f"{base}/reminders/*"), spark.readStream.schema(RECEIPT_FEED).parquet(f"{base}/receipts/*"),
            f"{base}/out", f"{base}/checkpoint", hours))
    return undelivered_reminders(spark, f"{base}/out")


def undelivered_reminders_sql(hours: int = 1) -> str:
    return f"""
WITH r AS (
  SELECT a.id AS appointment_id, a.patient_name, a.patient_phone, CAST(a.appointment_date AS TIMESTAMP) + INTERVAL {SENT_AT_HOUR} HOUR AS sent_at
  FROM appointments a
  WHERE a.status = 'confirmed' AND coalesce(a.reminder_sent, 0) = 0
    AND a.doctor_id IN (SELECT id FROM doctors) AND a.clinic_id IN (SELECT id FROM clinics)),
x AS (
  SELECT r.appointment_id, count(*) FILTER (WHERE q.sent = 1) AS delivered, count(DISTINCT q.attempted_at) FILTER (WHERE q.sent = 0) AS failed
  FROM r LEFT JOIN reminder_receipts q ON q.appointment_id = r.appointment_id
   AND q.attempted_at BETWEEN r.sent_at - INTERVAL 30 MINUTE AND r.sent_at + INTERVAL {hours} HOUR
  GROUP BY 1)
SELECT r.appointment_id, r.patient_name, r.patient_phone, r.sent_at + INTERVAL {hours} HOUR AS deadline, x.failed AS failed_attempts
FROM r JOIN x USING (appointment_id) WHERE x.delivered = 0
"""
