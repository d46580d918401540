"""Cancellation risk: it learns a planted signal and stays calibrated on held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from careflow.operators.risk import score, train
from careflow.sources.tables import Tables
from tests.fixture import frame


def test_planted_signal_ranks_first(spark):
    # Made-up history: wallet bookings are always cancelled, the rest never.
    rows = []
    for i in range(1, 401):
        wallet = i % 4 == 0
        rows.append({"id": i, "patient_name": "x", "patient_email": "x@e.vn", "doctor_id": 1 + i % 5,
                     "clinic_id": 1, "appointment_date": dt.date(2025, 1, 1) + dt.timedelta(days=i % 90),
                     "appointment_time": "08:00", "status": "cancelled" if wallet else "confirmed",
                     "user_id": i, "booking_for": "self", "booking_code": f"MB-20241201-{i:04d}",
                     "payment_method": "wallet" if wallet else "card", "payment_status": "pending"})
    appts = frame(spark, "appointments", rows)
    shifts, base = train(appts.filter("id <= 200"), prior_weight=20)
    unseen = {r.appointment_id: r.risk for r in score(appts.filter("id > 200"), shifts, base).collect()}
    assert len(unseen) == 200
    assert min(r for i, r in unseen.items() if i % 4 == 0) > max(r for i, r in unseen.items() if i % 4)
    loss = sum(-math.log(r if i % 4 == 0 else 1 - r) for i, r in unseen.items()) / 200
    constant = -(0.25 * math.log(0.25) + 0.75 * math.log(0.75))
    assert loss < 0.7 * constant


def test_held_out_calibration(spark, sf001):
    appts = Tables(spark, sf001).appointments
    cutoff = dt.date(2026, 1, 1)
    train_part = appts.filter(F.col("appointment_date") < F.lit(cutoff))
    held = appts.filter(F.col("appointment_date") >= F.lit(cutoff))
    shifts, base = train(train_part)
    scored = score(held, shifts, base).join(held.select(F.col("id").alias("appointment_id"), "status"),
                                             "appointment_id")
    r = scored.agg(F.avg("risk").alias("pred"), F.avg((F.col("status") == "cancelled").cast("double")).alias("obs"),
                   F.avg(-F.when(F.col("status") == "cancelled", F.log("risk")).otherwise(F.log(1 - F.col("risk"))))
                   .alias("logloss")).first()
    p = r.obs
    base_logloss = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    assert abs(r.pred - r.obs) < 0.05
    assert r.logloss < base_logloss * 1.01
