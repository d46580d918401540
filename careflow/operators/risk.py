"""Cancellation risk of upcoming appointments, learned from past final statuses.

A smoothed naive-Bayes score: for each feature value, the cancellation rate
among past appointments with that value is shrunk towards the overall rate
(a Beta prior worth ``prior_weight`` appointments), turned into a log-odds
shift, and the shifts of all features are added to the base log-odds.  Every
statistic is one grouped count over the past appointments, so training is a
handful of aggregations and scoring a lookup and one join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.reports import booking_date


# Appointments that the overall rate is worth against a single value's own rate; features overlap, so it is large.
PRIOR_WEIGHT = 500.0


def _features() -> dict[str, Column]:
    lead = F.datediff("appointment_date", booking_date())
    return {
        "lead_bucket": F.when(lead.isNull(), F.lit("unknown")).when(lead < 0, F.lit("negative"))
        .when(lead <= 1, F.lit("0-1")).when(lead <= 7, F.lit("2-7")).when(lead <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+")),
        "weekday": F.dayofweek("appointment_date").cast("string"),
        "slot": F.col("appointment_time"),
        "booking_for": F.coalesce("booking_for", F.lit("")),
        "payment_method": F.coalesce("payment_method", F.lit("")),
        "guest": F.col("user_id").isNull().cast("string"),
        "clinic": F.col("clinic_id").cast("string"),
        "doctor": F.col("doctor_id").cast("string"),
    }


def _with_features(appointments: DataFrame) -> DataFrame:
    return appointments.select("id", "appointment_date", "doctor_id", "clinic_id", "status",
                               *[c.alias(n) for n, c in _features().items()])


def train(past: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> tuple[DataFrame, Column]:
    """Per (feature, value): its log-odds shift.  Returns (shifts, base log-odds as a scalar column)."""
    labelled = _with_features(past).withColumn("y", (F.col("status") == "cancelled").cast("double"))
    base_rate = labelled.select(
        ((F.sum("y") + F.lit(1.0)) / (F.count(F.lit(1)) + F.lit(2.0))).alias("p")).scalar()
    names = list(_features())
    stacked = labelled.select("y", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in names])).alias("f"))
    counts = stacked.groupBy(F.col("f.feature").alias("feature"), F.col("f.value").alias("value")).agg(
        F.sum("y").alias("cancelled"), F.count(F.lit(1)).alias("n"))
    rate = (F.col("cancelled") + F.lit(prior_weight) * base_rate) / (F.col("n") + F.lit(prior_weight))
    shifts = counts.select("feature", "value",
                           (F.log(rate / (1 - rate)) - F.log(base_rate / (1 - base_rate))).alias("shift"))
    return shifts, F.log(base_rate / (1 - base_rate))


def score(upcoming: DataFrame, shifts: DataFrame, base_logit: Column) -> DataFrame:
    """Risk of each appointment: sigmoid of base log-odds plus its features' shifts."""
    feats = _with_features(upcoming)
    # All features but the doctor have a fixed number of values, so their shifts travel as one small map.
    small = shifts.filter("feature <> 'doctor'").select(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws("=", "feature", "value"), "shift")))).scalar()
    doctors = shifts.filter("feature = 'doctor'").select(F.col("value").alias("doctor"), F.col("shift").alias("_doctor"))
    total = F.coalesce("_doctor", F.lit(0.0))
    for name in _features():
        if name != "doctor":
            total += F.coalesce(F.try_element_at("_small", F.concat(F.lit(f"{name}="), name)), F.lit(0.0))
    return feats.join(doctors, "doctor", "left").withColumn("_small", small).select(
        F.col("id").alias("appointment_id"), "appointment_date", "doctor_id", "clinic_id",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(base_logit + total)))).alias("risk"))


def cancellation_risk(appointments: DataFrame, as_of: dt.date, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Score confirmed appointments on or after ``as_of`` with a model of those before it."""
    past = appointments.filter(F.col("appointment_date") < F.lit(as_of))
    upcoming = appointments.filter((F.col("appointment_date") >= F.lit(as_of)) & (F.col("status") == "confirmed"))
    shifts, base = train(past, prior_weight)
    return score(upcoming, shifts, base)
