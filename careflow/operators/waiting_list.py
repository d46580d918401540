"""Offering freed slots to patients with later appointments, as a stable matching.

Patients prefer slots at their own time of day, then early ones; a slot prefers patients of its own doctor, then
those who booked first.  No patient and slot may both prefer each other to what they got, and of all such
matchings each patient gets the best.

A slot can only be moved within one clinic's specialty, so each of them is matched by itself.  With k freed slots
there, a slot never needs to look beyond the k patients that it likes best: at most k - 1 of those get
another slot.  All other patients are left out first, so a task holds a number of patients that depends on the
freed slots in one specialty's calendar, not on how many appointments there are.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.slots import SLOT_GRID, on_grid

# Ship this module's functions to Python workers by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOT = ["doctor_id", "date", "time"]


def match_slots(slots: list[tuple], patients: list[tuple]) -> dict[int, tuple]:
    """Patients (id, doctor, date, time) to the slots (doctor, date, time) that they get; patients ask, slots choose."""
    slots = sorted(slots, key=lambda s: (s[1], s[2], s[0]))
    at_time: dict[str, list[int]] = {}
    for number, slot in enumerate(slots):
        at_time.setdefault(slot[2], []).append(number)

    def wishes(patient: tuple) -> Iterator[int]:
        for usual in (True, False):
            for number in at_time.get(patient[3], []) if usual else range(len(slots)):
                if slots[number][1] >= patient[2]:
                    break
                if usual or slots[number][2] != patient[3]:
                    yield number

    asking = {patient[0]: wishes(patient) for patient in patients}
    holder: dict[int, tuple] = {}
    for patient in patients:
        while patient is not None:
            wish = next(asking[patient[0]], None)
            if wish is None:
                break
            held = holder.get(wish)
            if held is None or (patient[1] != slots[wish][0], patient[0]) < (held[1] != slots[wish][0], held[0]):
                holder[wish], patient = patient, held
    return {patient[0]: slots[number] for number, patient in holder.items()}


def _match(slots: pd.DataFrame, patients: pd.DataFrame) -> pd.DataFrame:
    got = match_slots(list(slots[SLOT].itertuples(index=False, name=None)),
                      list(patients[["own_id", "own_doctor_id", "own_date", "own_time"]].itertuples(index=False, name=None)))
    return pd.DataFrame([(i, *slot) for i, slot in got.items()], columns=["appointment_id", *SLOT])


def freed_slots(appointments: DataFrame, as_of: dt.date, grid: tuple[str, ...] = SLOT_GRID) -> DataFrame:
    """Slots of the grid from ``as_of`` on that a cancelled appointment had and no confirmed one has: (doctor_id, date, time)."""
    named = appointments.filter((F.col("appointment_date") >= F.lit(as_of)) & on_grid("appointment_time", grid)
                                & F.col("status").isin("cancelled", "confirmed"))
    return named.groupBy("doctor_id", F.col("appointment_date").alias("date"), F.col("appointment_time").alias("time")).agg(
        F.max(F.col("status") == "confirmed").alias("_held")).filter(~F.col("_held")).drop("_held")


def fill_freed_slots(appointments: DataFrame, doctors: DataFrame, as_of: dt.date) -> DataFrame:
    """(appointment_id, doctor_id, date, time): the earlier slot that each patient is offered, at most one."""
    group = F.struct("clinic_id", "specialty_name")
    teams = doctors.select(F.col("id").alias("doctor_id"), group.alias("_team"))

    def grouped(rows: DataFrame) -> DataFrame:
        # A doctor who is not in the table stands alone.
        return rows.join(teams, "doctor_id", "left").withColumn(
            "team", F.coalesce(F.to_json("_team"), F.col("doctor_id").cast("string"))).drop("_team")

    slots = grouped(freed_slots(appointments, as_of))
    waiting = grouped(appointments.filter((F.col("status") == "confirmed") & F.col("user_id").isNotNull() & (F.col("appointment_date") > F.lit(as_of)))
                      .select("id", "doctor_id", F.col("appointment_date").alias("date"), F.col("appointment_time").alias("time")))
    sizes = slots.groupBy("team").agg(F.count(F.lit(1)).alias("k"), F.collect_set("date").alias("dates"))
    # Of patients with the same latest earlier slot date, the first k of the team and of each doctor can matter.
    dated = waiting.join(sizes, "team").withColumn("latest", F.array_max(F.filter("dates", lambda d: d < F.col("date")))).filter("latest is not null")
    ranked = dated.withColumn("_in_team", F.row_number().over(Window.partitionBy("team", "latest").orderBy("id"))).withColumn(
        "_with_doctor", F.row_number().over(Window.partitionBy("team", "doctor_id", "latest").orderBy("id")))
    able = ranked.filter((F.col("_in_team") <= F.col("k")) | (F.col("_with_doctor") <= F.col("k"))).select(
        F.col("team").alias("patients_of"), *(F.col(c).alias(f"own_{c}") for c in ("id", *SLOT)))
    return slots.groupBy("team").cogroup(able.groupBy("patients_of")).applyInPandas(
        _match, "appointment_id long, doctor_id long, date date, time string")
