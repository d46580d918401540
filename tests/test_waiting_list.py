"""Freed slots: no patient and slot prefer each other, and no patient could do better."""

from __future__ import annotations

import datetime as dt
import random

from careflow.functions.slots import SLOT_GRID
from careflow.operators.waiting_list import fill_freed_slots
from careflow.plans import jobs
from careflow.sources.tables import Tables
from tests.fixture import frame

AS_OF = dt.date(2026, 7, 1)


def expected(appointments: list[dict], doctors: list[dict]) -> dict[int, tuple]:
    """Every patient asks for one slot at a time, with full lists of wishes and all patients."""
    team = {d["id"]: (d["clinic_id"], d["specialty_name"]) for d in doctors}
    place = lambda a: (a["doctor_id"], a["appointment_date"], a["appointment_time"])
    held = {place(a) for a in appointments if a["status"] == "confirmed"}
    slots = {place(a) for a in appointments if a["status"] == "cancelled" and a["appointment_date"] >= AS_OF and a["appointment_time"] in SLOT_GRID} - held
    by_team: dict = {}
    for s in slots:
        by_team.setdefault(team.get(s[0], s[0]), []).append(s)
    patients = {a["id"]: place(a) for a in appointments if a["status"] == "confirmed" and a["user_id"] is not None}
    wishes = {i: sorted((s for s in by_team.get(team.get(p[0], p[0]), []) if s[1] < p[1]), key=lambda s: (s[2] != p[2], s[1], s[2], s[0]), reverse=True)
              for i, p in patients.items()}
    got: dict[tuple, int] = {}
    free = list(patients)
    while free:
        i = free.pop()
        while wishes[i]:
            s = wishes[i].pop()
            rank = lambda x: (patients[x][0] != s[0], x)
            if s not in got or rank(i) < rank(got[s]):
                if s in got:
                    free.append(got[s])
                got[s] = i
                break
    return {i: s for s, i in got.items()}


def found(df) -> dict[int, tuple]:
    rows = df.collect()
    assert len({r.appointment_id for r in rows}) == len(rows)
    return {r.appointment_id: (r.doctor_id, r.date, r.time) for r in rows}


def test_equals_asking_one_by_one(spark):
    draw = random.Random(11)
    doctors = [{"id": i, "name": "x", "clinic_id": i % 2, "specialty_id": 1, "specialty_name": "ab"[i % 3 == 0], "experience_years": 1, "rating": 1.0}
               for i in range(1, 9)]
    rows = [{"id": i, "doctor_id": draw.choice([1, 1, 1, *range(2, 11)]), "clinic_id": 1, "appointment_date": AS_OF + dt.timedelta(days=draw.randint(-2, 25)),
             "appointment_time": draw.choice([*SLOT_GRID[:5], "9:00"]), "status": draw.choice(["confirmed"] * 6 + ["cancelled", "rejected"]),
             "user_id": draw.choice([None, 1, 2, 3])} for i in range(1, 1500)]
    want = expected(rows, doctors)
    assert len(want) > 20
    assert found(fill_freed_slots(frame(spark, "appointments", rows), frame(spark, "doctors", doctors), AS_OF)) == want


def test_whole_tables(spark, sf001):
    t = Tables(spark, sf001)
    want = expected([r.asDict() for r in t.appointments.collect()], [r.asDict() for r in t.doctors.collect()])
    assert found(jobs.fill_freed_slots(spark, sf001)) == want
