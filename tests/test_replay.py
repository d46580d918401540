"""The grouped replay equals one sequential pass over the whole log."""

from __future__ import annotations

from pyspark.sql import functions as F

from careflow.functions.slots import SLOT_GRID
from careflow.operators.replay import REPLAY_KINDS, VERSIONED, _replay_group, replay_commands, unify_commands
from careflow.operators.scheduling import resolve_targets
from careflow.sources.requests import commands
from careflow.sources.tables import Tables


def test_grouped_replay_equals_sequential(spark, sf0001):
    t = Tables(spark, sf0001)
    cmds = unify_commands({k: commands(t.request_log, k) for k in REPLAY_KINDS})
    outcomes, table = replay_commands(t.appointments, cmds, t.doctors, t.clinics)
    got = {r.seq: r.outcome for r in outcomes.collect()}

    # One pass over every command and the whole table, in seq order.
    targeted = resolve_targets(cmds, t.appointments).withColumn("target_id", F.col("t_id"))
    known_d = {r.id for r in t.doctors.select("id").collect()}
    known_c = {r.id for r in t.clinics.select("id").collect()}
    pdf = targeted.toPandas()
    pdf["known_doctor"] = pdf["doctor_id"].isin(known_d)
    pdf["known_clinic"] = pdf["clinic_id"].isin(known_c)
    rows = _replay_group(pdf, t.appointments.toPandas(), SLOT_GRID)
    want = {r["seq"]: r["outcome"] for r in rows if r["row_type"] == "outcome"}
    assert got == want
    changed = [r for r in rows if r["row_type"] == "changed"]
    base = {r.id: r for r in t.appointments.collect()}
    final = {r.id: r for r in table.collect()}
    for r in changed:
        assert final[r["id"]].status == r["status"]
        assert final[r["id"]].appointment_time == r["appointment_time"]
    new = sorted(r["seq"] for r in rows if r["row_type"] == "new")
    assert len(final) == len(base) + len(new)


def _sequential_model(appts: dict, cmds: list, known_d: set, known_c: set, grid, stops: dict | None = None) -> dict:
    """Every command in seq order against one mutable table; bookings take their id at once.

    ``stops`` gets the whole table as it is before each of the seqs that are its keys.
    """
    table = {i: dict(a) for i, a in appts.items()}
    next_id = max(table) + 1
    by_code = {}
    for i in sorted(table):
        by_code.setdefault(table[i]["booking_code"], i)
    outcome = {}

    def held(doctor, date, time, exclude=None):
        return sum(1 for a in table.values() if a["status"] == "confirmed" and a["doctor_id"] == doctor
                   and a["appointment_date"] == date and a["appointment_time"] == time and a["id"] != exclude)

    for c in sorted(cmds, key=lambda r: r["seq"]):
        if stops and c["seq"] in stops:
            stops[c["seq"]] = {i: tuple(a[f] for f in VERSIONED) for i, a in table.items()}
        k = c["kind"]
        if k == "book":
            if held(c["doctor_id"], c["date"], c["time"]):
                outcome[c["seq"]] = ("conflict", None)
            elif c["doctor_id"] not in known_d:
                outcome[c["seq"]] = ("unknown_doctor", None)
            elif c["clinic_id"] not in known_c:
                outcome[c["seq"]] = ("unknown_clinic", None)
            else:
                table[next_id] = {"id": next_id, "doctor_id": c["doctor_id"], "clinic_id": c["clinic_id"], "appointment_date": c["date"],
                                  "appointment_time": c["time"], "status": "confirmed",
                                  "user_id": c["actor_id"] if c["actor_role"] == "patient" else None,
                                  "booking_code": None}
                outcome[c["seq"]] = ("booked", next_id)
                next_id += 1
            continue
        if c["appointment_id"] is not None:
            a = table.get(c["appointment_id"])
        else:
            a = table.get(by_code.get(c["booking_code"]))
        if a is None:
            outcome[c["seq"]] = ("not_found", None)
            continue
        by_code_cmd = c["appointment_id"] is None and c["booking_code"] is not None
        if by_code_cmd:
            ok = True
        elif k == "review":
            ok = c["actor_role"] == "doctor" and c["actor_id"] == a["doctor_id"]
        else:
            ok = c["actor_role"] == "patient" and a["user_id"] is not None and c["actor_id"] == a["user_id"]
        if not ok:
            outcome[c["seq"]] = ("forbidden", a["id"])
            continue
        if k in ("edit", "reschedule"):
            if k == "reschedule" and a["status"] != "confirmed":
                outcome[c["seq"]] = ("not_confirmed", a["id"])
                continue
            doctor = c["doctor_id"] if k == "edit" else a["doctor_id"]
            if held(doctor, c["date"], c["time"], exclude=a["id"]):
                outcome[c["seq"]] = ("conflict", a["id"])
                continue
            if k == "edit":
                a["doctor_id"], a["clinic_id"] = c["doctor_id"], c["clinic_id"]
            a["appointment_date"], a["appointment_time"] = c["date"], c["time"]
            outcome[c["seq"]] = ("updated" if k == "edit" else "rescheduled", a["id"])
        elif k == "cancel":
            a["status"] = "cancelled"
            outcome[c["seq"]] = ("cancelled", a["id"])
        else:
            if c["action"] == "approve":
                a["status"] = "confirmed"
                outcome[c["seq"]] = ("approved", a["id"])
            elif c["action"] == "reject":
                a["status"] = "rejected"
                outcome[c["seq"]] = ("rejected", a["id"])
            else:
                outcome[c["seq"]] = ("ignored", a["id"])
    return outcome


def _check_against_model(spark, path):
    t = Tables(spark, path)
    cmds = unify_commands({k: commands(t.request_log, k) for k in REPLAY_KINDS})
    outcomes, table = replay_commands(t.appointments, cmds, t.doctors, t.clinics)
    got = {r.seq: (r.outcome, r.appointment_id) for r in outcomes.collect()}
    appts = {r.id: r.asDict() for r in t.appointments.collect()}
    known_d = {r.id for r in t.doctors.select("id").collect()}
    known_c = {r.id for r in t.clinics.select("id").collect()}
    want = _sequential_model(appts, [r.asDict() for r in cmds.collect()], known_d, known_c, SLOT_GRID)
    assert got == want


def test_replay_equals_one_by_one_model(spark, sf0001):
    _check_against_model(spark, sf0001)


def test_versions_give_the_table_at_any_moment(spark, sf0001):
    from careflow.plans import jobs
    t = Tables(spark, sf0001)
    cmds = [r.asDict() for r in unify_commands({k: commands(t.request_log, k) for k in REPLAY_KINDS}).collect()]
    seqs = sorted(c["seq"] for c in cmds)
    stops = dict.fromkeys([seqs[0], seqs[len(seqs) // 3], seqs[len(seqs) // 2], seqs[-1]])
    known = [{r.id for r in t[name].select("id").collect()} for name in ("doctors", "clinics")]
    _sequential_model({r.id: r.asDict() for r in t.appointments.collect()}, cmds, *known, SLOT_GRID, stops)
    versions = jobs.appointment_versions(spark, sf0001).collect()
    for seq, table in stops.items():
        rows = [r for r in versions if (r.from_seq is None or r.from_seq < seq) and (r.to_seq is None or r.to_seq >= seq)]
        assert len(rows) == len(table)
        assert {r.appointment_id: tuple(r[f] for f in VERSIONED) for r in rows} == table
    # Neighbours differ, and their numbers and seqs join up.
    by_id = {(r.appointment_id, r.version): r for r in versions}
    for (i, n), r in by_id.items():
        if n > 1:
            before = by_id[i, n - 1]
            assert before.to_seq == r.from_seq and [before[f] for f in VERSIONED] != [r[f] for f in VERSIONED]


def test_forward_references_resolve_to_same_log_bookings(spark):
    import datetime as dt
    from tests.fixture import commands as cmd_rows, tables
    t = tables(spark)
    # Made-up log: a booking gets id 7, then a cancel and a reschedule name id 7 before it exists in the table.
    book = cmd_rows(spark, "book", [{"seq": 1, "actor_role": "patient", "actor_id": 2, "patient_name": "X",
                                      "patient_email": "x@e.vn", "doctor_id": 2, "clinic_id": 2,
                                      "date": dt.date(2026, 6, 8), "time": "10:00", "symptoms": ""},
                                     {"seq": 4, "actor_role": "patient", "actor_id": 1, "patient_name": "Y",
                                      "patient_email": "y@e.vn", "doctor_id": 2, "clinic_id": 2,
                                      "date": dt.date(2026, 6, 9), "time": "11:00", "symptoms": ""}])
    resched = cmd_rows(spark, "reschedule", [{"seq": 2, "actor_role": "patient", "actor_id": 2, "appointment_id": 7,
                                              "date": dt.date(2026, 6, 9), "time": "11:00"}])
    cancel = cmd_rows(spark, "cancel", [{"seq": 3, "actor_role": "patient", "actor_id": 2, "appointment_id": 8}])
    edit = cmd_rows(spark, "edit", [])
    review = cmd_rows(spark, "review", [])
    cmds = unify_commands({"book": book, "edit": edit, "reschedule": resched, "cancel": cancel, "review": review})
    outcomes, table = replay_commands(t["appointments"], cmds, t["doctors"], t["clinics"])
    got = {r.seq: (r.outcome, r.appointment_id) for r in outcomes.collect()}
    assert got == {1: ("booked", 7), 2: ("rescheduled", 7), 3: ("not_found", None), 4: ("conflict", None)}
    moved = table.filter("id = 7").first()
    assert (moved.appointment_date, moved.appointment_time) == (dt.date(2026, 6, 9), "11:00")


def test_moves_between_days_do_not_join_them(spark, monkeypatch, tmp_path):
    import datetime as dt
    import uuid
    from careflow.operators import replay
    from tests.fixture import D, commands as cmd_rows, frame, tables
    whole = replay._replay_group

    def noted(cmds, *rest):
        (tmp_path / f"{len(cmds)}-{uuid.uuid4().hex}").touch()
        return whole(cmds, *rest)

    monkeypatch.setattr(replay, "_replay_group", noted)
    monkeypatch.setattr(replay, "BUNDLE_COMMANDS", 1)
    t = tables(spark)
    # Made-up log: from the last day to the first, each appointment asks for the slot that the one before it had.
    # At 08:00 the day after the last is free, so all can move; at 09:00 appointment 44 stays there, so none can.
    days = {i: (D + dt.timedelta(days=i % 40), "08:00" if i < 40 else "09:00") for i in [*range(1, 31), *range(41, 45)]}
    appointments = frame(spark, "appointments", [
        {"id": i, "doctor_id": 1, "clinic_id": 1, "appointment_date": day, "appointment_time": time, "status": "confirmed", "user_id": 1}
        for i, (day, time) in days.items()])
    moves = [i for i in sorted(days, reverse=True) if i != 44]
    rows = [{"seq": n, "actor_role": "patient", "actor_id": 1, "appointment_id": i, "date": days[i][0] + dt.timedelta(days=1), "time": days[i][1]}
            for n, i in enumerate(moves)]
    cmds = unify_commands({k: cmd_rows(spark, k, rows if k == "reschedule" else []) for k in REPLAY_KINDS})
    outcomes, _ = replay_commands(appointments, cmds, t["doctors"], t["clinics"])
    assert {r.appointment_id: r.outcome for r in outcomes.collect()} == {i: "rescheduled" if i < 40 else "conflict" for i in moves}
    calls = [int(f.name.split("-")[0]) for f in tmp_path.iterdir()]
    assert max(calls) < 10
    # All commands once, then one in each round: the refusal of one move leads to that of the next.
    assert sum(calls) == len(moves) + 3


def test_few_bytes_of_commands_are_replayed_in_several_tasks(spark, monkeypatch, tmp_path):
    import uuid
    from pyspark import TaskContext
    from careflow.operators import replay
    from tests.fixture import D, commands as cmd_rows, frame, tables
    whole = replay._replay_group

    def noted(*args):
        (tmp_path / f"{TaskContext.get().partitionId()}-{uuid.uuid4().hex}").touch()
        return whole(*args)

    monkeypatch.setattr(replay, "_replay_group", noted)
    monkeypatch.setattr(replay, "BUNDLE_COMMANDS", 1)
    t = tables(spark)
    # Made-up log: every appointment is cancelled once.
    appointments = frame(spark, "appointments", [
        {"id": i, "doctor_id": 1, "clinic_id": 1, "appointment_date": D, "appointment_time": "08:00", "status": "confirmed", "user_id": 1} for i in range(1, 31)])
    rows = [{"seq": i, "actor_role": "patient", "actor_id": 1, "appointment_id": i} for i in range(1, 31)]
    cmds = unify_commands({k: cmd_rows(spark, k, rows if k == "cancel" else []) for k in REPLAY_KINDS})
    outcomes, _ = replay_commands(appointments, cmds, t["doctors"], t["clinics"])
    assert {r.outcome for r in outcomes.collect()} == {"cancelled"}
    assert len({f.name.split("-")[0] for f in tmp_path.iterdir()}) > 2
