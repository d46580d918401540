"""Exact replay of a mixed appointment command log in seq order.

Bookings, edits, reschedules, cancellations and reviews interact: a
cancellation frees a slot a later booking may take, an edit can move an
appointment to another doctor.  Each round has two steps.  First every
appointment goes through its own commands in order, with the last round's answers
to which of the asked slots were taken; this gives the slots that it asks for and
frees.  Then every doctor's day goes through those in order and answers anew.
No step holds more than one appointment or one doctor's day together, however
many appointments move between days.

New bookings get ids in seq order, continuing from the table's largest id.  A
command may name an id that did not exist before the batch: in arrival order that
id belongs to an earlier booking of the same log.  Each round maps such forward
references to the bookings that received those ids in the previous round.

After the first round only appointments with a changed answer or mapping are replayed, and
only the days that they touch answer again; all else keeps its rows from earlier rounds.

The rounds end when no answer and no mapping changes.  Each depends on earlier
commands only, so the earliest wrong one is right in the next round: the rounds reach
the in-order result, after at most one more round than there are commands; usually a few.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.ids import assign_ids, max_id
from careflow.functions.slots import SLOT_GRID
from careflow.operators.scheduling import (BOOKING_PREFIX, EDIT_FIELDS, SUGGESTIONS, booking_code,
                                           resolve_targets)

REPLAY_KINDS = ("book", "edit", "reschedule", "cancel", "review")

# Ship this module's functions to Python workers by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CMD_FIELDS = ["seq", "kind", "ts", "actor_role", "actor_id", "appointment_id", "booking_code",
               "patient_name", "patient_email", "doctor_id", "clinic_id", "date", "time", "symptoms",
               "patient_phone", "booking_for", "payment_method", "patient_cccd", "attachment",
               "patient_dob", "patient_gender", "patient_address", "action", "reason"]

_CMD_TYPES = {"seq": "bigint", "kind": "string", "ts": "timestamp_ntz", "actor_role": "string",
              "actor_id": "bigint", "appointment_id": "bigint", "booking_code": "string",
              "doctor_id": "bigint", "clinic_id": "bigint", "date": "date", "patient_dob": "date"}

_APPT_COLS = ["id", "patient_name", "patient_email", "doctor_id", "clinic_id", "appointment_date",
              "appointment_time", "symptoms", "status", "user_id", "reminder_sent", "patient_phone",
              "attachment", "rejection_reason", "booking_for", "booking_code", "patient_dob",
              "patient_gender", "patient_address", "payment_method", "payment_status", "patient_cccd"]

OUT_SCHEMA = (
    "row_type string, seq bigint, appointment bigint, kind string, outcome string, target_id bigint, target_new_seq bigint, "
    "change int, held_time string, "
    "ts timestamp_ntz, actor_role string, actor_id bigint, "
    "id bigint, patient_name string, patient_email string, doctor_id bigint, clinic_id bigint, "
    "appointment_date date, appointment_time string, symptoms string, status string, user_id bigint, "
    "reminder_sent int, patient_phone string, attachment string, rejection_reason string, "
    "booking_for string, booking_code string, patient_dob date, patient_gender string, "
    "patient_address string, payment_method string, payment_status string, patient_cccd string"
)

ANSWERS = "seq bigint, doctor_id bigint, appointment_date date, taken boolean, suggested array<string>"

# Commands that are replayed in one call, on average.
BUNDLE_COMMANDS = 1000
# Results of so many rounds are kept apart before they are written as one.
MERGE_ROUNDS = 8


# What tells one version of an appointment from the next.
VERSIONED = ["doctor_id", "clinic_id", "appointment_date", "appointment_time", "status"]


def unify_commands(tables: dict[str, DataFrame]) -> DataFrame:
    """One table of commands of every replayed kind, missing fields as nulls."""
    out = None
    for kind in REPLAY_KINDS:
        df = tables[kind]
        cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(_CMD_TYPES.get(c, "string")).alias(c)
                for c in _CMD_FIELDS]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _records(rows: pd.DataFrame) -> list[dict]:
    """The rows as dicts, with None for what is missing; whole columns are tested at once."""
    columns = []
    for name in rows.columns:
        values, missing = rows[name].tolist(), rows[name].isna()
        columns.append([None if gone else v for v, gone in zip(values, missing.tolist(), strict=True)] if missing.any() else values)
    return [dict(zip(rows.columns, row, strict=True)) for row in zip(*columns, strict=True)]


class _Slots:
    """How often each time is held, per doctor and date.  A slot is (doctor, date, time)."""

    def __init__(self, grid: tuple[str, ...]):
        self.grid = grid
        self.held: defaultdict[tuple, Counter] = defaultdict(Counter)

    def taken(self, c: dict, key: tuple, own: tuple | None = None) -> bool:
        """Whether anything but the appointment that holds ``own`` holds the slot."""
        return self.held[key[:2]][key[2]] - (own == key) > 0

    def change(self, c: dict, key: tuple, by: int) -> None:
        self.held[key[:2]][key[2]] += by

    def move(self, c: dict, own: tuple | None, key: tuple) -> None:
        if own is not None:
            self.change(c, own, -1)
        self.change(c, key, 1)

    def suggested(self, key: tuple) -> list[str]:
        day = self.held[key[:2]]
        return [g for g in self.grid if day[g] <= 0 and g != key[2]][:SUGGESTIONS]


class _AnsweredSlots:
    """Takes the answers that came with the commands, and notes in ``rows`` what is asked of each doctor's day."""

    def __init__(self):
        self.rows: list[dict] = []

    def _note(self, row_type: str, c: dict, key: tuple, change: int, held_time: str | None = None) -> None:
        self.rows.append({"row_type": row_type, "seq": c["seq"], "appointment": c["appointment"], "kind": c["kind"], "doctor_id": key[0], "appointment_date": key[1],
                          "appointment_time": key[2], "change": change, "held_time": held_time})

    def taken(self, c: dict, key: tuple, own: tuple | None = None) -> bool:
        holds = c["known_doctor"] and c["known_clinic"] if c["kind"] == "book" else own is not None
        self._note("ask", c, key, int(holds), own[2] if own is not None and own[:2] == key[:2] else None)
        return bool(c["taken"])

    def change(self, c: dict, key: tuple, by: int) -> None:
        self._note("change", c, key, by)

    def move(self, c: dict, own: tuple | None, key: tuple) -> None:
        # The asked day takes the appointment in, and moves it within the day, when it answers.
        if own is not None and own[:2] != key[:2]:
            self.change(c, own, -1)

    def suggested(self, key: tuple) -> None:
        return None  # the doctor's day gives them with its answer


def _replay_group(cmds: pd.DataFrame, appts: pd.DataFrame, grid: tuple[str, ...], slots: _AnsweredSlots | None = None) -> list[dict]:
    """Outcomes, changed and new appointments of the commands, in seq order.

    Without ``slots``, ``appts`` has to hold every appointment of the days that the commands touch.
    """
    book: dict[int, dict] = {}
    for rec in _records(appts[[c for c in appts.columns if c in _APPT_COLS]]):
        book[int(rec["id"])] = rec
    if slots is None:
        slots = _Slots(grid)
        for a in book.values():
            if a["status"] == "confirmed":
                slots.change(a, (a["doctor_id"], a["appointment_date"], a["appointment_time"]), 1)
    changed: set = set()
    new: list[dict] = []
    new_by_seq: dict[int, dict] = {}
    out: list[dict] = []

    def slot(a):
        return (a["doctor_id"], a["appointment_date"], a["appointment_time"])

    def emit(c, outcome, target=None, suggested=None):
        fwd = c.get("target_new_seq") if outcome != "not_found" and target is None and kind != "book" else None
        out.append({"row_type": "outcome", "seq": c["seq"], "appointment": c.get("appointment"), "kind": c["kind"], "outcome": outcome,
                    "target_id": target, "target_new_seq": fwd, "suggested": suggested})

    def note_state(c, a, before=None):
        now = [a[k] for k in VERSIONED]
        if now != before:
            out.append({"row_type": "state", "seq": c["seq"], "appointment": c.get("appointment"), **dict(zip(VERSIONED, now))})

    for c in sorted(_records(cmds), key=lambda r: r["seq"]):
        kind = c["kind"]
        if kind == "book":
            key = (c["doctor_id"], c["date"], c["time"])
            if slots.taken(c, key):
                emit(c, "conflict", suggested=slots.suggested(key))
            elif not c["known_doctor"]:
                emit(c, "unknown_doctor")
            elif not c["known_clinic"]:
                emit(c, "unknown_clinic")
            else:
                slots.move(c, None, key)
                rec = {"row_type": "new", "seq": c["seq"], "appointment": c.get("appointment"), "ts": c["ts"], "actor_role": c["actor_role"],
                       "actor_id": c["actor_id"]}
                rec.update({
                    "patient_name": c["patient_name"], "patient_email": c["patient_email"],
                    "doctor_id": c["doctor_id"], "clinic_id": c["clinic_id"], "appointment_date": c["date"],
                    "appointment_time": c["time"], "symptoms": c["symptoms"], "status": "confirmed",
                    "user_id": c["actor_id"] if c["actor_role"] == "patient" else None, "reminder_sent": 0,
                    "patient_phone": c["patient_phone"], "attachment": c["attachment"],
                    "rejection_reason": None, "booking_for": c["booking_for"],
                    "patient_dob": c["patient_dob"], "patient_gender": c["patient_gender"],
                    "patient_address": c["patient_address"], "payment_method": c["payment_method"],
                    "payment_status": "pay_later" if c["payment_method"] == "at_hospital" else "pending",
                    "patient_cccd": c["patient_cccd"]})
                new.append(rec)
                new_by_seq[int(c["seq"])] = rec
                note_state(c, rec)
                emit(c, "booked")
            continue
        tid = c["target_id"]
        if tid is not None:
            a = book.get(int(tid))
        elif c.get("target_new_seq") is not None:
            a = new_by_seq.get(int(c["target_new_seq"]))
        else:
            a = None
        if a is None:
            emit(c, "not_found")
            continue
        if c["by_code"]:
            ok = True
        elif kind == "review":
            ok = c["actor_role"] == "doctor" and c["actor_id"] == a["doctor_id"]
        else:
            ok = c["actor_role"] == "patient" and a["user_id"] is not None and c["actor_id"] == a["user_id"]
        if not ok:
            emit(c, "forbidden", tid)
            continue
        confirmed = a["status"] == "confirmed"
        before = [a[k] for k in VERSIONED]
        if kind in ("edit", "reschedule"):
            if kind == "reschedule" and not confirmed:
                emit(c, "not_confirmed", tid)
                continue
            doctor = c["doctor_id"] if kind == "edit" else a["doctor_id"]
            key = (doctor, c["date"], c["time"])
            own = slot(a) if confirmed else None
            if slots.taken(c, key, own):
                emit(c, "conflict", tid)
                continue
            if confirmed:
                slots.move(c, own, key)
            if kind == "edit":
                for src, dst in EDIT_FIELDS:
                    a[dst] = c[src]
                emit(c, "updated", tid)
            else:
                a["appointment_date"], a["appointment_time"] = c["date"], c["time"]
                emit(c, "rescheduled", tid)
        elif kind == "cancel":
            if confirmed:
                slots.change(c, slot(a), -1)
            a["status"] = "cancelled"
            emit(c, "cancelled", tid)
        elif kind == "review":
            if c["action"] == "approve":
                if not confirmed:
                    slots.change(c, slot(a), 1)
                a["status"] = "confirmed"
                emit(c, "approved", tid)
            elif c["action"] == "reject":
                if confirmed:
                    slots.change(c, slot(a), -1)
                a["status"] = "rejected"
                a["rejection_reason"] = c["reason"] if c["reason"] is not None else ""
                emit(c, "rejected", tid)
            else:
                emit(c, "ignored", tid)
                continue
        note_state(c, a, before)
        if tid is not None:
            changed.add(int(tid))
    for i in changed:
        rec = dict(book[i])
        rec["row_type"], rec["appointment"] = "changed", i
        out.append(rec)
    out.extend(new)
    return out


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    # Object columns keep None as null for every type, lists included.
    columns = [f.split(" ")[0] for f in schema.split(", ")]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in columns})


def _replay_appointments(cmds: pd.DataFrame, appts: pd.DataFrame) -> pd.DataFrame:
    """Take some appointments through their commands, with the answers that the commands carry."""
    slots = _AnsweredSlots()
    return _frame(_replay_group(cmds, appts, (), slots) + slots.rows, OUT_SCHEMA)


def _answer_days(grid: tuple[str, ...]):
    def fn(asks: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Take some doctors' days through all that is asked of them."""
        slots = _Slots(grid)
        for h in held.to_dict("records"):
            slots.change(h, (h["doctor_id"], h["appointment_date"], h["appointment_time"]), h["n"])
        out = []
        for r in sorted(_records(asks), key=lambda r: r["seq"]):
            key = (r["doctor_id"], r["appointment_date"], r["appointment_time"])
            if r["row_type"] == "change":
                slots.change(r, key, r["change"])
                continue
            own = None if r["held_time"] is None else (*key[:2], r["held_time"])
            taken = slots.taken(r, key, own)
            out.append({"seq": r["seq"], "doctor_id": key[0], "appointment_date": key[1], "taken": taken, "suggested": slots.suggested(key) if taken and r["kind"] == "book" else None})
            if r["change"] and not taken:
                slots.move(r, own, key)
        return _frame(out, ANSWERS)
    return fn


def _changed(new: DataFrame, old: DataFrame, value: str, default) -> DataFrame:
    """(seq, before, after) where ``value`` differs between two tables with a row per seq; a missing row stands for ``default``."""
    n, o = (df.select("seq", F.col(value).alias(name)) for df, name in ((new, "after"), (old, "before")))
    before, after = (F.coalesce(F.col(c), F.lit(default)) for c in ("before", "after"))
    return n.join(o, "seq", "full").filter(~before.eqNullSafe(after))


def replay_commands(appointments: DataFrame, cmds: DataFrame, doctors: DataFrame, clinics: DataFrame,
                    checkpoint=None, prefix: str = BOOKING_PREFIX,
                    grid: tuple[str, ...] = SLOT_GRID) -> tuple[DataFrame, DataFrame]:
    """Apply a unified command table in seq order.

    Returns (outcomes (seq, kind, outcome, appointment_id, suggested), new appointments table).
    """
    outcomes, delta = replay_changes(appointments, cmds, doctors, clinics, checkpoint, prefix, grid)
    table = (appointments.join(delta.select("id"), "id", "left_anti").select(*_APPT_COLS)
             .unionByName(delta))
    return outcomes, table


def replay_changes(appointments: DataFrame, cmds: DataFrame, doctors: DataFrame, clinics: DataFrame,
                   checkpoint=None, prefix: str = BOOKING_PREFIX, grid: tuple[str, ...] = SLOT_GRID,
                   last_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a unified command table in seq order; returns (outcomes, changed and new rows).  See :func:`replay_history`."""
    return replay_history(appointments, cmds, doctors, clinics, checkpoint, prefix, grid, last_id)[:2]


def replay_history(appointments: DataFrame, cmds: DataFrame, doctors: DataFrame, clinics: DataFrame,
                   checkpoint=None, prefix: str = BOOKING_PREFIX, grid: tuple[str, ...] = SLOT_GRID,
                   last_id: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a unified command table in seq order; returns (outcomes, changed and new rows, states).

    A state is what a command made of an appointment: (id, seq) and the columns of :data:`VERSIONED`.
    ``appointments`` may be a part of the table, with all appointments that commands name and all confirmed ones on
    the dates that they ask for; ``last_id`` then gives the largest id of the whole table.
    Intermediate results are checkpointed (by default into the session's shared
    work folder), which keeps every plan small.
    """
    if checkpoint is None:
        from careflow.session import reliable_checkpointer
        checkpoint = reliable_checkpointer(cmds.sparkSession)
    known_d = doctors.select(F.col("id").alias("doctor_id"), F.lit(True).alias("known_doctor")).distinct()
    known_c = clinics.select(F.col("id").alias("clinic_id"), F.lit(True).alias("known_clinic")).distinct()
    base = max_id(appointments) if last_id is None else F.lit(last_id)
    targeted = checkpoint(
        resolve_targets(cmds, appointments)
        .join(known_d, "doctor_id", "left").join(known_c, "clinic_id", "left")
        .withColumn("known_doctor", F.coalesce("known_doctor", F.lit(False)))
        .withColumn("known_clinic", F.coalesce("known_clinic", F.lit(False)))
        .withColumn("forward", (F.col("kind") != "book") & F.col("t_id").isNull()
                    & F.when(F.col("appointment_id").isNotNull(), F.col("appointment_id") > base)
                    .otherwise(F.col("booking_code").isNotNull())))
    # Commands whose target may be a booking made earlier in the same log, named by id or by code.
    forward = targeted.filter("forward").select("seq", "appointment_id", "booking_code")
    has_forward = not forward.isEmpty()
    spark = cmds.sparkSession
    forward_map = spark.createDataFrame([], "seq bigint, target_new_seq bigint")
    answers = spark.createDataFrame([], ANSWERS)
    n_commands = targeted.count()
    bundles = -(-max(1, n_commands) // BUNDLE_COMMANDS)

    def bundle(*key):
        # Most appointments and days have few commands, so many are replayed in one call; they don't touch each other there.
        return F.pmod(F.xxhash64(*key), F.lit(bundles)).alias("bundle")

    # A few bytes of commands take long to replay, so Spark may not join small partitions of them.
    tasks = min(bundles, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def bundled(rows: DataFrame):
        return rows.repartition(tasks, "bundle").groupBy("bundle")

    day = ["doctor_id", "appointment_date"]
    targets = checkpoint(appointments.join(targeted.select(F.col("t_id").alias("id")).distinct(), "id", "left_semi").select(*_APPT_COLS))
    dates = targeted.filter(F.col("kind").isin("book", "edit", "reschedule")).select(F.col("date").alias("appointment_date")).distinct()
    held = checkpoint(appointments.filter("status = 'confirmed'").join(dates, "appointment_date", "left_semi")
                      .groupBy(*day, "appointment_time").agg(F.count(F.lit(1)).alias("n")))
    bookings = targeted.filter("kind = 'book' and known_doctor and known_clinic").select("seq", "ts")

    def with_ids() -> DataFrame:
        """The accepted bookings with their ids and codes."""
        made = assign_ids(bookings.join(answers.filter("not taken"), "seq", "left_semi"), "seq", base)
        return checkpoint(made.select("seq", "id", booking_code(prefix, F.col("ts"), F.col("id")).alias("booking_code")))

    def named_bookings(made: DataFrame) -> DataFrame:
        """For each command that names a booking of this log, the seq of that booking."""
        named = made.select(F.col("id").alias("appointment_id"), "booking_code", F.col("seq").alias("target_new_seq"))
        by_id = forward.drop("booking_code").join(named.drop("booking_code"), "appointment_id")
        by_code = forward.filter("appointment_id is null").drop("appointment_id").join(named.drop("appointment_id"), "booking_code")
        found = by_id.select("seq", "target_new_seq").unionByName(by_code.select("seq", "target_new_seq"))
        return checkpoint(found.filter("target_new_seq < seq"))

    def live() -> DataFrame:
        # An appointment that is yet to be booked goes by the seq of its booking.
        return (targeted.join(forward_map, "seq", "left").filter("kind = 'book' or t_id is not null or target_new_seq is not null")
                .withColumn("appointment", F.coalesce("t_id", -1 - F.coalesce("target_new_seq", "seq"))))

    result = due = None
    for turn in range(1, n_commands + 2):
        asked, subjects = live(), targets
        if due is not None:
            asked = asked.join(due, "appointment", "left_semi")
            subjects = targets.join(due.select(F.col("appointment").alias("id")), "id", "left_semi")
        asked = asked.join(answers.select("seq", "taken"), "seq", "left").select(
            *_CMD_FIELDS, F.col("t_id").alias("target_id"), "target_new_seq", "by_code", "known_doctor", "known_clinic", "taken",
            "appointment", bundle("appointment"))
        replayed = checkpoint(bundled(asked).cogroup(bundled(subjects.select("*", bundle("id"))))
                              .applyInPandas(_replay_appointments, OUT_SCHEMA))
        on_days = F.col("row_type").isin("ask", "change")
        touched = replayed.filter(on_days).select(*day)
        if result is None:
            result = replayed
        else:
            touched = touched.unionByName(result.join(due, "appointment", "left_semi").filter(on_days).select(*day))
            result = result.join(due, "appointment", "left_anti").unionByName(replayed)
        touched = checkpoint(touched.distinct())
        asks = result.filter(on_days).join(touched, day, "left_semi").select(
            "row_type", "seq", "kind", *day, "appointment_time", "change", "held_time", bundle(*day))
        holders = held.join(touched, day, "left_semi").select("*", bundle(*day))
        answered = checkpoint(bundled(asks).cogroup(bundled(holders)).applyInPandas(_answer_days(grid), ANSWERS))
        # Without an answer a slot counts as free.
        moved = checkpoint(_changed(answered, answers.join(touched, day, "left_semi"), "taken", False).select("seq"))
        answers = answers.join(touched, day, "left_anti").unionByName(answered)
        if turn % MERGE_ROUNDS == 0:
            result, answers = checkpoint(result), checkpoint(answers)
        renamed = None
        if has_forward:
            found = named_bookings(with_ids())
            renamed = _changed(found, forward_map, "target_new_seq", None)
            forward_map = found
        due = live().join(moved, "seq", "left_semi").select("appointment")
        if renamed is not None:
            due = due.unionByName(renamed.select(F.explode(F.array(-1 - F.col("before"), -1 - F.col("after"))).alias("appointment")))
        due = checkpoint(due.filter("appointment is not null").distinct())
        if due.isEmpty():
            break
    else:
        raise RuntimeError("the replay did not settle")
    made = with_ids()
    new = result.filter(F.col("row_type") == "new").drop("id", "booking_code").join(made, "seq")
    changed = result.filter(F.col("row_type") == "changed").select(*_APPT_COLS)
    delta = changed.unionByName(new.select(*_APPT_COLS))
    ids = new.select(F.col("seq").alias("_nseq"), F.col("id").alias("_nid"))
    outcomes = (result.filter(F.col("row_type") == "outcome")
                .join(ids, F.coalesce(F.col("target_new_seq"), F.when(F.col("kind") == "book", F.col("seq")))
                      == F.col("_nseq"), "left")
                .join(answers.select("seq", "suggested"), "seq", "left")
                .select("seq", "kind", "outcome", F.coalesce("target_id", "_nid").alias("appointment_id"),
                        "suggested"))
    missing = targeted.filter((F.col("kind") != "book") & F.col("t_id").isNull()).join(
        result.filter(F.col("row_type") == "outcome").select("seq"), "seq", "left_anti")
    outcomes = outcomes.unionByName(missing.select(
        "seq", "kind", F.lit("not_found").alias("outcome"), F.lit(None).cast("bigint").alias("appointment_id"),
        F.lit(None).cast("array<string>").alias("suggested")))
    states = (result.filter("row_type = 'state'").drop("id").join(made.select("id", (-1 - F.col("seq")).alias("appointment")), "appointment", "left")
              .select(F.coalesce("id", "appointment").alias("id"), "seq", *VERSIONED))
    return outcomes, delta, states


def appointment_versions(appointments: DataFrame, states: DataFrame) -> DataFrame:
    """Each appointment's periods without change, numbered from 1: who began and who ended it, and how it stood.

    ``from_seq`` is null for how the table had it, ``to_seq`` for how it stands in the end.  The table at
    any moment ``s`` is the rows with ``from_seq`` null or at most ``s``, and ``to_seq`` null or above ``s``.
    """
    first = appointments.select("id", F.lit(None).cast("long").alias("seq"), *VERSIONED)
    ids = states.select("id").distinct()
    moved = first.join(ids, "id", "left_semi").unionByName(states)
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq"))
    numbered = moved.withColumn("version", F.row_number().over(order).cast("int")).withColumn("to_seq", F.lead("seq").over(order))
    # Most appointments never change and need no sorting.
    still = first.join(ids, "id", "left_anti").withColumn("version", F.lit(1)).withColumn("to_seq", F.lit(None).cast("long"))
    return numbered.unionByName(still).select(F.col("id").alias("appointment_id"), "version", F.col("seq").alias("from_seq"), "to_seq", *VERSIONED)
