"""Scheduling: slot availability, conflicts, capacity, and the appointment commands.

Commands are tables of typed requests (see ``careflow.sources.requests``).
Batch mutations are decided set-wise against the table as it was before the
batch: each appointment takes one command (later ones are 'deferred') and a
contested slot goes to the lowest seq.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.components import connected_components
from careflow.functions.ids import assign_ids, max_id
from careflow.functions.slots import SLOT_GRID, grid_array, on_grid
from careflow.functions.text import blank_as_empty, is_blank
from careflow.operators.care import first_by_code
from careflow.operators.directory import doctor_fees



def _confirmed() -> Column:
    return F.col("status") == "confirmed"

SLOT = ["doctor_id", "appointment_date", "appointment_time"]
# How many free slots a refused booking suggests.
SUGGESTIONS = 4


def confirmed_slots(appointments: DataFrame) -> DataFrame:
    """Confirmed holders per exact (doctor, date, time): (doctor_id, date, time, holders)."""
    return (appointments.filter(_confirmed())
            .groupBy(F.col("doctor_id"), F.col("appointment_date").alias("date"),
                     F.col("appointment_time").alias("time"))
            .agg(F.count(F.lit(1)).alias("holders")))


def slot_availability(requests: DataFrame, appointments: DataFrame,
                      grid: tuple[str, ...] = SLOT_GRID) -> DataFrame:
    """Answer slot requests (seq, doctor_id, date): booked times in id order and free grid slots."""
    r = requests.select("seq", "doctor_id", "date")
    wanted = r.select("doctor_id", F.col("date").alias("appointment_date")).distinct()
    held = (appointments.filter(_confirmed()).select("doctor_id", "appointment_date", "id", "appointment_time")
            .join(wanted, ["doctor_id", "appointment_date"], "left_semi")
            .groupBy("doctor_id", F.col("appointment_date").alias("date"))
            .agg(F.array_sort(F.collect_list(F.struct("id", "appointment_time"))).alias("held")))
    out = r.join(held, ["doctor_id", "date"], "left")
    booked = F.coalesce(F.transform("held", lambda h: h["appointment_time"]), F.array().cast("array<string>"))
    return out.select("seq", "doctor_id", "date", booked.alias("booked")).withColumn(
        "available", F.array_except(grid_array(grid), F.col("booked")))


def doctor_day_capacity(doctors: DataFrame, services: DataFrame, appointments: DataFrame,
                        start: dt.date = dt.date(2026, 6, 1), end: dt.date = dt.date(2026, 6, 14),
                        grid: tuple[str, ...] = SLOT_GRID) -> DataFrame:
    """Per doctor and day of [start, end]: confirmed bookings, free grid slots and the fee."""
    days = doctors.select(F.col("id").alias("doctor_id"),
                          F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    a = (appointments.filter(_confirmed() & F.col("appointment_date").between(F.lit(start), F.lit(end)))
         .select("doctor_id", F.col("appointment_date").alias("date"), "appointment_time"))
    per_time = a.groupBy("doctor_id", "date", "appointment_time").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_time.groupBy("doctor_id", "date").agg(
        F.sum("n").alias("booked"),
        F.count_if(on_grid("appointment_time", grid)).alias("held"))
    fees = doctor_fees(doctors, services).select("doctor_id", "fee")
    return (days.join(per_day, ["doctor_id", "date"], "left").join(fees, "doctor_id", "left")
            .select("doctor_id", "date", F.coalesce("booked", F.lit(0)).cast("long").alias("booked"),
                    (F.lit(len(grid)) - F.coalesce("held", F.lit(0))).cast("int").alias("free_slots"),
                    F.coalesce("fee", F.lit(0)).cast("long").alias("fee")))


def doctor_day_capacity_sql(start: str = "2026-06-01", end: str = "2026-06-14") -> str:
    grid = ", ".join(f"'{t}'" for t in SLOT_GRID)
    return f"""
WITH days AS (
  SELECT d.id AS doctor_id, CAST(g.day AS DATE) AS date
  FROM doctors d, generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(day)),
a AS (
  SELECT doctor_id, appointment_date AS date, count(*) AS booked,
         count(DISTINCT appointment_time) FILTER (WHERE appointment_time IN ({grid})) AS held
  FROM appointments WHERE status = 'confirmed' AND appointment_date BETWEEN DATE '{start}' AND DATE '{end}'
  GROUP BY 1, 2),
f AS (
  SELECT clinic_id, category, arg_min(price, id) AS fee FROM services GROUP BY 1, 2)
SELECT days.doctor_id, days.date, CAST(coalesce(a.booked, 0) AS BIGINT) AS booked,
       CAST({len(SLOT_GRID)} - coalesce(a.held, 0) AS INTEGER) AS free_slots,
       CAST(coalesce(f.fee, 0) AS BIGINT) AS fee
FROM days JOIN doctors d ON d.id = days.doctor_id
LEFT JOIN a ON a.doctor_id = days.doctor_id AND a.date = days.date
LEFT JOIN f ON f.clinic_id = d.clinic_id AND f.category = d.specialty_name
"""


DOCTOR_DAY_CAPACITY_SQL = doctor_day_capacity_sql()


def double_booked_slots(appointments: DataFrame) -> DataFrame:
    """Exact (doctor, date, time) slots held by two or more confirmed appointments."""
    return (appointments.filter(_confirmed()).groupBy(*SLOT)
            .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("id")).alias("appointment_ids"))
            .filter(F.col("holders") >= 2))


DOUBLE_BOOKED_SLOTS_SQL = """
SELECT doctor_id, appointment_date, appointment_time, count(*) AS holders, list_sort(list(id)) AS appointment_ids
FROM appointments WHERE status = 'confirmed'
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def fill_booking_contacts(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Contact details of bookings, taken from the patient's profile for signed-in self bookings."""
    u = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("_user"),
                     F.col("fullname").alias("u_name"), F.col("email").alias("u_email"),
                     F.col("phone").alias("u_phone"), F.col("cccd").alias("u_cccd"))
    b = bookings.join(u, "actor_id", "left")
    own = (F.col("actor_role") == "patient") & F.col("_user").isNotNull() & \
        (F.coalesce("booking_for", F.lit("self")) == "self")

    def pick(user_col: str, body_col: str) -> Column:
        return F.when(own, blank_as_empty(user_col)).otherwise(blank_as_empty(body_col))

    out = b.select("seq", pick("u_name", "patient_name").alias("patient_name"),
                   pick("u_email", "patient_email").alias("patient_email"),
                   pick("u_phone", "patient_phone").alias("patient_phone"),
                   pick("u_cccd", "patient_cccd").alias("patient_cccd"))
    return out.withColumn("missing_contact", is_blank("patient_name") | is_blank("patient_email")
                          | is_blank("patient_phone"))


# ---------------------------------------------------------------- targets and authorisation

_TARGET_COLS = ["doctor_id", "clinic_id", "user_id", "status", "appointment_date", "appointment_time"]


def resolve_targets(cmds: DataFrame, appointments: DataFrame) -> DataFrame:
    """Add the target appointment of each command: ``t_id`` and ``t_<column>``.

    The target is the appointment with the command's appointment_id, or else the
    lowest-id appointment with its booking_code.  Only targeted appointments
    leave the scan side: the big table is cut by a semi join on the asked ids.
    """
    has_code = "booking_code" in cmds.columns
    c = cmds if has_code else cmds.withColumn("booking_code", F.lit(None).cast("string"))
    by_code = first_by_code(appointments, c.filter(F.col("appointment_id").isNull()), "booking_code")
    c = c.join(by_code, "booking_code", "left")
    c = c.withColumn("_key", F.when(F.col("appointment_id").isNotNull(), F.col("appointment_id"))
                     .otherwise(F.col("target_id"))).drop("target_id")
    keys = c.select(F.col("_key").alias("id")).filter(F.col("id").isNotNull()).distinct()
    t = appointments.join(keys, "id", "left_semi").select(
        F.col("id").alias("t_id"), *[F.col(k).alias(f"t_{k}") for k in _TARGET_COLS])
    out = c.join(t, c["_key"] == t["t_id"], "left").drop("_key")
    out = out.withColumn("by_code", F.col("appointment_id").isNull() & F.col("booking_code").isNotNull())
    if not has_code:
        out = out.drop("booking_code")
    return out


def verdict(kind: Column) -> Column:
    """Authorisation of a targeted command: 'not_found', 'forbidden' or 'ok'."""
    owner_ok = (F.col("actor_role") == "patient") & (F.col("actor_id") == F.col("t_user_id"))
    doctor_ok = (F.col("actor_role") == "doctor") & (F.col("actor_id") == F.col("t_doctor_id"))
    allowed = F.when(kind == "review", doctor_ok).otherwise(owner_ok)
    return (F.when(F.col("t_id").isNull(), F.lit("not_found"))
            .when(F.col("by_code"), F.lit("ok"))
            .when(F.coalesce(allowed, F.lit(False)), F.lit("ok"))
            .otherwise(F.lit("forbidden")))


def _targeting(df: DataFrame) -> DataFrame:
    cols = ["seq", "kind", "actor_role", "actor_id", "appointment_id"]
    out = df.select(*cols, (F.col("booking_code") if "booking_code" in df.columns
                            else F.lit(None).cast("string")).alias("booking_code"))
    return out


def authorize_commands(appointments: DataFrame, *command_tables: DataFrame) -> DataFrame:
    """Verdict of every edit, reschedule, cancel and review: (seq, appointment_id, verdict)."""
    cmds = _targeting(command_tables[0])
    for t in command_tables[1:]:
        cmds = cmds.unionByName(_targeting(t))
    t = resolve_targets(cmds, appointments)
    return t.select("seq", F.col("t_id").alias("appointment_id"), verdict(F.col("kind")).alias("verdict"))


# ---------------------------------------------------------------- conflicts


def _holders_for(requests: DataFrame, appointments: DataFrame) -> DataFrame:
    """Confirmed holders of the requested slots only (r_doctor, r_date, r_time)."""
    wanted = requests.select(F.col("r_doctor").alias("doctor_id"), F.col("r_date").alias("date"),
                             F.col("r_time").alias("time")).distinct()
    held = confirmed_slots(appointments.join(
        wanted.select("doctor_id", F.col("date").alias("appointment_date")).distinct(),
        ["doctor_id", "appointment_date"], "left_semi"))
    return held.join(wanted, ["doctor_id", "date", "time"], "left_semi").select(
        F.col("doctor_id").alias("r_doctor"), F.col("date").alias("r_date"),
        F.col("time").alias("r_time"), "holders")


def _conflict(requests: DataFrame, appointments: DataFrame) -> DataFrame:
    """Add ``conflict``: a confirmed appointment other than the target holds the requested slot.

    ``requests`` has r_doctor, r_date, r_time and optionally the target's t_id,
    t_status, t_doctor_id, t_appointment_date, t_appointment_time.
    """
    held = _holders_for(requests, appointments)
    r = requests.join(held, ["r_doctor", "r_date", "r_time"], "left")
    self_holds = (F.col("t_status") == "confirmed") & (F.col("t_doctor_id") == F.col("r_doctor")) & \
        (F.col("t_appointment_date") == F.col("r_date")) & (F.col("t_appointment_time") == F.col("r_time"))
    others = F.coalesce("holders", F.lit(0)) - F.when(F.coalesce(self_holds, F.lit(False)), 1).otherwise(0)
    return r.withColumn("conflict", others > 0).drop("holders")


def _no_target(df: DataFrame) -> DataFrame:
    for k in ["t_id", *[f"t_{c}" for c in _TARGET_COLS]]:
        df = df.withColumn(k, F.lit(None).cast("string" if k in ("t_status", "t_appointment_time") else
                                                 "date" if k == "t_appointment_date" else "long"))
    return df


def slot_conflicts(appointments: DataFrame, bookings: DataFrame, edits: DataFrame,
                   reschedules: DataFrame) -> DataFrame:
    """Flag booking, edit and reschedule commands whose requested slot is already held."""
    b = _no_target(bookings.select("seq", "kind", F.col("doctor_id").alias("r_doctor"),
                                   F.col("date").alias("r_date"), F.col("time").alias("r_time")))
    e = resolve_targets(edits.select("seq", "kind", "actor_role", "actor_id", "appointment_id",
                                     "booking_code", "doctor_id", "date", "time"), appointments)
    e = e.select("seq", "kind", F.col("doctor_id").alias("r_doctor"), F.col("date").alias("r_date"),
                 F.col("time").alias("r_time"), "t_id", *[f"t_{c}" for c in _TARGET_COLS])
    r = resolve_targets(reschedules.select("seq", "kind", "actor_role", "actor_id", "appointment_id",
                                           "date", "time"), appointments)
    r = r.select("seq", "kind", F.col("t_doctor_id").alias("r_doctor"), F.col("date").alias("r_date"),
                 F.col("time").alias("r_time"), "t_id", *[f"t_{c}" for c in _TARGET_COLS])
    allc = b.unionByName(e).unionByName(r)
    out = _conflict(allc, appointments)
    missing = (F.col("kind") == "reschedule") & F.col("t_id").isNull()
    return out.select("seq", "kind", F.when(missing, F.lit(None).cast("boolean"))
                      .otherwise(F.col("conflict")).alias("conflict"))


# ---------------------------------------------------------------- batch mutations


def _with_first(df: DataFrame, keys: list[str], eligible: Column, out: str) -> DataFrame:
    """Add ``out``: the lowest seq among eligible rows sharing ``keys`` (null when none).

    A grouped min (combined map-side) joined back, rather than a window, so a
    hot key never gathers all its rows in one task.
    """
    firsts = (df.filter(eligible).groupBy(*[F.col(k).alias(f"_f_{k}") for k in keys])
              .agg(F.min("seq").alias(out)))
    cond = [df[k] == firsts[f"_f_{k}"] for k in keys]
    return df.join(firsts, cond, "left").drop(*[f"_f_{k}" for k in keys])


def _settle(df: DataFrame) -> DataFrame:
    """Checkpoint a resolved command set (small next to the tables) into the shared work folder,
    so the lowest-seq aggregates and the rows they join back to read it once."""
    from careflow.session import reliable_checkpointer
    return reliable_checkpointer(df.sparkSession)(df)


def _lowest(out: str) -> Column:
    return F.coalesce(F.col("seq") == F.col(out), F.lit(False))


def edit_appointments(appointments: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edits.  Returns (outcomes (seq, appointment_id, outcome), new appointments)."""
    t = resolve_targets(edits, appointments)
    t = t.withColumn("auth", verdict(F.lit("edit")))
    t = t.withColumn("r_doctor", F.col("doctor_id")).withColumn("r_date", F.col("date")) \
        .withColumn("r_time", F.col("time"))
    t = _settle(_conflict(t, appointments))
    t = _with_first(t, ["t_id"], F.col("auth") == "ok", "_lead_seq").withColumn("_lead", _lowest("_lead_seq"))
    stage = (F.when(F.col("auth") != "ok", F.col("auth"))
             .when(~F.col("_lead"), F.lit("deferred"))
             .when(F.col("conflict"), F.lit("conflict")))
    t = t.withColumn("stage", stage)
    t = _with_first(t, ["r_doctor", "r_date", "r_time"], F.col("stage").isNull(), "_slot_seq")
    t = t.withColumn("outcome", F.coalesce(
        F.col("stage"), F.when(_lowest("_slot_seq"), F.lit("updated")).otherwise(F.lit("conflict"))))
    outcomes = t.select("seq", F.col("t_id").alias("appointment_id"), "outcome")
    upd = t.filter(F.col("outcome") == "updated").select(
        F.col("t_id").alias("id"), F.lit(True).alias("_hit"),
        *[F.col(src).alias(f"n_{dst}") for src, dst in EDIT_FIELDS])
    new = appointments.join(upd, "id", "left")
    for _, dst in EDIT_FIELDS:
        new = new.withColumn(dst, F.when(F.col("_hit"), F.col(f"n_{dst}")).otherwise(F.col(dst)))
    return outcomes, new.select(*appointments.columns)


# Body field -> appointment column overwritten by an edit.
EDIT_FIELDS = (
    ("patient_name", "patient_name"), ("patient_email", "patient_email"), ("doctor_id", "doctor_id"),
    ("clinic_id", "clinic_id"), ("date", "appointment_date"), ("time", "appointment_time"),
    ("symptoms", "symptoms"), ("patient_phone", "patient_phone"), ("patient_cccd", "patient_cccd"),
    ("patient_dob", "patient_dob"), ("patient_gender", "patient_gender"),
    ("patient_address", "patient_address"), ("booking_for", "booking_for"),
    ("payment_method", "payment_method"),
)


def reschedule_appointments(appointments: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move confirmed appointments on their owners' request, same doctor, refusing held slots."""
    t = resolve_targets(cmds, appointments)
    t = t.withColumn("auth", verdict(F.lit("reschedule")))
    t = t.withColumn("r_doctor", F.col("t_doctor_id")).withColumn("r_date", F.col("date")) \
        .withColumn("r_time", F.col("time"))
    t = _settle(_conflict(t, appointments))
    live = (F.col("auth") == "ok") & (F.col("t_status") == "confirmed")
    t = _with_first(t, ["t_id"], live, "_lead_seq").withColumn("_lead", _lowest("_lead_seq"))
    stage = (F.when(F.col("auth") != "ok", F.col("auth"))
             .when(~F.coalesce(F.col("t_status") == "confirmed", F.lit(False)), F.lit("not_confirmed"))
             .when(~F.col("_lead"), F.lit("deferred"))
             .when(F.col("conflict"), F.lit("conflict")))
    t = t.withColumn("stage", stage)
    t = _with_first(t, ["r_doctor", "r_date", "r_time"], F.col("stage").isNull(), "_slot_seq")
    t = t.withColumn("outcome", F.coalesce(
        F.col("stage"), F.when(_lowest("_slot_seq"), F.lit("rescheduled")).otherwise(F.lit("conflict"))))
    outcomes = t.select("seq", F.col("t_id").alias("appointment_id"), "outcome")
    moved = t.filter(F.col("outcome") == "rescheduled").select(
        F.col("t_id").alias("id"), F.col("date").alias("n_date"), F.col("time").alias("n_time"))
    new = appointments.join(moved, "id", "left")
    hit = F.col("n_date").isNotNull()
    new = (new.withColumn("appointment_date", F.when(hit, F.col("n_date")).otherwise(F.col("appointment_date")))
           .withColumn("appointment_time", F.when(hit, F.col("n_time")).otherwise(F.col("appointment_time"))))
    return outcomes, new.select(*appointments.columns)


def cancel_appointments(appointments: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cancel appointments by owner or booking code; any status becomes 'cancelled'."""
    t = resolve_targets(cmds, appointments)
    t = t.withColumn("auth", verdict(F.lit("cancel")))
    t = t.withColumn("outcome", F.when(F.col("auth") == "ok", F.lit("cancelled")).otherwise(F.col("auth")))
    outcomes = t.select("seq", F.col("t_id").alias("appointment_id"), "outcome")
    gone = t.filter(F.col("outcome") == "cancelled").select(F.col("t_id").alias("id")).distinct() \
        .withColumn("_hit", F.lit(True))
    new = appointments.join(gone, "id", "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit("cancelled")).otherwise(F.col("status")))
    return outcomes, new.select(*appointments.columns)


def review_appointments(appointments: DataFrame, cmds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply assigned doctors' approve and reject decisions.

    The highest-seq decision sets the status; the highest-seq rejection sets the
    reason, which stays even if a later approval follows.
    """
    t = resolve_targets(cmds, appointments)
    t = t.withColumn("auth", verdict(F.lit("review")))
    t = t.withColumn("outcome", F.when(F.col("auth") != "ok", F.col("auth"))
                     .when(F.col("action") == "approve", F.lit("approved"))
                     .when(F.col("action") == "reject", F.lit("rejected"))
                     .otherwise(F.lit("ignored")))
    outcomes = t.select("seq", F.col("t_id").alias("appointment_id"), "outcome")
    decided = t.filter(F.col("outcome").isin("approved", "rejected")).groupBy(F.col("t_id").alias("id")).agg(
        F.max_by("outcome", "seq").alias("_last"),
        F.max(F.when(F.col("outcome") == "rejected", F.struct(F.col("seq"), F.coalesce("reason", F.lit(""))
                                                             .alias("reason")))).alias("_rej"))
    new = appointments.join(decided, "id", "left")
    new = (new.withColumn("status", F.when(F.col("_last") == "approved", F.lit("confirmed"))
                          .when(F.col("_last") == "rejected", F.lit("rejected")).otherwise(F.col("status")))
           .withColumn("rejection_reason", F.when(F.col("_rej").isNotNull(), F.col("_rej.reason"))
                       .otherwise(F.col("rejection_reason"))))
    return outcomes, new.select(*appointments.columns)


# ---------------------------------------------------------------- bookings


def booking_code(prefix: str, ts: Column, id_col: Column) -> Column:
    """``<prefix>-<yyyyMMdd of ts>-<id padded to 4>``."""
    return F.concat(F.lit(prefix + "-"), F.date_format(ts, "yyyyMMdd"), F.lit("-"),
                    F.format_string("%04d", id_col))


BOOKING_PREFIX = "MB"


def suggestions(held: Column, requested: Column, n: int = SUGGESTIONS,
                grid: tuple[str, ...] = SLOT_GRID) -> Column:
    """First ``n`` grid slots not in ``held``, in grid order, without the requested time."""
    free = F.array_except(grid_array(grid), F.coalesce(held, F.array().cast("array<string>")))
    return F.slice(F.array_remove(free, requested), 1, n)


def book_appointments(appointments: DataFrame, bookings: DataFrame, doctors: DataFrame,
                      clinics: DataFrame, prefix: str = BOOKING_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Decide a batch of bookings and append the accepted ones.

    A slot held by a confirmed appointment, or won by a lower seq in the batch,
    is a 'conflict' with up to four suggestions; then an unknown doctor or
    clinic is refused; the rest are 'booked' with ids in seq order.  Returns
    (outcomes (seq, outcome, id, suggested), new appointments).
    """
    b = bookings.withColumn("r_doctor", F.col("doctor_id")).withColumn("r_date", F.col("date")) \
        .withColumn("r_time", F.col("time"))
    b = _conflict(_no_target(b), appointments)
    known_d = doctors.select(F.col("id").alias("doctor_id"), F.lit(True).alias("_kd"))
    known_c = clinics.select(F.col("id").alias("clinic_id"), F.lit(True).alias("_kc"))
    b = _settle(b.join(known_d, "doctor_id", "left").join(known_c, "clinic_id", "left"))
    free = ~F.col("conflict")
    valid = free & F.col("_kd").isNotNull() & F.col("_kc").isNotNull()
    b = _with_first(b, ["r_doctor", "r_date", "r_time"], valid, "_win_seq").withColumn("_win", _lowest("_win_seq"))
    outcome = (F.when(F.col("conflict") | (free & ~F.col("_win") & F.col("_kd").isNotNull()
                                           & F.col("_kc").isNotNull()), F.lit("conflict"))
               .when(F.col("_kd").isNull(), F.lit("unknown_doctor"))
               .when(F.col("_kc").isNull(), F.lit("unknown_clinic"))
               .otherwise(F.lit("booked")))
    b = b.withColumn("outcome", outcome)
    # Suggestions: the day's slots held in the table plus those won at a lower seq.
    day_held = (appointments.filter(_confirmed())
                .join(b.select(F.col("r_doctor").alias("doctor_id"),
                               F.col("r_date").alias("appointment_date")).distinct(),
                      ["doctor_id", "appointment_date"], "left_semi")
                .groupBy(F.col("doctor_id").alias("r_doctor"), F.col("appointment_date").alias("r_date"))
                .agg(F.collect_set("appointment_time").alias("_table_held")))
    won = b.filter(F.col("outcome") == "booked").groupBy("r_doctor", "r_date").agg(
        F.collect_list(F.struct("seq", "r_time")).alias("_won"))
    b = b.join(day_held, ["r_doctor", "r_date"], "left").join(won, ["r_doctor", "r_date"], "left")
    earlier = F.transform(F.filter(F.coalesce("_won", F.array()), lambda x: x["seq"] < F.col("seq")),
                          lambda x: x["r_time"])
    held = F.concat(F.coalesce("_table_held", F.array().cast("array<string>")), earlier)
    b = b.withColumn("suggested", F.when(F.col("outcome") == "conflict", suggestions(held, F.col("time"))))
    booked = b.filter(F.col("outcome") == "booked")
    booked = assign_ids(booked, "seq", max_id(appointments))
    rows = booked.select(
        "id", "patient_name", "patient_email", "doctor_id", "clinic_id",
        F.col("date").alias("appointment_date"), F.col("time").alias("appointment_time"), "symptoms",
        F.lit("confirmed").alias("status"),
        F.when(F.col("actor_role") == "patient", F.col("actor_id")).alias("user_id"),
        F.lit(0).alias("reminder_sent"), "patient_phone", "attachment",
        F.lit(None).cast("string").alias("rejection_reason"), "booking_for",
        booking_code(prefix, F.col("ts"), F.col("id")).alias("booking_code"), "patient_dob",
        "patient_gender", "patient_address", "payment_method",
        F.when(F.col("payment_method") == "at_hospital", F.lit("pay_later")).otherwise(F.lit("pending"))
        .alias("payment_status"), "patient_cccd")
    ids = booked.select("seq", "id")
    outcomes = b.join(ids, "seq", "left").select("seq", "outcome", "id", "suggested")
    return outcomes, appointments.unionByName(rows.select(*appointments.columns))


# ---------------------------------------------------------------- linked doctors


def doctor_links(edits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Edges (a, b) between the target's doctor and the edit's new doctor, where they differ.

    Edits that already carry their resolved target (``t_id``, ``t_doctor_id``) are used as they are.
    """
    if "t_id" in edits.columns:
        t = edits
    else:
        t = resolve_targets(edits.select("seq", "kind", "actor_role", "actor_id", "appointment_id",
                                         "booking_code", "doctor_id"), appointments)
    e = t.filter(F.col("t_id").isNotNull() & (F.col("doctor_id") != F.col("t_doctor_id")))
    return e.select(F.least("doctor_id", "t_doctor_id").alias("a"),
                    F.greatest("doctor_id", "t_doctor_id").alias("b")).distinct()


def linked_doctor_groups(edits: DataFrame, appointments: DataFrame, checkpoint) -> DataFrame:
    """Each doctor of the appointments or of edits with the smallest doctor id of its linked group."""
    doctors = (appointments.select("doctor_id")
               .unionByName(edits.select("doctor_id")).filter(F.col("doctor_id").isNotNull()).distinct())
    comps = connected_components(doctor_links(edits, appointments), checkpoint)
    return doctors.join(comps.withColumnRenamed("v", "doctor_id"), "doctor_id", "left").select(
        "doctor_id", F.coalesce("label", F.col("doctor_id")).alias("group_id"))


# ---------------------------------------------------------------- reference SQL


def _targets_sql(kind: str, name: str) -> str:
    """CTE ``name`` of commands of ``kind`` with their target appointment (t_*) and by_code."""
    from careflow.sources.requests import commands_sql
    code = "c.booking_code" if kind in ("edit", "cancel") else "NULL"
    return f"""{commands_sql(kind, name + '_c')},
{name}_f AS (SELECT booking_code, min(id) AS id FROM appointments GROUP BY 1),
{name} AS (
  SELECT c.*, a.id AS t_id, a.doctor_id AS t_doctor_id, a.user_id AS t_user_id, a.status AS t_status,
         a.appointment_date AS t_date, a.appointment_time AS t_time,
         (c.appointment_id IS NULL AND {code} IS NOT NULL) AS by_code
  FROM {name}_c c
  LEFT JOIN {name}_f f ON c.appointment_id IS NULL AND f.booking_code = {code}
  LEFT JOIN appointments a ON a.id = coalesce(c.appointment_id, f.id))"""


def _verdict_sql(review: bool) -> str:
    allowed = ("actor_role = 'doctor' AND actor_id = t_doctor_id" if review
               else "actor_role = 'patient' AND actor_id = t_user_id")
    return (f"CASE WHEN t_id IS NULL THEN 'not_found' WHEN by_code THEN 'ok' "
            f"WHEN coalesce({allowed}, false) THEN 'ok' ELSE 'forbidden' END")


def authorize_commands_sql() -> str:
    parts = [f"SELECT seq, t_id AS appointment_id, {_verdict_sql(k == 'review')} AS verdict FROM {k}_t"
             for k in ("edit", "reschedule", "cancel", "review")]
    ctes = ",\n".join(_targets_sql(k, f"{k}_t") for k in ("edit", "reschedule", "cancel", "review"))
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


def cancel_appointments_sql() -> str:
    return f"""WITH {_targets_sql('cancel', 'x')}
SELECT seq, t_id AS appointment_id,
       CASE WHEN {_verdict_sql(False)} = 'ok' THEN 'cancelled' ELSE {_verdict_sql(False)} END AS outcome
FROM x"""


def review_appointments_sql() -> str:
    return f"""WITH {_targets_sql('review', 'x')}
SELECT seq, t_id AS appointment_id,
       CASE WHEN {_verdict_sql(True)} <> 'ok' THEN {_verdict_sql(True)}
            WHEN action = 'approve' THEN 'approved' WHEN action = 'reject' THEN 'rejected' ELSE 'ignored' END AS outcome
FROM x"""


def slot_conflicts_sql() -> str:
    from careflow.sources.requests import commands_sql
    held = """(SELECT count(*) FROM appointments h WHERE h.status = 'confirmed' AND h.doctor_id = {d}
              AND h.appointment_date = {dt} AND h.appointment_time = {tm} AND h.id IS DISTINCT FROM {self})"""
    return f"""WITH {commands_sql('book', 'b')}, {_targets_sql('edit', 'e')}, {_targets_sql('reschedule', 'r')}
SELECT seq, kind, {held.format(d='b.doctor_id', dt='b.date', tm='b.time', self='NULL')} > 0 AS conflict FROM b
UNION ALL
SELECT seq, kind, {held.format(d='e.doctor_id', dt='e.date', tm='e.time', self='e.t_id')} > 0 FROM e
UNION ALL
SELECT seq, kind, CASE WHEN r.t_id IS NULL THEN NULL
  ELSE {held.format(d='r.t_doctor_id', dt='r.date', tm='r.time', self='r.t_id')} > 0 END FROM r
"""


def fill_booking_contacts_sql() -> str:
    from careflow.sources.requests import commands_sql, duck_trim
    own = "(b.actor_role = 'patient' AND u.id IS NOT NULL AND coalesce(b.booking_for, 'self') = 'self')"
    pick = lambda uc, bc: f"CASE WHEN {own} THEN coalesce(u.{uc}, '') ELSE coalesce(b.{bc}, '') END"
    return f"""WITH {commands_sql('book', 'b0')},
x AS (
  SELECT b.seq, {pick('fullname', 'patient_name')} AS patient_name, {pick('email', 'patient_email')} AS patient_email,
         {pick('phone', 'patient_phone')} AS patient_phone, {pick('cccd', 'patient_cccd')} AS patient_cccd
  FROM b0 b LEFT JOIN users u ON u.id = b.actor_id)
SELECT *, ({duck_trim('patient_name')} = '' OR {duck_trim('patient_email')} = ''
           OR {duck_trim('patient_phone')} = '') AS missing_contact
FROM x"""


def slot_availability_sql() -> str:
    from careflow.sources.requests import commands_sql
    grid = ", ".join(f"'{t}'" for t in SLOT_GRID)
    return f"""WITH {commands_sql('slots', 's')},
b AS (
  SELECT s.seq, coalesce(list(a.appointment_time ORDER BY a.id) FILTER (WHERE a.id IS NOT NULL), []) AS booked
  FROM s LEFT JOIN appointments a
    ON a.doctor_id = s.doctor_id AND a.appointment_date = s.date AND a.status = 'confirmed'
  GROUP BY s.seq)
SELECT s.seq, s.doctor_id, s.date, b.booked,
       list_filter([{grid}], lambda g: NOT list_contains(b.booked, g)) AS available
FROM s JOIN b ON b.seq = s.seq"""
