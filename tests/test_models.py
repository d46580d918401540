"""Jobs without reference SQL, checked against exact values or one-by-one Python models."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from careflow.plans import jobs
from careflow.sources.requests import commands, verdicts_sql
from careflow.sources.tables import Tables
from tests.compare import assert_same, duck


def test_ingest_verdicts_match_sql(spark, sf001):
    df = jobs.ingest_requests(spark, sf001).select("seq", "kind", "ts", "valid")
    assert_same(df, duck(sf001), verdicts_sql())


def test_patients_estimate_within_five_percent(spark, sf001):
    from careflow.operators.reports import PATIENTS_PER_CLINIC_MONTH_EXACT_SQL
    got = {(r.clinic_id, r.year, r.month): r.patients_estimate
           for r in jobs.approx_patients_per_clinic_month(spark, sf001).collect()}
    exact = {(a, b, c): d for a, b, c, d in duck(sf001).sql(PATIENTS_PER_CLINIC_MONTH_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_lead_day_percentiles_within_tolerance(spark, sf001):
    got = {r.clinic_id: r for r in jobs.approx_booking_lead_days(spark, sf001).collect()}
    sql = r"""
    WITH a AS (
      SELECT clinic_id, appointment_date - try_strptime(regexp_extract(booking_code, '^[^-]*-([0-9]{8})-', 1),
                                                         '%Y%m%d')::DATE AS lead
      FROM appointments)
    SELECT clinic_id, count(*), quantile_disc(lead, 0.5), quantile_disc(lead, 0.9)
    FROM a WHERE lead IS NOT NULL GROUP BY 1"""
    rows = duck(sf001).sql(sql).fetchall()
    assert {r[0] for r in rows} == set(got)
    for clinic, n, p50, p90 in rows:
        g = got[clinic]
        assert g.appointments == n
        for est, ex in ((g.p50, p50), (g.p90, p90)):
            assert abs(est - ex) <= max(1.0, 0.1 * abs(ex))


def test_linked_groups_match_breadth_first_search(spark, sf001):
    from careflow.operators.scheduling import doctor_links
    t = Tables(spark, sf001)
    edits = commands(t.request_log, "edit")
    edges = [(r.a, r.b) for r in doctor_links(edits, t.appointments).collect()]
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    groups = {r.doctor_id: r.group_id for r in jobs.linked_doctor_groups(spark, sf001).collect()}
    for d, g in groups.items():
        seen, todo = {d}, [d]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        assert g == min(seen), d


def _norm(x):
    return (x or "").strip().lower()


def test_register_patients_equals_one_by_one(spark, sf001):
    import re
    t = Tables(spark, sf001)
    users = t.users.collect()
    emails = {_norm(u.email) for u in users if u.role == "patient"}
    names = {_norm(u.username) for u in users if u.role == "patient" and u.username is not None}
    admitted = []
    for c in sorted(commands(t.request_log, "patient_signup").collect(), key=lambda r: r.seq):
        uname = (c.username or "").strip()
        ok = (_norm(c.email) not in emails and uname != "" and re.fullmatch(r"[a-zA-Z0-9_]+", uname)
              and _norm(c.username) not in names and c.password_length >= 6 and (c.fullname or "").strip() != ""
              and "@" in c.email)
        if ok:
            emails.add(_norm(c.email))
            names.add(_norm(c.username))
            admitted.append(c.seq)
    base = max(u.id for u in users)
    got = {r.seq: r.id for r in jobs.register_patients(spark, sf001).collect()}
    assert got == {s: base + i + 1 for i, s in enumerate(admitted)}


def test_register_doctors_equals_one_by_one(spark, sf001):
    t = Tables(spark, sf001)
    users = t.users.collect()
    taken = {_norm(u.email) for u in users if u.role == "doctor"}
    admitted = []
    for c in sorted(commands(t.request_log, "doctor_signup").collect(), key=lambda r: r.seq):
        ok = (_norm(c.email) not in taken and c.password_length >= 6 and (c.cccd or "").strip() != ""
              and (c.license_number or "").strip() != "")
        if ok:
            taken.add(_norm(c.email))
            admitted.append(c.seq)
    got = {r.seq: (r.doctor_id, r.user_id) for r in jobs.register_doctors(spark, sf001).collect()}
    d0 = max(d.id for d in t.doctors.collect())
    u0 = max(u.id for u in users)
    assert got == {s: (d0 + i + 1, u0 + i + 1) for i, s in enumerate(admitted)}


def test_update_profiles_equals_one_by_one(spark, sf001):
    t = Tables(spark, sf001)
    users = {u.id: u for u in t.users.collect()}
    before = defaultdict(set)
    for u in users.values():
        before[(u.role, _norm(u.email))].add(u.id)
    applied_keys: set = set()
    seen_users: set = set()
    want = {}
    for c in sorted(commands(t.request_log, "profile_update").collect(), key=lambda r: r.seq):
        u = users.get(c.actor_id)
        if u is None:
            want[c.seq] = "unknown_user"
            continue
        if c.actor_id in seen_users:
            want[c.seq] = "deferred"
            continue
        seen_users.add(c.actor_id)
        role = u.role or "patient"
        key = (role, _norm(c.email))
        others = before[(role, _norm(c.email))] - {u.id}
        if others or key in applied_keys:
            want[c.seq] = "email_taken"
        else:
            applied_keys.add(key)
            want[c.seq] = "updated"
    got = {r.seq: r.outcome for r in jobs.update_profiles(spark, sf001).collect()}
    assert got == want


def test_outbox_kinds(spark, sf001):
    from careflow.operators.notify import reminders_due_sql
    box = jobs.notification_outbox(spark, sf001)
    kinds = {r.kind: r["count"] for r in box.groupBy("kind").count().collect()}
    con = duck(sf001)
    day = jobs.DEFAULT_DAY.strftime("%Y%m%d")
    booked = con.sql(f"SELECT count(*) FROM appointments WHERE regexp_extract(booking_code, '^[^-]*-([0-9]{{8}})-', 1) = '{day}'").fetchall()[0][0]
    notices = con.sql(f"""SELECT count(*) FROM appointments a JOIN doctors d ON d.id = a.doctor_id
        WHERE regexp_extract(a.booking_code, '^[^-]*-([0-9]{{8}})-', 1) = '{day}' AND contains(d.email, '@')""").fetchall()[0][0]
    due = len(con.sql(reminders_due_sql(jobs.DEFAULT_DAY.isoformat())).fetchall())
    assert kinds.get("confirmation", 0) == booked
    assert kinds.get("doctor_notice", 0) == notices
    assert kinds.get("reminder", 0) == due
    assert box.filter(F.col("recipient").isNull() | F.col("subject").isNull() | F.col("body").isNull()).count() == 0


def _targets(t, cmds):
    appts = {a.id: a for a in t.appointments.collect()}
    by_code = {}
    for a in sorted(appts.values(), key=lambda a: a.id):
        by_code.setdefault(a.booking_code, a.id)
    out = {}
    for c in cmds:
        tid = c.appointment_id if c.appointment_id is not None else by_code.get(getattr(c, "booking_code", None))
        out[c.seq] = appts.get(tid) if tid is not None else None
    return appts, out


def _held(appts, doctor, date, time, exclude):
    return any(a.status == "confirmed" and a.doctor_id == doctor and a.appointment_date == date
               and a.appointment_time == time and a.id != exclude for a in appts.values())


def test_edit_outcomes_follow_the_batch_rules(spark, sf001):
    t = Tables(spark, sf001)
    cmds = sorted(commands(t.request_log, "edit").collect(), key=lambda r: r.seq)
    appts, target = _targets(t, cmds)
    want, lead, taken = {}, set(), set()
    for c in cmds:
        a = target[c.seq]
        if a is None:
            want[c.seq] = "not_found"
            continue
        by_code = c.appointment_id is None and c.booking_code is not None
        if not by_code and not (c.actor_role == "patient" and a.user_id is not None and c.actor_id == a.user_id):
            want[c.seq] = "forbidden"
            continue
        if a.id in lead:
            want[c.seq] = "deferred"
            continue
        lead.add(a.id)
        slot = (c.doctor_id, c.date, c.time)
        if _held(appts, *slot, a.id) or slot in taken:
            want[c.seq] = "conflict"
            continue
        taken.add(slot)
        want[c.seq] = "updated"
    got = {r.seq: r.outcome for r in jobs.edit_appointments(spark, sf001).collect()}
    assert got == want


def test_reschedule_outcomes_follow_the_batch_rules(spark, sf001):
    t = Tables(spark, sf001)
    cmds = sorted(commands(t.request_log, "reschedule").collect(), key=lambda r: r.seq)
    appts, target = _targets(t, cmds)
    want, lead, taken = {}, set(), set()
    for c in cmds:
        a = target[c.seq]
        if a is None:
            want[c.seq] = "not_found"
            continue
        if not (c.actor_role == "patient" and a.user_id is not None and c.actor_id == a.user_id):
            want[c.seq] = "forbidden"
            continue
        if a.status != "confirmed":
            want[c.seq] = "not_confirmed"
            continue
        if a.id in lead:
            want[c.seq] = "deferred"
            continue
        lead.add(a.id)
        slot = (a.doctor_id, c.date, c.time)
        if _held(appts, *slot, a.id) or slot in taken:
            want[c.seq] = "conflict"
            continue
        taken.add(slot)
        want[c.seq] = "rescheduled"
    got = {r.seq: r.outcome for r in jobs.reschedule_appointments(spark, sf001).collect()}
    assert got == want
