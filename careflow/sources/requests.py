"""Typing and validation of the raw request feed.

Each request row carries a ``kind`` and a JSON ``body``.  The body is parsed
once into a ``map<string,string>`` (numbers keep their text, so ``12``,
``12.0`` and ``"12.0"`` all read as id 12) and every field is typed from it.
A row is valid when its body is a JSON object holding every required field of
its kind with the right type; invalid rows keep a reason and go to quarantine.
Redelivered copies share a ``seq`` and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.sources.tables import schema_of

# Type of every body field, by name.
FIELD_TYPES: dict[str, str] = {
    # bookings and edits
    "patient_name": "text", "patient_email": "text", "doctor_id": "long", "clinic_id": "long",
    "date": "date", "time": "text", "symptoms": "text", "patient_phone": "text",
    "booking_for": "text", "payment_method": "text", "patient_cccd": "text",
    "attachment": "text", "patient_dob": "date", "patient_gender": "text",
    "patient_address": "text", "appointment_id": "long", "booking_code": "text",
    # reviews, payments, messages, care records
    "action": "text", "reason": "text", "amount": "decimal", "method": "text",
    "content": "text", "to_doctor_id": "long", "to_user_id": "long", "patient_id": "long",
    "diagnosis": "text", "prescription": "text", "notes": "text", "instructions": "text",
    "follow_up_date": "date",
    # accounts
    "username": "text", "fullname": "text", "email": "text", "phone": "text",
    "password_length": "long", "cccd": "text", "gender": "text", "dob": "date",
    "specialty": "text", "license_number": "text", "experience_years": "long",
    "certificate_info": "text", "identifier": "text", "success": "bool", "login_role": "text",
    "role": "text", "code_digest": "text",
    # read requests
    "specialty_id": "long", "lat": "double", "lng": "double", "q": "text", "code": "text",
}

_BOOKING = ["patient_name", "patient_email", "doctor_id", "clinic_id", "date", "time", "symptoms"]
_BOOKING_OPTIONAL = ["patient_phone", "booking_for", "payment_method", "patient_cccd",
                     "attachment", "patient_dob", "patient_gender", "patient_address"]

# Required fields per kind; a tuple is a set of alternatives of which one must be present.
REQUIRED: dict[str, list[str | tuple[str, ...]]] = {
    "book": list(_BOOKING),
    "edit": [*_BOOKING, ("appointment_id", "booking_code")],
    "reschedule": ["appointment_id", "date", "time"],
    "cancel": [("appointment_id", "booking_code")],
    "review": ["appointment_id", "action"],
    "payment": ["appointment_id", "amount", "method"],
    "message": ["appointment_id", "content"],
    "medical_record": ["patient_id", "appointment_id", "diagnosis", "prescription"],
    "aftercare": ["appointment_id", "patient_id", "instructions"],
    "patient_signup": ["username", "fullname", "email", "phone", "password_length"],
    "doctor_signup": ["fullname", "email", "password_length", "cccd", "specialty",
                      "license_number", "clinic_id"],
    "profile_update": ["fullname", "email", "phone"],
    "login": ["identifier", "success"],
    "reset_request": ["email", "role", "code_digest"],
    "reset_attempt": ["email", "role", "code_digest", "password_length"],
    "slots": ["doctor_id", "date"],
    "nearby": ["lat", "lng"],
    "lookup": ["code"],
    "clinic_search": ["q"],
    "doctor_search": [],
}

# Optional fields per kind.
OPTIONAL: dict[str, list[str]] = {
    "book": list(_BOOKING_OPTIONAL),
    "edit": list(_BOOKING_OPTIONAL),
    "review": ["reason"],
    "message": ["to_doctor_id", "to_user_id"],
    "medical_record": ["notes"],
    "aftercare": ["follow_up_date"],
    "patient_signup": ["cccd", "gender", "dob"],
    "doctor_signup": ["phone", "experience_years", "certificate_info"],
    "profile_update": ["cccd", "gender", "dob"],
    "login": ["login_role"],
    "doctor_search": ["clinic_id", "specialty_id", "symptoms"],
}

# Values an omitted optional field takes.
DEFAULTS: dict[str, dict[str, object]] = {
    "book": {"patient_phone": "", "patient_cccd": "", "attachment": "", "patient_gender": "",
             "patient_address": "", "booking_for": "self", "payment_method": "at_hospital"},
    "edit": {"patient_phone": "", "patient_cccd": "", "attachment": "", "patient_gender": "",
             "patient_address": "", "booking_for": "self", "payment_method": "at_hospital"},
    "review": {"reason": ""},
    "medical_record": {"notes": ""},
    "patient_signup": {"cccd": "", "gender": ""},
    "doctor_signup": {"phone": "", "certificate_info": ""},
    "doctor_search": {"symptoms": ""},
    "profile_update": {"cccd": "", "gender": ""},
    "login": {"login_role": ""},
}

_AMOUNT = "decimal(18,2)"
_SQL_TYPES = {"text": "string", "long": "bigint", "date": "date", "bool": "boolean",
              "decimal": _AMOUNT, "double": "double"}

BODY_MAP = "map<string,string>"


def _fields_of(kind: str) -> list[str]:
    out: list[str] = []
    for r in REQUIRED.get(kind, []):
        out.extend(r if isinstance(r, tuple) else [r])
    out.extend(OPTIONAL.get(kind, []))
    return list(dict.fromkeys(out))


def _raw(body: Column, field: str) -> Column:
    return F.try_element_at(body, F.lit(field))


def typed(raw: Column, kind: str) -> Column:
    """Typed value of one raw field text, null when absent or mistyped."""
    if kind == "text":
        return raw
    if kind == "long":
        d = raw.try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d.cast("bigint"))
    if kind == "decimal":
        return F.round(raw.try_cast("decimal(38,6)"), 2).try_cast(_AMOUNT)
    if kind == "double":
        return raw.try_cast("double")
    if kind == "bool":
        return F.when(F.lower(raw) == "true", F.lit(True)).when(F.lower(raw) == "false", F.lit(False))
    if kind == "date":
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    raise ValueError(kind)


def _problem(body: Column, field: str) -> Column:
    """A reason text when ``field`` is missing or mistyped, else null."""
    raw = _raw(body, field)
    return (F.when(raw.isNull(), F.lit(f"missing {field}"))
            .when(typed(raw, FIELD_TYPES[field]).isNull(), F.lit(f"mistyped {field}")))


def _reason(kind_col: Column, body: Column, kinds: list[str]) -> Column:
    branches = None
    for kind in kinds:
        problems: list[Column] = []
        for req in REQUIRED.get(kind, []):
            if isinstance(req, tuple):
                present = [_raw(body, f).isNotNull() for f in req]
                bad_typed = [F.when(_raw(body, f).isNotNull() & typed(_raw(body, f), FIELD_TYPES[f]).isNull(),
                                    F.lit(f"mistyped {f}")) for f in req]
                any_present = present[0]
                for p in present[1:]:
                    any_present = any_present | p
                problems.append(F.when(~any_present, F.lit("missing " + " or ".join(req))))
                problems.extend(bad_typed)
            else:
                problems.append(_problem(body, req))
        text = F.concat_ws("; ", *problems) if problems else F.lit("")
        branches = (F.when(kind_col == kind, text) if branches is None
                    else branches.when(kind_col == kind, text))
    text = F.lit("") if branches is None else branches.otherwise(F.lit(""))
    return (F.when(body.isNull(), F.lit("body is not a JSON object"))
            .otherwise(F.when(text != "", text)))


def parse_requests(log: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """One row per distinct seq with ``valid``, ``reason`` and the parsed body map ``b``.

    ``kinds`` restricts the feed first, so the kind filter reaches the Parquet scan.
    The body is parsed below the de-duplication on seq: the aggregate keeps the
    optimizer from copying the parse into every field that reads it, so each
    row is parsed once.
    """
    if kinds is not None:
        log = log.filter(F.col("kind").isin(*kinds))
    parsed = log.select("seq", "ts", "kind", "actor_role", "actor_id", "body",
                        F.from_json(F.col("body"), BODY_MAP).alias("b"))
    parsed = parsed.dropDuplicates(["seq"])
    known = kinds if kinds is not None else list(REQUIRED)
    reason = _reason(F.col("kind"), F.col("b"), known)
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def request_verdicts(log: DataFrame) -> DataFrame:
    """Every distinct request with its kind, time and verdict: (seq, kind, ts, valid, reason)."""
    return parse_requests(log).select("seq", "kind", "ts", "valid", "reason")


def typed_fields(parsed: DataFrame, kind: str) -> DataFrame:
    """Flatten the body map of already-parsed rows of one kind into typed, defaulted columns."""
    body = F.col("b")
    defaults = DEFAULTS.get(kind, {})
    cols = []
    for f in _fields_of(kind):
        value = typed(_raw(body, f), FIELD_TYPES[f])
        if f in defaults:
            value = F.coalesce(value, F.lit(defaults[f]))
        cols.append(value.cast(_SQL_TYPES[FIELD_TYPES[f]]).alias(f))
    return parsed.select("seq", "ts", "kind", "actor_role", "actor_id", *cols)


def commands(log: DataFrame, kind: str) -> DataFrame:
    """Valid requests of one kind, one per seq, with typed fields and defaults filled."""
    parsed = parse_requests(log, [kind]).filter("valid")
    return typed_fields(parsed, kind)


def quarantine(log: DataFrame) -> DataFrame:
    """Invalid requests with their reason, one per seq."""
    return parse_requests(log).filter(~F.col("valid")).select(
        "seq", "ts", "kind", "actor_role", "actor_id", "body", "reason")


KINDS = tuple(REQUIRED)


# ---------------------------------------------------------------- the same rules in DuckDB SQL

_DUCK_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _duck_raw(field: str) -> str:
    return f"json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.{field}')"


def _duck_typed(field: str) -> str:
    raw = _duck_raw(field)
    kind = FIELD_TYPES[field]
    if kind == "text":
        return raw
    if kind == "long":
        d = f"try_cast({raw} AS DECIMAL(38,6))"
        return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"
    if kind == "decimal":
        return f"CAST(round(try_cast({raw} AS DECIMAL(38,6)), 2) AS DECIMAL(18,2))"
    if kind == "double":
        return f"try_cast({raw} AS DOUBLE)"
    if kind == "bool":
        return f"(CASE lower({raw}) WHEN 'true' THEN true WHEN 'false' THEN false END)"
    if kind == "date":
        return (f"(CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN try_strptime({raw}, '%Y-%m-%d')::DATE END)")
    raise ValueError(kind)


def _duck_valid(kind: str) -> str:
    conds = ["json_type(body) = 'OBJECT'"]
    for req in REQUIRED.get(kind, []):
        if isinstance(req, tuple):
            conds.append("(" + " OR ".join(f"{_duck_raw(f)} IS NOT NULL" for f in req) + ")")
            conds.extend(f"({_duck_raw(f)} IS NULL OR {_duck_typed(f)} IS NOT NULL)" for f in req)
        else:
            conds.append(f"{_duck_typed(req)} IS NOT NULL")
    # CASE keeps the JSON functions away from bodies that do not parse.
    return "(CASE WHEN json_valid(body) THEN (" + " AND ".join(conds) + ") ELSE false END)"


def duck_trim(x: str) -> str:
    """DuckDB expression trimming Unicode white space from ``x``."""
    return _DUCK_TRIM.format(x=x)


def commands_sql(kind: str, name: str | None = None) -> str:
    """A DuckDB CTE ``<name> AS (...)`` with the valid, typed requests of one kind."""
    defaults = DEFAULTS.get(kind, {})
    cols = []
    for f in _fields_of(kind):
        v = _duck_typed(f)
        if f in defaults:
            v = f"coalesce({v}, '{defaults[f]}')"
        cols.append(f"{v} AS {f}")
    body_cols = (",\n    " + ",\n    ".join(cols)) if cols else ""
    return f"""{name or kind} AS (
  SELECT seq, ts, kind, actor_role, actor_id{body_cols}
  FROM (SELECT DISTINCT ON (seq) * FROM request_log WHERE kind = '{kind}' ORDER BY seq)
  WHERE {_duck_valid(kind)})"""


def verdicts_sql() -> str:
    """DuckDB SQL giving (seq, kind, ts, valid) for every distinct seq."""
    cases = " ".join(f"WHEN '{k}' THEN ({_duck_valid(k)})" for k in KINDS)
    return f"""
SELECT seq, kind, ts,
       coalesce(CASE kind {cases} ELSE (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                                           ELSE false END) END, false) AS valid
FROM (SELECT DISTINCT ON (seq) * FROM request_log ORDER BY seq)
"""


def all_typed_fields(kind_col: str = "kind", body_col: str = "b") -> Column:
    """A struct of every known body field, typed, with each kind's defaults filled.

    One schema for every kind, so a single sink partitioned by kind can hold
    typed commands of all kinds.
    """
    body = F.col(body_col)
    kind = F.col(kind_col)
    fields = []
    for f, t in FIELD_TYPES.items():
        value = typed(_raw(body, f), t)
        kinds_with_default = [k for k, d in DEFAULTS.items() if f in d]
        for k in kinds_with_default:
            value = F.when(kind == k, F.coalesce(value, F.lit(DEFAULTS[k][f]))).otherwise(value)
        fields.append(value.cast(_SQL_TYPES[t]).alias(f))
    return F.struct(*fields)


def kind_view(typed_commands: DataFrame, kind: str) -> DataFrame:
    """The typed commands of one kind from a table holding ``fields`` of :func:`all_typed_fields`."""
    return typed_commands.filter((F.col("kind") == kind) & F.col("valid")).select(
        "seq", "ts", "kind", "actor_role", "actor_id", *[F.col(f"fields.{f}").alias(f) for f in _fields_of(kind)])


QUARANTINE, OTHER_KINDS = "quarantine", "other"


def _tabled(requests: DataFrame) -> DataFrame:
    table = F.when(~F.col("valid"), QUARANTINE).when(F.col("kind").isin(*KINDS), F.col("kind")).otherwise(OTHER_KINDS)
    return parse_requests(requests).select("seq", "ts", "kind", "actor_role", "actor_id", "body", "valid", "reason",
                                           all_typed_fields().alias("fields"), table.alias("request_table"))


def write_request_tables(requests: DataFrame, folder: str) -> None:
    """Write a request log to a new folder as one table per kind, in a single pass.

    Valid commands go to the table of their kind, where :func:`request_table` finds them, and those of unknown
    kinds to :data:`OTHER_KINDS`.  Refused requests go to :data:`QUARANTINE` with their reason.  Rows are gathered by
    table first, so that the number of files depends on the size of the tables and not on the number of tasks.
    """
    _tabled(requests).hint("rebalance", "request_table").write.partitionBy("request_table").parquet(folder)


def read_request_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All tables of :func:`write_request_tables` in one, ``request_table`` naming each row's; empty for an empty log."""
    log = schema_of("request_log")
    return spark.read.schema(_tabled(spark.createDataFrame([], log)).schema).parquet(folder)


def request_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """The typed commands of one kind from a folder of :func:`write_request_tables`; no other table is read."""
    return kind_view(read_request_tables(spark, folder).filter(F.col("request_table") == kind), kind)
