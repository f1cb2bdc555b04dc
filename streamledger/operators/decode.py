"""Decode delivered records by their topic's spec into typed fields plus a stable error code.

Every record yields exactly one row: either valid, with its typed fields set, or
failed, with the first reason code that applies (see ``spec.ERROR_CODES``). The
whole decode is one narrow projection of built-in expressions over the source, so
it runs inside whole-stage code generation with no Python in the data path.

Strict JSON: Spark's variant parser rejects single quotes, trailing commas, comments
inside the text and duplicate keys, but it stops reading after the first complete
value. To reject trailing text too, each payload is parsed wrapped as
``[<payload>,"<its sha1>"]``: the wrapper is a two-element array ending in the
payload's own fingerprint only when the payload is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.functions.event_time import (
    STORED_TIME_MAX,
    STORED_TIME_MIN,
    micros_to_utc,
    parse_event_time_micros,
    round_to_stored_micros,
)
from streamledger.functions.hashing import payload_text, sha1_hex
from streamledger.spec import INTEGER, NUMBER, SESSION_SPECS, STRING, TIME, Field, TopicSpec

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp"]

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING = ("FLOAT", "DOUBLE")

_OUTPUT_TYPES = {STRING: "string", TIME: "timestamp_ntz", INTEGER: "bigint", NUMBER: "double"}


def _slot(f: Field) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in f.name) + "_" + f.kind


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _fields(specs: Sequence[TopicSpec]) -> dict[str, Field]:
    slots: dict[str, Field] = {}
    for spec in specs:
        for f in spec.fields:
            slots.setdefault(_slot(f), f)
    return slots


def decode_fields(
    records: DataFrame, specs: Sequence[TopicSpec] = SESSION_SPECS, keep: Sequence[str] = ()
) -> DataFrame:
    """All decode columns, including the intermediate ``_``-prefixed ones other reports use.

    Output: ``topic, partition, offset, timestamp, message, message_hash, error``, one
    column per spec field column, and internals: ``_value_null``, ``_strict``,
    ``_lead``, and per field slot ``_present_*``, ``_type_*``, ``_str_*`` and for times
    ``_micros_*`` (parsed, unrounded) and ``_stored_*`` (the stored value's micros).
    """
    passthrough = [c for c in RECORD_COLUMNS + list(keep) if c in records.columns]
    step1 = records.select(
        *passthrough,
        F.col("value").isNull().alias("_value_null"),
        payload_text("value").alias("message"),
    ).withColumn("message_hash", sha1_hex("message"))

    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col("message"), F.lit(',"'), F.col("message_hash"), F.lit('"]'))
    )
    step2 = step1.withColumn("_wrapped", wrapped)
    strict = (
        F.col("_wrapped").isNotNull()
        & (F.try_variant_get("_wrapped", "$[1]", "string") == F.col("message_hash"))
        & F.try_variant_get("_wrapped", "$[2]", "variant").isNull()
    )
    step3 = step2.select(
        *step2.columns,
        strict.alias("_strict"),
        F.regexp_extract("message", r"^[ \t\n\r]*(.)", 1).alias("_lead"),
    )

    slots = _fields(specs)
    field_cols: list[Column] = []
    is_object = F.col("_strict") & (F.col("_lead") == "{")
    for slot, f in slots.items():
        field = F.try_variant_get("_wrapped", "$[0]" + _path(f.name)[1:], "variant")
        field_cols.append(F.when(is_object, field).alias(f"_var_{slot}"))
    step4 = step3.select(*[c for c in step3.columns if c != "_wrapped"], *field_cols)

    typed: list[Column] = []
    for slot in slots:
        v = F.col(f"_var_{slot}")
        typed.append(v.isNotNull().alias(f"_present_{slot}"))
        typed.append(F.when(v.isNotNull(), F.schema_of_variant(v)).alias(f"_type_{slot}"))
    step5 = step4.select(*step4.columns, *typed)

    values: list[Column] = []
    for slot, f in slots.items():
        t = F.col(f"_type_{slot}")
        v = F.col(f"_var_{slot}")
        values.append(F.when(t == "STRING", F.try_variant_get(v, "$", "string")).alias(f"_str_{slot}"))
        if f.kind == INTEGER:
            values.append(F.try_variant_get(v, "$", "bigint").alias(f"_num_{slot}"))
        elif f.kind == NUMBER:
            values.append(F.try_variant_get(v, "$", "double").alias(f"_num_{slot}"))
    step6 = step5.select(*[c for c in step5.columns if not c.startswith("_var_")], *values)

    times: list[Column] = []
    for slot, f in slots.items():
        if f.kind == TIME:
            times.append(parse_event_time_micros(F.col(f"_str_{slot}")).alias(f"_micros_{slot}"))
    step7 = step6.select(*step6.columns, *times)

    rounded: list[Column] = []
    for slot, f in slots.items():
        if f.kind == TIME:
            rounded.append(round_to_stored_micros(F.col(f"_micros_{slot}")).alias(f"_rounded_{slot}"))
    step8 = step7.select(*step7.columns, *rounded)

    # Each field check is computed once, even when several specs share the field.
    checks = _field_checks(specs)
    step8b = step8.select(*step8.columns, *[expr.alias(name) for name, expr in checks.items()])

    # The error code is produced by a one-element generator. A filter on the code
    # (valid or failed records) then stays above it instead of being pushed down and
    # inlining every intermediate expression into the filter condition.
    step9 = step8b.select(*step8b.columns, F.explode(F.array(_error_expr(specs))).alias("error"))
    return step9.select(*step9.columns, *_output_columns(specs))


def _type_ok(f: Field, slot: str) -> Column:
    t = F.col(f"_type_{slot}")
    null_ok = F.lit(f.null_ok)
    if f.kind in (STRING, TIME):
        ok = t == "STRING"
    elif f.kind == INTEGER:
        ok = t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    else:
        ok = t.isin(*_INTEGRAL, *_FLOATING) | t.startswith("DECIMAL")
    return ~F.col(f"_present_{slot}") | ok | ((t == "VOID") & null_ok)


def _missing(f: Field, slot: str) -> Column:
    return ~F.col(f"_present_{slot}") | (F.col(f"_type_{slot}") == "VOID")


def _stored_micros(spec: TopicSpec, f: Field, slot: str) -> Column:
    return F.col(f"_rounded_{slot}") if spec.round_time else F.col(f"_micros_{slot}")


def _check_names(spec: TopicSpec, f: Field) -> dict[str, str]:
    slot = _slot(f)
    names = {"bad_type": f"_badtype_{slot}_{int(f.null_ok)}"}
    if f.kind == TIME:
        names["bad_time"] = f"_badtime_{slot}"
        if spec.check_time_range:
            names["out_of_range"] = f"_range_{slot}_{int(spec.round_time)}"
    if f.required:
        names["missing"] = f"_missing_{slot}"
    if f.max_length is not None:
        names["too_long"] = f"_long_{slot}_{f.max_length}"
    return names


def _field_checks(specs: Sequence[TopicSpec]) -> dict[str, Column]:
    checks: dict[str, Column] = {}
    for spec in specs:
        for f in spec.fields:
            slot = _slot(f)
            for check, name in _check_names(spec, f).items():
                if name in checks:
                    continue
                if check == "bad_type":
                    checks[name] = ~_type_ok(f, slot)
                elif check == "bad_time":
                    checks[name] = F.col(f"_str_{slot}").isNotNull() & F.col(f"_micros_{slot}").isNull()
                elif check == "out_of_range":
                    m = _stored_micros(spec, f, slot)
                    checks[name] = (m < STORED_TIME_MIN) | (m > STORED_TIME_MAX)
                elif check == "missing":
                    checks[name] = _missing(f, slot)
                else:
                    checks[name] = F.coalesce(F.length(F.col(f"_str_{slot}")), F.lit(0)) > f.max_length
    return checks


def _spec_error(spec: TopicSpec) -> Column:
    flags = {k: F.lit(False) for k in ("bad_type", "bad_time", "missing", "too_long", "out_of_range")}
    for f in spec.fields:
        for check, name in _check_names(spec, f).items():
            flags[check] = flags[check] | F.coalesce(F.col(name), F.lit(False))
    bad_type, bad_time, missing = flags["bad_type"], flags["bad_time"], flags["missing"]
    too_long, out_of_range = flags["too_long"], flags["out_of_range"]
    return (
        F.when(F.col("_value_null"), F.lit("null_value"))
        .when(~F.col("_strict"), F.lit("malformed_json"))
        .when(F.col("_lead") == "n", F.lit("json_null"))
        .when(F.col("_lead") != "{", F.lit("not_object"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_time, F.lit("bad_time"))
        .when(missing, F.lit("missing_field"))
        .when(too_long, F.lit("too_long"))
        .when(out_of_range, F.lit("time_out_of_range"))
    )


def _error_expr(specs: Sequence[TopicSpec]) -> Column:
    expr = None
    for spec in specs:
        cond = F.col("topic") == spec.topic
        expr = F.when(cond, _spec_error(spec)) if expr is None else expr.when(cond, _spec_error(spec))
    return expr.otherwise(F.lit("unknown_topic"))


def _field_value(spec: TopicSpec, f: Field) -> Column:
    slot = _slot(f)
    if f.kind == STRING:
        return F.col(f"_str_{slot}")
    if f.kind == TIME:
        return micros_to_utc(_stored_micros(spec, f, slot))
    return F.col(f"_num_{slot}")


def _output_columns(specs: Sequence[TopicSpec]) -> list[Column]:
    columns: dict[str, list[tuple[TopicSpec, Field]]] = {}
    for spec in specs:
        for f in spec.fields:
            columns.setdefault(f.column, []).append((spec, f))
    out = []
    valid = F.col("error").isNull()
    for column, owners in columns.items():
        kind = owners[0][1].kind
        expr = None
        for spec, f in owners:
            cond = valid & (F.col("topic") == spec.topic)
            value = _field_value(spec, f).cast(_OUTPUT_TYPES[kind])
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        out.append(expr.alias(column))
    return out


def public_columns(specs: Sequence[TopicSpec] = SESSION_SPECS) -> list[str]:
    cols = ["topic", "partition", "offset", "message", "message_hash", "error"]
    for spec in specs:
        for f in spec.fields:
            if f.column not in cols:
                cols.append(f.column)
    return cols


def decode(records: DataFrame, specs: Sequence[TopicSpec] = SESSION_SPECS) -> DataFrame:
    """One row per record: position, payload text, hex SHA-1, error code and typed fields.

    For the session specs the columns are ``topic, partition, offset, message,
    message_hash, error, email, time, session_id``; ``email`` is null on logouts.
    """
    return decode_fields(records, specs).select(*public_columns(specs))


def valid(decoded: DataFrame) -> DataFrame:
    """Records bound for state and the ledger."""
    return decoded.where(F.col("error").isNull())


def failed(decoded: DataFrame) -> DataFrame:
    """Records bound for dead letters."""
    return decoded.where(F.col("error").isNotNull())


def dead_letter_rows(decoded: DataFrame) -> DataFrame:
    """Failures as dead-letter rows: position, payload ('' for null), hex hash and code."""
    return failed(decoded).select("topic", "partition", "offset", "message", "message_hash", "error")


def spec_rows(decoded: DataFrame, spec: TopicSpec) -> DataFrame:
    """Valid records of one spec flattened to its stored columns with their source position."""
    cols = [f.column for f in spec.fields]
    keep = [c for c in ("partition", "offset") if c in decoded.columns]
    extra = [c for c in ("timestamp",) if c in decoded.columns]
    return valid(decoded).where(F.col("topic") == spec.topic).select(*keep, *cols, *extra)


def constraint_view(records: DataFrame, specs: Sequence[TopicSpec] = SESSION_SPECS) -> DataFrame:
    """Records of the right field types with a parseable time, checked against the table limits.

    One row per record whose error is null, ``missing_field``, ``too_long`` or
    ``time_out_of_range``: position, code-point lengths of the session id and email
    (null when absent or JSON null; the email length is null on logouts), violation.
    """
    d = decode_fields(records, specs)
    sid = "SessionId_string"
    email = "Email_string"
    email_len = F.lit(None).cast("int")
    if f"_str_{email}" in d.columns:
        email_len = F.when(F.col("topic") == "LogIn", F.length(F.col(f"_str_{email}")))
    return d.where(
        F.col("error").isNull() | F.col("error").isin("missing_field", "too_long", "time_out_of_range")
    ).select(
        "topic",
        "partition",
        "offset",
        F.length(F.col(f"_str_{sid}")).alias("session_len"),
        email_len.alias("email_len"),
        F.col("error").alias("violation"),
    )


def event_time_view(records: DataFrame, specs: Sequence[TopicSpec] = SESSION_SPECS) -> DataFrame:
    """Records of a known topic whose payload is a strict JSON object with a string ``Time``.

    Columns: position, ``time_text`` and ``event_time`` (UTC, cut to microseconds, null
    when the text is not an accepted layout or names no real instant; no range check).
    """
    d = decode_fields(records, specs)
    slot = "Time_time"
    topics = [s.topic for s in specs]
    return d.where(
        F.col("topic").isin(*topics) & F.col("_strict") & (F.col("_lead") == "{") & (F.col(f"_type_{slot}") == "STRING")
    ).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col(f"_str_{slot}").alias("time_text"),
        micros_to_utc(F.col(f"_micros_{slot}")).alias("event_time"),
        F.col("error"),
    )
