"""Topic specs: one declaration per event type drives decoding, checks and merging.

A spec names the topic, the JSON fields of its payload (in their declared order,
which is also the order used when encoding), the constraints of the stored table
and the per-column rule applied when a batch is merged into keyed state.
"""

from __future__ import annotations

from dataclasses import dataclass

# Stable reason codes for records that cannot be stored, in the order they are tested.
# The first code that applies is the one reported.
ERROR_CODES = (
    "unknown_topic",
    "null_value",
    "malformed_json",
    "json_null",
    "not_object",
    "bad_type",
    "bad_time",
    "missing_field",
    "too_long",
    "time_out_of_range",
)

# Kinds of JSON field a spec can declare.
STRING = "string"
TIME = "time"
INTEGER = "integer"
NUMBER = "number"

# Merge rules for non-key columns.
FIRST = "first"  # value of the session's first record in arrival order; never updated
MAX = "max"  # the greatest value; an update only raises it, strictly
AT_MAX_TIME = "at_max_time"  # value carried by the record holding the greatest time


@dataclass(frozen=True)
class Field:
    """One payload field.

    ``name`` is the JSON member name (case-sensitive); ``column`` the stored column.
    ``null_ok`` says whether JSON ``null`` is an acceptable value of the type; when it
    is not (a non-nullable time, say) a null is a type error rather than a missing
    field.
    """

    name: str
    column: str
    kind: str = STRING
    required: bool = True
    max_length: int | None = None
    rule: str = FIRST
    null_ok: bool = True


@dataclass(frozen=True)
class TopicSpec:
    """Declaration of one event type.

    ``key`` is the merge key column. ``time_column`` names the field whose maximum
    decides updates. ``round_time`` applies the 1/300 s step of the stored time type.
    ``stamp_updates`` sets ``update_date`` whenever the time advances. Keys are compared
    exactly; with ``loose_key``, those that differ only in case or trailing blanks are one.
    """

    topic: str
    table: str
    fields: tuple[Field, ...]
    key: str
    time_column: str = "time"
    round_time: bool = True
    stamp_updates: bool = False
    check_time_range: bool = True
    id_column: str = ""
    loose_key: bool = False

    def field_for(self, column: str) -> Field:
        for f in self.fields:
            if f.column == column:
                return f
        raise KeyError(column)

    @property
    def value_columns(self) -> list[str]:
        return [f.column for f in self.fields if f.column != self.key]

    @property
    def row_id(self) -> str:
        return self.id_column or f"{self.table}_id"


LOGIN = TopicSpec(
    topic="LogIn",
    table="login",
    fields=(
        Field("Email", "email", STRING, max_length=100, rule=FIRST),
        Field("Time", "time", TIME, rule=MAX, null_ok=False),
        Field("SessionId", "session_id", STRING, max_length=50),
    ),
    key="session_id",
    stamp_updates=False,
)

LOGOUT = TopicSpec(
    topic="LogOut",
    table="logout",
    fields=(
        Field("SessionId", "session_id", STRING, max_length=50),
        Field("Time", "time", TIME, rule=MAX, null_ok=False),
    ),
    key="session_id",
    stamp_updates=True,
)

SESSION_SPECS = (LOGIN, LOGOUT)

_SPARK_TYPES = {STRING: "string", TIME: "timestamp_ntz", INTEGER: "bigint", NUMBER: "double"}


def state_schema(spec: TopicSpec):
    """Schema of a spec's state table: row id, value columns, key, insert and update stamps."""
    from pyspark.sql import types as T

    parse = T._parse_datatype_string
    fields = [T.StructField(spec.row_id, T.LongType())]
    fields += [T.StructField(f.column, parse(_SPARK_TYPES[f.kind])) for f in spec.fields if f.column != spec.key]
    fields.append(T.StructField(spec.key, parse(_SPARK_TYPES[spec.field_for(spec.key).kind])))
    fields += [T.StructField("insert_date", T.TimestampNTZType()), T.StructField("update_date", T.TimestampNTZType())]
    return T.StructType(fields)

