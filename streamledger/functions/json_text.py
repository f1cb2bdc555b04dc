"""Compact JSON text written by column expressions.

Records are written with their fields in declared order, no whitespace, nulls kept
as ``null``. In strings only the quote and the backslash get a backslash, and
characters below U+0020 become ``\\u00xx`` with lower-case hex; everything else is
written as raw UTF-8. Times are written ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamledger.spec import INTEGER, NUMBER, STRING, TIME, TopicSpec

TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

_CONTROL = "[\\x00-\\x1f]"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def json_string(text: Column | str) -> Column:
    """A string as a JSON string literal (with its quotes); null stays null."""
    s = F.replace(F.replace(_c(text), F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    escaped = s
    for code in range(0x20):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    body = F.when(s.rlike(_CONTROL), escaped).otherwise(s)
    return F.concat(F.lit('"'), body, F.lit('"'))


def time_text(ts_ntz: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    return F.date_format(_c(ts_ntz), TIME_LAYOUT)


def _value_text(kind: str, value: Column) -> Column:
    if kind == STRING:
        return json_string(value)
    if kind == TIME:
        return F.concat(F.lit('"'), time_text(value), F.lit('"'))
    if kind in (INTEGER, NUMBER):
        return value.cast("string")
    raise ValueError(kind)


def encode_fields(fields: Sequence[tuple[str, str, Column]]) -> Column:
    """Compact JSON object from ``(json_name, kind, value)`` triples, in the given order."""
    parts: list[Column] = [F.lit("{")]
    for i, (name, kind, value) in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(F.lit('"' + name.replace("\\", "\\\\").replace('"', '\\"') + '":'))
        parts.append(F.coalesce(_value_text(kind, value), F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def encode_record(spec: TopicSpec, columns: dict[str, Column] | None = None) -> Column:
    """JSON payload of one spec row, taking each field from its stored column."""
    columns = columns or {}
    return encode_fields(
        [(f.name, f.kind, columns.get(f.column, F.col(f.column))) for f in spec.fields]
    )
