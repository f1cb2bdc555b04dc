"""Event-time text to UTC instant, and rounding to the stored 1/300 s steps.

Accepted layouts are ``YYYY-MM-DD`` and ``YYYY-MM-DDTHH:MM[:SS[.f]][Z|+HH:MM|-HH:MM]``
with 1 to 16 fraction digits. Anything else, or a text naming no real date and
time, parses to null. No offset means UTC; a date alone is midnight. The fraction
is cut, not rounded, to microseconds.

Everything here is a plain column expression, so it stays inside whole-stage
code generation and does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for event-time text (ISO 8601 subset); T and Z in either case.
TIME_TEXT_PATTERN = (
    r"^\d{4}-\d\d-\d\d(?:[Tt]\d\d:\d\d(?::\d\d(?:\.\d{1,16})?)?(?:[Zz]|[+-]\d\d:\d\d)?)?\z"
)
_BASE_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)$"

_EPOCH = _dt.datetime(1970, 1, 1)


def _utc_text(moment: _dt.datetime) -> str:
    if moment.tzinfo:
        moment = moment.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return moment.isoformat(sep=" ")


def stamp(moment: _dt.datetime) -> Column:
    """A UTC time as a zoneless literal, whatever the zones of the driver and the session."""
    return F.lit(_utc_text(moment)).cast("timestamp_ntz")


def instant(moment: _dt.datetime) -> Column:
    """A UTC time as a literal instant, whatever the zones of the driver and the session."""
    return F.lit(f"{_utc_text(moment)}+00:00").cast("timestamp")


def _micros(d: _dt.datetime) -> int:
    delta = d - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


# Storable range of the session time type: 1753-01-01 to 9999-12-31 23:59:59.997.
STORED_TIME_MIN = _micros(_dt.datetime(1753, 1, 1))
STORED_TIME_MAX = _micros(_dt.datetime(9999, 12, 31, 23, 59, 59, 997000))

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def time_text_matches(text: Column | str) -> Column:
    """True when the text has one of the accepted layouts (the date itself may still be unreal)."""
    return _c(text).rlike(TIME_TEXT_PATTERN)


def parse_event_time_micros(text: Column | str) -> Column:
    """Microseconds since the epoch (UTC) of an event-time text, or null."""
    t = F.upper(_c(text))
    base = F.regexp_extract(t, _BASE_PATTERN, 1)
    zone = F.regexp_extract(t, _ZONE_PATTERN, 1)
    with_seconds = F.when(F.length(base) == 16, F.concat(base, F.lit(":00"))).otherwise(base)
    normal = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z"))).otherwise(
        F.concat(with_seconds, F.when(zone == "", F.lit("Z")).otherwise(zone))
    )
    instant = F.when(time_text_matches(_c(text)), normal.try_cast("timestamp"))
    return F.unix_micros(instant)


def micros_to_utc(micros: Column) -> Column:
    """A zoneless timestamp holding the UTC wall-clock time of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def parse_event_time(text: Column | str) -> Column:
    """The UTC instant named by an event-time text, as ``timestamp_ntz``; null when invalid."""
    return micros_to_utc(parse_event_time_micros(text))


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def round_to_stored_micros(micros: Column) -> Column:
    """Round epoch microseconds to the 1/300 s steps of the stored time type.

    With ``u`` the microseconds within the second, ``ticks = (3u + 5000) div 10000``
    and ``ms = (10 ticks + 1) div 3``; 1000 ms carries into the next second.
    """
    u = F.pmod(micros, F.lit(1_000_000))
    second = micros - u
    ticks = _floor_div(u * 3 + 5000, 10_000)
    ms = _floor_div(ticks * 10 + 1, 3)
    return second + ms * 1000


def stored_time(text: Column | str) -> Column:
    """Event-time text to the stored (rounded) UTC time."""
    return micros_to_utc(round_to_stored_micros(parse_event_time_micros(text)))


def broker_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a broker (zoned) timestamp."""
    return F.unix_micros(_c(ts))


def broker_utc(ts: Column | str) -> Column:
    """A broker timestamp as its UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    return micros_to_utc(broker_micros(ts))


def truncate_broker_time(ts: Column | str, unit_micros: int) -> Column:
    """Truncate a broker timestamp to a whole UTC unit (minute, hour) and keep it zoned."""
    m = broker_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def utc_date(ts_ntz: Column | str) -> Column:
    """UTC calendar date of a zoneless UTC timestamp."""
    return F.to_date(_c(ts_ntz))


HOUR_MICROS = 3_600_000_000
MINUTE_MICROS = 60_000_000
