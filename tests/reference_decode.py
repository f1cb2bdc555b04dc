"""A record-at-a-time decoder in plain Python, used as a brute-force check of the Spark decode."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

TIME_TEXT = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)(?:[Tt](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,16}))?)?([Zz]|[+-]\d\d:\d\d)?)?"
)
EPOCH = dt.datetime(1970, 1, 1)
LOW = dt.datetime(1753, 1, 1)
HIGH = dt.datetime(9999, 12, 31, 23, 59, 59, 997000)
SPECS = {
    "LogIn": [("Email", "email", 100), ("Time", "time", None), ("SessionId", "session_id", 50)],
    "LogOut": [("SessionId", "session_id", 50), ("Time", "time", None)],
}


class Malformed(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Malformed("duplicate key")
    return dict(pairs)


def _constant(name):
    raise Malformed(name)


def strict_json(text: str):
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, Malformed, RecursionError):
        raise Malformed(text) from None


def event_micros(text: str) -> int | None:
    """Epoch microseconds of an accepted event-time text, or None."""
    m = TIME_TEXT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    offset = 0
    if zone and zone not in "Zz":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 18 or om > 59 or (oh == 18 and om > 0):
            return None
        offset = (oh * 60 + om) * (1 if zone[0] == "+" else -1)
    delta = local - EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros - offset * 60_000_000


def rounded(micros: int) -> int:
    u = micros % 1_000_000
    ticks = (3 * u + 5000) // 10000
    ms = (10 * ticks + 1) // 3
    return micros - u + ms * 1000


def to_datetime(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def decode_one(topic: str, value: bytes | None):
    """(error, session_id, email, stored time) of one record."""
    if topic not in SPECS:
        return "unknown_topic", None, None, None
    if value is None:
        return "null_value", None, None, None
    text = value.decode("utf-8")
    try:
        doc = strict_json(text)
    except Malformed:
        return "malformed_json", None, None, None
    if doc is None:
        return "json_null", None, None, None
    if not isinstance(doc, dict):
        return "not_object", None, None, None
    fields = SPECS[topic]
    for name, column, _ in fields:
        if name in doc:
            v = doc[name]
            if column == "time":
                if not isinstance(v, str):
                    return "bad_type", None, None, None
            elif v is not None and not isinstance(v, str):
                return "bad_type", None, None, None
    micros = None
    if isinstance(doc.get("Time"), str):
        micros = event_micros(doc["Time"])
        if micros is None:
            return "bad_time", None, None, None
    for name, _, _ in fields:
        if doc.get(name) is None:
            return "missing_field", None, None, None
    for name, _, limit in fields:
        if limit is not None and len(doc[name]) > limit:
            return "too_long", None, None, None
    stored = to_datetime(rounded(micros))
    if not (LOW <= stored <= HIGH):
        return "time_out_of_range", None, None, None
    email = doc["Email"] if topic == "LogIn" else None
    return None, doc["SessionId"], email, stored


def decode_rows(rows):
    """Decode ``(topic, partition, offset, value)`` tuples to the decode_records columns."""
    out = []
    for topic, partition, offset, value in rows:
        message = "" if value is None else value.decode("utf-8")
        h = hashlib.sha1(message.encode("utf-8")).hexdigest()
        error, sid, email, time = decode_one(topic, value)
        out.append((topic, partition, offset, message, h, error, sid, email, time))
    return out
