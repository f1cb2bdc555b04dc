"""Column functions: payload text and fingerprint, event-time parsing and rounding, JSON text."""

from streamledger.functions.event_time import (
    STORED_TIME_MAX,
    STORED_TIME_MIN,
    instant,
    micros_to_utc,
    parse_event_time,
    round_to_stored_micros,
    stamp,
    stored_time,
    time_text_matches,
)
from streamledger.functions.hashing import payload_text, sha1_hex, sha1_binary
from streamledger.functions.json_text import json_string, encode_record, time_text

__all__ = [
    "STORED_TIME_MAX",
    "STORED_TIME_MIN",
    "encode_record",
    "instant",
    "json_string",
    "micros_to_utc",
    "parse_event_time",
    "payload_text",
    "round_to_stored_micros",
    "sha1_binary",
    "sha1_hex",
    "stamp",
    "stored_time",
    "time_text",
    "time_text_matches",
]
