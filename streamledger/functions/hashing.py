"""Payload text and its SHA-1 fingerprint.

The fingerprint is taken over the exact UTF-8 bytes of the payload as received, so
two payloads equal as JSON but different as text hash differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column | str) -> Column:
    """The record value as UTF-8 text; a null value becomes the empty text."""
    return F.coalesce(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"), F.lit(""))


def sha1_hex(text: Column | str) -> Column:
    """Lower-case 40-character hex SHA-1 of the text's UTF-8 bytes."""
    c = F.col(text) if isinstance(text, str) else text
    return F.sha1(c.cast("binary"))


def sha1_binary(text: Column | str) -> Column:
    """The 20-byte SHA-1 of the text's UTF-8 bytes, the stored form of the fingerprint."""
    return F.unhex(sha1_hex(text))
