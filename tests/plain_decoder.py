"""A plain-Python statement of the payload decoding rules, used as a test oracle.

It follows the rules row by row with the standard ``json`` module (which, like
the decoder, accepts NaN and Infinity and keeps the last of repeated keys), so
it shares no code with the Spark implementation it checks.
"""

from __future__ import annotations

import datetime as dt
import json
import math

FIELDS = ("event_time", "user_id", "action", "device", "location")
TEXT_FIELDS = FIELDS[1:]
MIN_S = -2208988800
END_S = 253402300800
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_object(value: bytes | None):
    """The payload's JSON object, or None when it is not exactly one object."""
    if value is None or len(value) == 0:
        return None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def event_time(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    f = float(v)
    if not math.isfinite(f):
        return None
    secs = int(f)
    if secs < MIN_S or secs >= END_S:
        return None
    return EPOCH + dt.timedelta(seconds=secs)


def decode(value: bytes | None) -> tuple:
    obj = as_object(value)
    if obj is None:
        return (None,) * 5
    return (event_time(obj.get("event_time")),) + tuple(_text(obj.get(k)) for k in TEXT_FIELDS)


def raw_event_time(value: bytes | None):
    obj = as_object(value)
    if obj is None:
        return None
    v = obj.get("event_time")
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def defect(value: bytes | None) -> str:
    if value is None:
        return "null_payload"
    if len(value) == 0:
        return "empty_payload"
    obj = as_object(value)
    if obj is None:
        return "not_json_object"
    if obj.get("event_time") is not None and decode(value)[0] is None:
        return "bad_event_time"
    if any(k not in obj for k in FIELDS):
        return "missing_field"
    if any(k not in FIELDS for k in obj):
        return "extra_field"
    return "ok"
