"""Simple, unoptimized reference implementations of JSON handling and type casts."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    text: str


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def parse(json_text):
    """Parse a JSON string, returning None for null or malformed input."""
    try:
        return json.loads(
            json_text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None


def compact(value):
    if isinstance(value, JsonNumber):
        return value.text
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(name)}:{compact(value[name])}" for name in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def texts(value):
    """Convert a JSON object's non-null values to strings. Return an empty dict for non-objects."""
    return (
        {name: text(value[name]) for name in value} if isinstance(value, dict) else {}
    )


def to_source_text(value):
    """Format a typed database value as it appears in the change feed."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return None if value is None else str(value)


def whole(value, bits=64):
    if value is None or not re.fullmatch(r"[+-]?[0-9]+", value):
        return None
    return int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None


def parse_money(value):
    if value is None or not re.fullmatch(r"[-+.0-9eE]+", value):
        return None
    try:
        amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return amount if abs(amount) < 10**14 else None


def boolean(value):
    return {"true": True, "false": False}.get(value)


def moment(value):
    if value is None or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value):
        return None
    try:
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    except ValueError:
        return None


def day(value):
    midnight = moment(f"{value} 00:00:00")
    return midnight and midnight.date()


def from_epoch(epoch_time, unit="seconds"):
    try:
        return EPOCH + timedelta(**{unit: epoch_time})
    except (TypeError, OverflowError):
        return None


def decode(data):
    return None if data is None else data.decode(errors="replace")


def join_sorted_names(names):
    return ",".join(sorted(names))


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]
