"""Strict parsing and canonical serialization of JSON values."""

import json
import math
import re

LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def parse(text: str) -> object:
    """Parse JSON, converting whole-number floats up to 2**53 in magnitude to integers.

    Raises `ValueError` on duplicate keys, non-finite numbers or nesting that exceeds the recursion
    limit of Python's parser.
    """
    try:
        return json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def canonical(value: object) -> str:
    """Serialize to canonical JSON: sorted keys, no whitespace and minimal escaping for UTF-8."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def children(value: object) -> list:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def get_referenced_call_id(value: object) -> str | None:
    """Return the call id of a `{"$ref": "<call id>"}` result reference, or None for other values."""
    call_id = value.get("$ref") if isinstance(value, dict) and len(value) == 1 else None
    return call_id if isinstance(call_id, str) else None


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> float | int:
    if not math.isfinite(number := float(text)):
        raise ValueError("a number is not finite")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
