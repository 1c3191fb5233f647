"""Plain-Python statements of the raw-line rules, line by line, for comparison."""

from __future__ import annotations

import json
import re

SCHEMAS = {
    "customer": [("customerName", "string"), ("email", "string"), ("phone", "string"), ("birthDay", "string"),
                 ("serialNumber", "string"), ("registrationDate", "bigint"), ("lastUpdateDate", "bigint"),
                 ("shareWithResearchAsOfDate", "bigint"), ("shareWithPublicAsOfDate", "bigint"),
                 ("shareWithFriendsAsOfDate", "bigint")],
    "accelerometer": [("user", "string"), ("timestamp", "bigint"), ("x", "double"), ("y", "double"), ("z", "double")],
    "step_trainer": [("sensorReadingTime", "bigint"), ("serialNumber", "string"), ("distanceFromObject", "int")],
}
LIMITS = {"bigint": 2**63, "int": 2**31}
_BLANK = re.compile(r"^[ \t\n\x0b\f\r]*$")
_DEC = re.compile(r"^-?[0-9]+$")


def blank(line: str) -> bool:
    return bool(_BLANK.match(line))


def _strict_loads(text):
    return json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))


def first_object(line: str):
    try:
        obj, _ = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))).raw_decode(line.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def typed(v, kind):
    if v is None:
        return None
    if kind == "string":
        # A number written into a text column reads as its digits.
        return v if isinstance(v, str) else (str(v) if is_int(v) else None)
    if kind == "double":
        return float(v) if (is_int(v) or isinstance(v, float)) else None
    lim = LIMITS[kind]
    return v if is_int(v) and -lim <= v < lim else None


def parse(line: str, source: str):
    obj = first_object(line)
    return tuple(typed(obj.get(k) if obj else None, t) for k, t in SCHEMAS[source])


def single_object(line: str):
    try:
        obj = _strict_loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def reason(line: str, source: str):
    obj = single_object(line)
    if obj is None:
        return "malformed"
    if any(k not in obj for k, _ in SCHEMAS[source]):
        return "missing_key"
    for k, t in SCHEMAS[source]:
        v = obj[k]
        if v is None:
            continue
        ok = isinstance(v, str) if t == "string" else (
            (is_int(v) or isinstance(v, float)) if t == "double" else (is_int(v) and -LIMITS[t] <= v < LIMITS[t]))
        if not ok:
            return "bad_type"
    return None


def any_case(line: str, source: str):
    try:
        pairs = json.JSONDecoder(object_pairs_hook=lambda p: p).raw_decode(line.lstrip(" \t\r\n"))[0]
    except ValueError:
        pairs = None
    if not isinstance(pairs, list):
        return tuple(None for _ in SCHEMAS[source])
    out = []
    for k, t in SCHEMAS[source]:
        exact = [v for key, v in pairs if key == k]
        loose = [v for key, v in pairs if key.lower() == k.lower()]
        v = exact[-1] if exact else (loose[0] if loose else None)
        if t == "string":
            out.append(v if isinstance(v, str) else None)
        elif isinstance(v, str) and _DEC.match(v):
            n = int(v)
            out.append(n if -LIMITS[t] <= n < LIMITS[t] else None)
        else:
            out.append(typed(v, t) if not isinstance(v, str) else None)
    return tuple(out)


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if is_int(v):
        return "integer" if -2**63 <= v < 2**63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "nested"
