"""Plain-Python decoding of producers' records and of stored rankings, as an independent check."""

import json


def _long(data, at):
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            break
        if shift > 63:
            raise ValueError("too long")
    value = (value >> 1) ^ -(value & 1)
    if not -(2**63) <= value < 2**63:
        raise ValueError("too large")
    return value, at


def _value(kind, data, at):
    if isinstance(kind, list):
        branch, at = _long(data, at)
        if not 0 <= branch < len(kind):
            raise ValueError("no such branch")
        return _value(kind[branch], data, at)
    if kind == "null":
        return None, at
    number, at = _long(data, at)
    if kind == "long":
        return number, at
    if number < 0 or at + number > len(data):
        raise ValueError("cut short")
    return data[at : at + number].decode(), at + number


def decode_framed(value, schemas):
    """(schema id, fields) of a framed record, or None."""
    if len(value) < 5 or value[0] or int.from_bytes(value[1:5], "big") not in schemas:
        return None
    schema_id, at, found = int.from_bytes(value[1:5], "big"), 5, {}
    try:
        for field in json.loads(schemas[schema_id])["fields"]:
            found[field["name"]], at = _value(field["type"], value, at)
    except (ValueError, IndexError):
        return None
    return (schema_id, found) if at == len(value) else None


def decode_json_view(value):
    """The fields of a JSON view, or None."""

    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        found = json.loads(value.decode(), object_pairs_hook=unique)
    except ValueError:
        return None
    if not isinstance(found, dict):
        return None
    whole = {n: type(found.get(n)) is int and -(2**63) <= found[n] < 2**63 for n in ("pageview_id", "view_time", "page_id", "user_id")}
    fits = all(whole[n] for n in ("pageview_id", "view_time", "page_id")) and (whole["user_id"] or found.get("user_id") is None)
    return found if fits and isinstance(found.get("referrer"), str | None) else None
