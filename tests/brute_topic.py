"""Plain-Python framing and Avro decoding of topic records, used to check the Spark decoding."""

from __future__ import annotations

import json


class Bad(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    value = 0
    for j in range(max_bytes):
        if pos + j >= len(buf):
            raise Bad("cut short")
        b = buf[pos + j]
        value |= (b & 0x7F) << (7 * j)
        if b < 0x80:
            value &= (1 << 64) - 1
            return value, pos + j + 1
    raise Bad("varint too long")


def _zigzag(u: int) -> int:
    return (u >> 1) ^ -(u & 1)


def _read(kind: str, buf: bytes, pos: int):
    if kind == "null":
        return None, pos
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise Bad("boolean")
        return buf[pos] == 1, pos + 1
    if kind == "long":
        u, pos = _varint(buf, pos, 10)
        v = _zigzag(u)
        v = v - (1 << 64) if v >= (1 << 63) else v
        return v, pos
    if kind == "int":
        u, pos = _varint(buf, pos, 5)
        v = _zigzag(u)
        if not -(2**31) <= v < 2**31:
            raise Bad("int")
        return v, pos
    if kind in ("string", "bytes"):
        u, pos = _varint(buf, pos, 10)
        n = _zigzag(u)
        if n < 0 or pos + n > len(buf):
            raise Bad("length")
        raw = buf[pos : pos + n]
        if kind == "string":
            try:
                return raw.decode("utf-8"), pos + n
            except UnicodeDecodeError as exc:
                raise Bad("utf-8") from exc
        return raw, pos + n
    raise ValueError(kind)


def decode_body(schema_json: str, body: bytes) -> dict:
    schema = json.loads(schema_json)
    out, pos = {}, 0
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, list):
            u, pos = _varint(body, pos, 10)
            idx = _zigzag(u)
            if not 0 <= idx < len(t):
                raise Bad("branch")
            out[f["name"]], pos = _read(t[idx], body, pos)
        else:
            out[f["name"]], pos = _read(t, body, pos)
    if pos != len(body):
        raise Bad("left over")
    return out


def classify(topic: str, value: bytes | None, registry: list[dict]):
    """(outcome, schema_id, fields) of one record."""
    if value is None:
        return "tombstone", None, None
    if len(value) < 5 or value[0] != 0:
        return "not_framed", None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    match = [r for r in registry if r["schema_id"] == sid and r["subject"] == f"{topic}-value"]
    if not match:
        return "unknown_schema", sid, None
    try:
        return "ok", sid, decode_body(match[0]["schema"], value[5:])
    except Bad:
        return "bad_body", sid, None


def _encode_long(v: int) -> bytes:
    u = ((v << 1) ^ (v >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_body(schema_json: str, values: dict) -> bytes:
    schema = json.loads(schema_json)
    out = bytearray()
    for f in schema["fields"]:
        t = f["type"]
        v = values[f["name"]]
        if isinstance(t, list):
            if v is None:
                out += _encode_long(t.index("null"))
                continue
            idx = [i for i, b in enumerate(t) if b != "null"][0]
            out += _encode_long(idx)
            t = t[idx]
        if t in ("long", "int"):
            out += _encode_long(v)
        elif t == "string":
            raw = v.encode("utf-8")
            out += _encode_long(len(raw)) + raw
        else:
            raise ValueError(t)
    return bytes(out)
