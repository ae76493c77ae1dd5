"""A plain-Python judge of collector lines, used to check the Spark validation."""

from __future__ import annotations

import datetime as dt
import json
import re

TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\Z")
NUMBERS = ["pageview_id", "view_time", "user_id", "page_id"]


class _Object(dict):
    """A parsed object that remembers its names as written, repeated ones too."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.names = [name for name, _ in pairs]


def _reject_constant(_):
    raise ValueError("not JSON")


def judge(line: str):
    """(reason, fields) for one raw line; reason is None when it is valid."""
    s = line[1:] if line.startswith("﻿") else line
    s = s.strip(" \t\r\n")
    if s == "":
        return "blank", None
    try:
        obj = json.loads(s, object_pairs_hook=_Object, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, _Object) or any(obj.names.count(k) > 1 for k in NUMBERS + ["ts"]):
        return "not_json", None
    if any(obj.get(k) is None for k in NUMBERS + ["ts"]):
        return "missing_field", None
    for k in NUMBERS:
        v = obj[k]
        if type(v) is not int or not (-(2**63) <= v < 2**63):
            return "bad_type", None
    ts = obj["ts"]
    if not isinstance(ts, str) or not TS.match(ts):
        return "bad_ts", None
    try:
        when = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    except ValueError:
        return "bad_ts", None
    if abs(when.utcoffset()) > dt.timedelta(hours=18):
        return "bad_ts", None
    fields = {k: obj[k] for k in NUMBERS}
    fields["ts"] = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None, fields
