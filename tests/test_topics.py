import datetime as dt

import pandas as pd
import pytest

from tests import brute_topic as bt
from tests.compare import rows, spark_rows
from viewrank.plans import topics


def _registry(base):
    return pd.read_parquet(f"{base}/schema_registry.parquet").to_dict("records")


def _expected_classified(base):
    log = pd.read_parquet(f"{base}/topic_log.parquet")
    reg = _registry(base)
    out = []
    for r in log.itertuples(index=False):
        value = None if r.value is None else bytes(r.value)
        outcome, sid, fields = bt.classify(r.topic, value, reg)
        out.append((r.topic, r.partition, r.offset, outcome, sid, fields, r.key, r.timestamp))
    return out


def _utc(ts):
    return pd.Timestamp(ts).tz_convert("UTC").tz_localize(None).to_pydatetime()


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_decoded_tables_and_report(spark, request, which):
    base = request.getfixturevalue(which)
    expected = _expected_classified(base)
    views, users, report = [], [], {}
    for topic, part, off, outcome, sid, fields, key, ts in expected:
        report[(topic, outcome, sid)] = report.get((topic, outcome, sid), 0) + 1
        if topic == "pageviews" and outcome == "ok":
            views.append((fields["pageview_id"], fields["view_time"], fields["user_id"], fields["page_id"],
                          fields.get("referrer"), _utc(ts), part, off, sid))
        if topic == "users" and outcome in ("ok", "tombstone"):
            if outcome == "ok":
                users.append((fields["user_id"], fields["gender"], False, _utc(ts), part, off, sid))
            else:
                users.append((int(bytes(key).decode()), None, True, _utc(ts), part, off, None))
    assert spark_rows(topics.decode_pageview_records(spark, base)) == rows(pd.DataFrame(views), list(range(9)))
    assert spark_rows(topics.decode_user_records(spark, base)) == rows(pd.DataFrame(users), list(range(7)))
    got_report = {(r.topic, r.outcome, None if r.schema_id is None else int(r.schema_id)): r.records
                  for r in topics.topic_decode_report(spark, base).collect()}
    assert got_report == report
    latest = {}
    for u in users:
        if u[0] not in latest or u[5] > latest[u[0]][5]:
            latest[u[0]] = u
    want = [(u[0], u[1], u[3]) for u in latest.values() if not u[2]]
    assert spark_rows(topics.users_latest_from_topic_log(spark, base)) == rows(pd.DataFrame(want), [0, 1, 2])


# Made-up records for the test: each breaks the framing or the body in one way.
def _edge_records():
    user = {"schema_id": 21, "subject": "users-value", "version": 1,
            "schema": '{"type":"record","name":"user","fields":[{"name":"user_id","type":"long"},'
                      '{"name":"gender","type":"string"}]}'}
    view2 = {"schema_id": 35, "subject": "pageviews-value", "version": 2,
             "schema": '{"type":"record","name":"pageview","fields":[{"name":"pageview_id","type":"long"},'
                       '{"name":"referrer","type":["null","string"],"default":null}]}'}
    head_u = bytes([0, 0, 0, 0, 21])
    head_v = bytes([0, 0, 0, 0, 35])
    ok_user = head_u + bt.encode_body(user["schema"], {"user_id": -5, "gender": "Fé:m"})
    values = [
        ("users", ok_user),
        ("users", head_u + bt.encode_body(user["schema"], {"user_id": -(2**63), "gender": ""})),
        ("users", head_u + bt.encode_body(user["schema"], {"user_id": 2**63 - 1, "gender": "x" * 300})),
        ("users", ok_user + b"\x00"),
        ("users", ok_user[:-1]),
        ("users", head_u + bytes([2, 4, 0xC3, 0x28])),
        ("users", head_u + bytes([2, 3]) + b"abc"[:2]),
        ("users", head_u + bytes([0xFF] * 10 + [1, 0])),
        ("users", head_u + bytes([0xFF] * 9 + [1, 0])),
        ("users", head_u + bytes([2, 1])),
        ("users", bytes([0, 0, 0, 0])),
        ("users", bytes([1, 0, 0, 0, 21, 2, 0])),
        ("users", bytes([0, 0, 0, 0, 35, 2, 0])),
        ("users", bytes([0, 0xFF, 0xFF, 0xFF, 0xFF, 2, 0])),
        ("users", None),
        ("users", b'{"user_id": 1}'),
        ("pageviews", head_v + bytes([2, 0])),
        ("pageviews", head_v + bytes([2, 2, 4]) + b"ab"),
        ("pageviews", head_v + bytes([2, 4])),
        ("pageviews", head_v + bytes([2, 1, 0])),
        ("pageviews", head_v + bytes([2, 2, 4]) + b"ab" + b"\x00"),
    ]
    return [user, view2], values


def test_topic_log_job_writes_records_and_quarantine(spark, small, tmp_path):
    out = str(tmp_path / "job")
    written = topics.top_pages_from_topic_log_job(spark, small, out)
    assert spark_rows(written) == spark_rows(topics.top_pages_from_topic_log(spark, small))
    bad = spark.read.parquet(f"{out}/decoded/quarantine")
    report = {(r.topic, r.outcome): r.records for r in topics.topic_decode_report(spark, small).collect()}
    assert bad.count() == sum(v for (_, o), v in report.items() if o not in ("ok", "tombstone"))
