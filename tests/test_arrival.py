import datetime as dt
import shutil
from viewrank.operators.arrival import join_on_arrival, with_arrival
from viewrank.plans import topics
from viewrank.streaming.topic_board import  top_pages_topic_stream

T0 = dt.datetime(2024, 1, 1)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_views_meet_the_user_record_current_on_arrival(spark):
    """Made-up records: user 1 changes at 10 and is deleted at 20; a view timed 5 arrives at 12, after one timed 12."""
    changes = [("1", 1, "MALE", False, _at(0), 0, 0), ("1", 1, "FEMALE", False, _at(10), 0, 1), ("1", 1, None, True, _at(20), 0, 2)]
    views = [(1, _at(1), 0, 0), (1, _at(12), 0, 1), (1, _at(5), 0, 2), (1, _at(25), 0, 3), (2, _at(26), 0, 4), (None, _at(27), 0, 5)]
    changes = spark.createDataFrame(
        changes, "key string, user_id long, gender string, deleted boolean, ts timestamp, partition int, offset long")
    views = spark.createDataFrame(views, "user_id long, ts timestamp, partition int, offset long")
    joined = join_on_arrival(with_arrival(views), with_arrival(changes))
    assert sorted((r["offset"], r["gender"]) for r in joined.collect()) == [(0, "MALE"), (1, "FEMALE"), (2, "FEMALE")]


def _arrivals(rows):
    """Each record with the largest time of its partition so far."""
    reached, out = {}, []
    for row in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        reached[row["partition"]] = max(reached.get(row["partition"], row["ts"]), row["ts"])
        out.append((row, reached[row["partition"]]))
    return out


def test_joined_views_equal_a_plain_replay(spark, odd):
    views = _arrivals(topics.decode_pageview_records(spark, odd).collect())
    history = {}
    for change, arrival in _arrivals(topics.decode_user_records(spark, odd).collect()):
        history.setdefault(change["user_id"], []).append((change["offset"], arrival, change["gender"]))
    want = []
    for view, arrival in views:
        known = [change for change in history.get(view["user_id"], []) if change[1] <= arrival]
        gender = max(known, key=lambda change: change[0])[2] if known else None
        if gender is not None:
            want.append((view["partition"], view["offset"], gender, view["page_id"], view["view_time"]))
    got = topics.enrich_views_on_arrival(spark, odd).select("partition", "offset", "gender", "page_id", "view_time")
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
