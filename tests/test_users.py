import datetime as dt

import pytest

from tests.compare import assert_same_as_sql, duck_views
from viewrank.operators import changelog
from viewrank.plans import reference_sql, users

JOBS = ["users_latest", "users_as_of", "user_versions", "segment_sizes"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_user_jobs_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(users, name)(spark, base)
    n = assert_same_as_sql(df, duck_views(base), reference_sql(name))
    assert n > 0


@pytest.mark.parametrize("slice_s", [1, 60, 86400 * 400])
def test_next_change_does_not_depend_on_slices(spark, odd, slice_s):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tests.compare import spark_rows
    from viewrank.operators.changelog import drop_copies, with_next_time
    from viewrank.sources.tables import read_table

    records = drop_copies(read_table(spark, odd, "user_updates"))
    got = with_next_time(records, "user_id", slice_s=slice_s)
    plain = records.withColumn("next_ts", F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts", "offset")))
    assert spark_rows(got.select(*plain.columns)) == spark_rows(plain)


# Made-up changes of users 1 to 3 for the tests below: (user, gender, day and hour in January 2024, offset).
CHANGES = [
    (1, "MALE", 1, 6, 0),
    (1, "FEMALE", 3, 0, 3),
    (1, None, 4, 12, 5),
    (2, "MALE", 1, 0, 1),
    (2, "MALE", 1, 0, 1),
    (2, "OTHER", 1, 0, 2),
    (3, None, 2, 0, 4),
]


def _at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture
def changes(spark):
    rows = [(user, gender, _at(day, hour), 0, offset) for user, gender, day, hour, offset in CHANGES]
    return spark.createDataFrame(rows, "user_id long, gender string, ts timestamp, partition int, offset long")


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (_at(1), {(2, "OTHER")}),
        (_at(2), {(1, "MALE"), (2, "OTHER")}),
        (_at(3), {(1, "FEMALE"), (2, "OTHER")}),
        (_at(4, 12), {(2, "OTHER")}),
    ],
)
def test_users_at_an_instant(changes, as_of, expected):
    assert {(r.user_id, r.gender) for r in changelog.users_as_of(changes, as_of).collect()} == expected


def test_versions_end_at_the_next_change(changes):
    got = {(r.user_id, r.gender, r.valid_from, r.valid_to) for r in changelog.user_versions(changes).collect()}
    assert got == {
        (1, "MALE", _at(1, 6), _at(3)),
        (1, "FEMALE", _at(3), _at(4, 12)),
        (2, "OTHER", _at(1), None),
    }


def test_sizes_at_each_midnight(changes):
    day = (_at(1) - dt.datetime(1970, 1, 1)).days
    got = {(r.as_of.day, r.gender, r.users) for r in changelog.segment_sizes(changes, day, day + 4).collect()}
    assert got == {
        *[(d, "OTHER", 1) for d in range(1, 6)],
        (2, "MALE", 1),
        (3, "FEMALE", 1),
        (4, "FEMALE", 1),
    }
