"""User table jobs over the user changelog (`user_updates`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators import changelog
from viewrank.session import fresh_dir, use_utc
from viewrank.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def users_latest(spark: SparkSession, base: str) -> DataFrame:
    """Write the current users as a table and return it: last record per user by offset, tombstones delete."""
    use_utc(spark)
    return write_users(changelog.users_latest(read_table(spark, base, "user_updates")), fresh_dir(spark, "users"))


def user_versions(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of every user profile, for point-in-time lookups."""
    use_utc(spark)
    return changelog.user_versions(read_table(spark, base, "user_updates"))


def users_as_of(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The user table as it stood at `as_of`."""
    use_utc(spark)
    return changelog.users_as_of(read_table(spark, base, "user_updates"), as_of)


def segment_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Existing users per gender at each midnight, from the first record's day to the day after the last."""
    use_utc(spark)
    updates = read_table(spark, base, "user_updates")
    span = changelog.day_range(updates)
    if span is None:
        return spark.createDataFrame([], "as_of timestamp, gender string, users bigint")
    return changelog.segment_sizes(updates, *span)


def write_users(users: DataFrame, path: str) -> DataFrame:
    """Write a user table to the new folder `path` and read it back."""
    users.write.parquet(path)
    return users.sparkSession.read.schema(users.schema).parquet(path)
