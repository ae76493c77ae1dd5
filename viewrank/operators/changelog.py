"""Changelog to table: latest row per key, versions, snapshots and counts over time.

A changelog holds one row per delivered record: a key, a payload whose null
marks a delete (tombstone), a record time and the record's (partition, offset)
coordinates. All records of a key share a partition, so the offset orders a
key's records by arrival. Rows with equal (partition, offset) are copies of one
record delivered twice.

Every stage groups by key with partial (map-side) aggregation where it can, so a
key with many records is pre-combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def drop_copies(df: DataFrame, coords: tuple[str, ...] = ("partition", "offset"), near: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row of each delivered record; rows with equal coordinates are copies.

    Copies agree in every column. Grouping by numbers first and by the rest as well leaves
    no text to carry along, which Spark would have to sort for.

    near: columns by which the rows are dealt out to tasks, so that later steps by these
    columns find their rows together and need not move them again.
    """
    if near:
        df = df.repartition(*near)
    return df.dropDuplicates([*coords, *[c for c in df.columns if c not in coords]])


def latest_by_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    deleted: Column | None = None,
) -> DataFrame:
    """The last row per key by `order` (compared left to right), minus deleted keys.

    `deleted` is evaluated on the winning row; a key whose last row is deleted
    has no output row. Implemented as ``max_by`` over a struct of the order
    columns, which aggregates partially before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order_key).alias("_last"))
    latest = latest.select(*keys, *[F.col("_last")[c].alias(c) for c in payload])
    if deleted is not None:
        latest = latest.where(~deleted)
    return latest


def users_latest(updates: DataFrame) -> DataFrame:
    """Current user table: per user the record with the highest offset wins.

    A null gender on that record deletes the user. Gender is kept exactly as
    written. Copies of one record tie on offset and carry the same payload.
    """
    latest = latest_by_key(
        updates.select("user_id", "gender", "ts", "offset"),
        "user_id",
        ["offset"],
        deleted=F.col("gender").isNull(),
    )
    return latest.select("user_id", "gender", "ts")


def users_as_of(updates: DataFrame, as_of) -> DataFrame:
    """The user table as it stood at instant `as_of`.

    Per user, among records with ``ts <= as_of`` the one with the greatest
    (ts, offset) decides; a null gender means the user did not exist then.
    """
    at = F.lit(as_of).cast("timestamp")
    latest = latest_by_key(
        updates.where(F.col("ts") <= at).select("user_id", "gender", "ts", "offset"),
        "user_id",
        ["ts", "offset"],
        deleted=F.col("gender").isNull(),
    )
    return latest.select("user_id", "gender", "ts")


# Time slice that bounds how many of one key's records are ordered together.
NEXT_CHANGE_SLICE_SECONDS = 3600


def with_next_time(
    df: DataFrame,
    key: str,
    ts: str = "ts",
    tiebreak: str = "offset",
    name: str = "next_ts",
    slice_s: int = NEXT_CHANGE_SLICE_SECONDS,
) -> DataFrame:
    """Add the `ts` of the key's next row in (ts, tiebreak) order, null for its last row.

    A key with a very long history is never ordered in one task: rows are
    ordered within (key, time slice), and the last row of a slice takes the
    first time of the key's next non-empty slice, found over one row per
    (key, slice).
    """
    step = F.lit(slice_s * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    sliced = df.withColumn("_slice", (micros - F.pmod(micros, step)) / step)
    within = Window.partitionBy(key, "_slice").orderBy(ts, tiebreak)
    sliced = sliced.withColumn("_next_in_slice", F.lead(ts).over(within))
    firsts = sliced.groupBy(key, "_slice").agg(F.min(ts).alias("_first"))
    following = firsts.select(
        key, "_slice", F.lead("_first").over(Window.partitionBy(key).orderBy("_slice")).alias("_next_slice_first")
    )
    joined = sliced.join(following, [key, "_slice"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_next_in_slice"), F.col("_next_slice_first"))).drop(
        "_slice", "_next_in_slice", "_next_slice_first"
    )


def _with_next_change(updates: DataFrame) -> DataFrame:
    """Each distinct record with the time of the user's next record in (ts, offset) order."""
    records = drop_copies(updates.select("user_id", "gender", "ts", "partition", "offset"))
    return with_next_time(records, "user_id")


def user_versions(updates: DataFrame) -> DataFrame:
    """Validity intervals of each user's profile.

    Every record with a gender opens a version valid from its ts until the ts of
    the user's next record (null while current); a delete opens none but closes
    the previous one. Versions of zero length are left out.
    """
    spans = _with_next_change(updates)
    return spans.where(
        F.col("gender").isNotNull() & (F.col("next_ts").isNull() | (F.col("next_ts") != F.col("ts")))
    ).select(
        "user_id",
        "gender",
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        "offset",
    )


DAY_MICROS = DAY_SECONDS * 1_000_000


def epoch_day(ts: Column) -> Column:
    """Whole days since the epoch of the midnight (UTC) at or before `ts`."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("long")


def _first_midnight_at_or_after(ts: Column) -> Column:
    return epoch_day(ts) + F.when(F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) > 0, 1).otherwise(0)


def segment_sizes(updates: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Users per gender at every midnight (UTC) from `first_day` to `last_day`.

    Days are counted from the epoch. A user counts at midnight T under the
    gender of its latest record with ts <= T (by ts, then offset), unless that
    record is a delete. Each version contributes +1 at the first midnight it
    covers and -1 at the first midnight after it ends; per gender these
    changes are summed by day and accumulated, and each run of days with an
    unchanged positive count is expanded. No (gender, day) product is formed:
    the output holds only the rows that exist.
    """
    versions = user_versions(updates)
    start = _first_midnight_at_or_after(F.col("valid_from"))
    end = _first_midnight_at_or_after(F.col("valid_to"))
    covering = versions.select("gender", start.alias("start_day"), end.alias("end_day")).where(
        F.col("end_day").isNull() | (F.col("end_day") > F.col("start_day"))
    )
    changes = covering.select(
        "gender",
        F.explode(
            F.when(
                F.col("end_day").isNull(),
                F.array(F.struct(F.col("start_day").alias("day"), F.lit(1).alias("delta"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("start_day").alias("day"), F.lit(1).alias("delta")),
                    F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("delta")),
                )
            )
        ).alias("c"),
    ).select("gender", F.col("c.day").alias("day"), F.col("c.delta").alias("delta"))
    per_day = changes.groupBy("gender", "day").agg(F.sum("delta").alias("delta"))
    by_gender = Window.partitionBy("gender").orderBy("day")
    runs = per_day.select(
        "gender",
        "day",
        F.sum("delta").over(by_gender.rowsBetween(Window.unboundedPreceding, 0)).alias("users"),
        F.lead("day").over(by_gender).alias("next_day"),
    ).where(F.col("users") > 0)
    lo = F.greatest(F.col("day"), F.lit(first_day))
    hi = F.least(F.coalesce(F.col("next_day") - 1, F.lit(last_day)), F.lit(last_day))
    days = runs.where(lo <= hi).select("gender", "users", F.explode(F.sequence(lo, hi)).alias("day"))
    return days.select(
        F.timestamp_seconds(F.col("day") * DAY_SECONDS).alias("as_of"),
        "gender",
        F.col("users").cast("long").alias("users"),
    )


def day_range(updates: DataFrame) -> tuple[int, int] | None:
    """Epoch days of the earliest record and of the day after the latest one."""
    row = updates.agg(
        epoch_day(F.min("ts")).alias("lo"),
        (epoch_day(F.max("ts")) + 1).alias("hi"),
    ).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])
