"""A kept user table, upserted from user changes batch by batch.

The table keeps, per user, the change with the highest offset seen so far,
deletes included (as tombstones), so applying changes in any batch order
gives the same table, and a change older than the kept one never wins. The
user table is the kept rows that are not tombstones.

The rows lie in buckets (see `kept_table`). The newest change of each source partition is
always among the kept rows, so the highest kept offsets are the progress: table and
progress cannot disagree, wherever a run stops. A rerun skips changes at or below those offsets. A streaming run
relies on its checkpoint and uses the batch id as the version, so a replayed batch
rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators import changelog
from viewrank.session import fresh_dir, use_utc
from viewrank.sources.tables import read_stream, read_table
from viewrank.streaming import kept_table

STATE_COLUMNS = ["user_id", "gender", "ts", "partition", "offset"]
STATE = "user_id long, gender string, ts timestamp, partition int, offset long"


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The kept rows, deletes included."""
    return kept_table.current_rows(spark, root, STATE)


def merged_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Highest offset merged so far per source partition (one row per partition: small)."""
    return current_state(spark, root).groupBy("partition").agg(F.max("offset").alias("merged_offset"))


def apply_changes(spark: SparkSession, root: str, changes: DataFrame, version: int, buckets: int = kept_table.BUCKETS) -> None:
    """Upsert one batch of changes into the kept table as `version`, writing only the buckets it touches."""

    def latest(rows: DataFrame) -> DataFrame:
        return changelog.latest_by_key(rows, "user_id", ["offset"])

    typed = [F.col(name).cast(kind) for name, kind in (column.split() for column in STATE.split(", "))]
    kept_table.merge(spark, root, changes.select(*typed), "user_id", latest, version, buckets)


def users(spark: SparkSession, root: str) -> DataFrame:
    """The user table: kept rows that are not deletes."""
    return current_state(spark, root).where(F.col("gender").isNotNull()).select("user_id", "gender", "ts")


def merge_in_batches(spark: SparkSession, updates: DataFrame, root: str, batches: int = 4) -> DataFrame:
    """Apply `updates` to the kept table at `root` in `batches` batches of rising offsets.

    Changes at or below the offsets already merged for their partition are
    skipped, so rerunning after a stop applies only what is missing.
    """
    if batches <= 0:
        raise ValueError("batches must be positive")
    done = merged_offsets(spark, root)
    pending = (
        updates.select(*STATE_COLUMNS)
        .join(F.broadcast(done), "partition", "left")
        .where(F.col("merged_offset").isNull() | (F.col("offset") > F.col("merged_offset")))
        .drop("merged_offset")
    )
    span = pending.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
    if span is None or span["lo"] is None:
        return users(spark, root)
    lo, hi = int(span["lo"]), int(span["hi"])
    step = max(1, -(-(hi - lo + 1) // batches))
    version = max(kept_table.versions(spark, root), default=-1) + 1
    for start in range(lo, hi + 1, step):
        part = pending.where((F.col("offset") >= start) & (F.col("offset") < start + step))
        apply_changes(spark, root, part, version)
        version += 1
    return users(spark, root)


def users_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the whole user changelog of `base` into a new kept table in four batches."""
    use_utc(spark)
    root = fresh_dir(spark, "users-merge")
    return merge_in_batches(spark, read_table(spark, base, "user_updates"), root, batches=4)


def start_users_stream(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the table at `root` up to date from a stream of user changes."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id in kept_table.versions(spark, root):
            return
        apply_changes(spark, root, batch, batch_id)

    writer = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def users_latest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the user changelog of `base` into a kept table and return the resulting users."""
    use_utc(spark)
    root = fresh_dir(spark, "users-stream")
    query = start_users_stream(
        spark, read_stream(spark, base, "user_updates"), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return users(spark, f"{root}/table")
