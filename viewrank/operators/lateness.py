"""Late events in a replayed log.

A streaming consumer judges lateness by stream time: the largest event time it
has seen so far. Replaying a bounded log, a record's stream time is the
running maximum of event times over the records of its topic partition up to
its offset. A record still updates each of its windows whose end lies after
stream time minus the grace, and is skipped for the others.

The running maximum is a prefix scan. A whole topic partition can hold a large
share of the log, so it is never ordered in one task: offsets are cut into
fixed blocks, each block's maximum is taken by a grouped aggregate, the
maxima of earlier blocks are combined over the small per-block table, and only
the rows of one block are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.enrich import lookup_join
from viewrank.operators.windows import hopping_window

# Offsets per block of the prefix scan: bounds the rows ordered in one task.
DEFAULT_BLOCK = 1 << 20


def with_stream_time(
    df: DataFrame,
    ts: str = "ts",
    partition: str = "partition",
    offset: str = "offset",
    block: int = DEFAULT_BLOCK,
    name: str = "stream_time",
) -> DataFrame:
    """Add the running maximum of `ts` over the partition's records up to each offset."""
    blocked = df.withColumn("_block", F.floor(F.col(offset) / F.lit(block)).cast("long"))
    block_max = blocked.groupBy(partition, "_block").agg(F.max(ts).alias("_bmax"))
    earlier = Window.partitionBy(partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(partition, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    joined = lookup_join(blocked, carry, [partition, "_block"])
    within = Window.partitionBy(partition, "_block").orderBy(offset).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(name, F.greatest(F.col("_carry"), F.max(ts).over(within))).drop("_block", "_carry")


def drop_late(
    df: DataFrame,
    size_s: int,
    advance_s: int,
    grace_s: int,
    ts: str = "ts",
    stream_time: str = "stream_time",
) -> DataFrame:
    """One row per (record, window) that the record could still update.

    `df` must carry `stream_time` (see `with_stream_time`). Adds `window` and
    keeps it only where ``window.end > stream_time - grace``.
    """
    windowed = df.withColumn("window", hopping_window(ts, size_s, advance_s))
    cutoff = F.col(stream_time) - F.make_dt_interval(secs=F.lit(grace_s))
    return windowed.where(F.col("window.end") > cutoff).drop(stream_time)
