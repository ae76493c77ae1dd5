"""Rankings of hopping windows, held back for a while, in the order in which views arrive.

A ranking's first waiting update starts a hold. Every update that arrives before the hold's
end joins it; then the whole ranking is emitted, and the next update starts a new hold.

No view arrives before it happens, so one that arrives less than a hold after a window's
start always falls into that window's first hold. Most views are such prompt updates of all
their windows. They need no look at the holds and are copied into windows only after the
last shuffle. The few late updates are placed one by one.

Where a hold starts depends on the one before it, but a group is never put in order as a
whole. Time is cut into slices as long as a hold. The first update at or after a hold's end
is found within the next slice, or is the first one of a later slice. These steps from
each arrival to the next start are then joined with themselves, which doubles their reach
each time, until no new start turns up.

A total stands for many holds until its item's next update. It is not copied into each of
them but into a few blocks of 1, 2, 4, 8, ... holds that make up this time. Each block keeps
its first n items, and a hold's ranking is found among those of the blocks that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.ranking import top_n
from viewrank.operators.windows import pane_of
from viewrank.session import fresh_dir


def _stored(rows: DataFrame) -> DataFrame:
    path = fresh_dir(rows.sparkSession, "holds")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def next_starts(arrivals: DataFrame, group: list[str], hold: int) -> DataFrame:
    """For each arrival `at` (whole numbers): `next`, the first arrival at or after at + hold, if there is one."""
    slice_of = F.floor(F.col("at") / hold)
    points = arrivals.select(*group, "at", slice_of.alias("slice"), F.col("at").alias("point"), F.lit(None).cast("long").alias("source"))
    asked = arrivals.select(*group, (F.col("at") + hold).alias("at"), (slice_of + 1).alias("slice"), F.lit(None).cast("long").alias("point"), F.col("at").alias("source"))
    both = points.unionByName(asked)
    within = Window.partitionBy(*group, "slice").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    after = Window.partitionBy(*group).orderBy("slice").rowsBetween(1, Window.unboundedFollowing)  # one row a slice
    later = both.groupBy(*group, "slice").agg(F.min("point").alias("first")).withColumn("later", F.min("first").over(after)).drop("first")
    found = both.withColumn("own", F.min("point").over(within)).where(F.col("source").isNotNull())
    found = found.join(later, [*group, "slice"]).select(*group, F.col("source").alias("at"), F.coalesce("own", "later").alias("next"))
    return found.where(F.col("next").isNotNull())


def hold_starts(arrivals: DataFrame, group: list[str], hold: int) -> DataFrame:
    """The arrivals `at` that start a hold, from the different arrivals of each group."""
    arrivals = _stored(arrivals)
    steps = _stored(next_starts(arrivals, group, hold))
    starts = _stored(arrivals.groupBy(*group).agg(F.min("at").alias("at")))
    count = starts.count()
    while True:
        reached = starts.join(steps, [*group, "at"]).select(*group, F.col("next").alias("at"))
        starts = _stored(starts.unionByName(reached).distinct())
        before, count = count, starts.count()
        if count == before:
            return starts
        onward = steps.select(*group, F.col("at").alias("next"), F.col("next").alias("end"))
        steps = _stored(steps.join(onward, [*group, "next"]).select(*group, "at", F.col("end").alias("next")))


def update_spans(views: DataFrame, keys: list[str], item: str, size_s: int, advance_s: int, hold_s: int, grace_s: int) -> DataFrame:
    """View time and users per span of windows, from the window numbered `from` to `to`, for all keys and the item.

    views: keys, item, user_id, view_time, ts and `arrival`. `late` is the arrival of late updates, which have one
    window each, and null for prompt ones; `at` is the first arrival. Users count in the windows from `new` on, so
    that each counts once in a window, with the first update.
    """

    def first_after(time: str, seconds: int) -> Column:
        """The first window that starts less than some seconds before an instant."""
        return pane_of(F.col(time) - F.make_dt_interval(secs=F.lit(seconds)), advance_s) + 1

    first = F.greatest(first_after("ts", size_s), first_after("arrival", grace_s + size_s))
    placed = views.select(*keys, item, "user_id", "view_time", F.unix_micros("arrival").alias("at"), first.alias("first"), pane_of("ts", advance_s).alias("last"), first_after("arrival", hold_s).alias("prompt"))
    placed = placed.where("first <= last").withColumn("prompt", F.greatest("first", "prompt"))
    spans = placed.withColumn("from", F.explode(F.sequence("first", F.least("prompt", "last"))))
    is_late = F.col("from") < F.col("prompt")
    spans = spans.withColumns({"to": F.when(is_late, F.col("from")).otherwise(F.col("last")), "late": F.when(is_late, F.col("at"))})
    before = Window.partitionBy(item, "user_id", *keys).orderBy("from", F.col("late").asc_nulls_first(), "to").rowsBetween(Window.unboundedPreceding, -1)
    new = F.least(F.greatest("from", F.max("to").over(before) + 1), F.col("to") + 1)
    return spans.withColumn("new", new).groupBy("from", "to", "new", "late", *keys, item).agg(
        F.sum("view_time").alias("total"), F.count("*").alias("users"), F.min("at").alias("at")
    )


def in_blocks(totals: DataFrame) -> DataFrame:
    """Copy each total into the blocks that make up its holds, from `number` to `until`.

    Block b of level k has the holds from b * 2^k to (b + 1) * 2^k - 1. A null `until` means all holds: level -1.
    """
    size = F.length(F.bin(F.col("until") - F.col("number") + 1))
    levels = F.when(F.col("until").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), size - 1))
    placed = totals.withColumn("level", F.explode(levels))
    begin, end = F.expr("-shiftright(-number, level)"), F.expr("shiftright(until + 1, level)")  # whole blocks of this level
    ends = F.array(F.when(begin % 2 == 1, begin), F.when(end % 2 == 1, end - 1))
    blocks = F.when(F.col("level") < 0, F.array(F.lit(0).cast("long"))).when(begin < end, ends)
    return placed.withColumn("block", F.explode(blocks)).where("block IS NOT NULL").drop("number", "until")


def held_rankings(views: DataFrame, keys: list[str], item: str, size_s: int, advance_s: int, hold_s: int, grace_s: int, n: int) -> DataFrame:
    """Top n items of each window and keys at the end of each of its holds, over all updates that arrived before.

    views: keys, item, user_id, view_time, ts and `arrival`, which is never before ts; best dealt out by item and
    user. A view updates its windows that end later than its arrival minus the grace. Returns `window_start`, keys,
    `emitted_at`, `rank`, item, `total_view_time` and `unique_users`.
    """
    hold, group = hold_s * 1_000_000, ["window", *keys]
    spans = _stored(update_spans(views, keys, item, size_s, advance_s, hold_s, grace_s))
    windows = F.explode(F.sequence("from", "to")).alias("window")
    prompt, late = spans.where("late IS NULL"), spans.where("late IS NOT NULL")
    firsts = prompt.groupBy("from", "to", *keys).agg(F.min("at").alias("at")).select(windows, *keys, "at").groupBy(*group).agg(F.min("at").alias("at"))
    starts = hold_starts(firsts.union(late.select(F.col("from"), *keys, "at")).distinct(), group, hold)
    order = Window.partitionBy(*group)  # a group has at most one hold a slice
    holds = starts.select(*group, (F.row_number().over(order.orderBy("at")) - 1).cast("long").alias("number"), (F.count("*").over(order) - 1).alias("final"), F.col("at").alias("start"))
    holds = _stored(holds)

    first_slice = F.floor(F.col("start") / hold)
    slices = holds.withColumn("slice", F.explode(F.array(first_slice, first_slice + 1)))
    sliced = late.withColumns({"window": F.col("from"), "slice": F.floor(F.col("at") / hold)}).join(slices, [*group, "slice"])
    numbered = sliced.where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + hold)).select(*spans.columns, "number", "final")
    numbered = numbered.union(prompt.select("*", F.lit(0).cast("long"), F.lit(None).cast("long"))).repartition(*keys, item)

    users = F.when(F.col("window") >= F.col("new"), F.col("users")).otherwise(0)
    copied = numbered.select(windows, *keys, item, "number", "final", "total", "new", "users")
    per_item = copied.groupBy(*group, item, "number").agg(F.sum("total").alias("total"), F.sum(users).alias("users"), F.max("final").alias("final"))
    in_turn = Window.partitionBy(item, *group).orderBy("number")  # one row a hold
    until = F.coalesce(F.lead("number").over(in_turn) - 1, "final")
    totals = per_item.select(*group, item, "number", until.alias("until"), "final", F.sum("total").over(in_turn).cast("long").alias("total_view_time"), F.sum("users").over(in_turn).cast("long").alias("unique_users"))
    throughout = (F.col("number") == 0) & F.col("until").eqNullSafe(F.col("final"))
    totals = totals.withColumn("until", F.when(~throughout, F.col("until"))).drop("final")
    best = top_n(in_blocks(totals), [*group, "level", "block"], "total_view_time", [item], n).drop("rank")

    level = F.explode(F.sequence(F.lit(-1), F.length(F.bin(F.col("final") + 1)) - 1))
    block = F.expr("IF(level < 0, 0, shiftright(number, level))")
    asked = holds.withColumn("level", level).select(*group, "level", block.alias("block"), "number", (F.col("start") + hold).alias("end"))
    ranked = top_n(asked.join(best, [*group, "level", "block"]), [*group, "number"], "total_view_time", [item], n)
    times = [F.timestamp_micros(F.col("window") * F.lit(advance_s * 1_000_000)).alias("window_start"), *keys, F.timestamp_micros("end").alias("emitted_at")]
    return ranked.select(*times, "rank", item, "total_view_time", "unique_users")
