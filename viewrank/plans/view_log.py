"""Jobs over the log of decoded page views (`view_log`): corrected, live and long-term rankings, and its delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.config import LeaderboardConfig
from viewrank.operators import changelog
from viewrank.operators.enrich import lookup_join
from viewrank.operators.holds import held_rankings
from viewrank.operators.lateness import with_stream_time
from viewrank.operators.ranking import top_n
from viewrank.operators.retraction import apply_signed_changes, corrected_users, signed_changes
from viewrank.operators.windows import hopping_window, windowed_totals
from viewrank.plans.top_pages import NEAR, usable_views
from viewrank.session import fresh_dir, use_small_tasks, use_utc
from viewrank.sources.schemas import VIEW_LOG_TABLE
from viewrank.sources.tables import read_table

PUBLISHED_AT = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
GRACES_S = (0, 60, 3600, 86340)
RANKING = ["rank", "page_id", "total_view_time", "unique_users"]


def _views(spark: SparkSession, base: str) -> DataFrame:
    """Usable views, rows repeated in full once."""
    return changelog.drop_copies(usable_views(read_table(spark, base, VIEW_LOG_TABLE)))


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def restate_top_pages(
    spark: SparkSession, base: str, published_at: dt.datetime = PUBLISHED_AT, config: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Restate the rankings that user corrections since `published_at` change.

    Page totals are kept as published, with the users known then. Views of corrected users
    alone are summed again, and move from the old gender's totals to the new one's. Only
    rankings that these changes touch are ranked anew. Each changed ranking comes whole;
    a rank that it no longer has comes with null values, to withdraw it.
    """
    use_utc(spark)
    use_small_tasks(spark)
    root = fresh_dir(spark, "restated")
    views, updates = usable_views(read_table(spark, base, VIEW_LOG_TABLE)), read_table(spark, base, "user_updates")
    before = changelog.users_latest(updates.where(F.col("ts") <= F.lit(published_at))).select("user_id", "gender")
    after = changelog.users_latest(updates).select("user_id", "gender")
    published = changelog.drop_copies(lookup_join(views, before, "user_id"), near=NEAR)
    totals = windowed_totals(published, ["gender", "page_id"], "view_time", "user_id", config.size_s, config.advance_s)
    kept = _written(totals.withColumnRenamed("unique_user_ids", "unique_users"), f"{root}/published-totals")

    moved = changelog.drop_copies(views.join(corrected_users(before, after), "user_id"), near=NEAR)
    moved = moved.withColumn("window", hopping_window("ts", config.size_s, config.advance_s))
    moved = moved.groupBy("window", "page_id", "user_id", "old_gender", "new_gender").agg(F.sum("view_time").alias("view_time"))
    changes = _written(signed_changes(moved), f"{root}/changes")

    group = ["window", "gender"]
    touched = kept.join(changes.select(*group).distinct(), group, "left_semi")
    old, new = (
        top_n(stats, group, "total_view_time", ["page_id"], config.n).select(*group, "rank", F.struct(*RANKING[1:]).alias(name))
        for name, stats in (("old", touched), ("new", apply_signed_changes(touched, changes)))
    )
    compared = _written(old.join(new, [*group, "rank"], "full"), f"{root}/compared")
    changed = compared.where(~F.col("old").eqNullSafe(F.col("new"))).select(*group).distinct()
    restated = compared.join(changed, group, "left_semi")
    return _written(restated.select(F.col("window.start").alias("window_start"), "gender", "rank", "new.*"), f"{root}/rankings")


def top_pages_updates_arrival(spark: SparkSession, base: str, config: LeaderboardConfig = LeaderboardConfig()) -> DataFrame:
    """The rankings that a live, rate-limited leaderboard emits, with views taken as they arrive.

    A view arrives at the largest event time of its partition so far, and updates the
    windows that are still open then. A ranking's first waiting update starts a hold of
    `hold_s`; at its end the whole ranking is emitted. Late views start new holds.
    """
    use_utc(spark)
    use_small_tasks(spark)
    log = with_stream_time(read_table(spark, base, VIEW_LOG_TABLE), name="arrival")  # copies do not change a maximum
    users = changelog.users_latest(read_table(spark, base, "user_updates")).select("user_id", "gender")
    arrived = changelog.drop_copies(lookup_join(usable_views(log), users, "user_id"), near=NEAR)
    return held_rankings(arrived, ["gender"], "page_id", config.size_s, config.advance_s, config.hold_s, config.default_grace_s, config.n)


def store_hourly_parts(views: DataFrame, path: str) -> None:
    """Write view time per (hour, page, user), in folders by day."""
    hour = F.date_trunc("hour", "ts")
    parts = views.groupBy(hour.alias("hour"), "page_id", "user_id").agg(F.sum("view_time").cast("long").alias("view_time"))
    parts.withColumn("day", F.to_date("hour")).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def rank_periods(parts: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Top n pages per gender of each day and week, from stored hourly parts.

    A user counts once in a period however many parts hold the user, so parts keep user
    ids. Bitmaps of ids would take 4 KB for each page, hour and 32,768 ids, mostly for a
    single user.
    """
    joined = lookup_join(parts, users, "user_id")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in ("day", "week")])
    group = ["period", "period_start", "gender"]
    per_user = joined.select(F.inline(periods), "gender", "page_id", "user_id", "view_time").groupBy(*group, "page_id", "user_id").agg(F.sum("view_time").alias("view_time"))
    totals = per_user.groupBy(*group, "page_id").agg(F.sum("view_time").cast("long").alias("total_view_time"), F.count("*").alias("unique_users"))
    return top_n(totals, group, "total_view_time", ["page_id"], n).select(*group, *RANKING)


def top_pages_by_period(spark: SparkSession, base: str, config: LeaderboardConfig = LeaderboardConfig()) -> DataFrame:
    """Store hourly parts of the views once, and rank days and weeks from them with exact audience sizes."""
    use_utc(spark)
    path = fresh_dir(spark, "hourly-parts")
    store_hourly_parts(_views(spark, base), path)
    users = changelog.users_latest(read_table(spark, base, "user_updates")).select("user_id", "gender")
    parts = spark.read.schema("hour timestamp, page_id long, user_id long, view_time long").parquet(path)
    return rank_periods(parts, users, config.n)


def pageview_dedup_report(spark: SparkSession, base: str) -> DataFrame:
    """Records per partition and hour, and how many of them were sent before under a lower offset."""
    use_utc(spark)
    records = changelog.drop_copies(read_table(spark, base, VIEW_LOG_TABLE))
    sent = records.groupBy("partition", "pageview_id", "user_id", "page_id", "view_time", "ts").agg(F.count("*").alias("times"))
    hours = sent.groupBy("partition", F.date_trunc("hour", "ts").alias("hour"))
    return hours.agg(F.sum("times").alias("records"), F.sum(F.col("times") - 1).alias("resent"))


def lateness_report(spark: SparkSession, base: str, graces_s: tuple[int, ...] = GRACES_S, config: LeaderboardConfig = LeaderboardConfig()) -> DataFrame:
    """Window updates, and whole views, that a live leaderboard would lose with each grace period.

    All graces are counted in one pass over the log; no view is copied into its windows:
    its first windows close first, so their number follows from its lateness.
    """
    use_utc(spark)
    arrived = with_stream_time(changelog.drop_copies(read_table(spark, base, VIEW_LOG_TABLE)), name="arrival")
    at, advance, size = F.unix_micros("ts"), config.advance_s * 1_000_000, config.size_s * 1_000_000
    first_end = at - F.pmod(at, F.lit(advance)) - (size - 1) // advance * advance + size
    first_end = F.when(first_end > at, first_end).otherwise(first_end + advance)
    last_end = at - F.pmod(at, F.lit(advance)) + size
    ends = arrived.select(F.unix_micros("arrival").alias("arrival"), first_end.alias("first"), last_end.alias("last"))

    def closed(upto):
        return F.greatest(F.lit(0), F.least(F.floor((upto - F.col("first")) / advance), F.floor((F.col("last") - F.col("first")) / advance)) + 1)

    windows = closed(F.col("last"))
    lost = [closed(F.col("arrival") - grace * 1_000_000) for grace in graces_s]
    sums = ends.agg(
        F.sum(windows).alias("updates"),
        *[F.sum(x).alias(f"updates_{k}") for k, x in enumerate(lost)],
        *[F.count_if(x == windows).alias(f"views_{k}") for k, x in enumerate(lost)],
    )
    none = F.lit(0)
    rows = F.array(*[
        F.struct(
            F.lit(grace).cast("long").alias("grace_seconds"),
            F.coalesce("updates", none).cast("long").alias("updates"),
            F.coalesce(f"updates_{k}", none).cast("long").alias("lost_updates"),
            F.col(f"views_{k}").cast("long").alias("lost_views"),
        )
        for k, grace in enumerate(graces_s)
    ])
    return sums.select(F.inline(rows))
