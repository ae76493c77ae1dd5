"""The leaderboard as one continuous job: raw topic records in, encoded rankings out.

Each micro-batch is decoded once. Its page views and user changes join the kept tables,
undecodable records go to the quarantine, and every window that the batch touched is
ranked again from the kept tables and emitted whole. A window is touched by a new view, or
by a user record that reaches the job after views that arrived later than the record did.
So neither restarts nor batch boundaries change the last rankings.

Under the job's folder: `user_changes`, `quarantine`, `records` (the output), `emitted`
(the windows ranked) and `reached` (arrival per topic partition), each with one folder per
batch, and `views`, with one per event hour and batch. `reached` is written last: a batch
that has it is done, and any other is written again from the start.

A batch reads only the event hours that it can change, however long the job has run. A view
counts only in windows that end later than its arrival minus the grace. So a user record
that arrives at A concerns no view from before A minus the grace and the window size, and
an hour before that is closed to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.config import LeaderboardConfig
from viewrank.operators.arrival import join_on_arrival, with_arrival
from viewrank.operators.lateness import drop_late
from viewrank.plans.top_pages import rank_windowed, usable_views
from viewrank.plans.topics import OUTPUT_SUBJECT, write_records_by_key
from viewrank.session import fresh_dir, use_utc
from viewrank.sources import topic_log as tl
from viewrank.sources.tables import read_stream, read_table
from viewrank.streaming import storage

VIEW_ROWS = "user_id long, page_id long, view_time long, ts timestamp, partition int, offset long, arrival timestamp"
REACHED = "topic string, partition int, reached timestamp"


class TopicBoard:
    """The kept tables of one running leaderboard."""

    def __init__(self, spark: SparkSession, registry: list[tl.Registered], root: str, config: LeaderboardConfig):
        self.spark, self.registry, self.root, self.config = spark, registry, root, config

    def kept(self, table: str) -> DataFrame:
        """All rows of a table; `version` tells the batch that wrote them."""
        return self.spark.read.parquet(f"{self.root}/{table}")

    def views(self, wanted: Callable[[int], bool]) -> DataFrame:
        """The stored views of the wanted event hours."""
        return storage.read_hours(self.spark, f"{self.root}/views", VIEW_ROWS, wanted)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = storage.committed_versions(self.spark, f"{self.root}/reached")
        if batch_id in done:
            return
        reached = self.spark.createDataFrame([], REACHED)
        if done:
            reached = storage.read_version(self.spark, f"{self.root}/reached", done[-1])
        hours = self._store(batch, batch_id, reached)
        fresh = self.views(hours.__contains__).where(F.col("version") == batch_id)
        changes = storage.read_version(self.spark, f"{self.root}/user_changes", batch_id)
        self._emit(batch_id, fresh, changes)
        now = [
            rows.groupBy("partition").agg(F.max("arrival").alias("reached")).select(F.lit(topic).alias("topic"), "partition", "reached")
            for rows, topic in ((fresh, tl.VIEWS_TOPIC), (changes, tl.USERS_TOPIC))
        ]
        latest = reached.unionByName(now[0]).unionByName(now[1]).groupBy("topic", "partition").agg(F.max("reached").alias("reached"))
        storage.write_version(latest.coalesce(1), f"{self.root}/reached", batch_id)

    def _store(self, batch: DataFrame, batch_id: int, reached: DataFrame) -> set[int]:
        """Write the decoded batch; returns the event hours of its views."""
        classified = tl.decode_records(batch, self.registry).persist()
        try:
            views = tl.decoded_views(classified.where(F.col("topic") == tl.VIEWS_TOPIC))
            changes = tl.decoded_user_changes(classified.where(F.col("topic") == tl.USERS_TOPIC), keyed=True)
            earlier = {topic: reached.where(F.col("topic") == topic).select("partition", "reached") for topic in (tl.VIEWS_TOPIC, tl.USERS_TOPIC)}
            arrived = with_arrival(views, earlier[tl.VIEWS_TOPIC]).select(*[column.split()[0] for column in VIEW_ROWS.split(", ")])
            storage.write_hours(arrived, f"{self.root}/views", batch_id)
            storage.write_version(with_arrival(changes, earlier[tl.USERS_TOPIC]), f"{self.root}/user_changes", batch_id)
            storage.write_version(tl.undecodable(classified), f"{self.root}/quarantine", batch_id)
            return {row["hour"] for row in views.select(storage.hour_of("ts").alias("hour")).distinct().collect()}
        finally:
            classified.unpersist()

    def _open_windows(self, views: DataFrame) -> DataFrame:
        """One row per view and window that was still open when the view arrived."""
        config = self.config
        return drop_late(views, config.size_s, config.advance_s, config.default_grace_s, stream_time="arrival")

    def _touched(self, batch_id: int, fresh: DataFrame, changes: DataFrame) -> DataFrame:
        """The windows of new views, and of older ones whose user the batch changes in retrospect."""
        earliest = changes.agg(F.min(F.unix_seconds("arrival")).alias("at")).first()["at"]
        if earliest is not None:
            open_from = (earliest - self.config.default_grace_s - self.config.size_s) // 3600
            changed = changes.groupBy("key").agg(F.min("arrival").alias("since"))
            looked_up = F.col("user_id").cast("string") == F.col("key")
            older = self.views(lambda hour: hour >= open_from).where(F.col("version") < batch_id)
            fresh = fresh.unionByName(older.join(changed, looked_up & (F.col("arrival") >= F.col("since")), "left_semi"))
        return self._open_windows(fresh).select("window").distinct()

    def _emit(self, batch_id: int, fresh: DataFrame, changes: DataFrame) -> None:
        storage.write_version(self._touched(batch_id, fresh, changes), f"{self.root}/emitted", batch_id)
        touched = storage.read_version(self.spark, f"{self.root}/emitted", batch_id)
        last = F.col("window.end") - F.make_dt_interval(secs=F.lit(0.000001))
        hours = touched.select(F.explode(F.array(storage.hour_of("window.start"), storage.hour_of(last))).alias("hour")).distinct()
        views = usable_views(self.views({row["hour"] for row in hours.collect()}.__contains__))
        joined = join_on_arrival(views.select("user_id", "page_id", "view_time", "ts", "arrival"), self.kept("user_changes"))
        ranked = rank_windowed(self._open_windows(joined).join(touched, "window", "left_semi"), self.config)
        records = tl.encode_rankings(ranked, tl.latest_schema(self.registry, OUTPUT_SUBJECT), keep=("window_start",))
        write_records_by_key(records, storage.version_path(f"{self.root}/records", batch_id))

    def latest_records(self) -> DataFrame:
        """The output records of each window's last emission."""
        last = self.kept("emitted").groupBy(F.col("window.start").alias("window_start")).agg(F.max("version").alias("version"))
        return self.kept("records").join(last, ["window_start", "version"], "left_semi").select("key", "rank", "value")


def start_topic_board(
    records: DataFrame, board: TopicBoard, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run `board` over a stream of topic records, whose offsets rise from batch to batch.

    Without `available_now` it runs until stopped and emits once per hold time.
    """
    writer = records.writeStream.foreachBatch(board.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{board.config.hold_s} seconds")
    return writer.start()


def top_pages_topic_stream(spark: SparkSession, base: str, config: LeaderboardConfig = LeaderboardConfig()) -> DataFrame:
    """Stream the raw topic log through the whole leaderboard and return the last ranking of every window, encoded."""
    use_utc(spark)
    root = fresh_dir(spark, "topic-board")
    board = TopicBoard(spark, tl.read_registry(read_table(spark, base, "schema_registry")), f"{root}/board", config)
    start_topic_board(read_stream(spark, base, "topic_log"), board, f"{root}/checkpoint").awaitTermination()
    return board.latest_records()
