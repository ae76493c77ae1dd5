"""Continuous decoding of raw topic records into typed tables and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.session import fresh_dir, use_utc
from viewrank.sources import topic_log as tl
from viewrank.sources.tables import read_stream, read_table


def _batch_path(out: str, table: str, batch_id: int) -> str:
    return f"{out}/{table}/batch={batch_id:012d}"


def start_decode_topics(
    spark: SparkSession,
    records: DataFrame,
    registry: list[tl.Registered],
    out: str,
    checkpoint: str,
    views_topic: str = tl.VIEWS_TOPIC,
    users_topic: str = tl.USERS_TOPIC,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode every micro-batch once and write page views, user changes and the quarantine.

    Each batch lands in its own folder per table, overwritten if the batch is
    replayed after a failure, so a restart from the checkpoint adds no row
    twice and loses none.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = tl.decode_records(batch, registry).persist()
        try:
            views = tl.decoded_views(classified.where(F.col("topic") == views_topic))
            users = tl.decoded_user_changes(classified.where(F.col("topic") == users_topic))
            views.write.mode("overwrite").parquet(_batch_path(out, "views", batch_id))
            users.write.mode("overwrite").parquet(_batch_path(out, "user_changes", batch_id))
            tl.undecodable(classified).write.mode("overwrite").parquet(_batch_path(out, "quarantine", batch_id))
        finally:
            classified.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One output table over all batches written so far."""
    return spark.read.parquet(f"{out}/{table}").drop("batch")


def decode_topic_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the topic log of `base` through decoding and return the decoded page views."""
    use_utc(spark)
    registry = tl.read_registry(read_table(spark, base, "schema_registry"))
    root = fresh_dir(spark, "decode-topics")
    query = start_decode_topics(
        spark, read_stream(spark, base, "topic_log"), registry, f"{root}/out", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return stored(spark, f"{root}/out", "views")
