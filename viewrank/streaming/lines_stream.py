"""Continuous validation of newly landed collector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.session import fresh_dir, use_utc
from viewrank.sources.lines import rejected_lines, valid_views, validate_lines
from viewrank.sources.tables import read_stream


def validated_for_storage(lines: DataFrame) -> DataFrame:
    """Validated lines tagged with their outcome; the raw line is kept only for rejects."""
    validated = validate_lines(lines)
    return validated.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    ).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def start_ingest_lines(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate a stream of lines into a table partitioned by outcome (valid / rejected).

    The file sink commits each micro-batch atomically in its log, so a
    restart from the checkpoint neither loses nor repeats a line.
    """
    writer = (
        validated_for_storage(lines)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(out)


def stored_views(spark: SparkSession, out: str) -> DataFrame:
    return valid_views(spark.read.parquet(out).where(F.col("outcome") == "valid"))


def stored_rejects(spark: SparkSession, out: str) -> DataFrame:
    return rejected_lines(spark.read.parquet(out).where(F.col("outcome") == "rejected"))


def ingest_lines_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream all landed lines of `base` through validation and return the loaded page views."""
    use_utc(spark)
    root = fresh_dir(spark, "ingest-lines")
    query = start_ingest_lines(
        spark, read_stream(spark, base, "pageview_lines"), f"{root}/lines", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return stored_views(spark, f"{root}/lines")
