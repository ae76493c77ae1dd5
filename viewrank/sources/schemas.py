"""Declared schemas of the input tables; inputs are never schema-inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VIEWS_TABLE = "pageviews"
VIEW_LOG_TABLE = "view_log"

# Decoded page-view topic export, one row per delivered record.
VIEWS = StructType(
    [
        StructField("pageview_id", LongType()),
        StructField("user_id", LongType()),
        StructField("page_id", LongType()),
        StructField("view_time", LongType()),
        StructField("ts", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# User changelog; a null gender is a delete.
USER_UPDATES = StructType(
    [
        StructField("user_id", LongType()),
        StructField("gender", StringType()),
        StructField("ts", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# Raw keyed records of several topics, values framed with a schema id.
TOPIC_LOG = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Raw collector lines, each meant to hold one JSON page view.
PAGEVIEW_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Registered Avro value schemas.
SCHEMA_REGISTRY = StructType(
    [
        StructField("schema_id", IntegerType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema", StringType()),
    ]
)

# Raw keyed page views of producers that are upgraded one by one, framed or plain JSON.
PRODUCER_LOG = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Registrations of the schemas that these producers use.
SCHEMA_LOG = StructType(
    [
        StructField("schema_id", LongType()),
        StructField("version", LongType()),
        StructField("schema", StringType()),
        StructField("registered_at", TimestampType()),
    ]
)

# Output records of the leaderboard, as its batches stored them.
RANKING_LOG = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("key", StringType()),
        StructField("rank", LongType()),
        StructField("value", BinaryType()),
    ]
)

TABLES = {
    VIEWS_TABLE: VIEWS,
    VIEW_LOG_TABLE: VIEWS,
    "producer_log": PRODUCER_LOG,
    "schema_log": SCHEMA_LOG,
    "ranking_log": RANKING_LOG,
    "user_updates": USER_UPDATES,
    "topic_log": TOPIC_LOG,
    "pageview_lines": PAGEVIEW_LINES,
    "schema_registry": SCHEMA_REGISTRY,
}

# Output schemas.
USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("gender", StringType()),
        StructField("ts", TimestampType()),
    ]
)

DECODED_USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("gender", StringType()),
        StructField("deleted", BooleanType()),
        StructField("ts", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("schema_id", IntegerType()),
    ]
)
