"""Jobs over raw keyed topic records (`topic_log`) and the schema registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.config import LeaderboardConfig
from viewrank.operators import changelog
from viewrank.operators.arrival import join_on_arrival, with_arrival
from viewrank.plans.top_pages import rank_pages
from viewrank.plans.users import write_users
from viewrank.session import fresh_dir, use_small_tasks, use_utc
from viewrank.sources import topic_log as tl
from viewrank.sources.topic_log import USERS_TOPIC, VIEWS_TOPIC
from viewrank.sources.tables import read_table

OUTPUT_SUBJECT = "top-pages-value"


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, list[tl.Registered]]:
    use_utc(spark)
    registry = tl.read_registry(read_table(spark, base, "schema_registry"))
    return read_table(spark, base, "topic_log"), registry


def decode_pageview_records(spark: SparkSession, base: str) -> DataFrame:
    """Store the typed page views of both schema versions and the undecodable records; return the page views."""
    return decode_job(spark, base, fresh_dir(spark, "view-records"), [VIEWS_TOPIC])["views"]


def decode_user_records(spark: SparkSession, base: str) -> DataFrame:
    """Store the typed user changelog, tombstones included, and the undecodable records; return the changelog."""
    return decode_job(spark, base, fresh_dir(spark, "user-records"), [USERS_TOPIC])["user_changes"].drop("key")


def topic_decode_report(spark: SparkSession, base: str) -> DataFrame:
    """Records per (topic, outcome, schema id) over all topics."""
    records, registry = _inputs(spark, base)
    return tl.decode_report(tl.decode_records(records, registry))


def users_from_changes(changes: DataFrame) -> DataFrame:
    """Current users from decoded user records: highest offset per user, tombstones delete."""
    latest = changelog.latest_by_key(
        changes.select("user_id", "gender", "deleted", "ts", "offset"),
        "user_id",
        ["offset"],
        deleted=F.col("deleted"),
    )
    return latest.select("user_id", "gender", "ts")


def users_latest_from_topic_log(spark: SparkSession, base: str) -> DataFrame:
    """Decode the raw user topic, quarantine bad records, and write and return the current user table."""
    root = fresh_dir(spark, "users-from-topic")
    return write_users(users_from_changes(decode_job(spark, base, root, [USERS_TOPIC])["user_changes"]), f"{root}/users")


def enrich_views_on_arrival(spark: SparkSession, base: str) -> DataFrame:
    """Store and return each raw page view with the gender its user had when the view arrived.

    Undecodable records go to the quarantine; views of users unknown on arrival are dropped.
    """
    root = fresh_dir(spark, "views-with-users")
    tables = decode_job(spark, base, root)
    joined = join_on_arrival(with_arrival(tables["views"]), with_arrival(tables["user_changes"]))
    columns = ["pageview_id", "gender", "page_id", "view_time", "user_id", "ts", "partition", "offset"]
    joined.select(*columns).write.parquet(f"{root}/joined")
    return spark.read.parquet(f"{root}/joined")


def encode_users(spark: SparkSession, base: str) -> DataFrame:
    """The user changelog as keyed records framed with the latest user schema, copies once."""
    use_utc(spark)
    registry = tl.read_registry(read_table(spark, base, "schema_registry"))
    updates = changelog.drop_copies(read_table(spark, base, "user_updates"))
    return tl.encode_user_changes(updates, tl.latest_schema(registry, f"{USERS_TOPIC}-value"))


def top_pages_from_topic_log(
    spark: SparkSession, base: str, config: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Decode both topics, quarantine bad records, rank top pages, and store the encoded output records.

    Returns ``key, rank, value``: the text key of the (window, gender) ranking, the rank,
    and the framed result record.
    """
    return top_pages_from_topic_log_job(spark, base, fresh_dir(spark, "top-pages-from-topics"), config)


def write_records_by_key(records: DataFrame, path: str) -> None:
    """Write output records so that each key's records sit together, in rank order."""
    records.repartition("key").sortWithinPartitions("key", "rank").write.mode("overwrite").parquet(path)


def decode_job(spark: SparkSession, base: str, out: str, topics: list[str] | None = None) -> dict[str, DataFrame]:
    """Decode the topics (both, unless named) into typed tables, and set bad records aside.

    Writes `views` and `user_changes`, for the topics in question, and `quarantine` under
    `out`. The few typed columns are stored, not the raw records; only those that cannot be
    decoded keep their key, value and coordinates.
    """
    topics = topics or [VIEWS_TOPIC, USERS_TOPIC]
    use_utc(spark)
    registry = tl.read_registry(read_table(spark, base, "schema_registry"), topics)
    records = read_table(spark, base, "topic_log")
    decoded = {topic: tl.decode_records(records.where(F.col("topic") == topic), [e for e in registry if e.topic == topic]) for topic in topics}
    tables = {}
    if VIEWS_TOPIC in topics:
        tables["views"] = tl.decoded_views(decoded[VIEWS_TOPIC])
    if USERS_TOPIC in topics:
        tables["user_changes"] = tl.decoded_user_changes(decoded[USERS_TOPIC], keyed=True)
    tables["quarantine"] = reduce(DataFrame.unionByName, [tl.undecodable(decoded[topic]) for topic in topics])
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{out}/{name}") for name, table in tables.items()}


def top_pages_from_topic_log_job(
    spark: SparkSession, base: str, out: str, config: LeaderboardConfig = LeaderboardConfig()
) -> DataFrame:
    """Decode the log once (typed tables and quarantine under `out`), rank, and write the output records.

    The records are stored grouped by key and in rank order within a key, as
    a keyed output topic would receive them.
    """
    use_small_tasks(spark)
    tables = decode_job(spark, base, f"{out}/decoded")
    registry = tl.read_registry(read_table(spark, base, "schema_registry"))
    users = users_from_changes(tables["user_changes"])
    rankings = rank_pages(tables["views"], users, config)
    write_records_by_key(tl.encode_rankings(rankings, tl.latest_schema(registry, OUTPUT_SUBJECT)), f"{out}/records")
    return spark.read.parquet(f"{out}/records")
