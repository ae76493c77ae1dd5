"""Page views of producers that are upgraded one by one, decoded as schemas become known.

Producers may use a schema before it is registered, and old ones write plain JSON. Records
and registrations come in one stream, so each micro-batch knows which schemas are new to
it. Records that no known schema decodes are set aside with their coordinates; once their
schema arrives, they are decoded in that micro-batch. A record names one schema, so it
joins the views once: on arrival, or when that schema does.

Under the feed's folder: `schemas`, `aside` and `views`, with one folder per micro-batch.
`views` is written last: a batch that has it is done, and any other is written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.config import LeaderboardConfig
from viewrank.functions.avro_binary import HEADER_BYTES, framed_bytes
from viewrank.operators import changelog
from viewrank.plans.top_pages import rank_pages
from viewrank.session import fresh_dir, use_utc
from viewrank.sources import topic_log as tl
from viewrank.sources.lines import is_single_object
from viewrank.sources.tables import read_stream, read_table
from viewrank.streaming import storage

TOPIC = "producers"
RECORD_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]
VIEW_FIELDS = {"pageview_id": "long", "view_time": "long", "user_id": "long", "page_id": "long", "referrer": "string"}
_OPTIONAL = {"user_id", "referrer"}


def decode_json(records: DataFrame) -> DataFrame:
    """Views of the records whose value is one JSON object with fitting fields; others are left out.

    Whole numbers must be written without quotes, fraction or exponent. Other fields are
    ignored, but no name may stand twice.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace(F.try_validate_utf8(F.col("value").cast("string")), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    parsed = records.withColumn("_text", text).withColumn("_doc", F.try_parse_json("_text"))
    names = F.json_object_keys("_text")
    fits = is_single_object(F.col("_text"), F.col("_doc")) & (F.size(names) == F.size(F.array_distinct(names)))
    parsed = parsed.where(fits).withColumns({f"_{n}": F.try_variant_get("_doc", f"$.{n}", "variant") for n in VIEW_FIELDS})

    def fitting(name: str) -> Column:
        kind = F.coalesce(F.schema_of_variant(F.col(f"_{name}")), F.lit("VOID"))
        return kind.isin("BIGINT" if VIEW_FIELDS[name] == "long" else "STRING", *(["VOID"] if name in _OPTIONAL else []))

    for name in VIEW_FIELDS:
        parsed = parsed.where(fitting(name))
    values = [F.try_variant_get(F.col(f"_{n}"), "$", kind).alias(n) for n, kind in VIEW_FIELDS.items()]
    return parsed.select(*values, F.col("timestamp").alias("ts"), "partition", "offset", F.lit(None).cast("long").alias("schema_id"))


def classify(records: DataFrame, schemas: list[tl.Registered]) -> DataFrame:
    """Decode records as `decode_records` does, those of each schema by themselves: with every new version, one plan for all would grow."""
    frame = F.substring("value", 1, HEADER_BYTES)
    frames = [F.lit(framed_bytes(entry.schema_id)) for entry in schemas]
    parts = [tl.decode_records(records.where(frame == f), [entry], topic=F.lit(TOPIC)) for f, entry in zip(frames, schemas)]
    rest = tl.decode_records(records.where(~frame.isin(frames)) if frames else records, [], topic=F.lit(TOPIC))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, rest)


class ProducerFeed:
    """The kept tables of one running feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _earlier(self, table: str, batch_id: int) -> list[str]:
        done = storage.committed_versions(self.spark, f"{self.root}/views")
        return [storage.version_path(f"{self.root}/{table}", v) for v in done if v < batch_id]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take up new schemas, then decode the batch, and what was set aside for want of them."""
        if batch_id in storage.committed_versions(self.spark, f"{self.root}/views"):
            return
        batch = batch.persist()
        try:
            storage.write_version(batch.where("schema IS NOT NULL").select("schema_id", "version", "schema"), f"{self.root}/schemas", batch_id)
            new = self._registered([storage.version_path(f"{self.root}/schemas", batch_id)])
            known = self._registered(self._earlier("schemas", batch_id)) + new
            records = batch.where("schema IS NULL").select(*RECORD_COLUMNS)
            classified = classify(records, known).persist()
            views = self._views(classified).unionByName(decode_json(classified.where("outcome != 'ok'").select(*RECORD_COLUMNS)))
            aside = classified.where("outcome != 'ok'").select(*RECORD_COLUMNS, "outcome", "schema_id")
            storage.write_version(aside, f"{self.root}/aside", batch_id)
            waiting = self._earlier("aside", batch_id)
            if new and waiting:
                due = self.spark.read.parquet(*waiting).where(F.col("schema_id").isin([e.schema_id for e in new]))
                views = views.unionByName(self._views(classify(due.select(*RECORD_COLUMNS), new)))
            storage.write_version(views, f"{self.root}/views", batch_id)
            classified.unpersist()
        finally:
            batch.unpersist()

    def _registered(self, paths: list[str]) -> list[tl.Registered]:
        if not paths:
            return []
        rows = self.spark.read.parquet(*paths).distinct().orderBy("schema_id").collect()
        return [tl.Registered(r["schema_id"], f"{TOPIC}-value", r["version"], r["schema"]) for r in rows]

    @staticmethod
    def _views(classified: DataFrame) -> DataFrame:
        ok = classified.where("outcome = 'ok'")
        fields = [(F.col(n) if n in classified.columns else F.lit(None)).cast(kind).alias(n) for n, kind in VIEW_FIELDS.items()]
        return ok.select(*fields, F.col("timestamp").alias("ts"), "partition", "offset", F.col("schema_id").cast("long"))

    def views(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/views").drop("version")


def start_feed(records: DataFrame, schemas: DataFrame, feed: ProducerFeed, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the feed over a stream of records and one of schema registrations."""
    registrations = schemas.select(F.col("schema_id").cast("long"), "version", "schema")
    stream = records.select(*RECORD_COLUMNS).unionByName(registrations, allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(feed.process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def recover_set_aside_views(spark: SparkSession, base: str, config: LeaderboardConfig = LeaderboardConfig()) -> DataFrame:
    """Decode the producers' log, set-aside records included, store the rankings over it, and return its views.

    `set_aside` tells the views that were not readable when they were sent: those in JSON,
    and those written before their schema was registered.
    """
    use_utc(spark)
    root = fresh_dir(spark, "producer-feed")
    feed = ProducerFeed(spark, f"{root}/feed")
    start_feed(read_stream(spark, base, "producer_log"), read_stream(spark, base, "schema_log"), feed, f"{root}/checkpoint").awaitTermination()
    views = feed.views()
    users = changelog.users_latest(read_table(spark, base, "user_updates"))
    rank_pages(views, users, config).write.parquet(f"{root}/rankings")
    known = read_table(spark, base, "schema_log").select("schema_id", "registered_at")
    marked = views.join(F.broadcast(known), "schema_id", "left")  # a row for each schema
    late = F.coalesce(F.col("registered_at") > F.col("ts"), F.lit(True))
    return marked.select(*VIEW_FIELDS, "ts", "partition", "offset", "schema_id", late.alias("set_aside"))
