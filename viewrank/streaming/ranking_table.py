"""The last ranking per key, merged from the many small batches in which a leaderboard stores its output.

A key comes again when its ranking was corrected. The ranking of the highest batch then
replaces the earlier one as a whole, even if it is shorter. Merging a batch twice changes
nothing, and the newest batch is always among the kept rows. So a run goes on from there
after a stop; it merges that batch once more, in case only a part of it was there.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.session import fresh_dir, use_utc
from viewrank.sources import topic_log as tl
from viewrank.sources.tables import read_table
from viewrank.streaming import kept_table, storage

RANKINGS = "key string, rank long, gender string, page_id long, total_view_time long, unique_users long, batch_id long"
COLUMNS = [column.split()[0] for column in RANKINGS.split(", ")]

OUTPUT_RECORD = tl.Registered(
    schema_id=41,
    subject="top-pages-value",
    version=1,
    schema=json.dumps({
        "type": "record",
        "name": "top_page",
        "fields": [{"name": "gender", "type": "string"}, *({"name": n, "type": "long"} for n in ("page_id", "total_view_time", "unique_users"))],
    }),
)


def last_rankings(rows: DataFrame) -> DataFrame:
    """The rows of each key's highest batch, each once."""
    last = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["key", "batch_id"], "left_semi").distinct()


def compact(spark: SparkSession, records: DataFrame, root: str, runs: int = 4, record: tl.Registered = OUTPUT_RECORD) -> DataFrame:
    """Merge output records (batch_id, key, rank, value) into the kept table in `runs` steps of rising batches, and return it.

    Records of another form than `record` are set aside under `quarantine`.
    """
    newest = kept_table.current_rows(spark, root, RANKINGS).agg(F.max("batch_id").alias("at")).first()["at"]
    pending = records if newest is None else records.where(F.col("batch_id") >= newest)
    decoded = tl.decode_records(pending, [record], topic=F.lit(record.topic)).persist()
    span = decoded.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if span["lo"] is not None:
        step = -(-(span["hi"] - span["lo"] + 1) // runs)
        version = max(kept_table.versions(spark, root), default=-1) + 1
        for start in range(span["lo"], span["hi"] + 1, step):
            part = decoded.where(F.col("batch_id").between(start, start + step - 1))
            storage.write_version(part.where("outcome != 'ok'").select(*records.columns, "outcome"), f"{root}/quarantine", version)
            kept_table.merge(spark, root, part.where("outcome = 'ok'").select(*COLUMNS), "key", last_rankings, version)
            version += 1
    decoded.unpersist()
    return kept_table.current_rows(spark, root, RANKINGS)


def compact_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Merge the stored output of the leaderboard (`ranking_log`) into a new table of last rankings."""
    use_utc(spark)
    return compact(spark, read_table(spark, base, "ranking_log"), fresh_dir(spark, "last-rankings"))
