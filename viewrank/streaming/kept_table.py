"""A table kept by an incremental job, in buckets by key.

A batch writes the buckets that it changes anew, and then a small table of where the
current version of each bucket is; that second write commits the batch. So a reader opens
as many folders as there are buckets, however many batches were merged, and a batch
costs what it touches. The number of buckets is chosen with the first batch and stored
with the table. Old versions stay until the caller removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.streaming import storage

# Buckets of a new table, unless its first batch names another number.
BUCKETS = 16


def versions(spark: SparkSession, root: str) -> list[int]:
    """The batches that were merged."""
    return storage.committed_versions(spark, f"{root}/buckets")


def _places(spark: SparkSession, root: str) -> tuple[int | None, dict[int, int]]:
    """Number of buckets, and the version that holds the current rows of each one written so far."""
    committed = versions(spark, root)
    if not committed:
        return None, {}
    rows = storage.read_version(spark, f"{root}/buckets", committed[-1]).collect()
    return rows[0]["buckets"], {r["bucket"]: r["version"] for r in rows if r["bucket"] is not None}


def bucket_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """The version that holds the current rows of each bucket."""
    return _places(spark, root)[1]


def current_rows(spark: SparkSession, root: str, schema: str, buckets: set[int] | None = None) -> DataFrame:
    """The rows of all buckets, or of those named."""
    places = bucket_versions(spark, root).items()
    paths = [f"{storage.version_path(f'{root}/state', v)}/bucket={b}" for b, v in places if buckets is None or b in buckets]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge(
    spark: SparkSession, root: str, batch: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame], version: int, buckets: int = BUCKETS
) -> None:
    """Merge a batch as `version`: `combine` makes the new rows of the touched buckets from the old ones and the batch."""
    count, places = _places(spark, root)
    count = count or buckets
    bucket = F.pmod(F.hash(key), F.lit(count)).alias("bucket")
    batch = batch.persist()
    try:
        touched = {row["bucket"] for row in batch.select(bucket).distinct().collect()}
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        rows = combine(current_rows(spark, root, ddl, touched).unionByName(batch)).select(*batch.columns, bucket)
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(storage.version_path(f"{root}/state", version))
    finally:
        batch.unpersist()
    places |= dict.fromkeys(touched, version)
    table = [(count, b, v) for b, v in sorted(places.items())] or [(count, None, None)]
    storage.write_version(spark.createDataFrame(table, "buckets int, bucket int, version long").coalesce(1), f"{root}/buckets", version)
