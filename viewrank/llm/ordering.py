"""Deal rows out in the order of a key, so that tasks can go through them one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_starts(rows: DataFrame, key: str, segments: int) -> list[int]:
    """Keys that start about equal segments: the smallest key and `segments` - 1 quantiles; reads only the key column."""
    at = [k / segments for k in range(1, segments)] or [0.5]
    found = rows.agg(F.min(key).alias("least"), F.percentile_approx(key, at, 100 * segments).alias("cuts")).first()
    if found["least"] is None:
        return []
    return sorted({found["least"], *(found["cuts"] if segments > 1 else [])})


def in_key_order(rows: DataFrame, key: str, with_next: bool = False) -> DataFrame:
    """Rows in partitions that follow each other in key order, sorted within, with the number of their `segment`.

    With `with_next`, each partition ends with a copy (`is_next`) of the row after its
    last one, and the last partition with a copy of the first row. Rows whose key is
    null have no place in the order and are left out. Equal keys stay together.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.where(F.col(key).isNotNull())
    starts = segment_starts(rows, key, count)
    if not starts:
        starts = [0]
    bounds = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(bounds, lambda b: b <= F.col(key))) - 1
    rows = rows.withColumn("segment", own).withColumn("is_next", F.lit(False))
    if with_next:
        before = F.pmod(F.col("segment") - 1, F.lit(len(starts)))
        places = F.array(
            F.struct("segment", "is_next"), F.struct(before.cast("int").alias("segment"), F.lit(True).alias("is_next"))
        )
        rows = rows.withColumn("place", F.explode(F.when(F.array_contains(bounds, F.col(key)), places).otherwise(F.slice(places, 1, 1))))
        rows = rows.withColumns({"segment": F.col("place.segment"), "is_next": F.col("place.is_next")}).drop("place")
    return rows.repartitionById(len(starts), "segment").sortWithinPartitions("is_next", key)
