"""Looking users up as views arrive.

A topic record arrives at stream time: the largest record time of its topic partition up
to its offset. A view meets the user record that was current on the view's arrival; later
changes of the user neither alter nor revive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions.keys import lookup_key
from viewrank.operators.changelog import with_next_time
from viewrank.operators.enrich import temporal_lookup_join
from viewrank.operators.lateness import with_stream_time


def with_arrival(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add `arrival` to the decoded records of one topic.

    earlier: `partition, reached`, the arrival that each partition had reached before
    these records, when they continue a log that was read in parts.
    """
    arrived = with_stream_time(records, name="arrival")
    if earlier is None:
        return arrived
    continued = arrived.join(F.broadcast(earlier), "partition", "left")  # one row per topic partition
    return continued.withColumn("arrival", F.greatest("arrival", "reached")).drop("reached")


def join_on_arrival(views: DataFrame, changes: DataFrame) -> DataFrame:
    """Views with the gender and user_id of the user record current on their arrival.

    changes: key, user_id, gender, deleted, arrival, offset. Records are looked up by key
    text; all records of a key share a partition, so their arrival rises with the offset.
    Views without a user id, or of a user who did not exist on arrival, are dropped.
    """
    spans = with_next_time(changes.select("key", "user_id", "gender", "deleted", "arrival", "offset"), "key", "arrival", name="until")
    versions = spans.where(~F.col("deleted") & (F.col("until").isNull() | (F.col("until") > F.col("arrival")))).select(
        "key", "gender", F.col("user_id").alias("found_id"), F.col("arrival").alias("since"), "until"
    )
    keyed = views.where(F.col("user_id").isNotNull()).withColumn("key", lookup_key(F.col("user_id")))
    joined = temporal_lookup_join(keyed, versions, "key", "arrival", "since", "until")
    return joined.withColumn("user_id", F.col("found_id")).drop("key", "found_id")
