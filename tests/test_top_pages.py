import datetime as dt

import pytest


def test_stream_time_blocks_do_not_change_result(spark, small):
    from pyspark.sql import functions as F

    from viewrank.operators.lateness import with_stream_time
    from viewrank.sources.tables import read_table

    views = read_table(spark, small, "pageviews")
    a = with_stream_time(views, block=1 << 20).select("partition", "offset", "stream_time")
    b = with_stream_time(views, block=7).select("partition", "offset", "stream_time")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("stream_time").isNull()).count() == 0
